"""Quality rules with robust multivariate outliers.

A text's statistics become a vector of mean word length and of the shares of symbols, repeated lines
and repeated words. For each language and source the minimum-covariance-determinant method looks for
the three quarters of the documents that lie closest together, and documents far from those, by
Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.sharing import checkpointed

BLANK = r"[\x20\x09-\x0D]+"
FEATURES = ["word_length", "symbols", "dup_lines", "repeats"]
# Spread that any language and source is granted per feature. Word lengths always vary, by more than this.
# Symbols and repeats are often absent from the whole core, and the first document that has one is no outlier.
LEAST_SPREAD = [0.01, 0.08, 0.12, 0.12]
# One in a million normal vectors of four features has a greater squared distance (chi-square quantile).
FARTHEST = 33.4
CORE = 0.75
# Makes the covariance of the closest three quarters of normal vectors of four features that of all.
CONSISTENCY = 1.49


def text_statistics(docs: DataFrame, window: int = 5) -> DataFrame:
    """Adds the counts of words, symbols, repeated lines and repeated words to every row."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, BLANK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "_lines": lines,
        "_words": F.transform(words, lambda w: F.xxhash64(w)),
    })
    at = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(window)])
    windows = F.when(F.size("_words") >= window, F.transform(F.expr(f"sequence(0, size(_words) - {window})"), at))
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.coalesce(windows, F.array().cast("array<bigint>")),
    }).drop("_lines", "_words")
    # windows found twice or more, in order of their place; each covers words up to the next one
    ranked = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = counted.withColumn("_ranked", F.when(F.size("_windows") > F.size(F.array_distinct("_windows")), ranked))
    same = lambda i: F.get("_ranked", i)["h"]
    twice = F.filter("_ranked", lambda x, i: x["h"].eqNullSafe(same(i - 1)) | x["h"].eqNullSafe(same(i + 1)))
    some = some.withColumn("_places", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("_windows", "_ranked")
    covered = F.transform("_places", lambda p, i: F.least(F.coalesce(F.get("_places", i + 1) - p, F.lit(window)), F.lit(window)))
    total = F.aggregate(covered, F.lit(0), lambda a, x: a + x)
    return some.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_places")


def _distance(df: DataFrame) -> DataFrame:
    """Adds ``_d``: the squared Mahalanobis distance by the centre c<i> and the Cholesky factor l<i><j>."""
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"c{i}")
        for j in range(i):
            rest -= F.col(f"l{i}{j}") * F.col(f"_y{j}")
        df = df.withColumn(f"_y{i}", rest / F.col(f"l{i}{i}"))
    ys = [f"_y{i}" for i in range(len(FEATURES))]
    return df.withColumn("_d", reduce(Column.__add__, [F.col(y) * F.col(y) for y in ys])).drop(*ys)


def _factored(df: DataFrame) -> DataFrame:
    """The Cholesky factor and log determinant of the covariance s<i><j>, widened by the least spread."""
    n = len(FEATURES)
    for j in range(n):
        for i in range(j, n):
            rest = F.col(f"s{i}{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            df = df.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    det = reduce(Column.__add__, [F.log(f"l{i}{i}") for i in range(n)])
    return df.withColumn("det", det).drop(*[f"s{i}{j}" for i in range(n) for j in range(i + 1)])


def _moments(df: DataFrame, scale: float) -> DataFrame:
    n = len(FEATURES)
    means = [F.avg(x).alias(f"c{i}") for i, x in enumerate(FEATURES)]
    spread = [(F.covar_pop(FEATURES[i], FEATURES[j]) * scale).alias(f"s{i}{j}") for i in range(n) for j in range(i + 1)]
    return _factored(df.groupBy("_group", "_start").agg(*means, *spread))


def robust_centres(vectors: DataFrame, steps: int = 4) -> DataFrame:
    """Centre and covariance factor of the closest three quarters of each group's vectors.

    Two starts, the plain moments and the medians with the middle half's spread, are improved by
    concentration steps: keep the nearest three quarters, then take their moments. The start with the
    smaller determinant wins.
    """
    n = len(FEATURES)
    quartiles = [F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, x in enumerate(FEATURES)]
    middle = vectors.groupBy("_group").agg(*quartiles)
    spread = {
        f"s{i}{j}": F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, 2) if i == j else F.lit(0.0)
        for i in range(n) for j in range(i + 1)
    }
    middle = middle.withColumns({f"c{i}": F.col(f"q{i}")[1] for i in range(n)} | spread | {"_start": F.lit(1)})
    middle = _factored(middle.drop(*[f"q{i}" for i in range(n)]))
    centres = checkpointed(_moments(vectors.withColumn("_start", F.lit(0)), 1.0).unionByName(middle))
    for _ in range(steps):
        near = _distance(vectors.join(centres, "_group")).select("_group", "_start", "_d", *FEATURES)
        reach = near.groupBy("_group", "_start").agg(F.percentile_approx("_d", CORE, 10000).alias("_reach"))
        core = near.join(reach, ["_group", "_start"]).where("_d <= _reach")
        centres = checkpointed(_moments(core, CONSISTENCY))
    least = centres.groupBy("_group").agg(F.min_by("_start", F.struct("det", "_start")).alias("_start"))
    return centres.join(least, ["_group", "_start"]).drop("_start", "det")


def quality_verdicts(docs: DataFrame, limit: float = FARTHEST) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed``: fewer than 10 words, or over a fifth of the words in windows that repeat. ``kept``:
    not so, and the squared distance from the core of the language and source is at most ``limit``. Null
    texts count as empty; rows without a language or source form groups of their own. Other columns
    are ignored.
    """
    counted = text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    share = lambda part, whole: F.asin(F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1))))
    counted = checkpointed(counted.withColumns({
        "base_failed": (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20),
        "_group": F.to_json(F.struct("lang", "source")),
        "word_length": F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
        "symbols": share("n_symbols", "word_chars"),
        "dup_lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words"),
    }))
    centres = robust_centres(counted.where("not base_failed").select("_group", *FEATURES))
    judged = _distance(counted.join(centres, "_group", "left"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("_d") <= limit)).alias("kept"), F.col("_d").alias("distance"),
    )
