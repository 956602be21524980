"""Language-model scores by a probabilistic suffix tree over the symbols of a text.

A text is its words in lower case, parted by one blank, with an end sign. The tree holds contexts of up
to five symbols. A context stays if its next-symbol distribution diverges from that of the context one
symbol shorter; what it has seen too rarely it leaves to that one. A symbol's probability comes from
the longest context in the tree that the text has before it.

The tree is a table that grows with the corpus. Texts look up its frequent codes in place and all
others by a join; the same holds for the words of the base score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm import texts
from martflow.llm.sharing import checkpointed

DEPTH = 5
SLICE_BYTES = 1 << 20
MOST_KEYS = 2_000_000


def symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A code for each symbol with the five before it, and the bounds of each text's codes."""
    lines = [b" ".join((t or b"").lower().split()) for t in column.cast(pa.large_binary()).to_pylist()]
    pad = bytes(DEPTH)
    stream = np.frombuffer(b"".join(part for t in lines for part in (pad, t, b"\0")), np.uint8).astype(np.uint64)
    sizes = np.array([len(t) + 1 for t in lines], np.int64)
    codes = np.zeros(len(stream), np.uint64)
    for back in range(DEPTH + 1):
        codes[back:] |= stream[: len(stream) - back] << np.uint64(8 * back)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    real = np.ones(len(stream), bool)
    real[((bounds[:-1] + DEPTH * np.arange(len(lines)))[:, None] + np.arange(DEPTH)).ravel()] = False
    return codes[real], bounds


def counted(keys_of: Callable[[pa.Array], np.ndarray]):
    """A mapInArrow function over (text, teaches): how often each key occurs in a partition's texts."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        return keys[first], np.add.reduceat(counts, first) if len(first) else counts

    def batch_of(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(keys.view(np.int64)), pa.array(counts[:, 0]), pa.array(counts[:, 1])]
        return pa.RecordBatch.from_arrays(columns, ["key", "n", "seen"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for teaches in (True, False):
                for part in texts.slices(batch.column(0).filter(pc.equal(batch.column(1), teaches)), SLICE_BYTES):
                    keys, seen = np.unique(keys_of(part), return_counts=True)
                    parts.append((keys, np.stack([seen * teaches, seen], axis=1)))
                    if len(parts) == 8:
                        parts = [merged(parts)]
                        if len(parts[0][0]) > MOST_KEYS:
                            yield batch_of(*parts.pop())
        if parts:
            yield batch_of(*merged(parts))

    return count


def key_counts(docs: DataFrame, keys_of: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Every key with ``n``, how often it occurs in texts that teach, and ``seen``, how often in all."""
    found = docs.select("text", "teaches").mapInArrow(counted(keys_of), "key bigint, n bigint, seen bigint")
    return found.groupBy("key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def code_probabilities(codes: DataFrame, least_gain: float) -> DataFrame:
    """The probability ``p`` of the last symbol of every code after the symbols before it.

    ``codes`` has key, n and seen. The tree grows by one symbol at a time. Codes that no text taught
    have n = 0: they add nothing to their context and get what it leaves to the shorter one. A context
    has at most 256 next symbols, so no window holds more rows.
    """
    level = None
    for depth in range(DEPTH + 1):
        own = F.col("key").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))
        grown = codes.groupBy(own.alias("key")).agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
        if level is None:
            grown = grown.withColumn("shorter", F.lit(1 / 256))
        else:
            level = level.select(F.col("key").alias("suffix"), F.col("p").alias("shorter"))
            grown = grown.join(level, F.col("key").bitwiseAND(F.lit((1 << 8 * depth) - 1)) == F.col("suffix"))
        context = Window.partitionBy(F.shiftright("key", 8))
        # the more different symbols a context has seen, the more it leaves to the shorter one
        kinds, total = F.count_if(F.col("n") > 0).over(context), F.sum("n").over(context)
        grown = grown.withColumns({"kinds": kinds, "total": total})
        mixed = (F.col("n") + F.col("kinds") * F.col("shorter")) / F.nullif(F.col("total") + F.col("kinds"), F.lit(0))
        grown = grown.withColumn("mixed", mixed)
        gain = F.sum(F.col("n") * F.ln(F.col("mixed") / F.col("shorter"))).over(context)
        grown = grown.withColumn("p", F.when(gain >= least_gain, F.col("mixed")).otherwise(F.col("shorter")))
        level = checkpointed(grown.select("key", "seen", "p"))
    return level


def places(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Where each code stands in the sorted ``keys``; -1 if it isn't there."""
    unique, back = np.unique(codes.view(np.int64), return_inverse=True)
    at = np.searchsorted(keys, unique)
    there = at < len(keys)
    there[there] = keys[at[there]] == unique[there]
    return np.where(there, at, -1)[back]


def sums(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[first]))


def missing(codes: np.ndarray, at: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each text's codes that have no place."""
    offsets = np.concatenate([[0], np.cumsum(at < 0)])[first].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(codes.view(np.int64)[at < 0]))


def text_scores(docs: DataFrame, teaches: Column, least_gain: float = 3.0, head_share: float = 2e-7) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text) by what those rows teach for which ``teaches`` is true.

    ``score`` is the log10 probability of the text. ``base_score`` is that of its words and end sign
    taken one by one, by smoothed frequency; ``n_known`` of the ``n_tokens`` occur in the texts that
    teach, which have ``train_tokens``. Null texts count as empty. Rows that repeat are scored one by
    one; other columns are ignored.

    Words and codes with at least ``head_share`` of all occurrences are broadcast: at most
    1 / ``head_share`` of each, however large the corpus.
    """
    docs = docs.select("doc_id", "text", F.coalesce(teaches, F.lit(False)).alias("teaches"))
    words = checkpointed(key_counts(docs, lambda part: texts.word_hashes(part)[0]))
    codes = checkpointed(key_counts(docs, lambda part: symbols(part)[0]))
    chances = code_probabilities(codes, least_gain)
    ends = docs.agg(F.count_if("teaches")).first()[0]
    total, distinct, seen = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("seen"), F.lit(0))
    ).first()
    total, distinct = total + ends, distinct + (ends > 0)
    often = F.col("seen") >= seen * head_share
    often_code = F.col("seen") >= (codes.agg(F.sum("seen")).first()[0] or 0) * head_share
    head = words.where(often).select("key", "n").toArrow().sort_by("key")
    head_codes = chances.where(often_code).select("key", F.log10("p").alias("p")).toArrow().sort_by("key")
    shared = docs.sparkSession.sparkContext.broadcast(
        tuple(table[name].to_numpy() for table, name in ((head, "key"), (head, "n"), (head_codes, "key"), (head_codes, "p")))
    )

    @F.arrow_udf(
        "struct<n_tokens:bigint,known:bigint,base:double,score:double,rare_words:array<bigint>,rare_codes:array<bigint>>"
    )
    def scored(column: pa.Array) -> pa.Array:
        word_keys, counts, code_keys, logs = shared.value
        # a code without a place takes the last value, zero
        known, base, logs = np.append(counts > 0, False), np.append(np.log10(counts + 0.5), 0), np.append(logs, 0)
        out = []
        for part in texts.slices(column, SLICE_BYTES):
            hashes, first = texts.word_hashes(part)
            found, bounds = symbols(part)
            word_at, code_at = places(word_keys, hashes), places(code_keys, found)
            out.append(pa.StructArray.from_arrays(
                [
                    pa.array(np.diff(first) + 1), sums(known[word_at].astype(np.int64), first), sums(base[word_at], first),
                    sums(logs[code_at], bounds), missing(hashes, word_at, first), missing(found, code_at, bounds),
                ],
                ["n_tokens", "known", "base", "score", "rare_words", "rare_codes"],
            ))
        return pa.concat_arrays(out)

    rows = docs.select("doc_id", scored("text").alias("s")).select("doc_id", "s.*")
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    rare_words = rows.select("row", F.explode("rare_words").alias("key")).join(words.where(~often), "key").groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.log10(F.col("n") + 0.5)).alias("more_base")
    )
    rare_codes = rows.select("row", F.explode("rare_codes").alias("key")).join(chances.where(~often_code), "key").groupBy(
        "row"
    ).agg(F.sum(F.log10("p")).alias("more_score"))
    end = float(np.log10(ends + 0.5))
    each = float(np.log10(total + 0.5 * (distinct + 1)))
    zero = F.lit(0)
    return rows.drop("rare_words", "rare_codes").join(rare_words, "row", "left").join(rare_codes, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", zero) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) + end - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"),
    )
