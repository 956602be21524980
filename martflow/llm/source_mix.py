"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots, each as long as a block of words. Slot k takes the point frac(k * golden
ratio) and belongs to the source whose part of the cumulative weights holds that point, so every
stretch of the mix is close to the weights. A source's words, in shuffled document order, are cut into
blocks of that same length; its slots take them in turn and start again at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.sharing import running_total

GOLDEN_RATIO = 0.6180339887498949
CELLS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Each source's target in words, from one row per source (source, source_size).

    Weights go to the sources in code-point order, null last, and repeat. Targets share ``share`` of
    all words by weight. None passes ``repeats`` times its source's size; what is above is shared
    among the others. With sources ordered by how soon they fill, the level that holds for the rest
    after each of them is highest where the last full one ends.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    weighted = sizes.withColumn("source_no", number).withColumns({
        "_weight": F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1),
        "_most": F.col("source_size") * F.lit(float(repeats)),
    })
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    levels = weighted.withColumn("_level", left / F.sum("_weight").over(after))
    target = F.least("_most", F.max("_level").over(everything) * F.col("_weight"))
    return levels.withColumn("target", target).drop("_weight", "_most", "_level")


def schedule(targets: DataFrame, slots: int, total: float) -> DataFrame:
    """``slot``, ``source_no`` and ``turn`` (the slot's rank within its source) of every slot."""
    by_number = Window.orderBy("source_no")
    below = F.coalesce(F.sum("target").over(by_number.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    parts = targets.where("target > 0").withColumn("_low", below / F.lit(total))
    parts = parts.withColumn("_high", F.lead("_low", 1, 2.0).over(by_number))
    cells = F.sequence(F.floor(F.col("_low") * CELLS), F.floor(F.least("_high", F.lit(1.0)) * CELLS))
    parts = parts.select("source_no", "_low", "_high", F.explode(cells).alias("_cell"))
    points = targets.sparkSession.range(slots).select(
        F.col("id").alias("slot"), (F.col("id") * F.lit(GOLDEN_RATIO) % 1.0).alias("_point")
    ).withColumn("_cell", F.floor(F.col("_point") * CELLS))
    placed = points.join(parts, "_cell").where("_point >= _low and _point < _high")
    turn = F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1
    return placed.select("slot", "source_no", turn.cast("long").alias("turn"))


def mixed(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
    slots_per_source: int = 4096,
) -> DataFrame:
    """The words that the mix takes of every row of ``docs`` (doc_id, text, source).

    Adds ``size`` (words of the text, null: 0), ``source_size``, ``target``, ``taken`` (repeats
    counted) and ``first_slot`` (where the mix first takes the document; null if it never does) to
    doc_id, source and text_hash. Texts without words are never taken. Rows without a source form a
    source of their own. The same rows give the same mix; rows that repeat are mixed one by one.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), size.alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    count, words = sizes.agg(F.count("*"), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    targets = source_targets(sizes, weights, share, repeats)
    total = words * share
    block = max(1, -int(-total // (slots_per_source * max(1, count))))
    own = targets.withColumnRenamed("source", "_source")
    rows = rows.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    order = F.xxhash64(F.lit("mix"), "doc_id", "text_hash")
    ordered = running_total(rows.where("size > 0"), "source_no", order, "size", "start")

    blocks = F.ceil(F.col("source_size") / block)
    turns = schedule(targets, round(total / block), max(total, 1.0)).join(targets.select("source_no", "source_size"), "source_no")
    turns = turns.where(F.col("turn") < blocks * repeats).groupBy("source_no", (F.col("turn") % blocks).alias("block"))
    turns = turns.agg(F.count("*").alias("times"), F.min("slot").alias("slot"))
    end = F.col("start") + F.col("size")
    pieces = ordered.select(
        "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("block"),
    )
    words_in = F.least(end, (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block)
    taken = pieces.join(turns, ["source_no", "block"]).groupBy("source_no", "start").agg(
        F.sum(words_in * F.col("times")).alias("taken"), F.min("slot").alias("first_slot")
    )
    found = ordered.join(taken, ["source_no", "start"], "left").drop("start")
    found = found.unionByName(rows.where("size = 0"), allowMissingColumns=True)
    return found.select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        "source", "first_slot", "text_hash",
    )


def repeated_by_mix(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, to the nearest whole time; columns stay.

    A row of which the mix takes less than half comes once. Rows of which it takes nothing go, and so do those
    without words.
    """
    times = F.greatest(F.lit(1), F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1)))).cast("int")
    taken = mixed(docs, **settings).where("taken > 0").groupBy("doc_id", "source", "text_hash").agg(times.alias("times"))
    # each document in one column, so that names of its columns can't clash with those used here
    rows = docs.select(F.struct("*").alias("doc"))
    same = (
        F.col("doc.doc_id").eqNullSafe(taken["doc_id"]) & F.col("doc.source").eqNullSafe(taken["source"])
        & (F.xxhash64("doc.text") == taken["text_hash"])
    )
    return rows.join(taken, same).select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")
