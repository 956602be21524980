"""Steps that several corpus operators share: checkpoints, running totals, connected components."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share: the one in ``spark.checkpoint.dir``.

    Only a session inside one process may lack that setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if context.master != "local" and not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="martflow-checkpoint-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it from there."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it from there: smaller than a checkpoint."""
    place = f"{checkpoint_folder(df.sparkSession)}/{uuid.uuid4()}"
    df.write.parquet(place)
    return df.sparkSession.read.parquet(place)


def running_total(df: DataFrame, group: str, order: Column, amount: str, out: str, parts: int = 4096) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the earlier rows of the row's ``group``, in ``order``.

    ``order`` is a hash, spread evenly over all longs. Each group is cut into ``parts`` ranges of it,
    summed apart, so a group with a third of all rows still spreads over the cluster. Rows are
    shuffled once; only the sums of the ranges meet per group.
    """
    shift = 64 - (parts.bit_length() - 1)
    cut = df.withColumn("_order", order).withColumn("_part", F.shiftright("_order", shift))
    within = Window.partitionBy(group, "_part").orderBy("_order", *[c for c in df.columns if c != group])
    sums = cut.groupBy(group, "_part").agg(F.sum(amount).alias("_sum"))
    ahead = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col(group).alias("_group"), F.col("_part").alias("_range"),
        F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"),
    )
    own = F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(amount)
    return (
        cut.withColumn("_own", own)
        .join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_range")))
        .withColumn(out, F.col("_own") + F.col("_ahead"))
        .drop("_order", "_part", "_own", "_group", "_range", "_ahead")
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``links`` (a, b).

    Alternates the large-star and small-star steps: every node passes the smallest neighbour on to
    the others until only stars are left. Each round works on links alone and is checkpointed.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.where("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        small = links.join(least, "a")
        links = checkpointed(
            small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m"))
            .where("a != b").distinct()
        )
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))




def with_next(df: DataFrame, key: str, columns: list[str], rows_per_part: int = 10_000, most_parts: int = 1 << 16) -> DataFrame:
    """Add ``next_<column>``, from the row that follows in the order of the number ``key``; the first follows the last.

    The order is cut into parts at the key's quantiles, evenly between them. The first row of each part
    also goes to the part before it, so all parts are looked through apart. Rows without a key come first;
    rows with the same one follow each other by their other columns.
    """
    df = df.withColumn("_key", F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63)).cast("bigint")))
    cuts = [i / 256 for i in range(1, 256)]
    count, low, high, cuts = df.agg(F.count("*"), F.min("_key"), F.max("_key"), F.percentile_approx("_key", cuts)).first()
    edges = [low, *sorted(set(cuts or []) - {low}), high]
    fine = max(1, min(count // rows_per_part, most_parts) // 256)
    at = F.size(F.filter(F.lit(edges[1:-1]), lambda c: c <= F.col("_key"))) if len(edges) > 2 else F.lit(0)
    start, end = F.get(F.lit(edges).cast("array<double>"), at), F.get(F.lit(edges).cast("array<double>"), at + 1)
    within = F.least(F.floor((F.col("_key") - start) / F.greatest(end - start, F.lit(1.0)) * fine), F.lit(fine - 1))
    df = df.withColumn("_part", (at * fine + within).cast("bigint"))
    parts = df.groupBy("_part").agg(F.min("_key").alias("_key"))
    whole = Window.orderBy("_part")
    before = F.coalesce(F.lag("_part").over(whole), F.max("_part").over(whole.rowsBetween(0, Window.unboundedFollowing)))
    firsts = F.broadcast(parts.select("_key", before.alias("_before")))  # one row per part: at most most_parts + 256
    place = lambda part, again: F.struct(F.col(part).alias("_part"), F.lit(again).alias("_again"))
    places = F.when(F.col("_before").isNull(), F.array(place("_part", False))).otherwise(
        F.array(place("_part", False), place("_before", True))
    )
    spread = df.join(firsts, "_key", "left").withColumn("_places", places).drop("_part", "_before")
    spread = spread.select("*", F.inline("_places")).drop("_places")
    order = Window.partitionBy("_part").orderBy("_again", "_key", *[c for c in df.columns if c not in ("_key", "_part")])
    spread = spread.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return spread.where("not _again").drop("_key", "_part", "_again")
