"""Which rows a streaming summary treats as late.

A stream drops a row whose event time ``t`` is 15 s or more behind ``M``, the largest event time among
rows that arrived over a minute before it. ``M`` is a running maximum over arrival time, computed per
arrival second: per-second maxima (partial aggregation), a running maximum over a timeline that also
holds each row's reference second (its arrival second minus 60), and an equi-join back on that second.
The timeline has at most two rows per second of the span, whatever the data volume. It runs hour by
hour, each hour starting from the maximum of those before it.

Taking the whole second in which "a minute earlier" falls includes rows up to a second more recent, so
the bound is never below ``M``: every row that must be dropped is marked, and a marked row is always
15 s behind a row that arrived earlier.

A stream keeps the maxima of the last minute, and one for all time before it, between its micro-batches.
So it marks the same rows however it is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_GAP_S = 60
LATE_BY_MS = 15_000
MAXIMA_SCHEMA = "second bigint, latest_ms bigint"


def arrival_maxima(rows: DataFrame, event_ms: str = "event_ms") -> DataFrame:
    """``second, latest_ms``: the largest event time of the rows that arrived in each second."""
    second = F.floor(F.unix_micros("arrival_time") / 1_000_000).cast("bigint")
    return rows.groupBy(second.alias("second")).agg(F.max(event_ms).alias("latest_ms"))


def carried_maxima(maxima: DataFrame) -> DataFrame:
    """What later rows need of ``maxima``: the last minute's, and one row for all seconds before it."""
    last = maxima.agg(F.max("second")).first()[0] or 0
    second = F.greatest("second", F.lit(last - ARRIVAL_GAP_S - 1))
    return maxima.groupBy(second.alias("second")).agg(F.max("latest_ms").alias("latest_ms"))


def late_time(maxima: DataFrame) -> int | None:
    """The event time up to which any row would be late that arrives after those of ``maxima``."""
    last, = maxima.agg(F.max("second")).first()
    latest, = maxima.where(F.col("second") < (last or 0) - ARRIVAL_GAP_S).agg(F.max("latest_ms")).first()
    return None if latest is None else latest - LATE_BY_MS


def mark_late(rows: DataFrame, event_ms: str = "event_ms", earlier: DataFrame | None = None) -> DataFrame:
    """Add ``late`` (boolean) to rows carrying ``arrival_time`` and an epoch-ms ``event_ms`` column.

    ``earlier`` holds the maxima that were carried over from the rows before these.
    """
    second = F.floor(F.unix_micros("arrival_time") / 1_000_000).cast("bigint")
    rows = rows.withColumn("_ref", second - F.lit(ARRIVAL_GAP_S))
    maxima = arrival_maxima(rows, event_ms)
    if earlier is not None:
        maxima = maxima.unionByName(earlier)
    asked = rows.select(F.col("_ref").alias("second")).distinct().withColumn("latest_ms", F.lit(None).cast("bigint"))
    timeline = maxima.unionByName(asked).groupBy("second").agg(F.max("latest_ms").alias("latest_ms"))
    timeline = timeline.withColumn("hour", F.floor(F.col("second") / 3600))
    hours = timeline.groupBy("hour").agg(F.max("latest_ms").alias("latest_ms"))
    ahead = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.max("latest_ms").over(ahead).alias("_before"))
    within = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = timeline.withColumn("_own", F.max("latest_ms").over(within)).join(hours, "hour")
    running = running.select(F.col("second").alias("_ref"), F.greatest("_own", "_before").alias("_m"))
    late = F.coalesce(F.col(event_ms) <= F.col("_m") - F.lit(LATE_BY_MS), F.lit(False))
    return rows.join(running, "_ref", "left").withColumn("late", late).drop("_ref", "_m")
