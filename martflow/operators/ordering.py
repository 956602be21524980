"""Per-key sequential operators that stay parallel when one key is hot.

Several jobs compare each row with the previous row of the same key in arrival order (a device's
previous page view, a user's previous login). A plain ``Window.partitionBy(key)`` sends all rows of a
key to one task, so a single crawler device holding a large share of the log would serialize the
job. ``previous_value`` instead splits every key into arrival-time buckets:

1. ``lag`` inside each ``(key, bucket)`` group answers every row but the first of its group;
2. a small summary keeps the last value of each ``(key, bucket)`` (partial aggregation before the
   shuffle) and a window over that summary hands it to the next bucket of the key;
3. the first row of each group takes its value from that summary.

The work per task is bounded by one key's rows in one bucket, whatever the key's total share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 600


def arrival_bucket(bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a row's arrival time; increases with arrival order."""
    return F.floor(F.unix_micros("arrival_time") / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def previous_value(
    df: DataFrame,
    keys: list[str],
    order: Column,
    value: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row with the same ``keys`` in ``order``, null for the first.

    ``order`` must sort by ``arrival_time`` first (as the arrival-order struct does), so arrival
    buckets are contiguous ranges of the order. ``value`` must not be null.
    """
    bucket = "_bucket"
    df = df.withColumn(bucket, arrival_bucket(bucket_seconds)).withColumn("_ord", order)
    # rows that come partitioned by key alone would satisfy the window and leave a hot key in one task
    df = df.repartition(*keys, bucket)
    w_in = Window.partitionBy(*keys, bucket).orderBy("_ord")
    flagged = df.withColumn("_prev_in", F.lag(value).over(w_in)).withColumn(
        "_first_in", F.row_number().over(w_in) == 1
    )
    tails = flagged.groupBy(*keys, bucket).agg(F.max_by(value, "_ord").alias("_tail"))
    w_b = Window.partitionBy(*keys).orderBy(bucket)
    carried = tails.select(
        *[F.col(k).alias(f"_c_{k}") for k in keys], F.col(bucket).alias("_c_bucket"),
        F.lag("_tail").over(w_b).alias("_carry"),
    )
    # null keys form a group of their own, as in the window, so they are matched null-safely
    cond = [flagged[k].eqNullSafe(carried[f"_c_{k}"]) for k in keys] + [flagged[bucket] == carried["_c_bucket"]]
    joined = flagged.join(carried, on=cond, how="left").drop(*[f"_c_{k}" for k in keys], "_c_bucket")
    return joined.withColumn(
        out, F.when(F.col("_first_in"), F.col("_carry")).otherwise(F.col("_prev_in"))
    ).drop(bucket, "_ord", "_prev_in", "_first_in", "_carry")


def first_by_key(df: DataFrame, keys: list[str], order: Column, fields: list[str], prefix: str = "") -> DataFrame:
    """One row per key with ``fields`` of its first row in ``order`` (partial aggregation, skew safe)."""
    first = F.min_by(F.struct(*fields), order).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col(f"_first.{f}").alias(prefix + f) for f in fields])


def latest_by_key(df: DataFrame, keys: list[str], order: Column, fields: list[str]) -> DataFrame:
    """One row per key with ``fields`` of its last row in ``order`` (partial aggregation, skew safe)."""
    last = F.max_by(F.struct(*fields), order).alias("_last")
    out = df.groupBy(*keys).agg(last)
    return out.select(*keys, *[F.col(f"_last.{f}").alias(f) for f in fields if f not in keys])
