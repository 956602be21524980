"""Dimension tables kept current by a stream.

Each micro-batch folds its routed changes into the stored rows that share a bucket with them. The commit
notes the latest arrival time seen, so that a rule change empties its table once, when it is due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.dimensions import apply_dim_changes, route_dim_changes
from martflow.sources import rules as R
from martflow.sources.change_feed import MARKER_TYPES, parse_changes, shop_changes
from martflow.sources.topics import one_per_message
from martflow.streaming.tables import KeyedTable

ROW_SCHEMA = "sink_table string, row_key string, attrs map<string,string>"


def dimension_table(spark: SparkSession, root: str) -> KeyedTable:
    """The dimension rows kept below ``root``."""
    return KeyedTable(spark, root, ROW_SCHEMA, ["sink_table", "row_key"])


def fold_batch(store: KeyedTable, batch: DataFrame, batch_id: int, rules_dir: str, null_overwrites: bool = False) -> None:
    """Apply one micro-batch of raw change messages to the store, by the rules as they are now.

    Any change of the business database moves time on, so a rule change takes effect even while its
    own table is quiet.
    """
    note = store.log.before(batch_id)[1]
    prev_hw = int(note) if note else None
    every = shop_changes(parse_changes(batch)).persist()
    high = every.agg(F.max(F.unix_micros("arrival_time"))).first()[0]
    if high is None:
        every.unpersist()
        return
    changes = every.filter(~F.col("type").isin(*MARKER_TYPES) & (F.size("data") > 0))
    routed = one_per_message(route_dim_changes(changes, R.dim_rule_versions(store.spark, rules_dir)))
    resets = R.dim_table_resets(store.spark, rules_dir)
    due = resets.withColumn("reset_us", F.col("ts_ms") * 1000).filter(F.col("reset_us") <= high)
    if prev_hw is not None:
        due = due.filter(F.col("reset_us") > prev_hw)
    due = due.groupBy("sink_table").agg(F.max("reset_us").alias("reset_us"))
    kept = routed.join(due, "sink_table", "left").filter(
        F.col("reset_us").isNull() | (F.unix_micros("arrival_time") >= F.col("reset_us"))
    ).drop("reset_us")
    emptied = [r.sink_table for r in due.select("sink_table").collect()]  # one row per rule change that is due
    kept = kept.persist()

    def fold(stored: DataFrame) -> DataFrame:
        as_changes = stored.where(~F.col("sink_table").isin(emptied)).select(
            F.lit(-1).alias("topic_partition"), F.lit(-1).cast("bigint").alias("topic_offset"),
            F.timestamp_micros(F.lit(0)).alias("arrival_time"), F.lit("insert").alias("type"),
            "sink_table", "row_key", F.col("attrs").alias("cells"),
        )
        return apply_dim_changes(as_changes.unionByName(kept), null_overwrites)

    store.rewrite(batch_id, None if emptied else kept, fold, note=str(max(high, prev_hw or high)))
    kept.unpersist()
    every.unpersist()
