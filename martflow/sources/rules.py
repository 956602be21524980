"""Routing rules and their change history.

Two rule tables steer the router jobs: dimension rules keyed by ``source_table`` and fact rules keyed by
``(source_table, source_type)``. Both start from a snapshot and are then changed by a log of rule
changes: ``d`` removes the rule keyed by ``before``; any other op stores ``after`` under its own key.

Rules are versioned here: each version is valid for changes *arriving* in
``[valid_from_us, valid_to_us)`` (epoch microseconds; null bounds are open). Rule tables hold one row per
source table, so they are small by construction and joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.sources.topics import table_path

DIM_CONFIG = "table_process_dim"
FACT_CONFIG = "table_process_dwd"
DIM_FIELDS = ["source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key"]
FACT_FIELDS = ["source_table", "source_type", "sink_table", "sink_columns"]
RULE_CHANGE_SCHEMA = (
    "binlog_pos bigint, config_table string, op string, "
    "before struct<source_table:string,source_type:string,sink_table:string,sink_columns:string,"
    "sink_family:string,sink_row_key:string>, "
    "after struct<source_table:string,source_type:string,sink_table:string,sink_columns:string,"
    "sink_family:string,sink_row_key:string>, ts_ms bigint"
)


def read_rule_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(RULE_CHANGE_SCHEMA).parquet(table_path(input_dir, "rule_changes"))


def column_list(sink_columns: Column) -> Column:
    """The comma-separated column list as an array; items are not trimmed."""
    return F.split(sink_columns, ",", -1)


def _versions(snapshot: DataFrame, changes: DataFrame, config: str, keys: list[str], fields: list[str]) -> DataFrame:
    """Rule versions per key with their arrival-time validity and a ``removed`` flag for deletes."""
    base = snapshot.select(
        *[F.col(k).alias(f"key_{k}") for k in keys],
        F.lit(-1).cast("bigint").alias("binlog_pos"),
        F.lit(None).cast("bigint").alias("ts_ms"),
        F.lit(False).alias("removed"),
        *[F.col(f) for f in fields],
    )
    ch = changes.filter(F.col("config_table") == config)
    is_delete = F.col("op") == "d"
    logged = ch.select(
        *[F.when(is_delete, F.col(f"before.{k}")).otherwise(F.col(f"after.{k}")).alias(f"key_{k}") for k in keys],
        "binlog_pos",
        "ts_ms",
        is_delete.alias("removed"),
        *[F.when(is_delete, F.lit(None)).otherwise(F.col(f"after.{f}")).alias(f) for f in fields],
    )
    w = Window.partitionBy(*[f"key_{k}" for k in keys]).orderBy("binlog_pos")
    return (
        base.unionByName(logged)
        .withColumn("valid_from_us", F.col("ts_ms") * 1000)
        .withColumn("valid_to_us", F.lead("ts_ms").over(w) * 1000)
    )


def dim_rule_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dimension rule versions with a ``usable`` flag (the row key is one of the listed columns)."""
    snapshot = spark.read.parquet(table_path(input_dir, "dim_rules"))
    v = _versions(snapshot, read_rule_changes(spark, input_dir), DIM_CONFIG, ["source_table"], DIM_FIELDS)
    usable = F.coalesce(F.array_contains(column_list(F.col("sink_columns")), F.col("sink_row_key")), F.lit(False))
    return v.withColumn("usable", ~F.col("removed") & usable)


def fact_rule_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    snapshot = spark.read.parquet(table_path(input_dir, "fact_rules")).dropDuplicates(["source_table", "source_type"])
    return _versions(snapshot, read_rule_changes(spark, input_dir), FACT_CONFIG, ["source_table", "source_type"], FACT_FIELDS)


def current_dim_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dimension rules in force after every rule change, flagging rules whose row key is not listed."""
    v = dim_rule_versions(spark, input_dir)
    return v.filter(F.col("valid_to_us").isNull() & ~F.col("removed")).select(*DIM_FIELDS, "usable")


def current_fact_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rules in force after every rule change; deletes are honoured."""
    v = fact_rule_versions(spark, input_dir)
    return v.filter(F.col("valid_to_us").isNull() & ~F.col("removed")).select(*FACT_FIELDS)


def dim_table_resets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Moments a dimension table is emptied: a ``u`` names it in ``after``, a ``d`` in ``before``."""
    ch = read_rule_changes(spark, input_dir).filter(F.col("config_table") == DIM_CONFIG)
    target = F.when(F.col("op") == "u", F.col("after.sink_table")).when(F.col("op") == "d", F.col("before.sink_table"))
    return ch.select(target.alias("sink_table"), "ts_ms").filter(F.col("sink_table").isNotNull())


def in_force(arrival_us: Column) -> Column:
    """Join condition: the rule version covers a change arriving at ``arrival_us``."""
    return (F.col("valid_from_us").isNull() | (arrival_us >= F.col("valid_from_us"))) & (
        F.col("valid_to_us").isNull() | (arrival_us < F.col("valid_to_us"))
    )
