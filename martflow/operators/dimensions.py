"""Dimension tables kept current from the change feed under changeable routing rules.

A change is routed by the dimension rule for its table in force when it arrives (unusable rules route
nothing). Its cells are the ``data`` keys listed in the rule, and its row is
``(sink_table, data[sink_row_key])``. A delete removes the row; any other change writes its non-null
cells over the row's cells (or, in the null-overwrite variant, a null cell clears the stored one). A rule
update or delete empties the named table at that moment.

Batch form, per dimension row: keep the changes after the row's last delete and after its table's
last reset; per cell take the last written value; gather the cells into a map. All steps are keyed by
dimension row, whose change count is small, so no task sees more than one row's history at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.operators.materialize import fence
from martflow.sources import rules as R
from martflow.sources.change_feed import MARKER_TYPES, parse_changes, read_change_topic, shop_changes
from martflow.sources.topics import MESSAGE_ID, arrival_order, one_per_message

DIM_SCHEMA_COLUMNS = ["sink_table", "row_key", "attrs"]


def route_dim_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach the rule in force at arrival (broadcast: one rule version per table change)."""
    usable = versions.filter("usable").select(
        "source_table", "sink_table", R.column_list(F.col("sink_columns")).alias("sink_cols"), "sink_row_key",
        "valid_from_us", "valid_to_us",
    )
    arrival_us = F.unix_micros("arrival_time")
    cond = (changes["table_name"] == usable["source_table"]) & R.in_force(arrival_us)
    routed = changes.join(F.broadcast(usable), cond, "inner")
    cells = F.map_filter("data", lambda k, v: F.array_contains(F.col("sink_cols"), k))
    return routed.select(
        *MESSAGE_ID,
        "arrival_time",
        "type",
        "sink_table",
        F.col("data")[F.col("sink_row_key")].alias("row_key"),
        cells.alias("cells"),
    ).filter(F.col("row_key").isNotNull())


def dim_changes(spark: SparkSession, input_dir: str, database: str = "shop", changes: DataFrame | None = None) -> DataFrame:
    """Routed dimension changes after the last reset of their table, one per message.

    ``changes`` are the job's already parsed business-database changes, when it has them, so the
    feed is parsed once per job.
    """
    if changes is None:
        changes = shop_changes(parse_changes(read_change_topic(spark, input_dir)), database)
    changes = changes.filter(~F.col("type").isin(*MARKER_TYPES) & (F.size("data") > 0))
    routed = one_per_message(route_dim_changes(changes, R.dim_rule_versions(spark, input_dir)))
    resets = R.dim_table_resets(spark, input_dir).groupBy("sink_table").agg(
        (F.max("ts_ms") * 1000).alias("reset_us")
    )
    after_reset = routed.join(F.broadcast(resets), on="sink_table", how="left").filter(
        F.col("reset_us").isNull() | (F.unix_micros("arrival_time") >= F.col("reset_us"))
    )
    return after_reset.drop("reset_us")


def apply_dim_changes(routed: DataFrame, null_overwrites: bool = False) -> DataFrame:
    """Fold routed changes into current rows ``(sink_table, row_key, attrs)``."""
    key = ["sink_table", "row_key"]
    ordered = routed.withColumn("_ord", arrival_order())
    w = Window.partitionBy(*key)
    last_delete = F.max(F.when(F.col("type") == "delete", F.col("_ord"))).over(w)
    live = ordered.withColumn("_last_delete", last_delete).filter(
        (F.col("type") != "delete") & (F.col("_last_delete").isNull() | (F.col("_ord") > F.col("_last_delete")))
    )
    cells = live.select(*key, "_ord", F.explode("cells").alias("k", "v"))
    if not null_overwrites:
        cells = cells.filter(F.col("v").isNotNull())
    latest = cells.groupBy(*key, "k").agg(F.max_by("v", "_ord").alias("v"))
    if null_overwrites:
        latest = latest.filter(F.col("v").isNotNull())
    return latest.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("attrs"))


def dim_sync(spark: SparkSession, input_dir: str, null_overwrites: bool = False, changes: DataFrame | None = None) -> DataFrame:
    """Current dimension rows after the whole feed."""
    return apply_dim_changes(dim_changes(spark, input_dir, changes=changes), null_overwrites)


def dim_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every version of each dimension row: ``version`` from 1 in arrival order, ``attrs``, ``valid_from``, ``valid_to``.

    A version begins with a change that creates the row or alters a cell. It ends with the next one, with the
    row's delete, or when a rule change empties the table; ``valid_to`` is null for the rows in force. Each
    change is spread over the table's columns, so that a column's last value at any change is a running
    one; a row's history is read in order, never gathered.
    """
    versions = R.dim_rule_versions(spark, input_dir)
    changes = shop_changes(parse_changes(read_change_topic(spark, input_dir)))
    changes = changes.filter(~F.col("type").isin(*MARKER_TYPES) & (F.size("data") > 0))
    routed = one_per_message(route_dim_changes(changes, versions))
    columns = versions.filter("usable").select("sink_table", F.explode(R.column_list(F.col("sink_columns"))).alias("c"))
    columns = columns.groupBy("sink_table").agg(F.collect_set("c").alias("columns"))
    resets = R.dim_table_resets(spark, input_dir).groupBy("sink_table").agg(
        F.sort_array(F.collect_set(F.col("ts_ms") * 1000)).alias("resets")
    )
    # both tables hold one row per dimension table
    rows = routed.join(F.broadcast(columns), "sink_table").join(F.broadcast(resets), "sink_table", "left")
    passed = F.coalesce(F.size(F.filter("resets", lambda r: r <= F.unix_micros("arrival_time"))), F.lit(0))
    rows = rows.withColumn("era", F.when(F.col("resets").isNull(), 0).otherwise(passed))
    rows = rows.withColumn("emptied", F.timestamp_micros(F.get("resets", F.col("era"))))
    key, order = ["sink_table", "row_key"], [F.col("arrival_time"), *MESSAGE_ID]
    in_era = Window.partitionBy(*key, "era").orderBy(*order)
    rows = rows.withColumn("life", F.count_if(F.col("type") == "delete").over(in_era))
    event = [*key, "era", "life", "arrival_time", *MESSAGE_ID, "type", "emptied"]
    cells = rows.select(*event, "cells", F.explode("columns").alias("k"))
    so_far = Window.partitionBy(*key, "era", "life", F.col("type") == "delete", "k").orderBy(*order)
    cells = cells.withColumn("v", F.last(F.col("cells")[F.col("k")], ignorenulls=True).over(so_far))
    found = F.collect_list(F.when(F.col("v").isNotNull(), F.struct("k", "v")))
    rows = cells.groupBy(*event).agg(F.sort_array(found).alias("attrs"))
    deleted = F.col("type") == "delete"
    before = F.when(F.lag("life").over(in_era) == F.col("life"), F.when(~F.lag(deleted).over(in_era), F.lag("attrs").over(in_era)))
    rows = rows.withColumn("begins", ~deleted & ~F.coalesce(before == F.col("attrs"), F.lit(False)))
    rows = rows.filter(F.col("begins") | deleted).withColumn("valid_to", F.coalesce(F.lead("arrival_time").over(in_era), "emptied"))
    number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.filter("begins").select(
        *key, number.cast("bigint").alias("version"), F.map_from_entries("attrs").alias("attrs"),
        F.col("arrival_time").alias("valid_from"), "valid_to",
    )


def dimension(dims: DataFrame, sink_table: str, cells: dict[str, str], key_alias: str) -> DataFrame:
    """One dimension table as columns: ``key_alias`` from the row key, ``cells`` maps cell -> column."""
    return dims.filter(F.col("sink_table") == sink_table).select(
        F.col("row_key").alias(key_alias), *[F.col("attrs")[c].alias(a) for c, a in cells.items()]
    )


def dim_table_lifecycle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every dimension table named by a rule: live or dropped, last reset, current row count."""
    snapshot = spark.read.parquet(R.table_path(input_dir, "dim_rules")).select("sink_table")
    ch = R.read_rule_changes(spark, input_dir).filter(F.col("config_table") == R.DIM_CONFIG)
    named = (
        snapshot.unionByName(ch.select(F.col("before.sink_table").alias("sink_table")))
        .unionByName(ch.select(F.col("after.sink_table").alias("sink_table")))
        .filter(F.col("sink_table").isNotNull())
        .distinct()
    )
    live = R.current_dim_rules(spark, input_dir).select("sink_table").distinct().withColumn("live", F.lit(True))
    resets = R.dim_table_resets(spark, input_dir).groupBy("sink_table").agg(
        F.timestamp_millis(F.max("ts_ms")).alias("last_reset")
    )
    counts = dim_sync(spark, input_dir).groupBy("sink_table").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        named.join(live, "sink_table", "left")
        .join(resets, "sink_table", "left")
        .join(counts, "sink_table", "left")
        .select(
            "sink_table",
            F.coalesce("live", F.lit(False)).alias("live"),
            "last_reset",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        )
    )


SKU_WIDE_COLUMNS = [
    "sku_id", "sku_name", "spu_id", "spu_name", "trademark_id", "trademark_name", "category3_id",
    "category3_name", "category2_id", "category2_name", "category1_id", "category1_name",
]


def sku_wide(dims: DataFrame) -> DataFrame:
    """One row per SKU with product, brand and the three category levels resolved to names.

    Lookups are left joins: a missing dimension row or cell gives nulls, never drops the SKU.
    """
    sku = dimension(dims, "dim_sku_info", {"sku_name": "sku_name", "spu_id": "spu_id", "tm_id": "trademark_id",
                                            "category3_id": "category3_id"}, "sku_id")
    spu = dimension(dims, "dim_spu_info", {"spu_name": "spu_name"}, "spu_id")
    tm = dimension(dims, "dim_base_trademark", {"tm_name": "trademark_name"}, "trademark_id")
    c3 = dimension(dims, "dim_base_category3", {"name": "category3_name", "category2_id": "category2_id"}, "category3_id")
    c2 = dimension(dims, "dim_base_category2", {"name": "category2_name", "category1_id": "category1_id"}, "category2_id")
    c1 = dimension(dims, "dim_base_category1", {"name": "category1_name"}, "category1_id")
    wide = (
        sku.join(spu, "spu_id", "left")
        .join(tm, "trademark_id", "left")
        .join(c3, "category3_id", "left")
        .join(c2, "category2_id", "left")
        .join(c1, "category1_id", "left")
    )
    return wide.select(*SKU_WIDE_COLUMNS)


def sku_dimension_wide(spark: SparkSession, input_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """The SKU-wide view; the six lookups share one computation of the dimension rows."""
    return sku_wide(fence(dim_sync(spark, input_dir, changes=changes)))


def dictionary(dims: DataFrame) -> DataFrame:
    """``dic_code -> dic_name`` from the code dictionary dimension."""
    return dimension(dims, "dim_base_dic", {"dic_name": "dic_name"}, "dic_code")


def provinces(dims: DataFrame) -> DataFrame:
    return dimension(dims, "dim_base_province", {"name": "province_name"}, "province_id")
