"""Jobs over the database change feed: parsing, rules, dimensions, routing, trade facts and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.numbers import TOTAL
from martflow.functions.time import parse_utc_datetime_seconds, utc_date_of_seconds
from martflow.operators import dimensions as D
from martflow.operators import trade_facts as T
from martflow.operators.materialize import fence
from martflow.operators.routing import route_fact_changes
from martflow.operators.summaries import daily, tumbling
from martflow.operators.visitors import first_of_day
from martflow.sources import change_feed as C
from martflow.sources import rules as R
from martflow.sources.topics import MESSAGE_ID, one_per_message


def _changes(spark: SparkSession, input_dir: str) -> DataFrame:
    return C.parse_changes(C.read_change_topic(spark, input_dir))


ORDER_TABLES = ("order_detail", "order_info", "order_detail_activity", "order_detail_coupon")
SKU_TABLES = ("sku_info", "spu_info", "base_trademark", "base_category1", "base_category2", "base_category3")


def business_changes(spark: SparkSession, input_dir: str, *tables: str) -> DataFrame:
    """Changes of some business tables (all if none is named) once each.

    Tables are chosen before the parse and the de-duplication, so these handle only what the job reads;
    every branch of a job reuses this one parse and shuffle.
    """
    raw = C.read_change_topic(spark, input_dir)
    changes = C.shop_changes(C.parse_changes(C.naming(raw, *tables) if tables else raw))
    return fence(one_per_message(changes.filter(F.col("table_name").isin(*tables)) if tables else changes))


def parsed_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed change rows of the whole feed, initial load included, one per message."""
    return one_per_message(_changes(spark, input_dir))


def change_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    return C.change_rejects(C.read_change_topic(spark, input_dir))


def current_dim_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.current_dim_rules(spark, input_dir)


def current_fact_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.current_fact_rules(spark, input_dir)


def dim_sync(spark: SparkSession, input_dir: str) -> DataFrame:
    return D.dim_sync(spark, input_dir)


def dim_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every version of each dimension row with the time it was valid."""
    return D.dim_history(spark, input_dir)


def dim_sync_null_overwrite(spark: SparkSession, input_dir: str) -> DataFrame:
    return D.dim_sync(spark, input_dir, null_overwrites=True)


def dim_table_lifecycle(spark: SparkSession, input_dir: str) -> DataFrame:
    return D.dim_table_lifecycle(spark, input_dir)


def sku_dimension_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    return D.sku_dimension_wide(spark, input_dir)


def base_db_route(spark: SparkSession, input_dir: str) -> DataFrame:
    """Changes routed to fact topics by the fact rules in force when they arrive."""
    return route_fact_changes(_changes(spark, input_dir), R.fact_rule_versions(spark, input_dir))


def comment_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    shop = business_changes(spark, input_dir, "comment_info", "base_dic")
    dic = D.dictionary(D.dim_sync(spark, input_dir, changes=shop))
    return T.comments(shop, dic)


def cart_add_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return T.cart_additions(business_changes(spark, input_dir, "cart_info")).select(*T.CART_COLUMNS)


def successful_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    return T.successful_payments(business_changes(spark, input_dir, "payment_info"))


def _order_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    return T.order_detail_versions(business_changes(spark, input_dir, *ORDER_TABLES))


def order_detail_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order lines with header and promotions, latest version per line."""
    return T.latest_order_details(_order_versions(spark, input_dir)).select(*T.ORDER_DETAIL_COLUMNS)


def order_detail_amount_deltas(spark: SparkSession, input_dir: str) -> DataFrame:
    return T.amount_deltas(_order_versions(spark, input_dir))


def _paid(spark: SparkSession, input_dir: str, lower_s: int, upper_s: int) -> DataFrame:
    shop = business_changes(spark, input_dir, *ORDER_TABLES, "payment_info", "base_dic")
    details = T.latest_order_details(T.order_detail_versions(shop))
    payments = T.successful_payments(shop, keep_arrival=True)
    dic = D.dictionary(D.dim_sync(spark, input_dir, changes=shop))
    return T.paid_order_details(details, payments, dic, lower_s, upper_s)


def payment_success_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Paid order lines: payment from 15 minutes before to 5 seconds after the line."""
    return _paid(spark, input_dir, -900, 5)


def payment_success_swapped_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Paid order lines with the range reversed: 5 seconds before to 15 minutes after the line."""
    return _paid(spark, input_dir, -5, 900)


def _daily_cart_users(spark: SparkSession, input_dir: str) -> DataFrame:
    return first_additions(T.cart_additions(business_changes(spark, input_dir, "cart_info")))


def first_additions(adds: DataFrame) -> DataFrame:
    """Each user's first cart addition of a day, from cart facts with their arrival time."""
    adds = adds.filter(F.col("user_id").isNotNull()).select(*MESSAGE_ID, "arrival_time", "user_id", "ts", utc_date_of_seconds("ts").alias("cart_date"))
    return first_of_day(adds, ["user_id"], F.col("cart_date"), "first").filter(F.col("first") == 1)


def daily_cart_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each user's first cart addition of every day (a date seen again after another counts again)."""
    return _daily_cart_users(spark, input_dir).select(*MESSAGE_ID, "user_id", "cart_date", "ts")


def cart_user_window(spark: SparkSession, input_dir: str) -> DataFrame:
    return cart_user_summary(_daily_cart_users(spark, input_dir))


def cart_user_summary(firsts: DataFrame) -> DataFrame:
    return tumbling(firsts, F.col("ts") * 1000, [], [F.count(F.lit(1)).alias("cart_add_uu_ct")])


def registrations(routed: DataFrame) -> DataFrame:
    """Routed registration rows with a usable id and creation time (epoch seconds in ``reg_s``)."""
    reg = routed.filter(F.col("sink_table") == "dwd_user_register")
    reg_s = parse_utc_datetime_seconds(F.col("payload")["create_time"])
    return reg.select(F.col("payload")["id"].alias("id"), reg_s.alias("reg_s")).filter(
        F.col("id").isNotNull() & F.col("reg_s").isNotNull()
    )


def register_window(spark: SparkSession, input_dir: str) -> DataFrame:
    return register_summary(base_db_route(spark, input_dir))


def register_summary(routed: DataFrame) -> DataFrame:
    regs = registrations(routed)
    return tumbling(regs, F.col("reg_s") * 1000, [], [F.count(F.lit(1)).alias("register_ct")])


SKU_NAME_COLUMNS = [
    "sku_name", "spu_id", "spu_name", "trademark_id", "trademark_name", "category1_id", "category1_name",
    "category2_id", "category2_name", "category3_id", "category3_name",
]
SKU_SUMS = ["original_amount", "activity_reduce_amount", "coupon_reduce_amount", "order_amount"]


def sku_sums() -> list:
    zero = F.lit(0).cast("decimal(16,2)")
    return [
        F.sum((F.coalesce("order_price", zero) * F.coalesce("sku_num", F.lit(0))).cast(TOTAL)).cast(TOTAL).alias("original_amount"),
        F.sum(F.coalesce("split_activity_amount", zero)).cast(TOTAL).alias("activity_reduce_amount"),
        F.sum(F.coalesce("split_coupon_amount", zero)).cast(TOTAL).alias("coupon_reduce_amount"),
        F.sum(F.coalesce("split_total_amount", zero)).cast(TOTAL).alias("order_amount"),
    ]


def _sku_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return T.latest_order_details(T.order_detail_versions(business_changes(spark, input_dir, *ORDER_TABLES, *SKU_TABLES)))


def sku_order_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order amounts per SKU per 10-second window; names are looked up after aggregating."""
    names = D.sku_dimension_wide(spark, input_dir, changes=business_changes(spark, input_dir, *ORDER_TABLES, *SKU_TABLES))
    return sku_summary(_sku_lines(spark, input_dir), names)


def sku_summary(lines: DataFrame, names: DataFrame) -> DataFrame:
    lines = lines.filter(F.col("sku_id").isNotNull() & F.col("ts").isNotNull())
    sums = tumbling(lines, F.col("ts") * 1000, ["sku_id"], sku_sums())
    return sums.join(names, "sku_id", "left").select("stt", "edt", "cur_date", "sku_id", *SKU_NAME_COLUMNS, *SKU_SUMS)


def daily_sku_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    lines = _sku_lines(spark, input_dir).filter(F.col("sku_id").isNotNull() & F.col("ts").isNotNull())
    sums = daily(lines, utc_date_of_seconds("ts").alias("order_date"), ["sku_id"], sku_sums())
    names = D.sku_dimension_wide(spark, input_dir, changes=business_changes(spark, input_dir, *ORDER_TABLES, *SKU_TABLES))
    return sums.join(names, "sku_id", "left").select("order_date", "sku_id", *SKU_NAME_COLUMNS, *SKU_SUMS)


def _province_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    shop = business_changes(spark, input_dir, *ORDER_TABLES, "base_province")
    return _placed(T.latest_order_details(T.order_detail_versions(shop)))


def _placed(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("order_id").isNotNull() & F.col("province_id").isNotNull() & F.col("ts").isNotNull())


def province_sums() -> list:
    zero = F.lit(0).cast("decimal(16,2)")
    return [
        F.count_distinct("order_id").alias("order_count"),
        F.sum(F.coalesce("split_total_amount", zero)).cast(TOTAL).alias("order_amount"),
    ]


def province_order_window(spark: SparkSession, input_dir: str) -> DataFrame:
    names = D.provinces(D.dim_sync(spark, input_dir, changes=business_changes(spark, input_dir, *ORDER_TABLES, "base_province")))
    return province_summary(_province_lines(spark, input_dir), names)


def province_summary(lines: DataFrame, names: DataFrame) -> DataFrame:
    sums = tumbling(_placed(lines), F.col("ts") * 1000, ["province_id"], province_sums())
    return sums.join(names, "province_id", "left").select(
        "stt", "edt", "cur_date", "province_id", "province_name", "order_count", "order_amount"
    )


def daily_province_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    sums = daily(_province_lines(spark, input_dir), utc_date_of_seconds("ts").alias("order_date"), ["province_id"],
                 province_sums())
    names = D.provinces(D.dim_sync(spark, input_dir, changes=business_changes(spark, input_dir, *ORDER_TABLES, "base_province")))
    return sums.join(names, "province_id", "left").select(
        "order_date", "province_id", "province_name", "order_count", "order_amount"
    )


def stream_inputs(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Per streaming trade summary, its input rows with ``arrival_time`` and ``event_ms``."""
    changes = fence(parsed_changes(spark, input_dir))  # one parse and shuffle for all of them
    shop = C.shop_changes(changes)
    routed = route_fact_changes(changes, R.fact_rule_versions(spark, input_dir), dedupe=False, keep_arrival=True)
    regs = routed.filter(F.col("sink_table") == "dwd_user_register")
    reg_s = parse_utc_datetime_seconds(F.col("payload")["create_time"])
    regs = regs.select("arrival_time", (reg_s * 1000).alias("event_ms"), F.col("payload")["id"].alias("id"))
    adds = T.cart_additions(shop).filter(F.col("user_id").isNotNull())
    versions = T.order_detail_versions(shop)
    return {
        "register_window_stream": regs.filter(F.col("id").isNotNull() & F.col("event_ms").isNotNull()).drop("id"),
        "cart_user_window_stream": adds.select("arrival_time", (F.col("ts") * 1000).alias("event_ms")),
        "sku_order_window_stream": versions.filter(F.col("sku_id").isNotNull() & F.col("ts").isNotNull()).select(
            "arrival_time", (F.col("ts") * 1000).alias("event_ms")
        ),
        "province_order_window_stream": versions.filter(
            F.col("order_id").isNotNull() & F.col("province_id").isNotNull() & F.col("ts").isNotNull()
        ).select("arrival_time", (F.col("ts") * 1000).alias("event_ms")),
    }
