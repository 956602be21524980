"""How views, carts, orders and payments follow from each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.time import instant_of_seconds, utc_date_of_seconds
from martflow.operators import dimensions as D
from martflow.operators import trade_facts as T
from martflow.operators.summaries import daily
from martflow.plans.log_jobs import session_summary
from martflow.plans.trade_jobs import ORDER_TABLES, business_changes
from martflow.sources.topics import MESSAGE_ID

SECONDS_PER_DAY = 86_400


def _dated() -> Column:
    return instant_of_seconds("ts").isNotNull()


def _order_lines(shop: DataFrame) -> DataFrame:
    return T.latest_order_details(T.order_detail_versions(shop))


def cart_to_order_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per day and SKU, what was put into carts against what was ordered.

    Additions and order lines are summed side by side, never joined, so they don't multiply each other.
    """
    shop = business_changes(spark, input_dir, "cart_info", *ORDER_TABLES)
    none = F.lit(0).cast("bigint")
    quantity = F.coalesce("sku_num", none)
    carted = T.cart_additions(shop).select("sku_id", "ts", F.lit(1).alias("added"), quantity.alias("carted"), none.alias("ordered"))
    ordered = _order_lines(shop).select("sku_id", "ts", F.lit(0).alias("added"), none.alias("carted"), quantity.alias("ordered"))
    sums = daily(
        carted.union(ordered).filter(F.col("sku_id").isNotNull() & _dated()),
        utc_date_of_seconds("ts").alias("event_date"), ["sku_id"],
        [F.sum("added").alias("cart_additions"), F.sum("carted").alias("cart_quantity"), F.sum("ordered").alias("ordered_quantity")],
    )
    rate = F.when(F.col("cart_quantity") != 0, F.col("ordered_quantity") / F.col("cart_quantity"))
    return sums.withColumn("order_rate", rate)


def payment_delay_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per day and payment type, how many orders were paid and how long payment took after ordering.

    An order counts once, at its first payment. Delays are in seconds, negative if payment came first;
    half (nine tenths) of the orders took no longer than ``delay_p50`` (``delay_p90``).
    """
    shop = business_changes(spark, input_dir, *ORDER_TABLES, "payment_info", "base_dic")
    orders = _order_lines(shop).filter(_dated()).groupBy("order_id").agg(F.min("ts").alias("ordered"))
    first = F.min_by(F.struct("ts", "payment_type"), F.struct("ts", "arrival_time", *MESSAGE_ID))
    payments = T.successful_payments(shop, keep_arrival=True).filter(_dated()).groupBy("order_id").agg(first.alias("paid"))
    paid = payments.join(orders, "order_id").select(
        "paid.ts", F.col("paid.payment_type").alias("payment_type_code"), (F.col("paid.ts") - F.col("ordered")).alias("delay")
    )
    sums = daily(
        paid, utc_date_of_seconds("ts").alias("pay_date"), ["payment_type_code"],
        [F.count("*").alias("order_count")]
        + [F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY delay)").cast("bigint").alias(f"delay_p{p}") for p in (50, 90)],
    )
    names = D.dictionary(D.dim_sync(spark, input_dir, changes=shop))
    names = names.select(F.col("dic_code").alias("payment_type_code"), F.col("dic_name").alias("payment_type_name"))
    return sums.join(names, "payment_type_code", "left").select(
        "pay_date", "payment_type_code", "payment_type_name", "order_count", "delay_p50", "delay_p90"
    )


def latest_start(starts: DataFrame, events: DataFrame) -> DataFrame:
    """``events`` (user_id, ts, ...) with ``start``: the user's latest of ``starts`` (user_id, start) by then.

    Each user's time line is cut into days; a day takes over the last start of the days before it, so a
    busy user spreads over as many tasks as days.
    """
    line = events.unionByName(starts.withColumn("ts", F.col("start")), allowMissingColumns=True)
    line = line.withColumn("day", F.floor(F.col("ts") / SECONDS_PER_DAY))
    days = line.groupBy("user_id", "day").agg(F.max("start").alias("last"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.max("last").over(before).alias("carried"))
    so_far = Window.partitionBy("user_id", "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = line.withColumn("is_event", F.col("start").isNull()).repartition("user_id", "day")
    placed = placed.withColumn("start", F.max("start").over(so_far)).filter("is_event").join(days, ["user_id", "day"])
    return placed.withColumn("start", F.coalesce("start", "carried")).drop("day", "carried", "is_event")


def session_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per app session, whether it led its user to a cart addition or an order.

    Each addition and order belongs to its user's latest session begun by then. Views without a session
    id belong to no session.
    """
    sessions = session_summary(spark, input_dir).filter(F.col("sid").isNotNull()).select(
        "mid", "sid", F.col("uid").alias("user_id"), "start_ts", F.floor(F.col("start_ts") / 1000).alias("start")
    )
    shop = business_changes(spark, input_dir, "cart_info", *ORDER_TABLES)
    carts = T.cart_additions(shop).select("user_id", "ts", F.lit(True).alias("cart"))
    orders = _order_lines(shop).select("user_id", "ts", F.lit(False).alias("cart"))
    events = carts.union(orders).filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()
    starts = sessions.filter(F.col("user_id").isNotNull()).select("user_id", "start").distinct()
    reached = latest_start(starts, events).filter(F.col("start").isNotNull()).groupBy("user_id", "start").agg(
        F.bool_or("cart").alias("cart"), F.bool_or(~F.col("cart")).alias("order")
    )
    no = F.lit(False)
    return sessions.join(reached, ["user_id", "start"], "left").select(
        "mid", "sid", "user_id", "start_ts", F.coalesce("cart", no).alias("reached_cart"), F.coalesce("order", no).alias("reached_order")
    )
