"""What devices and users do in the app: displays that get opened, programs among the devices, user profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.numbers import TOTAL
from martflow.functions.time import utc_date_of_ms
from martflow.operators import dimensions as D
from martflow.operators import log_split as L
from martflow.operators import trade_facts as T
from martflow.operators.materialize import fence
from martflow.plans.report_jobs import dated, last_payments, order_lines, total
from martflow.plans.trade_jobs import ORDER_TABLES, SKU_TABLES, business_changes
from martflow.session import checkpoint_root
from martflow.sources.app_log import parse_app_log, valid_records
from martflow.sources.topics import MESSAGE_ID, one_per_message, read_landed, table_path
from martflow.streaming.tables import KeyedTable

HOUR_MS = 3_600_000
DISPLAY = "struct<ts:bigint,arrival_time:timestamp,topic_partition:int,topic_offset:bigint,pos:int,display_type:string,pos_id:string>"


def _valid(spark: SparkSession, input_dir: str, sections: list[str]) -> DataFrame:
    return valid_records(parse_app_log(read_landed(spark, table_path(input_dir, "app_log")), sections))


def displays_and_openings(valid: DataFrame) -> DataFrame:
    """One row for each displayed item and each product page opened, with its session and item.

    ``display`` holds a display's time, place in the arrival order, kind and position; it is null for an
    opened page.
    """
    page, order = F.col("page"), [F.col(c) for c in ("arrival_time", *MESSAGE_ID)]

    def shown(d, i):
        display = F.struct("ts", *order, i.cast("int").alias("pos"), d["display_type"].alias("display_type"), d["pos_id"].alias("pos_id"))
        return F.struct(d["item"].alias("item"), d["item_type"].alias("item_type"), display.cast(DISPLAY).alias("display"))

    opened = F.struct(page["item"].alias("item"), page["item_type"].alias("item_type"), F.lit(None).cast(DISPLAY).alias("display"))
    events = F.concat(
        F.coalesce(F.transform("displays", shown), F.array()),
        F.when(page["page_id"] == "good_detail", F.array(opened)).otherwise(F.array()),
    )
    views = valid.where(F.col("start").isNull() & dated("ts", 1000))
    common = F.col("common")
    rows = views.select(*MESSAGE_ID, "ts", common["mid"].alias("mid"), common["sid"].alias("sid"), F.inline(events))
    return fence(one_per_message(rows))


def display_open_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """How often displayed items were opened, per day, kind of display and position.

    A product page opens the last earlier display of its item in the session. Sessions are cut into hours, and
    an hour takes over the last display of the hours before it, so a busy session spreads over many tasks.
    """
    events = displays_and_openings(_valid(spark, input_dir, ["displays"]))
    keys = ["mid", "sid", "item_type", "item"]
    linked = events.where("sid is not null and item is not null and item_type is not null")
    linked = linked.withColumn("hour", F.floor(F.col("ts") / HOUR_MS))
    before = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = linked.groupBy(*keys, "hour").agg(F.max("display").alias("last"))
    hours = hours.select(*keys, "hour", F.max("last").over(before).alias("carried"))
    earlier = Window.partitionBy(*keys, "hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    placed = linked.repartition(*keys, "hour").withColumn("last", F.max("display").over(earlier)).where("display is null")
    opened = placed.join(hours, [*keys, "hour"]).select(F.coalesce("last", "carried").alias("display"))
    opened = opened.where("display is not null").distinct()
    shown = events.where("display is not null").select("display")
    both = shown.withColumn("opened", F.lit(0)).union(opened.withColumn("opened", F.lit(1)))
    counts = both.groupBy(utc_date_of_ms("display.ts").alias("display_date"), "display.display_type", "display.pos_id").agg(
        F.count_if(F.col("opened") == 0).alias("displays"), F.sum("opened").alias("opened")
    )
    return counts.withColumn("open_rate", F.col("opened") / F.col("displays"))


def automated_devices(
    spark: SparkSession, input_dir: str, most_a_minute: int = 30, most_hours_a_day: int = 20, least_views: int = 1_000,
    times_usual: int = 20,
) -> DataFrame:
    """Devices that behave like programs, with their figures and the reasons.

    A device is named if it views over ``most_a_minute`` pages within a minute (``fast``), is active in over
    ``most_hours_a_day`` hours of one UTC day (``sleepless``), or has over ``least_views`` views and
    ``times_usual`` times as many as half of all devices (``busy``). Views count per minute first, so that no
    task holds all views of a device.
    """
    views = L.chosen_views(_valid(spark, input_dir, []), dated("ts", 1000), ["mid", "uid", "ts"])
    minutes = views.groupBy("mid", F.floor(F.col("ts") / 60_000).alias("minute")).agg(
        F.count("*").alias("views"), F.count("uid").alias("signed_in_views")
    )
    hours = minutes.groupBy("mid", F.floor(F.col("minute") / 60).alias("hour")).agg(
        F.sum("views").alias("views"), F.sum("signed_in_views").alias("signed_in_views"), F.max("views").alias("busiest_minute")
    )
    days = hours.groupBy("mid", F.floor(F.col("hour") / 24).alias("day")).agg(
        F.sum("views").alias("views"), F.sum("signed_in_views").alias("signed_in_views"), F.max("busiest_minute").alias("busiest_minute"),
        F.count("*").alias("hours"),
    )
    devices = days.groupBy("mid").agg(
        F.sum("views").alias("page_views"), F.sum("signed_in_views").alias("signed_in_views"), F.count("*").alias("active_days"),
        F.max("busiest_minute").alias("busiest_minute"), F.max("hours").alias("most_hours_a_day"),
    )
    usual = devices.agg(F.percentile_approx("page_views", 0.5)).scalar()
    reasons = F.array_compact(F.array(
        F.when(F.col("busiest_minute") > most_a_minute, F.lit("fast")),
        F.when(F.col("most_hours_a_day") > most_hours_a_day, F.lit("sleepless")),
        F.when((F.col("page_views") > least_views) & (F.col("page_views") > times_usual * usual), F.lit("busy")),
    ))
    return devices.withColumn("reasons", reasons).where(F.size("reasons") > 0)


PROFILE = """user_id string, user_level string, gender string, birthday string, page_views bigint, last_visit_ts bigint,
    cart_additions bigint, orders bigint, order_amount decimal(38,2), first_order_ts bigint, last_order_ts bigint,
    top_category1_id string, paid_amount decimal(38,2), comments bigint"""


def profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per user of what the shop knows: master data, visits, carts, orders, payments and comments.

    Each input is summed by user for itself, so their rows don't multiply each other.
    """
    shop = business_changes(spark, input_dir, *ORDER_TABLES, *SKU_TABLES, "user_info", "cart_info", "payment_info", "comment_info", "base_dic")
    dims = fence(D.dim_sync(spark, input_dir, changes=shop))
    views = L.chosen_views(_valid(spark, input_dir, []), F.col("uid").isNotNull(), ["uid", "ts"])
    lines = order_lines(shop)
    categories = D.sku_wide(dims).where("category1_id is not null").select("sku_id", "category1_id")
    bought = lines.groupBy("user_id", "sku_id").agg(total("split_total_amount").alias("amount")).join(categories, "sku_id")
    bought = bought.groupBy("user_id", "category1_id").agg(F.sum("amount").cast(TOTAL).alias("amount"))
    rows = F.count("*")
    parts = [
        D.dimension(dims, "dim_user_info", {c: c for c in ("user_level", "gender", "birthday")}, "user_id"),
        views.groupBy(F.col("uid").alias("user_id")).agg(rows.alias("page_views"), F.max("ts").alias("last_visit_ts")),
        T.cart_additions(shop).groupBy("user_id").agg(rows.alias("cart_additions")),
        lines.groupBy("user_id").agg(
            F.count_distinct("order_id").alias("orders"), total("split_total_amount").alias("order_amount"),
            F.min("ts").alias("first_order_ts"), F.max("ts").alias("last_order_ts"),
        ),
        bought.groupBy("user_id").agg(F.min_by("category1_id", F.struct(-F.col("amount"), "category1_id")).alias("top_category1_id")),
        last_payments(shop, "user_id").groupBy("user_id").agg(total("total_amount").alias("paid_amount")),
        T.comments(shop, D.dictionary(dims)).groupBy("user_id").agg(rows.alias("comments")),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("user_id is not null")
    names = [c for c in every.columns if c != "user_id"]
    joined = every.groupBy("user_id").agg(*[F.max(c).alias(c) for c in names])  # a column comes from one input
    joined = joined.fillna(0, ["page_views", "cart_additions", "orders", "comments"])
    return joined.withColumns({c: F.coalesce(c, F.lit(0).cast(TOTAL)) for c in ("order_amount", "paid_amount")})


def user_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the profiles to the table keyed by user in the session's shared folder, and read it."""
    table = KeyedTable(spark, f"{checkpoint_root(spark)}/user_profiles", PROFILE, ["user_id"])
    found = profiles(spark, input_dir)
    table.rewrite(max(table.log.commits, default=-1) + 1, None, lambda _: found)
    return table.current()
