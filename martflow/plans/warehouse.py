"""The whole warehouse in one run: dimensions, facts, then summaries from the stored facts.

Each topic is parsed once. Summaries read only stored tables. A run stores new parts and then names them in
one commit per table, so readers never see half a table, and a second run replaces the first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import dimensions as D
from martflow.operators import trade_facts as T
from martflow.operators.routing import route_fact_changes
from martflow.plans import log_jobs, trade_jobs
from martflow.session import checkpoint_root
from martflow.sources import change_feed as C
from martflow.sources import rules as R
from martflow.sources.topics import MESSAGE_ID, raw_once, table_path
from martflow.streaming.tables import ReplacedTable

LOG_TABLES = {
    "page": "base_log_split", "start": "start_log_facts", "err": "error_log_facts", "display": "display_facts",
    "action": "action_facts", "rejects": "log_rejects",
}


class Warehouse:
    """The stored tables below ``root``, by layer and name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.layers: dict[str, str] = {}

    def table(self, layer: str, name: str) -> ReplacedTable:
        return ReplacedTable(self.spark, f"{self.root}/{layer}/{name}", "cur_date" if layer == "dws" else None)

    def store(self, layer: str, name: str, rows: DataFrame) -> DataFrame:
        self.layers[name] = layer
        return self.table(layer, name).replace(rows)

    def counts(self) -> DataFrame:
        """``layer, table_name, row_count`` of every table that this run stored."""
        counts = [
            self.table(layer, name).current().agg(F.count("*").alias("row_count"))
            .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
            for name, layer in self.layers.items()
        ]
        return reduce(DataFrame.unionAll, counts)


def store_log_facts(house: Warehouse, input_dir: str) -> DataFrame:
    """Store the facts and rejects of the behaviour log; returns the page facts."""
    for part, rows in log_jobs.log_split(house.spark, input_dir).items():
        name = LOG_TABLES[part]
        house.store("reject" if part == "rejects" else "dwd", name, rows)
    return house.table("dwd", LOG_TABLES["page"]).current()


def store_trade_facts(house: Warehouse, input_dir: str) -> dict[str, DataFrame]:
    """Store dimensions and the facts and rejects of the change feed; returns the tables by name."""
    spark = house.spark
    checked = C.checked_changes(raw_once(C.read_change_topic(spark, input_dir))).persist()
    house.store("reject", "change_rejects", checked.where("not valid").select(*MESSAGE_ID, "value"))
    changes = C.valid_changes(checked)
    shop = C.shop_changes(changes)
    dims = house.store("dim", "dim_sync", D.dim_sync(spark, input_dir, changes=shop))
    dic = D.dictionary(dims)
    lines = house.store("dwd", "order_detail_facts", T.latest_order_details(T.order_detail_versions(shop)).select(*T.ORDER_DETAIL_COLUMNS))
    payments = T.successful_payments(shop, keep_arrival=True)
    stored = {
        "dims": dims, "lines": lines,
        "routed": house.store("dwd", "base_db_route", route_fact_changes(changes, R.fact_rule_versions(spark, input_dir))),
        "carts": house.store("dwd", "cart_add_facts", T.cart_additions(shop).select(*T.CART_COLUMNS, "arrival_time")),
    }
    house.store("dwd", "comment_facts", T.comments(shop, dic))
    house.store("dwd", "payment_success_facts", T.paid_order_details(lines, payments, dic))
    checked.unpersist()
    return stored


def build_warehouse(spark: SparkSession, input_dir: str, root: str) -> DataFrame:
    """Build all tables below ``root`` from the landed topics, and count their rows."""
    house = Warehouse(spark, root)
    pages, trade = store_log_facts(house, input_dir), store_trade_facts(house, input_dir)
    words = spark.read.parquet(table_path(input_dir, "segment_words"))
    summaries: dict[str, Callable[[], DataFrame]] = {
        "keyword_window": lambda: log_jobs.keyword_summary(log_jobs.search_tokens(pages.where(log_jobs.SEARCHED), words)),
        "traffic_window": lambda: log_jobs.traffic_summary(pages),
        "home_detail_window": lambda: log_jobs.home_detail_summary(pages.where(log_jobs.HOME_OR_DETAIL)),
        "login_window": lambda: log_jobs.login_summary(pages),
        "register_window": lambda: trade_jobs.register_summary(trade["routed"]),
        "cart_user_window": lambda: trade_jobs.cart_user_summary(trade_jobs.first_additions(trade["carts"])),
        "sku_order_window": lambda: trade_jobs.sku_summary(trade["lines"], D.sku_wide(trade["dims"])),
        "province_order_window": lambda: trade_jobs.province_summary(trade["lines"], D.provinces(trade["dims"])),
    }
    for name, summary in summaries.items():
        house.store("dws", name, summary())
    return house.counts()


def warehouse_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the warehouse in the session's shared folder, and count the rows of its 21 tables."""
    return build_warehouse(spark, input_dir, f"{checkpoint_root(spark)}/warehouse")
