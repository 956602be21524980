"""Alerts for orders that are not paid in time, kept as the change topic arrives.

Time is the largest change time seen so far. An alert is raised when time passes an order's due time, whether or
not the order itself changes then, and is withdrawn when a payment made in time arrives late. What is kept of an
order are extremes (first placed, last header, first paid), so copies and the order of arrival don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.numbers import money
from martflow.operators import trade_facts as T
from martflow.sources.change_feed import parse_changes, shop_changes
from martflow.sources.topics import MESSAGE_ID
from martflow.streaming.tables import KeyedTable

HEADER = "struct<arrival_time:timestamp,topic_partition:int,topic_offset:bigint,user_id:string,total_amount:decimal(16,2)>"


class UnpaidOrders:
    """``alerts`` is the table of open alerts by order; ``orders`` and ``waiting`` hold what later changes need."""

    def __init__(self, spark: SparkSession, root: str, due_seconds: int = 900, grace_seconds: int = 5):
        root = root.rstrip("/")
        self.due, self.grace = due_seconds, grace_seconds
        self.orders = KeyedTable(spark, f"{root}/_orders", f"order_id string, placed_ts bigint, header {HEADER}, paid_ts bigint", ["order_id"])
        self.waiting = KeyedTable(spark, f"{root}/_waiting", "order_id string, due_ts bigint", ["order_id"], buckets=8)
        self.alerts = KeyedTable(
            spark, f"{root}/alerts",
            "order_id string, user_id string, total_amount decimal(16,2), placed_ts bigint, due_ts bigint, paid_ts bigint", ["order_id"],
        )

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of the raw topic. One that was taken in before changes nothing."""
        if batch_id in self.waiting.log.commits:  # the last to be written
            return
        used = F.col("table_name").isin("order_info", "payment_info")
        changes = shop_changes(parse_changes(batch)).select(
            *MESSAGE_ID, "arrival_time", "table_name", "type", "ts", *[F.when(used, F.col(c)).alias(c) for c in ("data", "old")]
        ).persist()
        touched = self._touched(changes).persist()
        times = [changes.agg(F.max("ts")).first()[0], self.orders.log.before(batch_id)[1]]
        now = max((int(t) for t in times if t is not None), default=None)
        self.orders.rewrite(
            batch_id, touched, lambda stored: _merged(stored.unionByName(touched)), note=None if now is None else str(now)
        )
        passed = F.col("due_ts") + self.grace <= F.lit(now)
        waiting = self.waiting.current(batch_id)
        stirred = waiting.where(passed).select("order_id").union(touched.select("order_id")).distinct().persist()
        found = self._unpaid(self.orders.rows_of(stirred, batch_id + 1)).where(passed)
        self.alerts.rewrite(
            batch_id, stirred, lambda stored: stored.join(stirred, "order_id", "left_anti").unionByName(found)
        )
        placed = touched.where("placed_ts is not null").select("order_id", (F.col("placed_ts") + self.due).alias("due_ts"))
        ahead = waiting.union(placed).groupBy("order_id").agg(F.min("due_ts").alias("due_ts")).where(~F.coalesce(passed, F.lit(False)))
        self.waiting.rewrite(batch_id, None, lambda _: ahead)
        for df in (changes, touched, stirred):
            df.unpersist()

    def _touched(self, changes: DataFrame) -> DataFrame:
        """What a micro-batch says of each order: its row, payments or both."""
        data = F.col("data")
        header = F.struct("arrival_time", *MESSAGE_ID, data["user_id"].alias("user_id"), money(data["total_amount"]).alias("total_amount"))
        placed = changes.where("table_name = 'order_info' and type = 'insert'").select(
            data["id"].alias("order_id"), F.col("ts").alias("placed_ts"), header.cast(HEADER).alias("header")
        )
        paid = T.successful_payments(changes, dedupe=False).select("order_id", F.col("ts").alias("paid_ts"))
        return _merged(placed.unionByName(paid, allowMissingColumns=True).where("order_id is not null"))

    def _unpaid(self, orders: DataFrame) -> DataFrame:
        """Orders without a payment by their due time."""
        due = orders.withColumn("due_ts", F.col("placed_ts") + self.due).where("placed_ts is not null and (paid_ts is null or paid_ts > due_ts)")
        return due.select("order_id", "header.user_id", "header.total_amount", "placed_ts", "due_ts", "paid_ts")


def _merged(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(
        F.min("placed_ts").alias("placed_ts"), F.max("header").alias("header"), F.min("paid_ts").alias("paid_ts")
    )
