"""Order lines, paid lines and sales windows from one pass over the change topic.

Lines, headers, promotions and payments that a later row could still join are kept between micro-batches:
lines join what changed within 5 seconds of them, and payments from 15 minutes before to 5 seconds after.
Lines and paid lines are tables with one row per line, read by id without choosing among versions. Sales of
a window are summed once, when rows that could change it would be late, so a line or an order that came in
several versions counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.time import WINDOW_MS, window_start_ms
from martflow.operators import trade_facts as T
from martflow.operators.lateness import MAXIMA_SCHEMA, arrival_maxima, carried_maxima, late_time, mark_late
from martflow.operators.summaries import tumbling
from martflow.plans.trade_jobs import ORDER_TABLES, SKU_SUMS, province_sums, sku_sums
from martflow.sources.change_feed import naming, parse_changes, shop_changes
from martflow.sources.topics import MESSAGE_ID, one_per_message
from martflow.streaming.tables import AppendedTable, KeyedTable, SeenMessages

JOIN_SECONDS = 5
PAID_BEFORE_SECONDS = 900
CHANGE_SCHEMA = (
    "topic_partition int, topic_offset bigint, arrival_time timestamp, table_name string, type string, ts bigint, "
    "data map<string,string>, old map<string,string>"
)
MONEY = "decimal(16,2)"
LINE_SCHEMA = ", ".join(
    f"{c} {MONEY if c in ('order_price', *T.DETAIL_AMOUNTS) else 'bigint' if c in ('sku_num', 'ts') else 'string'}"
    for c in T.ORDER_DETAIL_COLUMNS
)
PLACE = "struct<arrival_time:timestamp,topic_partition:int,topic_offset:bigint>"
PAID_SCHEMA = ", ".join(
    f"{c} {MONEY if c in ('order_price', *T.DETAIL_AMOUNTS) else 'bigint' if c in ('sku_num', 'ts') else 'string'}"
    for c in T.PAID_DETAIL_COLUMNS if c != "payment_type_name"
)
WINDOW = "stt string, edt string, cur_date string"


class OrderStream:
    """The tables below ``root``; ``skus`` and ``provinces`` hold sums without names."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.seen = SeenMessages(spark, f"{root}/_messages")
        self.maxima = KeyedTable(spark, f"{root}/_arrivals", MAXIMA_SCHEMA, ["second"], buckets=1)
        self.recent = KeyedTable(spark, f"{root}/_recent", CHANGE_SCHEMA, MESSAGE_ID, buckets=8)
        self.lines = KeyedTable(spark, f"{root}/lines", f"{LINE_SCHEMA}, version array<{PLACE}>", ["id"])
        self.paid = KeyedTable(spark, f"{root}/paid", f"{PAID_SCHEMA}, paid_order {PLACE}", ["id"])
        sums = ", ".join(f"{c} decimal(38,2)" for c in SKU_SUMS)
        self.skus = AppendedTable(spark, f"{root}/sku_windows", f"{WINDOW}, sku_id string, {sums}")
        self.provinces = AppendedTable(
            spark, f"{root}/province_windows", f"{WINDOW}, province_id string, order_count bigint, order_amount decimal(38,2)"
        )

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of the raw topic. One that was taken in before changes nothing."""
        if batch_id in self.recent.log.commits:
            return
        changes = shop_changes(parse_changes(naming(batch, *ORDER_TABLES, "payment_info")))
        wanted = F.col("table_name").isin(*ORDER_TABLES) & (F.col("type") == "insert") | (F.col("table_name") == "payment_info")
        read = one_per_message(changes.where(wanted & F.col("ts").isNotNull()).select(*self.recent.current(batch_id).columns)).persist()
        earlier = self.maxima.current(batch_id)
        rows = self.seen.unseen(read, batch_id).withColumn("event_ms", F.col("ts") * 1000)
        marked = mark_late(rows, earlier=earlier).persist()
        maxima = arrival_maxima(marked).unionByName(earlier)
        self.maxima.rewrite(batch_id, None, lambda _: carried_maxima(maxima))
        on_time = marked.where("not late").drop("late", "event_ms")
        both = on_time.unionByName(self.recent.current(batch_id)).persist()
        late_before = late_time(maxima)
        closed_before = self.recent.log.before(batch_id)[1]
        closed = self._sell(both, batch_id, int(closed_before) if closed_before else None, late_before)
        if late_before is None:
            kept = both
        else:
            # a window that is open may hold lines of the 10 s before, and these join what is 5 s older
            payment = F.col("table_name") == "payment_info"
            since = late_before / 1000 - F.when(payment, PAID_BEFORE_SECONDS).otherwise(WINDOW_MS // 1000) - 2 * JOIN_SECONDS
            kept = both.where(F.col("ts") >= since)
        self.recent.rewrite(batch_id, None, lambda _: kept, note=None if closed is None else str(closed))
        for df in (read, marked, both):
            df.unpersist()

    def _sell(self, changes: DataFrame, batch_id: int, closed_before: int | None, late_before: int | None) -> int | None:
        """Update lines and paid lines, and write the windows that end by ``late_before``; returns where they end."""
        lines = T.order_lines_near(changes, JOIN_SECONDS).persist()
        self.lines.rewrite(batch_id, lines, lambda stored: _last(stored.unionByName(lines), "version"))
        payments = T.successful_payments(changes, keep_arrival=True, dedupe=False)
        paid = T.matched_payments(lines, payments, -PAID_BEFORE_SECONDS, JOIN_SECONDS).persist()
        self.paid.rewrite(batch_id, paid, lambda stored: _last(stored.unionByName(paid), "paid_order"))
        closed = closed_before if late_before is None else late_before + 1 - (late_before + 1) % WINDOW_MS
        start = window_start_ms(F.col("ts") * 1000)
        done = F.lit(closed is not None) & (start < F.lit(closed or 0)) & (start >= F.lit(closed_before or -(1 << 62)))
        self._write(lines.where(done), batch_id)
        lines.unpersist()
        paid.unpersist()
        return closed

    def _write(self, lines: DataFrame, batch_id: int) -> None:
        event_ms = F.col("ts") * 1000
        self.skus.append(batch_id, tumbling(lines.where(F.col("sku_id").isNotNull()), event_ms, ["sku_id"], sku_sums()))
        placed = lines.where(F.col("order_id").isNotNull() & F.col("province_id").isNotNull())
        self.provinces.append(batch_id, tumbling(placed, event_ms, ["province_id"], province_sums()))

    def finish(self) -> None:
        """Write the windows that are still open, at the end of a stream that has one."""
        batch_id = max(self.recent.log.commits, default=-1) + 1
        closed_before = self.recent.log.before(batch_id)[1]
        still_open = window_start_ms(F.col("ts") * 1000) >= F.lit(int(closed_before) if closed_before else -(1 << 62))
        self._write(T.order_lines_near(self.recent.current(), JOIN_SECONDS).where(still_open), batch_id)
        self.recent.rewrite(batch_id, None, lambda rows: rows.limit(0), note=str(1 << 62))


def _last(rows: DataFrame, order: str) -> DataFrame:
    """For each line the row that is last in ``order``."""
    return rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), order).alias("last")).select("last.*")
