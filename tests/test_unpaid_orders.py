"""Alerts for unpaid orders. Orders and payments are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from martflow.plans.trade_sql import UNPAID_ORDER_ALERTS_SQL
from martflow.sources.change_feed import read_change_topic
from martflow.streaming.unpaid_orders import UnpaidOrders
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql_however_the_topic_is_cut(spark, data_root, tmp_path, folder):
    topic = read_change_topic(spark, f"{data_root}/{folder}").withColumn("at", F.unix_micros("arrival_time")).persist()
    ends = topic.select(F.percentile_approx("at", [0.5, 0.9])).first()[0]
    alerts = UnpaidOrders(spark, str(tmp_path))
    for batch_id, (start, end) in enumerate(zip([-(1 << 62), *ends], [*ends, 1 << 62], strict=True)):
        alerts.add(topic.where((F.col("at") >= start) & (F.col("at") < end)).drop("at"), batch_id)
    assert assert_same(alerts.alerts.current(), duck(f"{data_root}/{folder}"), UNPAID_ORDER_ALERTS_SQL) > 0


def test_alerts_are_raised_by_time_and_withdrawn(spark, tmp_path):
    def change(table, ts, kind="insert", old=None, **data):
        return json.dumps({"database": "shop", "table": table, "type": kind, "ts": ts, "data": data, "old": old})

    def paid(order, ts):
        return change("payment_info", ts, "update", {"payment_status": "1601"}, id="p" + order, order_id=order, payment_status="1602")

    batches = [
        [change("order_info", 1000, id="a", user_id="u", total_amount=5.00), change("order_info", 1000, id="b"), paid("b", 1500)],
        [change("cart_info", 1904, id="x")],
        [change("cart_info", 1905, id="y")],
        [None, "{"],
        [paid("a", 1901)],
        [paid("a", 1900)],
    ]
    expected = [[], [], [("a", None)], [("a", None)], [("a", 1901)], []]
    stream = UnpaidOrders(spark, str(tmp_path))
    for batch_id, (values, alerts) in enumerate(zip(batches, expected, strict=True)):
        rows = spark.createDataFrame([(0, 10 * batch_id + i, v) for i, v in enumerate(values)], "topic_partition int, topic_offset bigint, value string")
        rows = rows.withColumn("arrival_time", F.timestamp_seconds("topic_offset"))
        stream.add(rows, batch_id)
        stream = UnpaidOrders(spark, str(tmp_path))  # as after a restart
        stream.add(rows, batch_id)
        assert [(r.order_id, r.paid_ts) for r in stream.alerts.current().collect()] == alerts
