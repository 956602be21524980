"""Streams keep every message once, however their input is cut and however late copies land."""

import datetime as dt
from collections import Counter

from martflow.operators.trade_facts import CART_COLUMNS, cart_additions
from martflow.sources.change_feed import parse_changes, shop_changes
from martflow.sources.topics import TOPIC_SCHEMA
from martflow.streaming.dimension_store import dimension_table, fold_batch
from martflow.streaming.orders import OrderStream
from martflow.streaming.tables import FactStream, KeyedTable
from tests.landed import T0, change, ms, write_inputs


def landed(spark, rows):
    """Rows are (offset, second of arrival, value)."""
    rows = [(0, offset, T0 + dt.timedelta(seconds=second), value) for offset, second, value in rows]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_copies_and_old_messages_in_later_batches(spark, tmp_path):
    cart = change("cart_info", "insert", ms(1) // 1000, {"id": 1, "user_id": 1, "sku_id": 7, "sku_num": 1})
    facts = lambda raw: cart_additions(shop_changes(parse_changes(raw)), dedupe=False).select(*CART_COLUMNS)
    batches = [[(70_000, 600, cart), (70_001, 600, cart), (70_001, 600, cart)], [(70_000, 600, cart), (0, 1, cart)], [(0, 1, cart), (4, 2, cart)]]
    for number, batch in enumerate(batches):
        stream = FactStream(spark, str(tmp_path), facts)  # a new one each time, as after a restart
        stream.add(landed(spark, batch), number)
        stream.add(landed(spark, batch), number)
    assert sorted(r.topic_offset for r in stream.table.current().collect()) == [0, 4, 70_000, 70_001]


def test_rule_delete_applies_while_its_table_is_quiet(spark, tmp_path):
    rule = {"source_table": "t1", "source_type": None, "sink_table": "dim_t1", "sink_columns": "id",
            "sink_family": "info", "sink_row_key": "id"}
    at = int((T0 + dt.timedelta(minutes=5)).timestamp() * 1000)
    rules = write_inputs(spark, f"{tmp_path}/rules", dim_rules=[("t1", "dim_t1", "id", "info", "id")],
                         rule_changes=[(1, "table_process_dim", "d", rule, None, at)])
    store = dimension_table(spark, f"{tmp_path}/store")
    for number, (minute, table) in enumerate([(1, "t1"), (9, "other")]):
        fold_batch(store, landed(spark, [(number, minute * 60, change(table, "insert", ms(1) // 1000, {"id": 1}))]), number, rules)
        assert store.current().count() == 1 - number


def test_keyed_table_rewrites_touched_buckets_and_removes_old_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, v string", ["id"], buckets=8)
    for number in range(4):
        rows = spark.createDataFrame([(i, f"{number}") for i in range(0, 40 if number == 0 else 2)], "id bigint, v string")
        put = lambda stored, rows=rows: stored.join(rows, "id", "left_anti").unionByName(rows)
        table.rewrite(number, rows, put)
        table.rewrite(number, rows, lambda stored: stored.limit(0))  # the same micro-batch again
    values = dict(table.current().collect())
    assert len(values) == 40 and values[0] == values[1] == "3" and set(values.values()) == {"0", "3"}
    assert table.current(before=3).where("v = '2'").count() == 2
    assert len([p for p in tmp_path.iterdir() if p.name != "_commits"]) == 3
    assert sorted(KeyedTable(spark, str(tmp_path), "id bigint, v string", ["id"], buckets=8).current().collect()) == sorted(values.items())


def orders():
    """Six orders, made up: 0 to 3 are paid in time, 4 has its header too late, and order 0 comes in two versions."""
    t, rows = ms(1, 0) // 1000, []
    put = lambda second, *change_of: rows.append((len(rows), second, change(*change_of)))
    for i in range(6):
        s = i * 100
        put(s, "order_info", "insert", t + s + (9 if i == 4 else 0), {"id": i, "user_id": i, "province_id": 3})
        put(s + 1, "order_detail", "insert", t + s, {"id": 10 + i, "order_id": i, "sku_id": 7, "order_price": 2.5, "sku_num": 2, "split_total_amount": 5})
        if i < 4:
            put(s + 2, "payment_info", "update", t + s + 5, {"order_id": i, "payment_type": "1101", "payment_status": "1602"}, {"payment_status": "1601"})
        if i == 0:
            put(s + 3, "order_detail", "insert", t + s + 2, {"id": 10, "order_id": 0, "sku_id": 7, "order_price": 2, "sku_num": 2, "split_total_amount": 4})
    put(590, "order_detail", "insert", t, {"id": 11, "order_id": 0, "sku_id": 8, "split_total_amount": 1})  # late
    return rows


def test_order_lines_payments_and_sales_however_cut(spark, tmp_path):
    rows, found = orders(), []
    for cuts in ([], [2, 9]):
        stream = OrderStream(spark, f"{tmp_path}/{len(cuts)}")
        for number, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
            stream.add(landed(spark, rows[a:b]), number)
        stream.finish()
        lines = {r.id: str(r.split_total_amount) for r in stream.lines.current().collect()}
        paid = sorted(r.id for r in stream.paid.current().collect())
        sales = sorted((r.stt[11:], r.order_count, str(r.order_amount)) for r in stream.provinces.current().collect())
        found.append((lines, paid, sales, stream.skus.current().count()))
    lines = {"10": "4.00", "11": "5.00", "12": "5.00", "13": "5.00", "15": "5.00"}
    sales = [("00:00:00", 1, "4.00"), ("00:01:40", 1, "5.00"), ("00:03:20", 1, "5.00"), ("00:05:00", 1, "5.00"), ("00:08:20", 1, "5.00")]
    assert found == [(lines, ["10", "11", "12", "13"], sales, 5)] * 2
