"""Edge cases of the jobs on small tables built here, with expected values worked out by hand."""

from decimal import Decimal

from pyspark.sql import functions as F

from martflow.plans import log_jobs as LJ
from martflow.plans import trade_jobs as TJ
from tests.landed import change, log_record, ms, write_inputs

DIC_RULE = ("base_dic", "dim_base_dic", "dic_code,dic_name", "info", "dic_code")


def _ordered(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def test_new_visitor_repair(spark, tmp_path):
    logs = [
        log_record("m1", ms(1), "1"), log_record("m1", ms(1, 13), "1"), log_record("m1", ms(2), "1"),
        log_record("m2", ms(2), "0"), log_record("m2", ms(1), "1"),
    ]
    d = write_inputs(spark, str(tmp_path), app_log=logs)
    pages = _ordered(LJ.base_log_split(spark, d).select("topic_offset", "is_new"), "topic_offset")
    assert [p[1] for p in pages] == ["1", "1", "0", "0", "1"]
    firsts = dict(_ordered(LJ.device_first_visit(spark, d).select("mid", F.col("first_visit_date").cast("string")), "mid"))
    assert firsts == {"m1": "2024-01-01", "m2": "2024-01-01"}


def test_daily_visitor_flag_counts_dates_seen_again(spark, tmp_path):
    logs = [log_record("m1", ms(2)), log_record("m1", ms(1)), log_record("m1", ms(2, 13))]
    d = write_inputs(spark, str(tmp_path), app_log=logs)
    assert LJ.traffic_window(spark, d).agg(F.sum("uv_ct")).first()[0] == 3


def test_return_after_seven_days_boundary(spark, tmp_path):
    page = {"page_id": "home"}
    logs = [
        log_record("a", ms(1, 23), uid="u1", page=page), log_record("a", ms(8, 0, 0, 0.0), uid="u1", page=page),
        log_record("b", ms(1, 23), uid="u2", page=page), log_record("b", ms(8, 0, 0, 0.001), uid="u2", page=page),
    ]
    d = write_inputs(spark, str(tmp_path), app_log=logs)
    got = {(r.uid, r.back) for r in LJ.user_daily_logins(spark, d).filter(F.col("login_date") > "2024-01-01").collect()}
    assert got == {("u1", 0), ("u2", 1)}


def test_log_rejects_reasons(spark, tmp_path):
    # Deliberately broken messages, made up for the test.
    logs = [None, '{"common":', '[1,2]', '{"common":{"mid":"x"},"ts":1}', '{"common":{"mid":7},"page":{},"ts":1}',
            '{"common":{"mid":""},"page":{},"ts":1}', '{"common":{"mid":"x"},"page":{},"ts":"abc"}',
            '{"common":{"mid":"x"},"page":{},"ts":"123"}']
    d = write_inputs(spark, str(tmp_path), app_log=logs)
    got = [r.reason for r in LJ.log_rejects(spark, d).orderBy("topic_offset").collect()]
    assert got == ["null", "not_json", "not_json", "no_page_or_start", "no_mid", "no_mid", "no_ts"]


def test_split_routes_start_records_whole(spark, tmp_path):
    logs = [
        log_record("m", ms(1), page={"page_id": "home"}, err={"error_code": 5, "msg": 'a"b'},
                   displays=[{"item": "1"}, 3], actions=[{"action_id": "x", "ts": ms(1, 12, 0, 1)}]),
        log_record("m", ms(1, 13), start={"entry": "icon"}, page={"page_id": "home"}, err={"error_code": 6},
                   displays=[{"item": "2"}]),
    ]
    d = write_inputs(spark, str(tmp_path), app_log=logs)
    assert LJ.base_log_split(spark, d).count() == 1
    assert LJ.start_log_facts(spark, d).count() == 1
    assert LJ.error_log_facts(spark, d).count() == 2
    disp = _ordered(LJ.display_facts(spark, d).select("pos", "item"), "pos")
    assert disp == [(0, "1"), (1, None)]
    act = LJ.action_facts(spark, d).first()
    assert act.action_ts == ms(1, 12, 0, 1) and act.ts == ms(1)


def test_keyword_tokens(spark, tmp_path):
    def search(item, t):
        return log_record("m", t, page={"page_id": "good_list", "last_page_id": "search", "item_type": "keyword",
                                        "item": item})

    logs = [search("Red red", ms(1)), search("!!!", ms(1, 13)), search("小米手机", ms(1, 14))]
    d = write_inputs(spark, str(tmp_path), app_log=logs, words=["小米", "手机", "米手"])
    got = _ordered(LJ.keyword_tokens(spark, d).select("topic_offset", "pos", "keyword"), "topic_offset", "pos")
    assert got == [(0, 0, "red"), (0, 1, "red"), (1, 0, None), (2, 0, "小米"), (2, 1, "手机")]


def test_window_edges(spark, tmp_path):
    logs = [log_record("a", ms(1, 0, 0, 9.999)), log_record("b", ms(1, 0, 0, 10.0))]
    d = write_inputs(spark, str(tmp_path), app_log=logs)
    got = _ordered(LJ.traffic_window(spark, d).select("stt", "edt", "pv_ct"), "stt")
    assert got == [("2024-01-01 00:00:00", "2024-01-01 00:00:10", 1), ("2024-01-01 00:00:10", "2024-01-01 00:00:20", 1)]


def test_cart_additions(spark, tmp_path):
    t = ms(1) // 1000
    ch = [
        change("cart_info", "insert", t, {"id": 1, "user_id": 7, "sku_num": 2}),
        change("cart_info", "update", t, {"id": 1, "user_id": 7, "sku_num": 5}, {"sku_num": 2}),
        change("cart_info", "update", t, {"id": 1, "user_id": 7, "sku_num": 3}, {"sku_num": 5}),
        change("cart_info", "update", t, {"id": 1, "user_id": 7, "sku_num": 4}, {"is_checked": 1}),
        change("cart_info", "update", t, {"id": 1, "user_id": 7, "sku_num": "10"}, {"sku_num": "9"}),
    ]
    d = write_inputs(spark, str(tmp_path), changes=ch)
    assert [r.sku_num for r in TJ.cart_add_facts(spark, d).orderBy("topic_offset").collect()] == [2, 3, 1]


def test_successful_payments(spark, tmp_path):
    t = ms(1) // 1000
    ch = [
        change("payment_info", "update", t, {"id": 1, "payment_status": "1602"}, {"payment_status": "1601"}),
        change("payment_info", "insert", t, {"id": 2, "payment_status": "1602"}),
        change("payment_info", "update", t, {"id": 3, "payment_status": "1602"}, {"callback_time": None}),
    ]
    d = write_inputs(spark, str(tmp_path), changes=ch)
    assert [r.id for r in TJ.successful_payments(spark, d).collect()] == ["1"]


def test_dimension_cells_deletes_and_resets(spark, tmp_path):
    rules = [("t1", "dim_t1", "id,a,b", "info", "id"), ("t2", "dim_t2", "id, name", "info", "id"), DIC_RULE]
    t = ms(1) // 1000
    ch = [
        change("t1", "insert", t, {"id": 1, "a": 1, "b": 2}),
        change("t1", "update", t, {"id": 1, "a": 3, "b": None}),
        change("t1", "insert", t, {"id": 2, "a": 1, "b": 2}),
        change("t1", "delete", t, {"id": 2, "a": 1, "b": 2}),
        change("t1", "insert", t, {"id": 2, "a": 4}),
        change("t2", "insert", t, {"id": 9, "name": "x"}),
    ]
    d = write_inputs(spark, str(tmp_path), changes=ch, dim_rules=rules)
    rows = {(r.sink_table, r.row_key): dict(r.attrs) for r in TJ.dim_sync(spark, d).collect()}
    assert rows[("dim_t1", "1")] == {"id": "1", "a": "3", "b": "2"}
    assert rows[("dim_t1", "2")] == {"id": "2", "a": "4"}
    assert rows[("dim_t2", "9")] == {"id": "9"}
    nulls = {(r.sink_table, r.row_key): dict(r.attrs) for r in TJ.dim_sync_null_overwrite(spark, d).collect()}
    assert nulls[("dim_t1", "1")] == {"id": "1", "a": "3"}


def test_rule_update_empties_table(spark, tmp_path):
    import datetime as dt

    rules = [("t1", "dim_t1", "id,a", "info", "id")]
    t = ms(1) // 1000
    ch = [change("t1", "insert", t, {"id": 1, "a": 1}), change("t1", "insert", t, {"id": 2, "a": 1})]
    # the update lands between the two changes (arrivals are a second apart from 2024-01-01 00:00:00)
    at = int(dt.datetime(2024, 1, 1, 0, 0, 0, 500000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rule = {"source_table": "t1", "source_type": None, "sink_table": "dim_t1", "sink_columns": "id,a",
            "sink_family": "info", "sink_row_key": "id"}
    d = write_inputs(spark, str(tmp_path), changes=ch, dim_rules=rules, rule_changes=[(1, "table_process_dim", "u", rule, rule, at)])
    assert [r.row_key for r in TJ.dim_sync(spark, d).collect()] == ["2"]
    life = TJ.dim_table_lifecycle(spark, d).first()
    assert life.live and life.row_count == 1 and life.last_reset is not None


def test_fact_rule_delete_is_honoured(spark, tmp_path):
    rule = {"source_table": "favor_info", "source_type": "insert", "sink_table": "dwd_favor", "sink_columns": "id",
            "sink_family": None, "sink_row_key": None}
    t = ms(1) // 1000
    ch = [change("favor_info", "insert", t, {"id": 1}), change("favor_info", "insert", t, {"id": 2})]
    d = write_inputs(spark, str(tmp_path), changes=ch,
                     rule_changes=[(1, "table_process_dwd", "c", None, rule, 0), (2, "table_process_dwd", "d", rule, None, 500 + 1704067200000)])
    assert [r.payload["id"] for r in TJ.base_db_route(spark, d).collect()] == ["1"]


def test_order_lines_payments_and_amounts(spark, tmp_path):
    t = ms(1) // 1000
    ch = [change("base_dic", "insert", t, {"dic_code": "1101", "dic_name": "card"})]
    offsets = [-901, -900, 0, 5, 6, 600]
    for i, off in enumerate(offsets):
        oid = 100 + i
        ch.append(change("order_info", "insert", t, {"id": oid, "user_id": 1, "province_id": 3}))
        ch.append(change("order_detail", "insert", t, {"id": i, "order_id": oid, "sku_id": 7, "order_price": 10.10,
                                                        "sku_num": 1, "split_total_amount": 10.10}))
        ch.append(change("payment_info", "update", t + off, {"order_id": oid, "user_id": 2, "payment_type": "1101",
                                                              "payment_status": "1602"}, {"payment_status": "1601"}))
    ch.append(change("order_detail", "insert", t, {"id": 50, "order_id": 100, "sku_id": 7, "order_price": 0.20,
                                                    "sku_num": 1, "split_total_amount": 0.20}))
    ch.append(change("order_detail", "insert", t, {"id": 99, "order_id": 999, "sku_id": 7}))  # no header: dropped
    d = write_inputs(spark, str(tmp_path), changes=ch, dim_rules=[DIC_RULE])
    paid = {int(r.id) for r in TJ.payment_success_facts(spark, d).collect() if r.id != "50"}
    assert paid == {1, 2, 3}
    swapped = {int(r.id) for r in TJ.payment_success_swapped_bounds(spark, d).collect() if r.id != "50"}
    assert swapped == {2, 3, 4, 5}
    assert TJ.order_detail_facts(spark, d).filter("id = '99'").count() == 0
    prov = TJ.province_order_window(spark, d).filter("province_id = '3'").collect()
    assert sum(r.order_count for r in prov) == 6
    assert sum(r.order_amount for r in prov) == Decimal("60.80")


def test_amount_deltas_of_versions(spark, tmp_path):
    t = ms(1) // 1000
    ch = [change("order_info", "insert", t, {"id": 1, "province_id": 3})]
    for total in (100, 100, 80):
        ch.append(change("order_detail", "insert", t, {"id": 5, "order_id": 1, "split_total_amount": total}))
    d = write_inputs(spark, str(tmp_path), changes=ch)
    got = [r.total_delta for r in TJ.order_detail_amount_deltas(spark, d).orderBy("topic_offset").collect()]
    assert got == [Decimal("100.00"), Decimal("0.00"), Decimal("-20.00")]
