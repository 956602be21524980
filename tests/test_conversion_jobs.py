"""Conversion jobs on small tables, with expected values worked out by hand."""

import datetime as dt

from martflow.plans import conversion_jobs as J
from tests.landed import change, log_record, ms, write_inputs

DIC_RULE = ("base_dic", "dim_base_dic", "dic_code,dic_name", "info", "dic_code")
DAY = dt.date(2024, 1, 1)


def _order(order_id, line_id, t, sku, n, user="u1"):
    return [
        change("order_info", "insert", t, {"id": order_id, "user_id": user, "province_id": 3}),
        change("order_detail", "insert", t, {"id": line_id, "order_id": order_id, "sku_id": sku, "sku_num": n}),
    ]


def _paid(order_id, t, kind="1101"):
    return change("payment_info", "update", t, {"order_id": order_id, "payment_type": kind, "payment_status": "1602"},
                  {"payment_status": "1601"})


def test_cart_to_order_conversion(spark, tmp_path):
    t = ms(1) // 1000
    rows = [change("cart_info", "insert", t, {"id": i, "user_id": "u1", "sku_id": 7, "sku_num": n}) for i, n in enumerate([2, 3, None])]
    rows += _order(1, 1, t, 7, 4) + _order(2, 2, t, 7, 1) + _order(3, 3, t + 86_400, 7, 2) + _order(4, 4, t, None, 2)
    rows += [change("cart_info", "insert", 10**15, {"id": 9, "sku_id": 7, "sku_num": 1})]
    d = write_inputs(spark, str(tmp_path), changes=rows)
    got = sorted(tuple(r) for r in J.cart_to_order_conversion(spark, d).collect())
    assert got == [(DAY, "7", 3, 5, 5, 1.0), (DAY + dt.timedelta(1), "7", 0, 0, 2, None)]


def test_payment_delay_daily(spark, tmp_path):
    t = ms(1) // 1000
    rows = [change("base_dic", "insert", t, {"dic_code": "1101", "dic_name": "card"})]
    for n, delay in enumerate([-5, 10, 20, 4000]):
        rows += _order(n, n, t, 7, 1) + [_paid(n, t + delay)]
    rows += [_paid(1, t + 900), *_order(1, 90, t + 3, 8, 1)]  # a second payment and a second line
    rows += [*_order(8, 8, t, 7, 1), _paid(8, t + 1, None), _paid(99, t), *_order(9, 9, t, 7, 1)]
    d = write_inputs(spark, str(tmp_path), changes=rows, dim_rules=[DIC_RULE])
    got = {tuple(r) for r in J.payment_delay_daily(spark, d).collect()}
    assert got == {(DAY, "1101", "card", 4, 10, 4000), (DAY, None, None, 1, 1, 1)}


def test_session_conversion(spark, tmp_path):
    def view(sid, at, uid="u1"):
        text = log_record("m", at, uid=uid)
        return text.replace('"common": {', f'"common": {{"sid": "{sid}", ') if sid else text

    logs = [view("a", ms(1)), view("b", ms(1, 13)), view("c", ms(1, 13)), view("d", ms(3)), view("e", ms(1), None), view(None, ms(2))]
    cart = lambda at: change("cart_info", "insert", at // 1000, {"id": 1, "user_id": "u1", "sku_id": 7, "sku_num": 1})
    rows = [cart(ms(1, 11)), cart(ms(1, 12, 59)), *_order(1, 1, ms(2, 20) // 1000, 7, 1)]
    d = write_inputs(spark, str(tmp_path), app_log=logs, changes=rows)
    got = {r.sid: (r.user_id, r.reached_cart, r.reached_order) for r in J.session_conversion(spark, d).collect()}
    assert got == {
        "a": ("u1", True, False), "b": ("u1", False, True), "c": ("u1", False, True), "d": ("u1", False, False),
        "e": (None, False, False),
    }
