"""Change-feed jobs against their reference SQL, on generated tables and on the odd-rows copy."""

import pytest

from martflow.plans import trade_jobs as J
from martflow.plans import trade_sql as S
from tests.compare import assert_same, duck

CASES = {
    "change_rejects": (J.change_rejects, S.CHANGE_REJECTS_SQL),
    "current_dim_rules": (J.current_dim_rules, S.CURRENT_DIM_RULES_SQL),
    "current_fact_rules": (J.current_fact_rules, S.CURRENT_FACT_RULES_SQL),
    "dim_sync": (J.dim_sync, S.DIM_SYNC_SQL),
    "dim_sync_null_overwrite": (J.dim_sync_null_overwrite, S.DIM_SYNC_NULL_OVERWRITE_SQL),
    "dim_table_lifecycle": (J.dim_table_lifecycle, S.DIM_TABLE_LIFECYCLE_SQL),
    "sku_dimension_wide": (J.sku_dimension_wide, S.SKU_DIMENSION_WIDE_SQL),
    "base_db_route": (J.base_db_route, S.BASE_DB_ROUTE_SQL),
    "register_window": (J.register_window, S.REGISTER_WINDOW_SQL),
    "comment_facts": (J.comment_facts, S.COMMENT_FACTS_SQL),
    "cart_add_facts": (J.cart_add_facts, S.CART_ADD_FACTS_SQL),
    "daily_cart_users": (J.daily_cart_users, S.DAILY_CART_USERS_SQL),
    "cart_user_window": (J.cart_user_window, S.CART_USER_WINDOW_SQL),
    "successful_payments": (J.successful_payments, S.SUCCESSFUL_PAYMENTS_SQL),
    "order_detail_facts": (J.order_detail_facts, S.ORDER_DETAIL_FACTS_SQL),
    "order_detail_amount_deltas": (J.order_detail_amount_deltas, S.ORDER_DETAIL_AMOUNT_DELTAS_SQL),
    "payment_success_facts": (J.payment_success_facts, S.PAYMENT_SUCCESS_FACTS_SQL),
    "payment_success_swapped_bounds": (J.payment_success_swapped_bounds, S.PAYMENT_SUCCESS_SWAPPED_BOUNDS_SQL),
    "sku_order_window": (J.sku_order_window, S.SKU_ORDER_WINDOW_SQL),
    "daily_sku_orders": (J.daily_sku_orders, S.DAILY_SKU_ORDERS_SQL),
    "province_order_window": (J.province_order_window, S.PROVINCE_ORDER_WINDOW_SQL),
    "daily_province_orders": (J.daily_province_orders, S.DAILY_PROVINCE_ORDERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    n = assert_same(job(spark, path), duck(path), sql)
    assert n > 0


def test_parsed_changes_keys_and_types(spark, data_root):
    path = f"{data_root}/sf0.01"
    df = J.parsed_changes(spark, path)
    con = duck(path)
    ref = con.sql(S.CHANGES + "SELECT count(*), count(DISTINCT (topic_partition, topic_offset)) FROM ch").fetchall()[0]
    assert df.count() == ref[0] == ref[1]
    assert df.filter("event_time is null or ts is null or data is null").count() == 0
