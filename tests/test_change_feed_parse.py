"""How much of the change feed is parsed: each row once, for all facts that are sent, and only rows that a job can use."""

import re
from martflow.plans.trade_jobs import business_changes
from martflow.sources.change_feed import naming, parse_changes, shop_changes, table_changes
from martflow.sources.topics import TOPIC_SCHEMA


def test_conditions_on_changes_read_no_json(spark):
    value = '{"database":"shop","table":"cart_info","type":"insert","ts":5,"data":{"id":7}}'
    raw = spark.createDataFrame([(0, 1, None, value), (0, 2, None, "{}")], TOPIC_SCHEMA)
    carts = table_changes(shop_changes(parse_changes(raw)), "cart_info")
    assert [(r.topic_offset, r.data) for r in carts.collect()] == [(1, {"id": "7"})]
    plan = carts._jdf.queryExecution().optimizedPlan().toString()
    conditions = re.findall(r"Filter (.*)", plan)
    assert conditions and not [c for c in conditions if "variant_get" in c]


def test_messages_of_other_tables_are_not_parsed(spark, data_root):
    texts = ['{"table":"cart_info"}', '{"table":"order_info"}', r'{"table":"c\u0061rt_info"}', "cart_info", None]
    raw = spark.createDataFrame([(0, i, None, text) for i, text in enumerate(texts)], TOPIC_SCHEMA)
    assert sorted(r.topic_offset for r in naming(raw, "cart_info").collect()) == [0, 2, 3]
    plan = business_changes(spark, f"{data_root}/sf0.001", "cart_info")._jdf.queryExecution().optimizedPlan().toString()
    assert "Contains(value" in plan.split("parse_json")[-1]


def test_escaped_table_names_count(spark):
    value = r'{"database":"shop","table":"c\u0061rt_info","type":"insert","ts":5,"data":{"id":7}}'
    raw = spark.createDataFrame([(0, 1, None, value)], TOPIC_SCHEMA)
    assert [r.table_name for r in parse_changes(naming(raw, "cart_info")).collect()] == ["cart_info"]
