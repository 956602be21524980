"""Reading topics: copies of messages are removed, and fields are read, without needless work."""

from pyspark.sql import functions as F

from martflow.plans.log_jobs import log_split
from martflow.sources.app_log import parse_app_log
from martflow.sources.topics import one_per_message, read_landed


def _messages(spark):
    return spark.range(20).select(
        F.expr("cast(id div 2 % 2 as int)").alias("topic_partition"), F.expr("id div 2").alias("topic_offset"), F.timestamp_seconds("id").alias("arrival_time"),
        F.lit('{"common":{"mid":"m"},"page":{"page_id":"home"},"ts":1}').alias("value"),
    )


def test_rows_with_maps_are_not_sorted_before_the_shuffle(spark):
    rows = _messages(spark).select("topic_partition", "topic_offset", F.create_map(F.lit("a"), F.lit("b")).alias("data"))
    once = one_per_message(rows)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert once.count() == 10
    assert "Sort" not in plan[plan.rindex("Exchange"):]
    assert plan.count("Exchange") == 1


def test_log_fields_are_read_once(spark):
    parsed = parse_app_log(_messages(spark), [])
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("variant_get") <= 10
    assert parsed.where("reason is null and page['page_id'] = 'home'").count() == 20


def test_a_topic_of_few_splits_is_spread_without_sorting_them(spark, tmp_path):
    _messages(spark).coalesce(1).write.parquet(f"{tmp_path}/topic")
    rows = read_landed(spark, f"{tmp_path}/topic")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(topic_partition" in plan and "RoundRobin" not in plan
    assert rows.count() == 20


def test_copies_are_removed_before_whole_messages_are_parsed(spark, tmp_path):
    _messages(spark).withColumn("arrival_time", F.timestamp_seconds("topic_offset")).write.parquet(f"{tmp_path}/app_log.parquet")
    pages = log_split(spark, str(tmp_path))["page"]
    assert pages.count() == 10
    plan = log_split(spark, str(tmp_path))["err"]._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Exchange hashpartitioning(topic_partition")
