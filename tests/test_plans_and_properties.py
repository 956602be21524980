"""Whole-job properties: plans stay in the JVM without all-pairs joins, and amount deltas add up."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.cli import BATCH_JOBS
from martflow.plans import trade_jobs as TJ

SLOW_OR_QUADRATIC = ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_batch_plan_has_no_python_udf_or_all_pairs_join(spark, data_root, name):
    plan = BATCH_JOBS[name](spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not [p for p in SLOW_OR_QUADRATIC if p in plan]


def test_amount_deltas_add_up_to_latest_version(spark, data_root):
    path = f"{data_root}/sf0.01"
    sums = TJ.order_detail_amount_deltas(spark, path).groupBy("id").agg(
        F.sum("total_delta").alias("t"), F.sum("activity_delta").alias("a"), F.sum("coupon_delta").alias("c"),
        F.sum("original_delta").alias("o"),
    )
    latest = TJ.order_detail_facts(spark, path)
    zero = Decimal("0")
    got = {r.id: (r.t, r.a, r.c, r.o) for r in sums.collect()}
    for r in latest.collect():
        want = (
            r.split_total_amount or zero, r.split_activity_amount or zero, r.split_coupon_amount or zero,
            (r.order_price or zero) * (r.sku_num or 0),
        )
        assert got[r.id] == want, r.id
    assert set(got) == {r.id for r in latest.collect()}
