"""Behaviour reports against their reference SQL, and device verdicts on a small log made up for the test."""

import json

import pytest

from martflow.plans import behaviour_jobs as J
from martflow.plans import report_sql as S
from tests.compare import assert_same, duck

CASES = {"display_open_rates": S.DISPLAY_OPEN_RATES_SQL, "user_profiles": S.USER_PROFILES_SQL}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    assert assert_same(getattr(J, name)(spark, path), duck(path), CASES[name]) > 0


def test_programs_among_devices(spark, tmp_path):
    views = [(f"m{i}", 1_000 * i) for i in range(9)]
    views += [("fast", 100 * i) for i in range(40)]
    views += [("sleepless", 3_600_000 * i) for i in range(22)]
    views += [("person", 60_000 * i) for i in range(300)] + [("traveller", 3_600_000 * i + 40_000_000) for i in range(22)]
    rows = [(0, i, json.dumps({"common": {"mid": mid}, "page": {"page_id": "home"}, "ts": ts})) for i, (mid, ts) in enumerate(views)]
    log = spark.createDataFrame(rows + rows[:50], "topic_partition int, topic_offset bigint, value string")
    log.selectExpr("*", "timestamp_seconds(topic_offset) as arrival_time").write.parquet(f"{tmp_path}/app_log.parquet")
    got = {r.mid: r for r in J.automated_devices(spark, str(tmp_path)).collect()}
    assert {m: r.reasons for m, r in got.items()} == {"fast": ["fast"], "sleepless": ["sleepless"]}
    assert got["fast"].page_views == 40 and got["sleepless"].most_hours_a_day == 22
    busy = J.automated_devices(spark, str(tmp_path), least_views=200).where("mid = 'person'").first()
    assert busy.reasons == ["busy"] and busy.signed_in_views == 0
