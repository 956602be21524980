"""Per-key ordering operators against a sequential model on random input."""

import datetime as dt
import random

import pytest

from martflow.operators.ordering import first_by_key, latest_by_key, previous_value
from martflow.sources.topics import arrival_order

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _random_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", "c", None])  # one key holds most rows
        arrival = T0 + dt.timedelta(seconds=rnd.randint(0, 300), microseconds=rnd.randint(0, 3))
        rows.append((key, arrival, rnd.randint(0, 2), i, rnd.randint(0, 4)))
    return rows


def _model_previous(rows):
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[3]))
    last, out = {}, {}
    for key, _, part, off, value in ordered:
        out[(part, off)] = last.get(key)
        last[key] = value
    return out


@pytest.mark.parametrize("bucket_seconds", [1, 7, 600])
@pytest.mark.parametrize("seed", [1, 2])
def test_previous_value_matches_sequential_model(spark, seed, bucket_seconds):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, "k string, arrival_time timestamp, topic_partition int, topic_offset bigint, v int")
    got = previous_value(df, ["k"], arrival_order(), "v", "prev", bucket_seconds)
    result = {(r.topic_partition, r.topic_offset): r.prev for r in got.collect()}
    assert result == _model_previous(rows)


def test_first_and_latest_by_key(spark):
    rows = _random_rows(3)
    df = spark.createDataFrame(rows, "k string, arrival_time timestamp, topic_partition int, topic_offset bigint, v int")
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[3]))
    first, last = {}, {}
    for key, _, _, _, value in ordered:
        first.setdefault(key, value)
        last[key] = value
    got_first = {r.k: r.v for r in first_by_key(df, ["k"], arrival_order(), ["v"]).collect()}
    got_last = {r.k: r.v for r in latest_by_key(df, ["k"], arrival_order(), ["v"]).collect()}
    assert got_first == first and got_last == last
