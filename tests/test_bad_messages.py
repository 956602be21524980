"""Messages that must not stop a job or pass for valid. All of them are made up for these tests."""

from pyspark.sql import functions as F

from martflow.functions.time import utc_date_of_ms
from martflow.sources.app_log import log_rejects, parse_app_log
from martflow.sources.change_feed import change_rejects, parse_changes

CHANGE = '{"database":"shop","table":"cart_info","type":"insert","ts":%s,"data":{"id":1}}'
RECORD = '{"common":{"mid":"m"},"page":{"page_id":"home"},"ts":%s}'


def landed(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, value string")
    return df.withColumn("arrival_time", F.timestamp_seconds(F.lit(1_778_000_000)))


def test_change_time_out_of_range_is_null(spark):
    got = parse_changes(landed(spark, [CHANGE % 1_778_000_000, CHANGE % 1_778_000_000_000_000])).collect()
    assert sorted(r.event_time is None for r in got) == [False, True]


def test_log_date_out_of_range_is_null(spark):
    valid = parse_app_log(landed(spark, [RECORD % 1_778_000_000_000, RECORD % (2**62)]))
    got = valid.select(utc_date_of_ms("ts").isNull().alias("none")).collect()
    assert sorted(r.none for r in got) == [False, True]


def test_text_that_is_not_json_is_rejected(spark):
    single = (RECORD % 1).replace('"', "'")
    assert log_rejects(parse_app_log(landed(spark, [single, RECORD % 1 + " tail", RECORD % 1]))).count() == 2
    assert change_rejects(landed(spark, [CHANGE % 1 + " tail", CHANGE % 1 + " \n"])).count() == 1


def test_two_values_in_one_message_are_rejected(spark):
    texts = ["%s%s", "%s,%s", "%s %s", "%s] %s"]
    assert log_rejects(parse_app_log(landed(spark, [t % (RECORD % 1, RECORD % 2) for t in texts]))).count() == 4
    assert change_rejects(landed(spark, [t % (CHANGE % 1, CHANGE % 2) for t in texts])).count() == 4


def test_numbers_keep_their_text(spark):
    record = (
        '{"common":{"mid":"m","vc":"5.0"},"page":{"during_time":5.00,"item":"a \\" 7.0","in":{"x":5.0}},"ts":1,"err":{"error_code":1e3},'
        '"displays":[{"item":2.50},{"item":null}]}'
    )
    row = parse_app_log(landed(spark, [record])).first()
    assert row.reason is None and row.common["vc"] == "5.0" and row.err["error_code"] == "1e3"
    assert row.page == {"during_time": "5.00", "item": 'a " 7.0', "in": '{"x":5}'}  # inside other values only the value stays
    assert [d["item"] for d in row.displays] == ["2.50", None]
    for bad in ('"mid":7.0', '"mid":7'):
        assert parse_app_log(landed(spark, [record.replace('"mid":"m"', bad)])).first().reason == "no_mid"
    assert parse_app_log(landed(spark, [record.replace('"ts":1', '"ts":1.5')])).first().reason == "no_ts"
    long = "9" * 50
    data = parse_changes(landed(spark, [CHANGE.replace('"id":1', f'"id":{long},"price":19.90,"name":"{long}"') % 1])).first().data
    assert data["id"] == data["name"] == long and float(data["price"]) == 19.9
