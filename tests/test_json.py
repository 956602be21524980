"""Parsing of message texts: what is carried from step to step, and which numbers keep their text."""

from pyspark.sql import functions as F

from martflow.functions import json as J


def test_parsed_fields_take_the_place_of_the_parsed_message(spark):
    df = J.with_parsed(spark.createDataFrame([('{"a":1}',)], "value string"), "value", "parsed")
    read = J.with_parsed(df, "parsed", "parsed", lambda v: F.try_variant_get(v, "$[0].a", "int"))
    assert read.columns == ["value", "parsed"]
    assert read.first().parsed == 1


def test_numbers_written_freely(spark):
    free = ['{"a":5.00}', '{"a": -5.00}', '{"a":[1,\n 2E3]}', '{"a":{"b":"x","c" : 1e-2}}', '{"a":' + "1" * 38 + "}"]
    plain = ['{"a":5}', '{"a":"5.00"}', '{"a":"Android 13.0","b":-7}', '{"a":[1, 2]}', '{"a":1,"e":2}']
    texts = spark.createDataFrame([(text,) for text in free + plain], "value string")
    found = {r.value for r in texts.where(F.col("value").rlike(J.WRITTEN_FREELY)).collect()}
    assert found == set(free)
