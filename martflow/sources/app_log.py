"""Behaviour-log parsing and quarantine.

A record is valid when its value parses as a JSON object holding an object ``page`` or ``start``, a
non-empty text ``common.mid`` and ``ts`` as an integer or digit text (epoch milliseconds). Every other
message is quarantined with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.sources.topics import MESSAGE_ID, one_per_message

REJECT_REASONS = ("null", "not_json", "no_page_or_start", "no_mid", "no_ts")


CORE_SECTIONS = ["common", "page", "start", "ts"]
OPTIONAL_SECTIONS = ["err", "displays", "actions"]


def parse_app_log(raw: DataFrame, extra_sections: list[str] | None = None) -> DataFrame:
    """Parse every landed behaviour-log row (copies not removed).

    Output: message ids, ``arrival_time``, ``value``, ``reason`` (null for valid records), the parsed
    sections ``common``, ``page``, ``start`` (text maps), ``mid`` and ``ts`` (bigint, epoch ms), plus any
    of ``err`` (text map), ``displays`` and ``actions`` (arrays of text maps) named in
    ``extra_sections`` (all three by default). Only the sections a job names are built.
    """
    extra = OPTIONAL_SECTIONS if extra_sections is None else list(extra_sections)
    names = CORE_SECTIONS + extra
    kinds = {n: f"array<{J.TEXT_MAP}>" if n in ("displays", "actions") else J.TEXT_MAP for n in names if n != "ts"}

    def read(value: Column) -> Column:
        return F.struct(J.sections(value, names).alias("found"), J.number_texts(value, kinds, J.WRITTEN_FREELY).alias("texts"))

    def fields(parsed: Column) -> Column:
        r = J.one_record(parsed["found"])
        return F.struct(
            r.isNull().alias("malformed"),
            parsed["texts"].alias("texts"),
            J.text_field(r["common"], "$.mid").alias("mid"),
            J.integer_field(r["ts"], "$").alias("ts"),
            *[(J.object_map if kind == J.TEXT_MAP else J.object_array)(r[n], "$").alias(n) for n, kind in kinds.items()],
        )

    parsed = J.with_parsed(raw.select(*MESSAGE_ID, "arrival_time", "value"), "value", "_r", read)
    parsed = J.with_parsed(parsed, "_r", "_r", fields)
    found, texts = F.col("_r"), F.col("_r.texts")
    mid, ts = found["mid"], found["ts"]
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(found["malformed"] | ~J.is_object_text("value"), F.lit("not_json"))
        .when(found["page"].isNull() & found["start"].isNull(), F.lit("no_page_or_start"))
        .when(mid.isNull() | (mid == ""), F.lit("no_mid"))
        .when(ts.isNull(), F.lit("no_ts"))
    )

    def written(name: str) -> Column:
        if kinds[name] == J.TEXT_MAP:
            return J.as_written(found[name], texts[name])
        return F.when(texts[name].isNull(), found[name]).otherwise(
            F.transform(found[name], lambda item, i: J.as_written(item, F.get(texts[name], i)))
        )

    return parsed.select(
        *MESSAGE_ID,
        "arrival_time",
        "value",
        reason.alias("reason"),
        *[written(n).alias(n) for n in kinds],
        mid.alias("mid"),
        ts.alias("ts"),
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    """Valid records (copies not yet removed; project, then apply ``one_per_message``)."""
    return parsed.filter(F.col("reason").isNull()).drop("value", "reason")


def log_rejects(parsed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Quarantined messages with their raw text and first failing reason, one per message."""
    once = one_per_message if dedupe else (lambda d: d)
    return once(
        parsed.filter(F.col("reason").isNotNull()).select(*MESSAGE_ID, "value", "reason")
    )
