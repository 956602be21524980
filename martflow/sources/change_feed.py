"""Database change feed parsing and quarantine.

The initial load (``db_bootstrap``) and the running feed (``db_changes``) form one topic. A valid
message is a JSON object with text ``database``, ``table`` and ``type``, ``ts`` as an integer or digit text
(epoch seconds), ``data`` an object (may be empty) and ``old`` an object, JSON null or absent.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.functions.time import instant_of_seconds
from martflow.sources.topics import MESSAGE_ID, one_per_message, read_landed, table_path

CHANGE_TABLES = ("db_bootstrap", "db_changes")
MARKER_TYPES = ("bootstrap-start", "bootstrap-complete")


def read_change_topic(spark, input_dir: str) -> DataFrame:
    """The change topic as landed: initial load and running feed together."""
    return read_landed(spark, *(table_path(input_dir, t) for t in CHANGE_TABLES))


def naming(raw: DataFrame, *tables: str) -> DataFrame:
    """The messages whose text may name one of ``tables``, so that a job parses no others.

    JSON spells a name out or escapes some of it, so texts with a backslash stay.
    """
    return raw.where(reduce(or_, [F.col("value").contains(text) for text in (*tables, "\\")]))


def checked_changes(raw: DataFrame) -> DataFrame:
    """Every landed message, parsed, with ``valid`` telling whether it is a change (copies not removed)."""
    def fields(v: Column) -> Column:
        return F.struct(
            J.holds_one_value(v).alias("single"),
            *[J.text_field(v, f"$[0].{n}").alias(n) for n in ("database", "table", "type")],
            J.integer_field(v, "$[0].ts").alias("ts"),
            *[J.object_map(v, f"$[0].{n}").alias(n) for n in ("data", "old")],
            J.json_type(v, "$[0].old").alias("old_kind"),
            J.number_texts(F.col("value"), {"data": J.TEXT_MAP, "old": J.TEXT_MAP}, J.TOO_LONG).alias("texts"),
        )

    parsed = J.with_parsed(raw.select(*MESSAGE_ID, "arrival_time", "value"), "value", "_v")
    parsed = J.with_parsed(parsed, "_v", "_v", fields)
    found, texts = F.col("_v"), F.col("_v.texts")
    valid = (
        found["single"]
        & J.is_object_text("value")
        & found["database"].isNotNull()
        & found["table"].isNotNull()
        & found["type"].isNotNull()
        & found["ts"].isNotNull()
        & found["data"].isNotNull()
        & (found["old_kind"].isNull() | (found["old_kind"] == "VOID") | found["old"].isNotNull())
    )
    return parsed.select(
        *MESSAGE_ID,
        "arrival_time",
        "value",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        found["database"].alias("database"),
        found["table"].alias("table_name"),
        found["type"].alias("type"),
        found["ts"].alias("ts"),
        J.as_written(found["data"], texts["data"]).alias("data"),
        J.as_written(found["old"], texts["old"]).alias("old"),
    )


def parse_changes(raw: DataFrame) -> DataFrame:
    """Typed change rows of the valid messages, with ``event_time`` (``ts`` as a UTC instant).

    Copies are not removed here: narrow the rows to what a job needs (filter by table, project the
    cells), then apply ``one_per_message`` so the de-duplication shuffle moves as little as possible.
    """
    return valid_changes(checked_changes(raw))


def valid_changes(checked: DataFrame) -> DataFrame:
    """The change rows among ``checked_changes``."""
    return checked.filter("valid").select(
        *MESSAGE_ID,
        "arrival_time",
        "database",
        "table_name",
        "type",
        "ts",
        instant_of_seconds("ts").alias("event_time"),
        "data",
        "old",
    )


def change_rejects(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that are not valid change envelopes, with their raw text."""
    once = one_per_message if dedupe else (lambda d: d)
    return once(checked_changes(raw).filter(~F.col("valid")).select(*MESSAGE_ID, "value"))


def shop_changes(changes: DataFrame, database: str = "shop") -> DataFrame:
    """Changes of one business database."""
    return changes.filter(F.col("database") == database)


def table_changes(changes: DataFrame, table: str, types: tuple[str, ...] | None = None) -> DataFrame:
    """Changes of one table, optionally of some change types only."""
    cond = F.col("table_name") == table
    if types:
        cond = cond & F.col("type").isin(*types)
    return changes.filter(cond)
