"""Small landed tables built by tests."""

from __future__ import annotations

import datetime as dt
import json

from martflow.sources.rules import RULE_CHANGE_SCHEMA
from martflow.sources.topics import TOPIC_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)  # day D1
DIM_RULES = "source_table string, sink_table string, sink_columns string, sink_family string, sink_row_key string"
FACT_RULES = "source_table string, source_type string, sink_table string, sink_columns string"


def ms(day: int, hh: int = 12, mm: int = 0, ss: float = 0.0) -> int:
    """Epoch milliseconds on day ``day`` (1 = 2024-01-01) at a UTC time of day."""
    t = T0 + dt.timedelta(days=day - 1, hours=hh, minutes=mm, seconds=ss)
    return int(round(t.timestamp() * 1000))


def log_record(mid, day_ms, is_new="0", uid=None, page=None, start=None, **extra) -> str:
    common = {"mid": mid, "is_new": is_new, "vc": "v1", "ch": "web", "ar": "1"}
    if uid is not None:
        common["uid"] = uid
    rec = {"common": common, "ts": day_ms}
    if start is not None:
        rec["start"] = start
    else:
        rec["page"] = page or {"page_id": "home"}
    rec.update(extra)
    return json.dumps(rec, ensure_ascii=False)


def change(table, type_, ts_s, data, old=None, database="shop") -> str:
    env = {"database": database, "table": table, "type": type_, "ts": ts_s, "data": data}
    if old is not None:
        env["old"] = old
    return json.dumps(env)


def write_inputs(spark, folder, app_log=(), changes=(), bootstrap=(), dim_rules=(), fact_rules=(),
                 rule_changes=(), words=()):
    """Write the seven input tables; topic rows are values in arrival order, a second apart."""

    def topic(values, start_offset=0):
        rows = [(0, start_offset + i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, TOPIC_SCHEMA)

    topic(app_log).write.parquet(f"{folder}/app_log.parquet")
    topic(bootstrap).write.parquet(f"{folder}/db_bootstrap.parquet")
    topic(changes, start_offset=10_000).write.parquet(f"{folder}/db_changes.parquet")
    spark.createDataFrame(list(dim_rules), DIM_RULES).write.parquet(f"{folder}/dim_rules.parquet")
    spark.createDataFrame(list(fact_rules), FACT_RULES).write.parquet(f"{folder}/fact_rules.parquet")
    spark.createDataFrame(list(rule_changes), RULE_CHANGE_SCHEMA).write.parquet(f"{folder}/rule_changes.parquet")
    spark.createDataFrame([(w,) for w in words], "word string").write.parquet(f"{folder}/segment_words.parquet")
    return folder
