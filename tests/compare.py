"""Row-multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["app_log", "db_bootstrap", "db_changes", "dim_rules", "fact_rules", "rule_changes", "segment_words"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _cell(v):
    """Map cells hold JSON numbers as text of their decimal value; compare those by value."""
    if isinstance(v, str) and _NUMBER.fullmatch(v):
        return ("dec", Decimal(v).normalize())
    return v


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("num", round(v, 9))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    got_cols = [c for c in rel.columns]
    idx = [got_cols.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> int:
    columns = df.columns
    ours = rows_of_spark(df)
    ref = rows_of_sql(con, sql, columns)
    missing = ref - ours
    extra = ours - ref
    assert not missing and not extra, (
        f"{sum(missing.values())} reference rows missing, {sum(extra.values())} unexpected rows; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return sum(ours.values())
