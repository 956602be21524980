"""Event-time summaries: 10-second tumbling windows and daily roll-ups.

Batch windows group on the epoch-aligned window start (a bigint), which Spark aggregates partially
before the shuffle; labels are formatted after aggregation, once per output row. Windows without a
counted row produce nothing because only rows that exist are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.time import WINDOW_MS, window_labels, window_start_ms


def tumbling(
    df: DataFrame, event_ms: Column, keys: list[str], aggs: list[Column], width_ms: int = WINDOW_MS
) -> DataFrame:
    """Aggregate ``aggs`` per window and ``keys``; output ``stt, edt, cur_date, *keys, *aggs``."""
    grouped = df.groupBy(window_start_ms(event_ms, width_ms).alias("_start"), *keys).agg(*aggs)
    names = [a for a in grouped.columns if a not in ("_start", *keys)]
    return grouped.select(*window_labels("_start", width_ms), *keys, *names)


def daily(df: DataFrame, day: Column, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate ``aggs`` per calendar day (named by ``day``'s alias) and ``keys``."""
    return df.groupBy(day, *keys).agg(*aggs)
