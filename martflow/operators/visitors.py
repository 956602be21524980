"""Per-key "first of the day" flags.

Each flag compares a row's UTC date with the date of the previous row of the same key in arrival
order, so a key seen on days 2, 1, 2 counts three times: the state is the last date, not the set of
dates seen. The previous date comes from the skew-safe ``previous_value``.

For logins and cart additions the rule is stated over *kept* rows ("differs from the last kept
row"), but a row that is not kept has the same date as the last kept one, so the last kept date is
always the date of the previous row; the plain previous-row comparison gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.time import MS_PER_DAY, midnight_ms
from martflow.operators.ordering import DEFAULT_BUCKET_SECONDS, previous_value
from martflow.sources.topics import arrival_order

RETURN_GAP_MS = 7 * MS_PER_DAY  # a login more than seven days after the last login day is a return


def first_of_day(
    df: DataFrame, keys: list[str], day: Column, out: str = "first_of_day", bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Add ``out`` (1/0): the row's date differs from the previous row of its key, or it has none.

    Also adds ``prev_day``, the previous row's date (null for a key's first row).
    """
    df = df.withColumn("_day", day)
    df = previous_value(df, keys, arrival_order(), "_day", "prev_day", bucket_seconds)
    flag = F.when(F.col("prev_day").isNull() | (F.col("prev_day") != F.col("_day")), 1).otherwise(0)
    return df.withColumn(out, flag.cast("bigint")).drop("_day")


def login_flags(logins: DataFrame, ts_ms: str = "ts", day: Column | None = None) -> DataFrame:
    """Keep each key's first login of a day; ``back`` = 1 when it comes more than seven days after
    midnight UTC of the previous login day. Expects a ``uid`` key column and ``login_date``."""
    df = first_of_day(logins, ["uid"], F.col("login_date") if day is None else day, "uu")
    back = F.col("prev_day").isNotNull() & (F.col(ts_ms) > midnight_ms("prev_day") + F.lit(RETURN_GAP_MS))
    return df.filter(F.col("uu") == 1).withColumn("back", F.when(back, 1).otherwise(0).cast("bigint"))
