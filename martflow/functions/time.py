"""Time expressions that do not depend on the session time zone.

Event times in the feeds are epoch milliseconds (behaviour log) or epoch seconds (change feed), and
every reported date or datetime is UTC wall time. These helpers work on the epoch numbers directly,
so results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
LAST_SECOND = 253_402_300_799  # 9999-12-31 23:59:59
WINDOW_MS = 10_000  # width of the summary windows


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_of_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value; null when it is beyond the range of dates."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).try_cast("int"))


def utc_date_of_seconds(sec: Column | str) -> Column:
    """UTC calendar date of an epoch-second value."""
    return F.date_from_unix_date(F.floor(_col(sec) / 86_400).try_cast("int"))


def instant_of_seconds(sec: Column | str) -> Column:
    """The instant of an epoch-second value; null when it is outside the years 1 to 9999."""
    return F.when(_col(sec).between(-62_135_596_800, LAST_SECOND), F.timestamp_seconds(_col(sec)))


def midnight_ms(day: Column | str) -> Column:
    """Epoch milliseconds of 00:00 UTC on a date."""
    return F.unix_date(_col(day)).cast("bigint") * MS_PER_DAY


def utc_text_of_ms(ms: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' UTC text of an epoch-millisecond value (milliseconds dropped)."""
    ms = _col(ms)
    secs_of_day = F.pmod(F.floor(ms / 1000), 86_400)
    hh = F.lpad(F.floor(secs_of_day / 3600).cast("string"), 2, "0")
    mi = F.lpad(F.floor(F.pmod(secs_of_day, 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs_of_day, 60).cast("string"), 2, "0")
    return F.concat(utc_date_of_ms(ms).cast("string"), F.lit(" "), hh, F.lit(":"), mi, F.lit(":"), ss)


def window_start_ms(ms: Column | str, width_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``; windows are [start, start + width)."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(width_ms))


def window_labels(start_ms: Column | str, width_ms: int = WINDOW_MS) -> list[Column]:
    """``stt``, ``edt`` and ``cur_date`` of a window given its start in epoch milliseconds."""
    start_ms = _col(start_ms)
    return [
        utc_text_of_ms(start_ms).alias("stt"),
        utc_text_of_ms(start_ms + F.lit(width_ms)).alias("edt"),
        utc_date_of_ms(start_ms).cast("string").alias("cur_date"),
    ]


def parse_utc_datetime_seconds(text: Column | str) -> Column:
    """Epoch seconds of a 'yyyy-MM-dd HH:mm:ss' UTC text; null when the text does not match."""
    instant = F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.unix_seconds(instant)
