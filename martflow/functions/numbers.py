"""Typed readings of text cells: money and counts. Bad or absent values read as null, never fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"
TOTAL = "decimal(38,2)"


def money(text: Column) -> Column:
    """Amount with two decimals, null when the text is not a number."""
    return text.try_cast(MONEY)


def count(text: Column) -> Column:
    """Whole count, null when the text is not an integer."""
    return text.try_cast("bigint")


def zero_if_null(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0).cast(MONEY))
