"""Keeping a shared part of a plan shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from pushing filters or pruning columns below this point.

    Jobs branch from one de-duplicated record table (first visits, page views, previous-row
    summaries). If each branch pushes its own filters into the shared part, the branches stop being
    identical and Spark re-parses the raw feed once per branch. Routing the rows through a
    one-row generator keeps the shared part identical, so its shuffle is computed once and reused.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))
