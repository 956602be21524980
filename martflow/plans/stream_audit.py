"""Audit of the streaming summaries: how many input rows each one drops as late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.lateness import mark_late
from martflow.plans import log_jobs, trade_jobs


def late_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per streaming summary job, the number of its input rows that the lateness rule drops."""
    inputs = {**log_jobs.stream_inputs(spark, input_dir), **trade_jobs.stream_inputs(spark, input_dir)}
    counts = [
        mark_late(rows).agg(F.sum(F.col("late").cast("bigint")).alias("late_rows")).select(
            F.lit(job).alias("job"), F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows")
        )
        for job, rows in inputs.items()
    ]
    return reduce(DataFrame.unionByName, counts)
