"""Landed topics.

A landed topic is a table of ``(topic_partition, topic_offset, arrival_time, value)``. A message is one
``(topic_partition, topic_offset)``: a landing batch stored twice gives identical copies, which count
once, while the same value sent again at a new offset is a separate message. Arrival order is
``(arrival_time, topic_partition, topic_offset)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = "topic_partition int, topic_offset bigint, arrival_time timestamp, value string"
MESSAGE_ID = ["topic_partition", "topic_offset"]


def table_path(input_dir: str, name: str) -> str:
    """Location of a landed table inside an input folder."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, *paths: str) -> DataFrame:
    """Union of landed topic tables under the fixed topic schema (copies not yet removed).

    Landed topics at scale consist of many files and row groups, which Spark reads in parallel.
    When the input yields fewer splits than the session's parallelism (a few large row groups),
    the rows are spread by message id first, so parsing -- the costliest step -- uses every core.
    (Round-robin spreading would sort each split as a whole, in one task's memory.)
    """
    frames = [spark.read.schema(TOPIC_SCHEMA).parquet(p) for p in paths]
    df = reduce(DataFrame.unionByName, frames)
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        df = df.repartition(target, *MESSAGE_ID)
    return df


def arrival_order() -> Column:
    """Sortable arrival position of a message; usable in ``min_by``/``max_by`` and window ordering."""
    return F.struct("arrival_time", "topic_partition", "topic_offset")


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def raw_once(raw: DataFrame) -> DataFrame:
    """Keep one row per message of a raw topic.

    For jobs that keep whole parsed messages: the raw text is much narrower than the parsed maps, so removing
    copies before parsing moves and sorts less.
    """
    return raw.repartition(*MESSAGE_ID).dropDuplicates(MESSAGE_ID)


def one_per_message(df: DataFrame) -> DataFrame:
    """Keep one row per message id.

    Call this after projecting the columns a job needs: the de-duplication shuffle then moves
    narrow rows instead of raw message text. Message ids are spread evenly, so it is not skewed.

    Copies of a message are identical in every column, so when the columns can be grouped (no maps)
    ``distinct`` keeps one row per message: it runs as a hash aggregation with map-side combining,
    and because its grouping columns cannot be pruned, every branch of a job that starts from the
    same records shares one parse and one shuffle.
    """
    if any(_has_map(f.dataType) for f in df.schema.fields):
        return df.repartition(*MESSAGE_ID).dropDuplicates(MESSAGE_ID)
    return df.distinct()
