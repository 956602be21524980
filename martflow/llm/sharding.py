"""Stable shards for documents by jump consistent hashing.

A document's shard follows from its id and the number of shards alone, without a table of ranges.
One more shard takes its fair share from each of the others, and no document moves between those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from martflow.llm.sharing import running_total


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: the last place its own random sequence of jumps lands below ``shards``."""
    keys = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    while (inside := np.flatnonzero(ahead < shards)).size:
        shard[inside] = ahead[inside]
        keys[inside] = keys[inside] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (keys[inside] >> np.uint64(33)).astype(np.float64) + 1
        ahead[inside] = ((shard[inside] + 1) * (2.0**31 / draw)).astype(np.int64)
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a column of any type; nulls share one shard."""

    @F.arrow_udf(IntegerType())
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(zero_copy_only=False).view(np.uint64), shards))

    return place(F.xxhash64(key))


def sharded(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Size, checksum, shard and slot of every row of ``docs`` (doc_id, text).

    ``slot`` numbers a shard's rows from 0 without gaps, in an order that does not follow the ids.
    ``grown_shard`` is the shard once one more is added. A null text counts as empty. Rows that repeat
    a doc_id share its shard and have slots of their own. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"), F.lit(1).cast("long").alias("one"),
    )
    slots = running_total(rows, "shard", F.xxhash64(F.lit("slot"), "doc_id"), "one", "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
