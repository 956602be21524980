"""Prepares a document corpus for training: each stage works on what the one before it kept.

``run(spark, folder)`` applies the stages to ``documents`` of a folder of landed tables. All stages take null ids,
texts and sources, repeated rows, columns of any name and an empty table. Null and empty texts pass all filters; the mix
takes no words of them, so it leaves them out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.decontaminate import benchmark_matches
from martflow.llm.jobs import documents, taught
from martflow.llm.near_duplicates import one_of_each
from martflow.llm.sharding import shard_of
from martflow.llm.sharing import checkpoint_folder
from martflow.llm.source_mix import repeated_by_mix
from martflow.llm.toxicity import learned, toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled examples don't call them toxic."""
    return docs.where(toxicity(F.col("text"), learned(taught(spark, folder, "toxic"))) < 0.7)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the smallest id, null last. Texts without words all stay."""
    return one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return docs.where(F.size(benchmark_matches(F.col("text"), benchmark)) == 0)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; rows without a source are a source of their own."""
    return repeated_by_mix(docs)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their ``shard``, 0 to 15, in place of any such column. Equal ids share a shard, nulls too."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), 16))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mix", mixed_by_source),
    ("shards", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus. Each stage's documents are written to the shared checkpoint folder."""
    docs = documents(spark, folder)
    place = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        written = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
