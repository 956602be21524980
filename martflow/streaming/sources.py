"""Streaming sources of landed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources.topics import TOPIC_SCHEMA


def landed_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A folder (or glob) of landed topic files, oldest first, a few files per micro-batch."""
    return (
        spark.readStream.schema(TOPIC_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic from the earliest offset, in the landed-topic shape (null values kept).

    The stream stops when Kafka has deleted messages that it has not read yet; the option
    ``failOnDataLoss="false"`` lets it go on without them.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"),
    )
