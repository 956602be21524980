"""Tables that a stream keeps: every micro-batch changes them as a whole, and only once.

A table is a folder of Parquet parts and a log of commits. A commit names the parts that make up the
table after its micro-batch. Parts are never changed, so readers see one state of the table, and a
micro-batch that is run again after a failure finds the state that it started from. Parts that the last
two commits don't name are removed, as far as this run wrote them; those of earlier runs stay.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.sources.topics import one_per_message

COMMIT_SCHEMA = "batch_id bigint, parts map<string,string>, note string"
BUCKET = "_bucket"


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table, which needs no Python worker."""
    return spark.range(0, 0, 1, 1).select(F.lit(None).cast(f"struct<{schema}>").alias("row")).select("row.*")


class CommitLog:
    """The parts of a table after each micro-batch, by name: the folder that holds each of them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.commits: dict[int, tuple[dict[str, str], str | None]] = {}
        self.written: list[str] = []
        try:
            rows = spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/*.json").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []  # no commit yet
        for row in rows:
            self.commits[row.batch_id] = (row.parts or {}, row.note)

    def before(self, batch_id: int | None = None) -> tuple[dict[str, str], str | None]:
        """Parts and note of the last commit, or of the last one before a micro-batch."""
        known = [b for b in self.commits if batch_id is None or b < batch_id]
        return self.commits[max(known)] if known else ({}, None)

    def new_folder(self, batch_id: int) -> str:
        self.written.append(f"{self.root}/{batch_id:012d}-{uuid.uuid4().hex[:8]}")
        return self.written[-1]

    def _file(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def add(self, batch_id: int, parts: dict[str, str], note: str | None = None) -> None:
        name = f"{self.root}/_commits/{batch_id:012d}"
        files, unfinished = self._file(f"{name}-{uuid.uuid4().hex[:8]}.tmp")
        stream = files.create(unfinished)
        stream.write(bytearray(json.dumps({"batch_id": batch_id, "parts": parts, "note": note}).encode()))
        stream.close()
        if not files.rename(unfinished, self._file(f"{name}.json")[1]):
            raise RuntimeError(f"micro-batch {batch_id} of {self.root} is committed already")
        self.commits[batch_id] = (parts, note)

    def remove_unused(self) -> None:
        """Remove the folders of this run that neither of the last two commits names."""
        last = sorted(self.commits)[-2:]
        used = {folder for batch_id in last for folder in self.commits[batch_id][0].values()}
        for folder in [f for f in self.written if f not in used]:
            files, path = self._file(folder)
            files.delete(path, True)
            self.written.remove(folder)


class KeyedTable:
    """One current row per key, in buckets of keys; a micro-batch rewrites only the buckets that it touches.

    A large bucket is written by several tasks, so the rows of one task don't grow with the table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], buckets: int = 64):
        self.spark, self.schema, self.keys, self.buckets = spark, schema, keys, buckets
        self.log = CommitLog(spark, root)

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def current(self, before: int | None = None, only: list[int] | None = None) -> DataFrame:
        """The rows now or before a micro-batch, of all buckets or of ``only`` some."""
        folders: dict[str, list[int]] = {}
        for bucket, folder in self.log.before(before)[0].items():
            if only is None or int(bucket) in only:
                folders.setdefault(folder, []).append(int(bucket))
        parts = [
            self.spark.read.schema(f"{self.schema}, {BUCKET} int").parquet(folder).where(F.col(BUCKET).isin(held)).drop(BUCKET)
            for folder, held in folders.items()
        ]
        return reduce(DataFrame.unionAll, parts) if parts else no_rows(self.spark, self.schema)

    def buckets_of(self, keys: DataFrame) -> list[int]:
        return [r[0] for r in keys.select(self._bucket()).distinct().collect()]

    def rows_of(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """The stored rows that have one of ``keys``; other buckets are not read."""
        return self.current(before, self.buckets_of(keys)).join(keys.select(*self.keys).distinct(), self.keys, "left_semi")

    def rewrite(
        self, batch_id: int, touched: DataFrame | None, fold: Callable[[DataFrame], DataFrame], note: str | None = None
    ) -> None:
        """Put ``fold(stored rows)`` in place of the stored rows that share a bucket with a key in ``touched``.

        Without ``touched`` all rows are replaced. Does nothing if the micro-batch is committed already.
        """
        if batch_id in self.log.commits:
            return
        if touched is None:
            chosen = list(range(self.buckets))
        else:
            chosen = self.buckets_of(touched)
        parts = dict(self.log.before(batch_id)[0])
        if chosen:
            folder = self.log.new_folder(batch_id)
            rows = fold(self.current(batch_id, chosen)).withColumn(BUCKET, self._bucket())
            rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
            parts |= {str(bucket): folder for bucket in chosen}
        self.log.add(batch_id, parts, note)
        self.log.remove_unused()


class AppendedTable:
    """Rows that stay as they were written, one part for each micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.schema = spark, schema
        self.log = CommitLog(spark, root)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Add rows, unless the micro-batch is committed already."""
        if batch_id not in self.log.commits:
            folder = self.log.new_folder(batch_id)
            rows.write.parquet(folder)
            self.log.add(batch_id, {"rows": folder})

    def current(self) -> DataFrame:
        folders = [parts["rows"] for parts, _ in self.log.commits.values()]
        if not folders:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


class SeenMessages:
    """Which messages of a topic a stream has taken in: one bit for each offset, so a copy is known however late it lands."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(
            spark, root, "topic_partition int, block bigint, bits binary", ["topic_partition", "block"]
        )

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows (one per message) whose message is new in this micro-batch; they count as seen from then on."""
        block, bit = F.bitmap_bucket_number("topic_offset"), F.bitmap_bit_position("topic_offset")
        placed = rows.withColumns({"block": block, "_bit": bit})
        own = placed.groupBy("topic_partition", "block").agg(F.bitmap_construct_agg("_bit").alias("bits"))

        def fold(stored: DataFrame) -> DataFrame:
            return stored.unionByName(own).groupBy("topic_partition", "block").agg(F.bitmap_or_agg("bits").alias("bits"))

        self.table.rewrite(batch_id, own, fold)
        known = placed.join(self.table.current(batch_id), ["topic_partition", "block"], "left")
        byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        seen = F.coalesce(F.call_function("getbit", byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
        return known.where(~seen).select(*rows.columns)


class FactStream:
    """Facts of a topic, added to a table below ``root`` as messages arrive.

    ``facts`` makes them from a micro-batch of the raw topic. It runs anew each time, so rules and names that
    it reads may change while the stream runs.
    """

    def __init__(self, spark: SparkSession, root: str, facts: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.facts = spark, root.rstrip("/"), facts
        self.seen = SeenMessages(spark, f"{self.root}/_messages")
        self.table: AppendedTable | None = None

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch. One that was taken in before changes nothing."""
        rows = one_per_message(self.facts(batch))
        if self.table is None:
            self.table = AppendedTable(self.spark, f"{self.root}/facts", rows.schema.toDDL())
        rows = rows.persist()
        self.table.append(batch_id, self.seen.unseen(rows, batch_id))
        rows.unpersist()


def run_stream(raw: DataFrame, add: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Give every micro-batch of ``raw`` to ``add``. Start it again with the same folders to resume."""
    writer = raw.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


class ReplacedTable:
    """Rows that every run replaces as a whole, by day for tables with ``partition_by``."""

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None):
        self.spark, self.partition_by = spark, partition_by
        self.log = CommitLog(spark, root)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` and return them as stored."""
        batch_id = max(self.log.commits, default=-1) + 1
        folder = self.log.new_folder(batch_id)
        writer = rows.write.partitionBy(self.partition_by) if self.partition_by else rows.write
        writer.parquet(folder)
        self.log.add(batch_id, {"rows": folder}, rows.schema.toDDL())
        self.log.remove_unused()
        return self.current()

    def current(self) -> DataFrame:
        parts, schema = self.log.before()
        return self.spark.read.schema(schema).parquet(parts["rows"])
