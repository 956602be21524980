"""Corpus jobs over a folder of landed tables, each a function of (spark, folder)."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.decontaminate import benchmark_matches
from martflow.llm.fill_in_middle import fill_in_middle, restored
from martflow.llm.fingerprints import edit_check
from martflow.llm.line_dedup import repeated_lines
from martflow.llm.near_duplicates import near_duplicates
from martflow.llm.pairwise_quality import learned_ranking, quality_score
from martflow.llm.pseudonyms import pseudonymized
from martflow.llm.quality_rules import quality_verdicts
from martflow.llm.ranked_search import ranked
from martflow.llm.sharding import sharded
from martflow.llm.source_mix import mixed
from martflow.llm.suffix_tree import text_scores
from martflow.llm.toxicity import learned, toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near copies it belongs to, by shingles of four words."""
    found = near_duplicates(documents(spark, folder), shingle_words=4, percent=80)
    return found.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is an outlier of its language and source."""
    return quality_verdicts(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of 150% of the corpus takes of every document, sources weighing 5, 2, 1."""
    return mixed(documents(spark, folder)).drop("text_hash")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard if there were 17."""
    return sharded(documents(spark, folder), 16)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms.

    The key is the session's ``spark.martflow.pseudonymKey``. A session without one gets a random key in
    that setting; who wants to turn pseudonyms back later has to keep it.
    """
    key = spark.conf.get("spark.martflow.pseudonymKey", None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set("spark.martflow.pseudonymKey", key)
    return pseudonymized(documents(spark, folder), key)


def taught(spark: SparkSession, folder: str, label: str, sample: int = 20_000) -> DataFrame:
    """Texts with their label, without the third of the documents that is held out.

    About ``sample`` labels are used, taken by a hash of the id, so they may be broadcast.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label).where(~held_out(3))
    share = min(1.0, sample / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return documents(spark, folder).select("doc_id", "text").join(F.broadcast(labels), "doc_id").drop("doc_id")


def held_out(parts: int) -> Column:
    """Whether a document is in the part that models never learn from; rows without a doc_id are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 1, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by its nearest labelled examples."""
    score = toxicity(F.col("text"), learned(taught(spark, folder, "toxic")))
    scored = documents(spark, folder).select("doc_id", held_out(3).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the place of its best window."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = documents(spark, folder).select("doc_id", F.explode(benchmark_matches(F.col("text"), benchmark)).alias("m"))
    return found.select("doc_id", "m.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by a ranking learned from labelled pairs."""
    score = quality_score(F.col("text"), learned_ranking(taught(spark, folder, "quality")))
    scored = documents(spark, folder).select("doc_id", held_out(3).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the corpus that repeats an earlier one or is one word apart from it."""
    return repeated_lines(documents(spark, folder))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by a suffix tree of the four fifths that are not held out."""
    scores = text_scores(documents(spark, folder), ~held_out(5))
    return scores.select("doc_id", held_out(5).alias("held_out"), *scores.columns[1:])


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with digests of its output and of the text restored from it."""
    made = fill_in_middle(documents(spark, folder).select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to those of an edited text and of the next document."""
    digits = {c: F.lpad(F.lower(F.hex(c)), 16, "0") for c in ("fingerprint", "edited_fingerprint")}
    return edit_check(documents(spark, folder)).withColumns(digits)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
