"""Repeated lines, exact or one word apart, by deletion neighbourhoods.

Two lines are one word edit apart (a word inserted, deleted or replaced) just if leaving out the same
word makes them equal, or leaving out one makes the longer equal the shorter. So every line gives
hashed keys of itself without each of its words, and equal keys meet. Only lines whose first or second
half equals that of another line can have such a neighbour, so only those give keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from martflow.llm import texts
from martflow.llm.sharing import stored

STEP = 0xD6E8FEB86659FD93
LINES = "array<struct<line_no:int,line:bigint,halves:array<bigint>>>"


def line_words(column: pa.Array) -> list[list[np.ndarray]]:
    """The word hashes of each line of each text; lines are parted by newlines."""
    found = []
    for part in texts.slices(column):
        data, bounds = texts.buffers(part)
        starts, ends = texts.word_bounds(data, bounds)
        words = texts.spans_hash(data, starts, ends, lower=False)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            cuts = np.concatenate([[a], a + np.flatnonzero(data[a:b] == 10), [b]])
            at = np.searchsorted(starts, cuts)
            found.append([words[i:j] for i, j in zip(at[:-1], at[1:], strict=True)])
    return found


def sequence_sums(words: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, 2, ... words, before mixing; words count by their place."""
    powers = np.cumprod(np.full(len(words), STEP, np.uint64))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])


def halves(words: np.ndarray) -> np.ndarray:
    """Keys of the first and the last words, for partners as long as the line and for one word more or less.

    Of two lines one edit apart, the longer with n words, the first or the last (n - 1) // 2 are equal.
    """
    keys = []
    for longer in (len(words), len(words) + 1):
        half = (longer - 1) // 2
        for side, some in ((1, words[:half]), (2, words[len(words) - half :])):
            keys.append(sequence_sums(some)[-1] + np.uint64(longer * 4 + side))
    return texts.mix(np.array(keys, np.uint64))


def without_each(words: np.ndarray) -> np.ndarray:
    """The hashes of the line without each of its words."""
    sums = sequence_sums(words)
    return texts.mix(sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(pow(STEP, -1, 2**64)))


def _lines(least_words: int):
    @F.arrow_udf(LINES)
    def lines(column: pa.Array) -> pa.Array:
        found = []
        for text in line_words(column):
            found.append([
                {"line_no": i, "line": texts.mix(sequence_sums(w)[-1:]).view(np.int64)[0], "halves": halves(w).view(np.int64)}
                for i, w in enumerate(text) if len(w) >= least_words
            ])
        kind = pa.struct([("line_no", pa.int32()), ("line", pa.int64()), ("halves", pa.list_(pa.int64()))])
        return pa.array(found, pa.list_(kind))

    return lines


@F.arrow_udf(ArrayType(ArrayType(LongType())))
def deletion_keys(column: pa.Array, numbers: pa.Array) -> pa.Array:
    """For each line asked for, the line's own hash and then those without each of its words."""
    found = []
    for text, wanted in zip(line_words(column), numbers.to_pylist(), strict=True):
        some = [text[i] for i in wanted]
        found.append([np.concatenate([texts.mix(sequence_sums(w)[-1:]), without_each(w)]).view(np.int64) for w in some])
    return pa.array(found, pa.list_(pa.list_(pa.int64())))


def repeated_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """Every line of ``docs`` (doc_id, text) that an earlier line equals or is one word edit apart from.

    Gives doc_id, line_no (from 0), and first_doc_id and first_line_no of the earliest such line. Lines
    are in order of doc_id, null first, and line number. Words compare as written; the blanks between
    them don't count. Lines of fewer than ``least_words`` words stay: they say too little to be copies.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    every = docs.select("doc_id", "text_hash", F.explode(_lines(least_words)("text")).alias("l"))
    every = stored(every.select("doc_id", "text_hash", "l.*"))
    place = F.struct("doc_id", "line_no", "text_hash")
    firsts = every.groupBy("line").agg(F.min(place).alias("first"), F.first("halves").alias("halves"))
    firsts = stored(firsts)

    # lines that share a half with another line
    keyed = firsts.select("line", F.explode("halves").alias("half"))
    shared = keyed.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("half")
    wanted = keyed.join(shared, "half", "left_semi").select("line").distinct().join(firsts.select("line", "first"), "line")
    wanted = wanted.groupBy("first.doc_id", "first.text_hash").agg(F.sort_array(F.collect_set("first.line_no")).alias("numbers"))
    same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (docs["text_hash"] == wanted["text_hash"])
    keys = docs.join(wanted, same).select(docs["doc_id"], docs["text_hash"], "numbers", deletion_keys("text", "numbers").alias("keys"))
    keys = keys.select("doc_id", "text_hash", F.explode(F.arrays_zip("numbers", "keys")).alias("k"))
    first = F.struct("doc_id", F.col("k.numbers").alias("line_no"), "text_hash")
    keys = keys.select(first.alias("first"), F.col("k.keys")[0].alias("line"), F.posexplode(F.slice("k.keys", 2, 1 << 30)).alias("at", "key"))
    keys = stored(keys)

    # equal but for the word at one place: all are neighbours of the earliest
    replaced = keys.groupBy("key", "at").agg(F.min("first").alias("near"), F.count("*").alias("n")).where("n > 1")
    replaced = keys.join(replaced, ["key", "at"]).select("line", "near")
    # one word longer than another line
    other = firsts.select(F.col("line").alias("key"), F.col("first").alias("other"))
    longer = keys.join(other, "key")
    added = longer.select("line", F.col("other").alias("near")).union(longer.select("key", "first"))
    near = replaced.union(added).groupBy("line").agg(F.min("near").alias("near"))
    best = firsts.join(near, "line", "left").select("line", F.least("first", F.coalesce("near", "first")).alias("first"))
    own = F.struct("doc_id", "line_no", "text_hash")
    return every.join(best, "line").where(own > F.col("first")).select(
        "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no")
    )


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``dropped`` (doc_id, line_no) names; all other columns stay."""
    numbers = dropped.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("_numbers"))
    kept: Column = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_numbers", i))
    text = F.when(F.col("_numbers").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(numbers, docs["doc_id"].eqNullSafe(F.col("_id")), "left").withColumn("text", text).drop("_id", "_numbers")
