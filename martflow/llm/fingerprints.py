"""SimHash fingerprints of documents, and the search for fingerprints that differ in few bits.

A text's terms are its pairs of neighbouring words. Each term votes on all 64 bits with its hash, for a
1 or for a 0, with its length as weight, since long terms are the rarer ones. Texts that share most
terms get fingerprints that differ in few bits; unrelated ones differ in about half.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.pseudonyms import bound
from martflow.llm.sharing import with_next

BLANK = r"[\x20\x09-\x0D]+"
BITS = 64


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _right(value: Column, by: Column | int) -> Column:
    return F.call_function("shiftrightunsigned", value, by if isinstance(by, Column) else F.lit(by))


def simhash(text: Column) -> Column:
    """The 64-bit fingerprint of a text as a long; case doesn't matter. Null and blank texts have 0."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BLANK), lambda w: w != "")

    def term(word: Column, following: Column) -> Column:
        letters = F.length(word) + F.coalesce(F.length(following), F.lit(0))
        return F.struct(F.xxhash64(word, following).alias("hash"), letters.cast("bigint").alias("weight"))

    def decided(terms: Column, weight: Column, lanes: int) -> Column:
        """The fingerprint, with the votes on ``lanes`` bits summed side by side in one long."""
        width = BITS // lanes
        lowest, whole = sum(1 << width * lane for lane in range(lanes)), (1 << width) - 1

        def ones(bit: Column) -> Column:
            return F.aggregate(terms, _long(0), lambda n, t: n + _right(t["hash"], bit).bitwiseAND(_long(lowest)) * t["weight"])

        def bits(sums: Column, bit: Column) -> Column:
            won = [_right(sums, width * lane).bitwiseAND(_long(whole)) * 2 > weight for lane in range(lanes)]
            placed = [F.call_function("shiftleft", w.cast("bigint"), bit + width * lane) for lane, w in enumerate(won)]
            return reduce(Column.bitwiseOR, placed)

        found = F.transform(F.transform(F.sequence(F.lit(0), F.lit(width - 1)), ones), bits)
        return F.aggregate(found, _long(0), lambda made, more: made.bitwiseOR(more))

    def fingerprint(terms: Column) -> Column:
        weight = F.aggregate(terms, _long(0), lambda n, t: n + t["weight"])
        # four sums of 15 bits fit in a long, and two of 31 bits for long texts; both give the same
        return bound(weight, lambda w: F.when(w < 1 << 15, decided(terms, w, 4)).otherwise(decided(terms, w, 2)))

    return bound(bound(words, lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), term)), fingerprint)


def likeness(a: Column, b: Column) -> Column:
    """The cosine of two texts' weighted terms as their fingerprints tell it: 1 if equal, 0 if half the bits differ."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * (math.pi / BITS)))


def edit_check(docs: DataFrame) -> DataFrame:
    """How fingerprints take a change: every row of ``docs`` (doc_id, text) with that of an edited text.

    In the edited text the last quarter of the characters gives way to the first ones of the next document
    in the order of doc_id; the last document is followed by the first. ``near_edited`` and ``near_next`` are
    the fingerprint's likeness to that of the edited text and of the next document. Null texts count as
    empty, rows without a doc_id come first, and repeated ones follow each other. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("fingerprint", simhash(F.col("text"))), "doc_id", ["text", "fingerprint"])
    length = F.length("text")
    moved = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - moved), F.substring("next_text", F.lit(1), moved))
    rows = rows.select("doc_id", length.cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    rows = rows.withColumn("edited_fingerprint", simhash(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def within_radius(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (query, fingerprint, distance) of ``queries`` and ``table`` (both: fingerprint) at most ``radius`` bits apart.

    The bits are cut into ``blocks`` blocks. Of two such fingerprints all but ``radius`` blocks agree, so
    they meet in the table that is keyed by just these. A pair that meets in several tables counts in the
    first. More blocks mean more tables and longer keys. Each different fingerprint is searched and found
    once, however many documents have it; null ones are left out.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("there must be more blocks than the radius, and at most one for each bit")
    ends = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(ends, ends[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    masks = F.array(*[_long(m - (1 << BITS) if m >> (BITS - 1) else m) for m in masks])

    def keyed(df: DataFrame, name: str) -> DataFrame:
        once = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return once.select(name, F.posexplode(F.transform(masks, lambda m: F.col(name).bitwiseAND(m))).alias("table", "key"))

    met = keyed(queries, "query").join(keyed(table, "fingerprint"), ["table", "key"])
    differing = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.array_position(F.transform(masks, lambda m: differing.bitwiseAND(m)), _long(0)) == F.col("table") + 1
    return met.withColumn("distance", F.bit_count(differing)).where((F.col("distance") <= radius) & first).select(
        "query", "fingerprint", "distance"
    )
