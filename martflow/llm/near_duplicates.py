"""Near-duplicate documents by HyperMinHash.

A document is its set of distinct word shingles. Documents with one set are one node. A node's hashes
fall into buckets; each bucket keeps a 16-bit register, the leading-zero count of its smallest hash
and the ten bits after the leading one. Four registers make a band. Nodes that share a band are
compared by their registers, corrected for chance collisions, and whoever may reach the wanted
similarity joins a candidate cluster. Within a cluster the full shingle sets decide.

Groups are compared in blocks of ``BLOCK`` nodes, and a comparison passes on one link per node, never
its pairs. Every comparison leaves the nodes connected that its matches connect, so components are
those of all links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from martflow.llm import texts
from martflow.llm.sharing import checkpointed, components

REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
BLOCK = 1000
SKETCH = "struct<node:bigint,n_shingles:bigint,registers:binary>"


def registers_of(minima: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Leading-zero count and mantissa of each bucket's smallest hash, as 16-bit registers."""
    mantissa, exponent = np.frexp(np.maximum(minima, 1).astype(np.float64))
    tail = ((2 * mantissa - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return np.where(filled, (64 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS) | tail, EMPTY)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    sets = []
    for part in texts.slices(column):
        hashes, first = texts.shingles(*texts.word_hashes(part), size)
        sets += [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return sets


def node_of(shingle_set: np.ndarray) -> int | None:
    """The number that stands for a set; null for the empty set."""
    if not len(shingle_set):
        return None
    return int.from_bytes(hashlib.blake2b(shingle_set.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketcher(size: int):
    edges = (np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - 7))

    @F.arrow_udf(SKETCH)
    def sketch(column: pa.Array) -> pa.Array:
        sets = shingle_sets(column, size)
        minima, filled = np.zeros((len(sets), REGISTERS), np.uint64), np.zeros((len(sets), REGISTERS), bool)
        for row, s in enumerate(sets):
            if len(s):
                at = np.searchsorted(s, edges)
                filled[row] = np.diff(at, append=len(s)) > 0
                minima[row] = s[np.minimum(at, len(s) - 1)] << np.uint64(7)
        rows = registers_of(minima, filled)
        return pa.StructArray.from_arrays(
            [
                pa.array([node_of(s) for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([r.tobytes() for r in rows], pa.binary()),
            ],
            ["node", "n_shingles", "registers"],
        )

    return sketch


@F.arrow_udf(ArrayType(LongType()))
def band_keys(registers: pa.Array) -> pa.Array:
    """One key per band that has a filled register."""
    rows = np.frombuffer(b"".join(registers.to_pylist()), np.uint64).reshape(len(registers), -1)
    keys = texts.mix(rows ^ texts.mix(np.arange(1, rows.shape[1] + 1, dtype=np.uint64)))
    filled = rows != np.uint64(2**64 - 1)
    offsets = np.concatenate([[0], np.cumsum(filled.sum(1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(keys[filled].view(np.int64)))


def may_match(registers: list[bytes], sizes: np.ndarray, share: float) -> np.ndarray:
    """Which pairs may reach ``share``: estimated similarity, four standard errors allowed for."""
    rows = np.frombuffer(b"".join(registers), np.uint16).reshape(len(registers), -1)
    levels = 0.5 ** np.arange(0, 40)
    load = sizes[:, None] / REGISTERS
    of_level = (1 - levels[1:]) ** load - (1 - levels[:-1]) ** load
    chance = of_level @ of_level.T / (1 << MANTISSA_BITS)
    equal, either = np.zeros((len(rows),) * 2, np.float32), np.zeros((len(rows),) * 2, np.float32)
    for column in rows.T:
        filled = column != EMPTY
        either += filled[:, None] | filled[None, :]
        equal += (column[:, None] == column[None, :]) & filled[:, None]
    either = np.maximum(either, 1)
    found = (equal / either - chance) / (1 - chance)
    return found >= share - 4 * np.sqrt(share * (1 - share) / either)


def do_match(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets share at least ``percent`` of their union."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets),) * 2, np.float32)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for begin in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        block = np.zeros((len(sets), width), np.float32)
        block[owner[a:b], column[a:b] - begin] = 1
        common += block @ block.T
    sizes = np.array([len(s) for s in sets], np.int64)
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def stars(nodes: np.ndarray, matches: np.ndarray) -> pa.Table:
    """One link from every node to the first node that its matches connect it with."""
    root = np.arange(len(nodes))
    np.fill_diagonal(matches, True)
    while True:
        least = np.array([root[row].min() for row in matches])
        if (least == root).all():
            break
        root = least
    far = root != np.arange(len(nodes))
    return pa.table({"a": nodes[far], "b": nodes[root[far]]})


def linked_in_groups(members: DataFrame, match: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links (a, b) of nodes that match within their ``team``; ``members`` has team, team_size and node.

    A team larger than a block is compared block by block, each pair of blocks in a task of its own.
    """
    blocks = F.ceil(F.col("team_size") / BLOCK).cast("int")
    own = F.pmod(F.hash("node"), blocks)
    other = F.explode(F.expr("if(_blocks = 1, array(0), array_remove(sequence(0, _blocks - 1), _own))"))
    spread = members.withColumn("_blocks", blocks).withColumn("_own", own).withColumn("_other", other)
    spread = spread.withColumns({"_i": F.least("_own", "_other"), "_j": F.greatest("_own", "_other")})

    def compare(table: pa.Table) -> pa.Table:
        return stars(table["node"].to_numpy(), match(table))

    return (
        spread.drop("_blocks", "_own", "_other", "team_size").groupBy("team", "_i", "_j")
        .applyInArrow(compare, "a bigint, b bigint").distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The component of near copies that every row of ``docs`` (doc_id, text) belongs to.

    Gives doc_id, text_hash, node, n_shingles, ``component`` and ``component_id``.

    Documents are linked if they share at least ``percent`` of all distinct shingles they have
    together. ``component_id`` is the smallest doc_id that links reach. Texts without words (null or
    blank) are linked with nothing: their node and
    component are null and component_id is their own doc_id. Rows
    without a doc_id count as documents; a group of only such rows has a null component_id. Repeated
    rows stay repeated. Other columns are ignored.
    """
    sketch = sketcher(shingle_words)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketched = checkpointed(docs.select("doc_id", "text_hash", sketch("text").alias("s")).select("doc_id", "text_hash", "s.*"))
    nodes = checkpointed(
        sketched.where("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("sample"),
            F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"),
        )
    )
    banded = nodes.select("node", F.explode(band_keys("registers")).alias("team"))
    # bands that gather the same nodes are one team
    teams = banded.groupBy("team").agg(
        F.count("*").alias("team_size"), F.bit_xor(F.xxhash64("node")).alias("who")
    ).where("team_size > 1").groupBy("who", "team_size").agg(F.min("team").alias("team")).drop("who")
    share = percent / 100

    def estimated(table: pa.Table) -> np.ndarray:
        return may_match(table["registers"].to_pylist(), table["n_shingles"].to_numpy(), share)

    candidates = banded.join(teams, "team").join(nodes.select("node", "n_shingles", "registers"), "node")
    clusters = components(checkpointed(linked_in_groups(candidates, estimated)))
    sizes = clusters.groupBy("root").agg(F.count("*").alias("team_size"))
    clusters = checkpointed(clusters.join(sizes, "root").withColumnRenamed("root", "team"))

    @F.arrow_udf("binary")
    def full_set(column: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(column, shingle_words)], pa.binary())

    def exact(table: pa.Table) -> np.ndarray:
        return do_match([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)

    # one text per node is read again, for its full set
    wanted = clusters.join(nodes.select("node", "sample.*"), "node").withColumnRenamed("doc_id", "sample_id")
    same_row = docs["doc_id"].eqNullSafe(F.col("sample_id")) & (docs["text_hash"] == wanted["text_hash"])
    found = docs.join(wanted, same_row).select("team", "team_size", "node", "text").dropDuplicates(["node"])
    found = found.withColumn("shingles", full_set("text"))
    members = found.select("team", "team_size", "node", "shingles")
    linked = components(checkpointed(linked_in_groups(members, exact)))
    ids = linked.join(nodes.select("node", "first_id"), "node")
    least = ids.groupBy("root").agg(F.min("first_id").alias("component_id"))
    joined = linked.join(least, "root").select("node", F.col("root").alias("component"), "component_id")
    ids = nodes.select("node", "first_id").join(joined, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"),
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return sketched.join(ids, "node", "left").select(
        "doc_id", "text_hash", "node", "n_shingles", "component",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component: the smallest doc_id, null last.

    Documents without words are no copies of each other and all stay, as do all columns.
    """
    found = near_duplicates(docs, shingle_words, percent)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = found.where("component is not null").groupBy("component").agg(F.min(order).alias("_kept")).select("_kept")
    # each document in one column, so that names of its columns can't clash with those used here
    marked = docs.select(F.struct("*").alias("doc")).withColumns({"doc_id": F.col("doc.doc_id"), "text_hash": F.xxhash64("doc.text")})
    same = marked["doc_id"].eqNullSafe(F.col("_kept.doc_id")) & (marked["text_hash"] == F.col("_kept.text_hash"))
    kept = marked.join(kept, same).dropDuplicates(["doc_id", "text_hash"]).select("doc")
    blank = marked.where(~F.coalesce(F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).select("doc")
    return kept.union(blank).select("doc.*")
