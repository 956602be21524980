"""Benchmark passages in documents, by SimHash over item-sized windows.

Wherever a document has a shingle of a benchmark item, the window that lines up with the item gets a
128-bit fingerprint of its weighted shingles. Fingerprints are looked up in 32 blocks of four bits: any
two within 31 bits share a block. Whatever lies within that radius is compared shingle by shingle.
Windows without any shingle of an item are never looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm import texts

WORDS = 5
BITS = 128
RADIUS = 31
BLOCK_BITS = 4
BLOCK_BYTES = 32 << 20
MATCHES = "array<struct<item_id:bigint,similarity:double,first_word:bigint,n_words:bigint>>"


class Items:
    """Benchmark items by their shingles and by the blocks of their fingerprints."""

    def __init__(self, ids: list[int | None], column: pa.Array):
        words, first = texts.word_hashes(column)
        hashes, bounds = texts.shingles(words, first, WORDS)
        self.ids, self.lengths = ids, np.diff(first)
        self.shingles = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        item = np.repeat(np.arange(len(ids)), np.diff(bounds))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item = hashes[order], item[order]
        self.offset = (np.arange(len(hashes)) - bounds[item])[order]
        self.known, holders = np.unique(np.unique(np.stack([hashes, item.astype(np.uint64)]), axis=1)[0], return_counts=True)
        self.idf = np.log(1 + len(ids) / holders)
        self.rare = np.log(1 + len(ids))
        self.prints = np.array([self.fingerprint(s) for s in self.shingles]).reshape(-1, BITS // 8)
        blocks = self.block_values(self.prints)
        self.by_block = [[np.flatnonzero(b == v) for v in range(1 << BLOCK_BITS)] for b in blocks.T]

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        """A shingle weighs more the fewer items have it; one that no item has weighs most."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.idf[at], self.rare)

    def fingerprint(self, hashes: np.ndarray) -> np.ndarray:
        both = np.stack([hashes, texts.mix(hashes)], axis=1).view(np.uint8)
        return np.packbits(self.weights(hashes) @ (2.0 * np.unpackbits(both, axis=1) - 1) > 0) if len(hashes) else np.zeros(BITS // 8, np.uint8)

    @staticmethod
    def block_values(prints: np.ndarray) -> np.ndarray:
        return np.stack([prints >> 4, prints & 15], axis=2).reshape(len(prints), -1)

    def within_radius(self, fingerprint: np.ndarray) -> np.ndarray:
        values = self.block_values(fingerprint[None])[0]
        near = np.unique(np.concatenate([items[v] for items, v in zip(self.by_block, values, strict=True)]))
        return near[np.bitwise_count(self.prints[near] ^ fingerprint).sum(1) <= RADIUS]

    def similarity(self, item: int, hashes: np.ndarray) -> float:
        """Weight of the shingles that both have, as a share of the weight of all."""
        a, b = np.unique(self.shingles[item]), np.unique(hashes)
        return float(self.weights(np.intersect1d(a, b)).sum() / self.weights(np.union1d(a, b)).sum())

    def matches(self, hashes: np.ndarray, least: float) -> list[dict]:
        """The best window for each item that reaches ``least`` in a text with these shingles."""
        at = np.searchsorted(self.hashes, hashes)
        end = np.searchsorted(self.hashes, hashes, "right")
        hits = np.flatnonzero(end > at)
        if not len(hits):
            return []
        place = np.repeat(hits, (end - at)[hits])
        entry = np.concatenate([np.arange(a, b) for a, b in zip(at[hits], end[hits], strict=True)])
        start, length = place - self.offset[entry], self.lengths[self.item[entry]]
        best: dict[int, dict] = {}
        for first, words in np.unique(np.stack([start, length], axis=1), axis=0):
            window = hashes[max(0, first) : max(1, first + words - WORDS + 1)]
            for item in self.within_radius(self.fingerprint(window)):
                share = self.similarity(item, window)
                if share >= least and share > best.get(item, {"similarity": 0.0})["similarity"]:
                    best[item] = {
                        "item_id": self.ids[item], "similarity": share, "first_word": int(max(0, first)), "n_words": int(words),
                    }
        return [best[i] for i in sorted(best)]


def _finder(items: Items, least: float):
    @F.arrow_udf(MATCHES)
    def find(column: pa.Array) -> pa.Array:
        found = []
        for part in texts.slices(column):
            hashes, first = texts.shingles(*texts.word_hashes(part), WORDS)
            # most texts share no shingle with any item
            hit = np.concatenate([[0], np.cumsum(np.isin(hashes, items.known))])[first]
            for d in range(len(part)):
                found.append(items.matches(hashes[first[d] : first[d + 1]], least) if hit[d + 1] > hit[d] else [])
        kind = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
        return pa.array(found, pa.list_(kind))

    return find


def benchmark_matches(text: Column, benchmark: DataFrame, least: float = 0.8) -> Column:
    """The items of ``benchmark`` (item_id, text) found in a text column, each with its best window.

    Items of fewer than five words match only a text that is the same words. Null and blank texts and
    items match nothing. A large benchmark is indexed in blocks of 32 MB of text. All of them are in each Python
    worker's memory, so a benchmark of several GB needs to be searched part by part.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        index = Items(part["item_id"].to_pylist(), part["text"].combine_chunks()) if len(part) else None
        if index and len(index.known):
            found.append(_finder(index, least)(text))
    return F.concat(*found) if found else F.array().cast(MATCHES)
