"""Ranked lexical search: the documents that score highest for each of a set of query texts.

Documents are searched where they lie, in slices. A slice has a list for each query term, with its
documents by impact, highest first. The Best Position Algorithm reads a query's lists from their first
position not seen yet and looks up every new document in all of them at once. The positions seen without
a gap limit what an unseen document can score, so the search ends as soon as that is below the k-th best.

A term is a run of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm import texts

BLOCK_ITEMS = 5_000
BLOCK_BYTES = 8 << 20
CELLS = 4 << 20  # terms times documents of a slice
NO_ID = np.iinfo(np.int64).max
SALTS = 64


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and the bounds of each text's terms in them."""
    data, bounds = texts.buffers(column)
    starts, ends = texts.word_bounds(data, bounds, signs=False)
    return texts.spans_hash(data, starts, ends), np.searchsorted(starts, bounds)


class Postings:
    """Which terms of a sorted ``vocabulary`` the texts of a column hold, by text, and how often."""

    def __init__(self, column: pa.Array, vocabulary: np.ndarray):
        hashes, first = term_hashes(column)
        self.lengths = np.diff(first)
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[at] == hashes
        text = np.repeat(np.arange(len(column)), self.lengths)
        keys, self.counts = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
        self.texts, self.terms = np.divmod(keys, len(vocabulary))


class ImpactLists:
    """Per term, a slice's documents by impact, highest first; also each document's impact and position in it."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((-impacts, terms))
        terms, self.docs, self.impacts = terms[order], docs[order], impacts[order]
        bounds = np.searchsorted(terms, np.arange(n_terms + 1))
        self.start, self.length = bounds[:-1], np.diff(bounds)
        self.impact_of = np.zeros((n_terms, n_docs), np.int64)
        self.position_of = np.full((n_terms, n_docs), -1, np.int32)
        self.impact_of[terms, self.docs] = self.impacts
        self.position_of[terms, self.docs] = np.arange(len(terms)) - self.start[terms]

    def search(self, terms: np.ndarray, ids: np.ndarray, top: tuple[np.ndarray, np.ndarray], k: int, step: int = 16):
        """``top``, the scores and ids of the k best so far, with this slice's documents taken in."""
        terms = terms[self.length[terms] > 0]
        start, length = self.start[terms], self.length[terms]
        best = np.zeros(len(terms), np.int64)  # the first position of each list that isn't seen yet
        seen = np.zeros((len(terms), int(length.max(initial=0)) + 1), bool)
        met = np.zeros(self.impact_of.shape[1], bool)
        while len(terms):
            more = best < length
            most = self.impacts[(start + best)[more]].sum()
            if most == 0 or (len(top[0]) == k and most < top[0][-1]):
                break
            ahead = best[:, None] + np.arange(step)
            docs = np.unique(self.docs[(start[:, None] + ahead)[ahead < length[:, None]]])
            docs = docs[~met[docs]]
            met[docs] = True
            cells = np.ix_(terms, docs)
            positions = self.position_of[cells]
            lists, columns = np.nonzero(positions >= 0)
            seen[lists, positions[lists, columns]] = True
            best = seen.argmin(axis=1)
            top = best_of(top, self.impact_of[cells].sum(axis=0), ids[docs], k)
            step *= 2
        return top


def best_of(top: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest of ``top`` and the new scores above 0, equal ones by ascending id."""
    enough = scores >= (top[0][-1] if len(top[0]) == k else 1)
    scores, ids = np.concatenate([top[0], scores[enough]]), np.concatenate([top[1], ids[enough]])
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int, int]:
    """In how many texts each term occurs, how many texts have a term, and how many terms all have."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    size = len(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for batch in batches:
            for part in texts.slices(batch.column(0)):
                found = Postings(part, shared.value)
                counts[:size] += np.bincount(found.terms, minlength=size)
                counts[size:] += np.count_nonzero(found.lengths), found.lengths.sum()
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 2, np.int64)
    counts[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return counts[:size], int(counts[size]), int(counts[size + 1])


def _best_for(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The k best documents for each of a block of items."""
    hashes, first = term_hashes(items["text"].combine_chunks())
    vocabulary = np.unique(hashes)
    empty = docs.sparkSession.createDataFrame([], "item int, item_id bigint, doc_id bigint, score bigint")
    if not len(vocabulary):
        return empty
    holders, n_texts, n_terms = corpus_counts(docs, vocabulary)
    if not n_terms:
        return empty
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    wanted = [np.unique(np.searchsorted(vocabulary, hashes[a:b])) for a, b in zip(first, first[1:])]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, wanted, items["item_id"].to_pylist()))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, wanted, item_ids = shared.value
        tops = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted)
        most = max(1, CELLS // len(vocabulary))
        for batch in batches:
            ids, at = pc.fill_null(batch.column(0), NO_ID).to_numpy(), 0
            for part in texts.slices(batch.column(1)):
                found = Postings(part, vocabulary)
                longer = 8 * (10 + 90 * found.lengths * n_texts // n_terms)[found.texts]
                impacts = weights[found.terms] * (10**9 * found.counts // (1000 * found.counts + longer))
                for begin in range(0, len(part), most):
                    size = min(most, len(part) - begin)
                    own = slice(*np.searchsorted(found.texts, [begin, begin + size]))
                    lists = ImpactLists(found.terms[own], found.texts[own] - begin, impacts[own], len(vocabulary), size)
                    there = ids[at + begin : at + begin + size]
                    tops = [lists.search(terms, there, top, k) for terms, top in zip(wanted, tops, strict=True)]
                at += len(part)
        for item, (scores, found_ids) in enumerate(tops):
            columns = [np.full(len(scores), item, np.int32), [item_ids[item]] * len(scores), found_ids, scores]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["item", "item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, empty.schema)


def ranked(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` (doc_id, text) for each of ``items`` (item_id, text), with their rank.

    A document scores, for each different term of the item, the term's weight (the rarer, the higher) times
    a part of 1,000,000 that grows with how often the term occurs and shrinks with the document's length. Only
    scores above 0 count. Equal scores are ranked by doc_id, rows without one last; repeated documents are
    ranked one by one, repeated items once. Null texts have no terms. Other columns are ignored.

    Items are taken in blocks of about 5,000 or 8 MB, with one search of all documents for each block.
    """
    items = items.select(F.col("item_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = 1 + max(count // BLOCK_ITEMS, size // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = reduce(DataFrame.union, [
        _best_for(docs, items.where(block == number).toArrow(), k).withColumn("block", F.lit(number)) for number in range(blocks)
    ])
    order = [F.desc("score"), "doc_id"]
    # what the partitions found is thinned out in many tasks per item before it meets in one
    salted = Window.partitionBy("block", "item", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= k)
    whole = Window.partitionBy("block", "item").orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")
