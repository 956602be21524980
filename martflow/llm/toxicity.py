"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the words and six-byte word stems that occur in toxic examples more often
than chance allows; one more component stands for all other words, so that a single such word in a long
text weighs little. The nearest examples by exact cosine vote by closeness. Their postings lie in blocks
with the largest weight of each term: the most promising blocks set the mark, and only blocks that can
reach it are searched.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from martflow.llm import texts

STEM_BYTES = 6
BLOCK = 64
FIRST_BLOCKS = 4
REST_WEIGHT = 0.02


def term_lists(column: pa.Array) -> list[np.ndarray]:
    """Hashes of each text's words, and of the stems of its longer words, as often as they occur."""
    found = []
    for part in texts.slices(column):
        data, bounds = texts.buffers(part)
        starts, ends = texts.word_bounds(data, bounds, signs=False)
        words = texts.spans_hash(data, starts, ends)
        long = ends - starts > STEM_BYTES
        stems = texts.spans_hash(data, starts[long], starts[long] + STEM_BYTES)
        first = np.searchsorted(starts, bounds)
        first_stem = np.concatenate([[0], np.cumsum(long)])[first]
        for d in range(len(part)):
            found.append(np.concatenate([words[first[d] : first[d + 1]], stems[first_stem[d] : first_stem[d + 1]]]))
    return found


@F.arrow_udf(ArrayType(LongType()))
def distinct_terms(column: pa.Array) -> pa.Array:
    return pa.array([np.unique(x).view(np.int64) for x in term_lists(column)], pa.list_(pa.int64()))


class NearestExamples:
    """Labelled examples, searchable by exact cosine.

    ``terms`` are sorted hashes with their ``idf``; ``examples`` are what ``known`` gives of their words.
    """

    def __init__(self, terms: np.ndarray, idf: np.ndarray, examples: list[np.ndarray], labels: np.ndarray, nearest: int):
        self.terms, self.idf, self.nearest = terms, idf, nearest
        vectors: dict[bytes, list] = {}
        for counted, label in zip(examples, labels, strict=True):
            places, weights = self.vector(counted)
            entry = vectors.setdefault(places.tobytes() + weights.round(6).tobytes(), [places, weights, 0, 0])
            entry[2] += 1
            entry[3] += int(label)
        rows = sorted(vectors.values(), key=lambda v: (v[0][0], -v[1][0], v[0].tolist(), v[1].tolist()))
        self.count = np.array([r[2] for r in rows], np.int64)
        self.toxic = np.array([r[3] for r in rows], np.int64)
        term = np.concatenate([r[0] for r in rows])
        example = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], np.concatenate([r[1] for r in rows])[order]
        blocks = -(-len(rows) // BLOCK)
        self.places = np.searchsorted(term[order], np.arange(len(terms) + 2))
        self.most = np.zeros((len(terms) + 1, blocks))
        np.maximum.at(self.most, (term[order], self.example // BLOCK), self.weight)
        self.rest = np.zeros((blocks, BLOCK))
        self.rest.ravel()[: len(rows)] = self.weight[self.places[-2] :]

    def vector(self, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the terms and their unit-length weights; the last place is for all other words."""
        places, counts = np.unique(np.searchsorted(self.terms, counted[:-1]), return_counts=True)
        weights = np.append(counts * self.idf[places], REST_WEIGHT * max(1, int(counted[-1])))
        return np.append(places, len(self.terms)).astype(np.int64), weights / np.sqrt((weights**2).sum())

    def cosines(self, places: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples within some blocks, and their cosines; ties go by number."""
        row = np.full(len(self.rest), -1)
        row[blocks] = np.arange(len(blocks))
        cosine = weights[-1] * self.rest[blocks]
        for place, weight in zip(places[:-1], weights[:-1], strict=True):
            a, b = self.places[place : place + 2]
            at = row[self.example[a:b] // BLOCK]
            cosine[at[at >= 0], self.example[a:b][at >= 0] % BLOCK] += weight * self.weight[a:b][at >= 0]
        cosine = cosine.ravel()
        least = np.partition(cosine, -self.nearest)[-self.nearest] if len(cosine) > self.nearest else 0
        best = np.flatnonzero(cosine >= least)
        who = blocks[best // BLOCK] * BLOCK + best % BLOCK
        order = np.lexsort((who, -cosine[best]))
        order = order[who[order] < len(self.count)][: self.nearest]
        return who[order], cosine[best][order]

    def votes(self, places: bytes, weights: bytes) -> float:
        """The share of toxic examples among the nearest, each weighing by its closeness."""
        places, weights = np.frombuffer(places, np.int64), np.frombuffer(weights)
        bound = weights @ self.most[places]
        who, near = self.cosines(places, weights, np.sort(np.argsort(-bound, kind="stable")[:FIRST_BLOCKS]))
        # an example may stand for many documents with one vector
        enough = np.searchsorted(np.cumsum(self.count[who]), self.nearest)
        least = near[enough] if enough < len(near) else 0.0
        who, near = self.cosines(places, weights, np.flatnonzero(bound >= least - 1e-9))
        left = np.clip(self.nearest - np.concatenate([[0], np.cumsum(self.count[who])[:-1]]), 0, self.count[who])
        close = left / (0.02 + np.maximum(0, 1 - near))
        return float((close * self.toxic[who] / self.count[who]).sum() / close.sum())


def known(words: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Those of the words that are among the sorted terms, then the number of all others."""
    at = np.minimum(np.searchsorted(terms, words), max(0, len(terms) - 1))
    inside = words[terms[at] == words] if len(terms) else words[:0]
    return np.append(inside, np.uint64(len(words) - len(inside)))


def learned(
    labelled: DataFrame, sample: int = 20_000, max_terms: int = 4096, least_gain: float = 25.0, least_toxic: float = 0.3,
    nearest: int = 15,
) -> NearestExamples | None:
    """The examples of ``labelled`` (text, toxic as 0 or 1), or None if it has no usable row.

    At most about ``sample`` rows are used, taken by a hash of their text. A term needs a
    log-likelihood gain of ``least_gain``, and ``least_toxic`` of the texts that have it must be toxic; the
    best ``max_terms`` count. Rows without a label are left out.
    """
    rows = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1_000_000)) < share * 1_000_000)
    totals = rows.agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).first()
    if not totals["n"]:
        return None
    n, toxic = totals["n"], totals["t"]
    per_term = rows.select("toxic", F.explode(distinct_terms("text")).alias("term")).groupBy("term")
    a, both = F.col("a"), F.col("both")

    def gain(part: Column, whole: Column | int, of: int) -> Column:
        return F.when(part > 0, part * F.log(part * n / (whole * F.lit(float(max(1, of)))))).otherwise(0.0)

    likelihood = 2 * (
        gain(a, both, toxic) + gain(both - a, both, n - toxic)
        + gain(toxic - a, n - both, toxic) + gain(n - toxic - both + a, n - both, n - toxic)
    )
    best = per_term.agg(F.sum("toxic").alias("a"), F.count("*").alias("both")).withColumn("gain", likelihood)
    best = best.where((a * n > both * toxic) & (a >= both * least_toxic) & (F.col("gain") >= least_gain))
    best = best.orderBy(F.desc("gain"), "term").limit(max_terms).toArrow()
    terms = best["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    terms, idf = terms[order], np.log(1 + n / best["both"].to_numpy())[order]

    @F.arrow_udf("array<bigint>")
    def counted(column: pa.Array) -> pa.Array:
        return pa.array([known(x, terms).view(np.int64) for x in term_lists(column)], pa.list_(pa.int64()))

    examples = rows.select("toxic", counted("text").alias("terms")).toArrow()
    lists = [np.array(x, np.int64).view(np.uint64) for x in examples["terms"].to_pylist()]
    return NearestExamples(terms, idf, lists, examples["toxic"].to_numpy(), nearest)


def toxicity(text: Column, examples: NearestExamples | None) -> Column:
    """Score from 0 to 1 of a text column; null texts count as empty. Without examples every score is 0."""
    if examples is None:
        return F.lit(0.0)
    shared = SparkSession.active().sparkContext.broadcast(examples)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        index = shared.value
        votes = lru_cache(4096)(index.votes)
        vectors = (index.vector(known(x, index.terms)) for x in term_lists(column))
        return pa.array([votes(places.tobytes(), weights.tobytes()) for places, weights in vectors], pa.float64())

    return score(text)
