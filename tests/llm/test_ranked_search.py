"""Ranked search against a plain version that scores every document. All texts are made up."""

import collections
import math
import random
import re

import numpy as np
import pytest

from martflow.llm import ranked_search
from martflow.llm.ranked_search import ImpactLists, ranked

RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choices("abcdeéñ漢", k=RANDOM.randint(1, 4))) for _ in range(120)]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def prose(n):
    return " ".join(RANDOM.choices(WORDS, weights=range(1, 121), k=n))


DOCS = [(i, prose(RANDOM.randint(1, 80))) for i in range(300)]
DOCS += [(i + 300, DOCS[i % 4][1].upper()) for i in range(40)]  # copies, so that scores are equal
DOCS += [(400, None), (401, ""), (402, "?!"), (403, prose(40_000)), (404, "ÉTÉ_été-x9"), (DOCS[0][0], DOCS[0][1])]
ITEMS = [(i, prose(12)) for i in range(30)] + [(30, None), (31, ""), (32, "unheard"), (33, "X9"), (0, None)]


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_version(docs, items, k):
    counted = [(i, len(terms(t)), collections.Counter(terms(t))) for i, t in docs]
    n_texts, n_terms = sum(n > 0 for _, n, _ in counted), sum(n for _, n, _ in counted)
    holders = collections.Counter(w for _, _, c in counted for w in c)
    found = []
    for item, text in items:
        scores = []
        for doc_id, n, c in counted:
            m = 10 + 90 * n * n_texts // n_terms
            parts = [
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                for w in set(terms(text)) if w in c
            ]
            scores.append((-sum(parts), doc_id))
        found += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k])]
    return sorted(found)


@pytest.mark.parametrize("block_items", [5_000, 7])
def test_ranks_equal_the_plain_version(spark, monkeypatch, block_items):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block_items)
    docs = spark.createDataFrame([(*d, 1, "x") for d in DOCS], "doc_id long, text string, rank int, item_id string").repartition(5)
    items = spark.createDataFrame([*ITEMS, ITEMS[3]], "item_id long, text string")
    assert sorted(map(tuple, ranked(docs, items).collect())) == plain_version(DOCS, ITEMS, 10)


def test_empty_tables_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert [r.doc_id for r in ranked(docs, items).orderBy("rank").collect()] == [7, None]
    assert ranked(docs.limit(0), items).count() == 0 and ranked(docs, items.limit(0)).count() == 0


def test_search_ends_before_the_lists_do():
    """With one document far ahead in both lists, the rest need not be read."""
    n = 1000
    impacts = np.concatenate([np.arange(n, 0, -1), np.arange(n, 0, -1)])
    impacts[[0, n]] = 10**6
    lists = ImpactLists(np.repeat([0, 1], n), np.tile(np.arange(n), 2), impacts, 2, n)
    reads = []
    lists.docs = type("Read", (), {"__getitem__": lambda _, at, docs=lists.docs: reads.append(len(at)) or docs[at]})()
    scores, ids = lists.search(np.array([0, 1]), np.arange(n), (np.empty(0, int), np.empty(0, int)), 1)
    assert scores.tolist() == [2 * 10**6] and ids.tolist() == [0] and sum(reads) < 50
