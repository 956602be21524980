"""Fingerprints against plain versions. All texts are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from martflow.llm.fingerprints import edit_check, simhash, within_radius
from martflow.llm.sharing import with_next

RANDOM = random.Random(4)


def prose(n):
    return " ".join("".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 8))) for _ in range(n))


def test_edited_texts(spark):
    texts = [prose(RANDOM.randint(60, 200)) for _ in range(120)] + [None, "", "é", "ab", "abcd", prose(30_000)]
    rows = [(i * i, t, "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n_chars int")
    got = {r.doc_id: r for r in edit_check(docs.repartition(3)).collect()}
    assert len(got) == len(rows)
    texts = [t or "" for t in texts]
    for i, text in enumerate(texts):
        r, moved = got[i * i], len(text) // 4
        edited = text[: len(text) - moved] + texts[(i + 1) % len(texts)][:moved]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        assert r.near_edited == 1 if edited == text else True
    first = [got[i * i] for i in range(119)]
    assert sum(r.near_edited for r in first) / 119 > 0.6 and sum(r.near_next for r in first) / 119 < 0.2
    assert edit_check(docs.limit(0)).count() == 0
    assert [r.near_next for r in edit_check(docs.limit(1)).collect()] == [1]


def plain_simhash(terms):
    """The fingerprint of hashed terms with their weights, bit by bit."""
    bits = [sum(w if h >> b & 1 else -w for h, w in terms) > 0 for b in range(64)]
    value = sum(1 << b for b, on in enumerate(bits) if on)
    return value - (1 << 64) if value >> 63 else value


def test_votes(spark):
    docs = spark.createDataFrame([(prose(n),) for n in (1, 2, 3, 50, 400, 4_000, 9_000)] + [("",), (None,)], "text string")
    for r in docs.select("text", simhash(F.col("text")).alias("made")).collect():
        words = (r.text or "").split()
        pairs = spark.createDataFrame([*zip(words, [*words[1:], None])], "a string, b string")
        terms = pairs.select(F.xxhash64("a", "b"), F.length("a") + F.coalesce(F.length("b"), F.lit(0))).collect() if words else []
        assert r.made == plain_simhash([(h % (1 << 64), w) for h, w in terms])


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (3, 4), (0, 1), (5, 7)])
def test_all_fingerprints_within_the_radius(spark, radius, blocks):
    some = [RANDOM.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    near = [x ^ sum(1 << b for b in RANDOM.sample(range(64), k=RANDOM.randint(0, 7))) for x in some for _ in range(8)]
    signed = lambda values: [(v - (1 << 64) if v >> 63 else v,) for v in values]
    queries = spark.createDataFrame([*signed(some), *signed(some[:5]), (None,)], "fingerprint long")
    table = spark.createDataFrame([*signed(some + near), (None,)], "fingerprint long")
    got = [(r.query % (1 << 64), r.fingerprint % (1 << 64), r.distance) for r in within_radius(queries, table, radius, blocks).collect()]
    pairs = {(a, b, (a ^ b).bit_count()) for a in some for b in some + near}
    assert len(got) == len(set(got)) and set(got) == {p for p in pairs if p[2] <= radius}


@pytest.mark.parametrize("rows_per_part", [1, 10_000])
def test_next_rows(spark, rows_per_part):
    keys = [RANDOM.randrange(-(1 << 62), 1 << 62) for _ in range(700)] + [5] * 300 + [None, None] + list(range(500))
    rows = [(k, f"v{i:05}") for i, k in enumerate(keys)]
    got = with_next(spark.createDataFrame(rows, "id long, v string").repartition(7), "id", ["v"], rows_per_part).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert sorted((r.v, r.next_v) for r in got) == sorted((a[1], b[1]) for a, b in zip(order, order[1:] + order[:1]))
