"""Corpus operators on small tables with odd rows. Texts, numbers and names are made up for the tests."""

import collections
import functools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martflow.llm import texts
from martflow.llm.decontaminate import RADIUS, Items, benchmark_matches
from martflow.llm.line_dedup import repeated_lines, without_lines
from martflow.llm.near_duplicates import near_duplicates, one_of_each
from martflow.llm.pairwise_quality import learned_ranking, quality_score
from martflow.llm.pseudonyms import pseudonymized
from martflow.llm.quality_rules import quality_verdicts
from martflow.llm.sharding import jump_hash, sharded
from martflow.llm.source_mix import mixed, repeated_by_mix
from martflow.llm.suffix_tree import text_scores
from martflow.llm.toxicity import learned, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, node string, size string, score string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


LONG = prose(60)
PLAIN = [(i, prose(40), "en", f"s{i % 3}") for i in range(20, 60)]
ODD = [
    (1, LONG, "en", "s1"), (2, LONG.upper(), "en", "s1"), (3, LONG + " more", None, None), (3, LONG + " more", None, None),
    (4, None, "en", "s1"), (5, "", "en", None), (6, " \n\t ", None, "s2"), (None, LONG, "en", "s1"), (None, None, None, None),
    (7, "one", "en", "s2"), (8, "é ü ñ", "es", "s2"), (9, prose(30_000), "en", "s2"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # columns whose names the operators use themselves
    return spark.createDataFrame([(*r, "x", "y", "z") for r in ODD + PLAIN], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_and_shingles():
    column = pa.array(["The cat  sat\non the mat", None, "", "the CAT", "cat sat on the mat"]).slice(0, 5)
    words, first = texts.word_hashes(column)
    assert np.diff(first).tolist() == [6, 0, 0, 2, 5]
    assert (words[:2] == words[6:8]).all()
    runs, bounds = texts.shingles(words, first, 4)
    assert np.diff(bounds).tolist() == [3, 0, 0, 1, 2]
    assert (runs[1:3] == runs[4:6]).all()


def test_near_duplicates(docs, no_docs):
    got = collections.Counter((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    linked = {(1, 1): 1, (2, 1): 1, (3, 1): 2, (None, 1): 1, (4, 4): 1, (5, 5): 1, (6, 6): 1, (None, None): 1}
    assert all(got[k] == n for k, n in linked.items())
    assert all(i == c for i, c in got if i is not None and i > 6)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(ODD + PLAIN) - 4
    assert one_of_each(no_docs).count() == 0


def test_quality_rules(docs, no_docs):
    got = {r.doc_id: r for r in quality_verdicts(docs).collect() if r.doc_id}
    assert got[4].n_words == 0 and not got[4].kept and got[1].kept and got[1].n_words == 60
    assert quality_verdicts(no_docs).count() == 0


def test_quality_rules_reject_symbols(spark):
    rows = [(i, prose(80), "en", "s") for i in range(60)] + [(99, prose(80).replace(" ", "%%% "), "en", "s")]
    got = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not got.pop(99) and all(got.values())


def test_quality_rules_follow_the_spread_of_a_source(spark):
    """The same text is an outlier where word lengths hardly vary, and none where they do."""
    text = lambda letters, n=60: " ".join("".join(RANDOM.choices("abcdefgh", k=letters)) for _ in range(n))
    varied = lambda: text(RANDOM.randint(3, 9))
    even = lambda: text(5, 50) + " " + text(RANDOM.randint(4, 6), 10)
    rows = [(i, make(), "en", source) for source, make in (("even", even), ("varied", varied)) for i in range(80)]
    long = text(9)
    docs = spark.createDataFrame(rows + [(99, long, "en", "even"), (99, long, "en", "varied")], "doc_id long, text string, lang string, source string")
    found = quality_verdicts(docs).where("doc_id = 99").select("kept").collect()
    assert sorted(r.kept for r in found) == [False, True]


def test_source_mix(docs, no_docs):
    got = mixed(docs).collect()
    assert len(got) == len(ODD + PLAIN) and all(r.taken <= 2 * r["size"] for r in got)
    taken, target = collections.Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 5 for s in target)
    assert sorted(map(str, got)) == sorted(map(str, mixed(docs).collect()))
    assert repeated_by_mix(docs).columns == docs.columns
    assert mixed(no_docs).count() == 0


def test_sharding(docs, no_docs):
    got = sharded(docs, 4).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    keys = np.arange(10_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before, after = jump_hash(keys, 16), jump_hash(keys, 17)
    assert set(after[before != after]) == {16} and 400 < (before != after).sum() < 800
    assert sharded(no_docs).count() == 0


def test_pseudonyms_round_trip(spark, docs):
    values = "card 4539 1488 0343 6467, call +1 (415) 555-2671 or ann.lee7@example.com from 10.20.30.40 on 1984-02-29."
    other = "id 4539148803436468 and 1983-02-30 stay, 4539148803436467"
    df = spark.createDataFrame([(1, values), (2, other), (3, None), (4, "no values")], "doc_id long, text string")
    new = pseudonymized(df, "key")
    got = {r.doc_id: r.text for r in new.collect()}
    for value in ("4539 1488", "555-2671", "ann.lee7", "10.20.30.40", "1984-02-29"):
        assert value not in got[1]
    assert "4539148803436468 and 1983-02-30 stay" in got[2] and got[3] is None and got[4] == "no values"
    assert got[1].split("card ")[1][:19].replace(" ", "") == got[2][-16:]
    assert {r.doc_id: r.text for r in pseudonymized(new, "key", back=True).collect()} == {1: values, 2: other, 3: None, 4: "no values"}
    kept = {r.text for r in pseudonymized(docs, "key").collect()}
    assert kept == {r.text for r in docs.collect()} and pseudonymized(docs, "key").columns == docs.columns
    assert pseudonymized(docs.limit(0), "key").count() == 0


def test_pseudonyms_of_very_long_addresses(spark):
    rows = [("x@" + "a." * 20_000 + "org and bob@site.org",), ("y@" + "a" * 100_000 + ".org",), ("z" * 100_000 + "@site.org",), ("@" * 9_999,)]
    df = spark.createDataFrame(rows, "text string")
    new = pseudonymized(df, "key")
    got = [r.text for r in new.collect()]
    assert got[0] != rows[0][0] and got[0][1:40_006] == rows[0][0][1:40_006] and "bob@" not in got[0]
    assert [(r.text,) for r in pseudonymized(new, "key", back=True).collect()] == rows


def test_benchmark_matches(spark, docs, no_docs):
    item = " ".join(LONG.split()[10:40])
    items = spark.createDataFrame([(1, item), (2, prose(30)), (3, None), (4, ""), (5, "one")], "item_id long, text string")
    got = docs.select("doc_id", F.explode(benchmark_matches(F.col("text"), items)).alias("m")).select("doc_id", "m.*").collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 1), (3, 1), (None, 1), (7, 5)}
    assert {r.first_word for r in got if r.item_id == 1} == {10}
    assert docs.where(F.size(benchmark_matches(F.col("text"), items.limit(0))) > 0).count() == 0


def test_all_items_within_the_radius_are_found():
    draw = np.random.default_rng(4)
    items = Items(list(range(300)), pa.array([prose(12) for _ in range(300)]))
    for i in range(300):  # at 0 to 60 bits from an item
        changed = np.zeros(128, np.uint8)
        changed[draw.choice(128, i % 61, replace=False)] = 1
        query = items.prints[i] ^ np.packbits(changed)
        near = np.flatnonzero(np.bitwise_count(items.prints ^ query).sum(1) <= RADIUS)
        assert items.within_radius(query).tolist() == near.tolist() and (i in near) == (i % 61 <= RADIUS)


def test_repeated_lines(spark, no_docs):
    rows = [
        (1, "a b c d e f\nshort line\na b c d e f"), (2, "a b X d e f\nshort line"), (3, "a b c d e f g\nb a c d e f"), (4, None), (None, ""),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_lines(df)
    assert {tuple(r) for r in found.collect()} == {(1, 2, 1, 0), (2, 0, 1, 0), (3, 0, 1, 0)}
    assert {r.doc_id: r.text for r in without_lines(df, found).collect()}[3] == "b a c d e f"
    assert repeated_lines(no_docs).count() == 0


def suffix_tree_score(text, taught, depth=5, least_gain=3.0):
    """The log10 probability of a text, context by context."""
    def padded(t):
        return "\0" * depth + " ".join((t or "").lower().split()) + "\0"

    after = collections.defaultdict(collections.Counter)
    for line in map(padded, taught):
        for i in range(depth, len(line)):
            for k in range(depth + 1):
                after[line[i - k : i]][line[i]] += 1

    def chance(context, symbol):
        shorter = chance(context[1:], symbol) if context else 1 / 256
        return mixed_in(context, symbol, shorter) if stays(context) else shorter

    def mixed_in(context, symbol, shorter):
        seen = after[context]
        return (seen[symbol] + len(seen) * shorter) / (seen.total() + len(seen))

    @functools.cache
    def stays(context):
        gain = 0
        for symbol, n in after.get(context, {}).items():
            shorter = chance(context[1:], symbol) if context else 1 / 256
            gain += n * math.log(mixed_in(context, symbol, shorter) / shorter)
        return gain >= least_gain

    line = padded(text)
    return sum(math.log10(chance(line[i - depth : i], line[i])) for i in range(depth, len(line)))


def test_text_scores(docs):
    got = text_scores(docs, F.lit(True)).collect()
    assert len(got) == len(ODD + PLAIN) and all(r.score < 0 and r.base_score < 0 for r in got)
    assert all(r.n_known == r.n_tokens for r in got)
    assert text_scores(docs, F.lit(False)).where("n_known = 0").count() == len(got)
    assert text_scores(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("head_share", [2e-7, 0.002])  # all looked up in place; most by a join
def test_text_scores_equal_a_plain_model(spark, head_share):
    lines = [(i, prose(30)) for i in range(40)] + [(40, "Zebra  quartz\n" + prose(5)), (41, None), (42, "")]
    taught = [t for i, t in lines if i % 4]
    words = collections.Counter(w for t in taught for w in [*(t or "").split(), None])
    got = text_scores(spark.createDataFrame(lines, "doc_id long, text string"), F.col("doc_id") % 4 != 0, head_share=head_share)
    for r in got.collect():
        text = dict(lines)[r.doc_id]
        tokens = [*(text or "").split(), None]
        each = words.total() + 0.5 * (len(words) + 1)
        assert r.score == pytest.approx(suffix_tree_score(text, taught))
        assert r.base_score == pytest.approx(sum(math.log10((words[t] + 0.5) / each) for t in tokens))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(words[t] > 0 for t in tokens), words.total())


def test_toxicity_and_quality_learn_from_labels(spark, docs):
    bad = [(prose(30) + " vile rotten " + prose(9) + " vile", 1) for _ in range(40)]
    taught = spark.createDataFrame(bad + [(prose(40), 0) for _ in range(160)] + [(None, 0), ("x", None)], "text string, toxic int")
    tests = spark.createDataFrame([(prose(30) + " Vile, rotten vile!",), (prose(40),), (None,)], "text string")
    scores = [r[0] for r in tests.select(toxicity(F.col("text"), learned(taught))).collect()]
    assert scores[0] > 0.7 and max(scores[1:]) < 0.3
    poor = [(prose(30).replace(" ", "%% "), 0) for _ in range(40)] + [(prose(40), 1) for _ in range(40)]
    ranking = learned_ranking(spark.createDataFrame(poor, "text string, quality int"))
    tests = spark.createDataFrame([(prose(30).replace(" ", "%% "),), (prose(40),)], "text string")
    low, high = [r[0] for r in tests.select(quality_score(F.col("text"), ranking)).collect()]
    assert low < 0.5 < high
    assert docs.where(quality_score(F.col("text"), ranking).isNull()).count() == 0
    assert learned(taught.limit(0)) is None
