"""Fill-in-the-middle outputs against a plain version that splits texts by a pattern. All texts are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from martflow.llm.fill_in_middle import BlockCounts, CutText, fill_in_middle, restored

RANDOM = random.Random(3)
TEXTS = [None, "", "\n", "\n\n\n", "one", "one\n", "é\nñandú\n\n漢字 𝒳", "has <P> in it\nb", "<S>", "a<\nS>b", "<<M\n>", "x\r\ny\x00\n"] + [
    "".join(RANDOM.choices("ab é漢𝒳\n<>PSM", k=RANDOM.randint(1, 400))) for _ in range(60)
] + ["long line é " * 30_000 + "\n" + "y\n" * 20_000]


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_outputs_equal_the_plain_version(spark):
    rows = [(i, t, "a", "b", 5) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[-3:-1], "doc_id long, text string, form string, output string, size int")
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows) + 2
    for r in made:
        assert (r.lines, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, r.text)
        assert r.back == (r.text or "") and r["size"] == 5
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_shares_and_rows_without_id(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = dict(fill_in_middle(docs, percent=50, suffix_first_percent=20).groupBy("form").count().collect())
    assert 900 < forms["plain"] < 1100 and 140 < forms["spm"] < 260
    no_id = spark.createDataFrame([(None, "a\nb"), (None, "a\nb")], "doc_id long, text string")
    assert fill_in_middle(no_id).select("output").distinct().count() == 1
    assert fill_in_middle(no_id.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 4096])
def test_cuts_at_any_block_size(size):
    for text in TEXTS:
        units = re.findall(r"[^\n]*\n|[^\n]+", text[:3000]) if text else []
        cut = CutText("".join(units).encode(), block_bytes=size)
        assert cut.units == len(units)
        assert all(cut.characters_in(k) == len("".join(units[:k])) for k in range(len(units) + 1))


def test_block_counts():
    counts = [3, 0, 0, 5, 1, 0, 2]
    tree = BlockCounts(counts)
    assert [tree.before(i) for i in range(8)] == [sum(counts[:i]) for i in range(8)]
    holders = [i for i, n in enumerate(counts) for _ in range(n)]
    assert [tree.holding(k + 1) for k in range(11)] == [(b, sum(counts[:b])) for b in holders]
