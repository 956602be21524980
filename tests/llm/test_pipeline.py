"""The corpus pipeline on small tables with odd rows. Texts and labels are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, _hash string, _row string, _times string"
DRAW = random.Random(11)
WORDS = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(2, 7))) for _ in range(500)]


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


def save(spark, folder, documents, labels, items):
    tables = {
        "documents": ([(i, t, lang, source, len(t or ""), "a", "b", "c", "d") for i, t, lang, source in documents], DOCUMENTS),
        "labels": (labels, "doc_id bigint, quality int, toxic int"), "benchmark": (items, "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    item, copied = prose(40), prose(80)
    toxic = [(i, prose(20) + " vile rotten " + prose(9) + " vile", "en", "s1") for i in range(100, 190)]
    clean = [(i, prose(50), "en", f"s{i % 3}") for i in range(200, 500)]
    odd = [
        (1, copied, "en", "s1"), (2, copied + " more", None, None), (3, copied, "en", "s1"), (3, copied, "en", "s1"),
        (4, prose(20) + " " + item + " " + prose(20), "en", "s2"), (5, None, "en", "s0"), (6, "", None, None), (7, " \n", "en", "s1"),
        (None, prose(50), "en", "s1"), (8, prose(20_000), "en", "s2"),
    ]
    labels = [(i, 1, int(i < 200)) for i, *_ in toxic + clean] + [(9_999, None, None)]
    return save(spark, tmp_path_factory.mktemp("corpus"), toxic + clean + odd, labels, [(1, item), (2, None), (3, "")])


def test_stages_take_effect_and_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        assert docs.where("_hash != 'b' or _row != 'c' or _times != 'd'").count() == 0
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    ids = set(kept["toxicity"])
    assert not [i for i in ids if i and 100 <= i < 200] and {None, 1, 2, 3, 4, 5, 6, 7, 8} <= ids
    assert sum(i in (1, 2, 3) for i in kept["near duplicates"]) == 1
    assert set(range(200, 500)) <= set(kept["near duplicates"])
    assert set(kept["near duplicates"]) - set(kept["benchmark decontamination"]) == {4}
    assert set(kept["source mix"]) <= set(kept["benchmark decontamination"])


def test_whole_run(spark, folder, tmp_path):
    made = corpus_pipeline.run(spark, folder)
    assert made.where("shard between 0 and 15").count() == made.count() > 300
    assert made.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert corpus_pipeline.run(spark, save(spark, tmp_path, [], [], [])).count() == 0
