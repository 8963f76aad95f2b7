"""Each pipeline stage, and all in a row, on rows with nulls, repeats and
columns named like those that operators add.

All texts and credentials are made up for the tests."""

import random
import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, quality_score string, leaked_items string, secrets string, _key string"
ITEM = "What do the marsh lanterns mean to those who cross at night without a guide? They mark the only safe path."


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["an", "er", "th", "on", "ti", "re", "so", "la"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def bad(seed):
    return "\n".join(prose(seed + i, 6).upper() + "!!" for i in range(5))


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    labels = [(i, int(i < 40)) for i in range(80)] + [(3, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (None, "x")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = [(i, "\n".join(prose(10 * i + k, 15) for k in range(5))) for i in range(40)] + [(i, bad(10 * i)) for i in range(40, 80)]
    texts += [(100, texts[0][1]), (101, prose(5000, 60) + " " + ITEM), (102, prose(6000, 60) + " password=abcdef123")]
    texts += [(None, prose(7000, 60)), (None, prose(8000, 60)), (103, prose(9000, 60)), (103, prose(9000, 60)), (104, None), (105, "")]
    spark.createDataFrame([(i, t, *["x", 1, "q", "l", "s", "k"]) for i, t in texts], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def after(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = stage(spark, docs, tables)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows = kept.collect()
    assert {tuple(r[4:]) for r in rows} == {("q", "l", "s", "k")}
    assert stage(spark, docs.limit(0), tables).collect() == []
    return rows


def test_bad_documents_go(spark, tables):
    kept = [r["doc_id"] for r in after(spark, tables, corpus_pipeline.keep_good_documents)]
    assert set(range(40)) <= set(kept) and not set(range(40, 80)) & set(kept)
    assert kept.count(None) == 2 and kept.count(103) == 2


def test_one_of_each_group_stays(spark, tables):
    kept = [r["doc_id"] for r in after(spark, tables, corpus_pipeline.keep_one_of_near_duplicates)]
    assert 0 in kept and 100 not in kept
    assert kept.count(None) == 2 and kept.count(103) == 1 and {104, 105} <= set(kept)


def test_documents_with_benchmark_items_go(spark, tables):
    kept = [r["doc_id"] for r in after(spark, tables, corpus_pipeline.drop_benchmark_leaks)]
    assert 101 not in kept and len(kept) == 88


def test_secrets_are_masked(spark, tables):
    rows = after(spark, tables, corpus_pipeline.mask_secrets)
    text = {r["doc_id"]: r["text"] for r in rows}
    assert len(rows) == 89 and text[102].endswith(" [secret]") and text[104] is None and text[105] == ""
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)
    bare = spark.createDataFrame([(1, "token=abcdefgh")], "doc_id long, text string")
    assert corpus_pipeline.mask_secrets(spark, bare, tables).collect()[0]["text"] == "[secret]"


def test_what_is_left_is_packed(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    ids = {r["doc_id"] for r in packed}
    assert set(range(40)) <= ids and not {*range(40, 80), 100, 101} & ids
    assert {r["doc_id"] for r in packed if r["doc_tokens"] == 1} <= {104, 105}
