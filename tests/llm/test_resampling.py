"""Importance resampling against a plain version of its formulas.

All texts are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtime.llm import resampling

SCHEMA = "doc_id long, text string, score string, rank string, row string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [" ".join(pair) for pair in zip(words, words[1:])], len(words)


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def expected(documents, target, percent=25, least=20):
    s, t = (collections.Counter(bucket(f) for text in texts for f in features(text)[0]) for texts in ([d[1] for d in documents], target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = []
    for doc_id, text, *_ in documents:
        found, n_words = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def texts():
    rng = random.Random(2)
    words = ["Un", "deux-trois", "É", "été", "x" * 39, "y" * 40, "z" * 41, "Z" * 300, "a1", "...", "naïve", "漢字", "b\x00c", "q"]
    made = [None, "", "...", "one", "É" * 500]
    made += [rng.choice(" \n").join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(200)]
    return made + [made[-1]] * 40


def test_scores_and_ranks_equal_the_formulas(spark):
    ids = [None if i % 50 == 7 else i // 2 * 2 if i % 9 == 1 else i for i in range(245)]
    documents = [(i, t, "x", "x", "x") for i, t in zip(ids, texts())]
    target = ["a1 été naïve", None, "", "漢字 Q q q"]
    frame = spark.createDataFrame(documents, SCHEMA).repartition(6)
    rows = resampling.resampled(frame, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    got, want = sorted(map(tuple, rows), key=str), expected(documents, target)
    assert sorted(r[4] for r in got if r[4]) == sorted(r[4] for r in want if r[4])
    named = lambda rows: {r[4]: r[:1] + r[3:4] for r in rows if r[4]}
    assert named(got) == named(want)
    assert collections.Counter(r[:4] for r in got) == collections.Counter(r[:4] for r in want)


@pytest.mark.parametrize("n", [1, 2, 499, 1000])
def test_selection_finds_each_place(spark, n):
    values = random.Random(n).sample(range(10**6), 990) + [-1] * 10
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v long, i long").select(F.struct("v", "i").alias("key"))
    found = rows.where(F.col("key") == resampling.nth_key(rows, n)).first()["key"]
    assert tuple(found) == sorted(zip(values, range(1000)))[n - 1]


def test_checksums_equal_zlib():
    block = [t.encode() for t in texts() if t]
    words, pairs, firsts = resampling.text_features(block)
    for text, first, end in zip(block, firsts[:-1], firsts[1:]):
        found, n_words = features(text.decode())
        both = np.concatenate([words[first:end], pairs[first : max(end - 1, first)]])
        assert both.tolist() == [bucket(f) for f in found]


def test_no_documents_and_none_long_enough(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampling.resampled(empty, empty).collect() == []
    few = spark.createDataFrame([(1, "a b c", "", "", ""), (1, None, "", "", "")], SCHEMA)
    assert [r["rank"] for r in resampling.resampled(few, empty).collect()] == [None, None]
