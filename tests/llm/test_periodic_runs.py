"""Periodic runs against trying every period at every place.

All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from airtime.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def all_runs(words, shortest=12):
    """(start, length, period) of every run, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(shortest, 2 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(4)
    made = [None, "", " \n\t ", "one", "x " * 11, "x " * 12, "x " * 3000, "a b " * 6 + "a", "  " * 12, "A a " * 8 + "a a"]
    for n in [13, 40, 41, 90, 200, 600, 1500]:
        for letters in ["ab", "abc", "abcdefghijklmnopqrstuvwxyz"]:
            words = [rng.choice(letters) for _ in range(n)]
            for _ in range(rng.randint(1, 4)):
                at, q = rng.randrange(n), rng.randint(1, max(1, n // 3))
                for i in range(at + q, min(n, at + q * rng.randint(2, 6) + rng.randrange(q))):
                    words[i] = words[i - q]
            made.append(rng.choice([" ", "\n", "  "]).join(words))
    return made + made[-3:]


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_those_found_by_trying_all_periods(spark):
    rows = [(None if i == 3 else i // 2, t, "x", "x") for i, t in enumerate(texts())]
    got = periodic_runs.periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        want.append((doc_id, runs, collapsed(words, runs)))
    assert [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got] == want


def test_a_long_text_and_long_periods(spark):
    rng = random.Random(1)
    unit = [str(rng.randrange(5000)) for _ in range(70_000)]
    text = " ".join(["start", *unit, *unit, *unit[:1000], "end"] + ["so"] * 100_000)
    (row,) = periodic_runs.periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row["runs"]] == [(1, 141_000, 70_000), (141_002, 100_000, 1)]
    assert row["collapsed"] == " ".join(["start", *unit, "end", "so"])


def test_summary_names_the_first_of_equally_long_runs(spark):
    rows = [(1, "a b " * 7 + "c " + "d " * 14), (2, None)]
    frame = periodic_runs.run_summary(spark.createDataFrame(rows, "doc_id long, text string"))
    first, second = frame.orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 0, 14, 2, 7000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    wanted = spark.range(1).select(F.sha2(F.lit("0,14,2\n15,14,1\n"), 256), F.sha2(F.lit("a b c d"), 256), F.sha2(F.lit(""), 256)).first()
    assert (first["runs_sha256"], first["collapsed_sha256"]) == (wanted[0], wanted[1])
    assert second["runs_sha256"] == second["collapsed_sha256"] == wanted[2]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert periodic_runs.run_summary(empty).collect() == []
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(empty, shortest=4)
