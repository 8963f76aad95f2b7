"""Source mixes against targets found by sharing out the excess again and again.

All texts are made up for the tests."""

import random
import re

import pytest

from airtime.llm import source_mix

SCHEMA = "doc_id long, text string, source string, size string, target string, taken string"


def targets(sizes, weights, most):
    """Shares by weight; what exceeds a limit goes to those still below theirs."""
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in capped]
        rest = total - sum(capped.values())
        share = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return capped | share
        capped |= {s: most * sizes[s] for s in over}


def rows_of(frame):
    return [r.asDict() for r in frame.collect()]


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    sources = ["web"] * 60 + ["books"] * 6 + ["Code"] * 25 + ["é"] * 2 + [None] * 7 + ["blank"] * 3
    texts = [None if s == "blank" else " \n".join(["w"] * rng.choice([0, 1, 7, 50, 900])) + " " for s in sources]
    ids = [None, None, 3, 3, *range(4, len(sources))]
    return [(i, t, s, "x", "x", "x") for i, t, s in zip(ids, texts, sources)] + [(3, texts[2], "web", "x", "x", "x")]


def test_sources_meet_their_targets(spark, documents):
    rows = rows_of(source_mix.mixed(spark.createDataFrame(documents, SCHEMA).repartition(5)))
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = {}
    for _, text, source, *_ in documents:
        sizes[source] = sizes.get(source, 0) + size(text)
    names = sorted(sizes, key=lambda s: (s is None, s))
    want = targets(sizes, {s: i % 3 + 1 for i, s in enumerate(names)}, 3)
    assert len({r["row"] for r in rows}) == len(documents)
    assert sum(r["taken"] for r in rows) == pytest.approx(sum(sizes.values()), abs=len(sizes))
    for source in sizes:
        of_source = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in of_source} == {sizes[source]}
        assert of_source[0]["target"] == pytest.approx(want[source])
        assert sum(r["taken"] for r in of_source) == round(of_source[0]["target"])
        assert all(0 <= r["taken"] <= r["size"] for r in of_source)


def test_the_mix_is_one_order_without_gaps_in_which_shares_hold_throughout(spark, documents):
    rows = rows_of(source_mix.mixed(spark.createDataFrame(documents, SCHEMA)).where("taken > 0").orderBy("at"))
    at = 0
    served = {}
    total = sum(r["taken"] for r in rows)
    for r in rows:
        assert r["at"] == at
        at += r["taken"]
        served[r["source"]] = served.get(r["source"], 0) + r["taken"]
        if r["source"] == "web":
            assert served["web"] / r["target"] == pytest.approx(at / total, abs=4 * 900 / r["target"])


def test_reruns_agree_whatever_the_partitions(spark, documents):
    frame = spark.createDataFrame(documents, SCHEMA)
    key = lambda r: tuple(str(r[c]) for c in ("doc_id", "source", "size", "taken", "at"))
    first, second = (sorted(map(key, rows_of(source_mix.mixed(f)))) for f in (frame.repartition(1), frame.repartition(7)))
    assert first == second


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert source_mix.mixed(empty).collect() == []
    blank = rows_of(source_mix.mixed(spark.createDataFrame([(1, None, None, "", "", ""), (2, " ", "a", "", "", "")], SCHEMA)))
    assert [(r["size"], r["target"], r["taken"], r["at"]) for r in blank] == [(0, 0.0, 0, None)] * 2
