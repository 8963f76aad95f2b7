"""Connected groups of long chains, and lookups that outgrow a broadcast."""

import random

from airtime.operators.graph import smallest_reachable
from airtime.operators.identity import identity_groups
from airtime.operators.joins import is_bounded


def test_a_long_chain_in_random_order_is_one_group(spark):
    ids = list(range(300))
    random.Random(4).shuffle(ids)
    pairs = [(a, f"n{k}") for k, (x, y) in enumerate(zip(ids, ids[1:])) for a in (x, y)]
    groups = identity_groups(spark.createDataFrame(pairs + [(900, "alone"), (901, None)], "id long, name string"), "id", "name", "group_id")
    assert {(r.group_id, r.group_size) for r in groups.collect()} == {(0, 300), (900, 1)}


def test_no_edges_make_no_groups(spark):
    assert smallest_reachable(spark.createDataFrame([(None, 1)], "a long, b long"), "a", "b").count() == 0


def test_a_grown_lookup_is_measured_again(spark, tmp_path):
    path = str(tmp_path / "lookup")
    spark.range(5).write.parquet(path)
    assert is_bounded(spark.read.parquet(path), 8)
    spark.range(5).write.mode("append").parquet(path)
    assert not is_bounded(spark.read.parquet(path), 8)
