"""Sketch queries against exact answers, identity groups against a
union-find brute force, and the rating forecast against its accuracy law."""

import math
import os
from collections import defaultdict

import pytest
from compare import duckdb_rows
from conftest import data_dir

from airtime.plans import jobs

SCALES = ["sf0.001", "odd"]


def _tables(scale):
    path = data_dir(scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


CURRENT = """WITH current_spots AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY spot_id ORDER BY loaded_at DESC) rn
                              FROM spots) WHERE rn = 1) """


def _rank_ok(values, q, got):
    """``got`` is a value of ``values`` whose rank is within 1% of n (at
    least one step) of the exact ceil(q*n)-th smallest."""
    ordered = sorted(values)
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - got) <= 1e-9 * max(1.0, abs(v))]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_campaigns_within_five_percent(spark, scale):
    tables = _tables(scale)
    got = {(r.month_start, r.channel_id): r.est_campaigns for r in jobs.approx_distinct_campaigns(spark, tables).collect()}
    _, exact = duckdb_rows(tables, CURRENT + """
        SELECT CAST(date_trunc('month', air_date) AS DATE), channel_id,
               count(DISTINCT (advertiser_id, po_no))
        FROM current_spots
        WHERE air_date IS NOT NULL AND channel_id IS NOT NULL AND advertiser_id IS NOT NULL
          AND po_no IS NOT NULL
        GROUP BY ALL""")
    assert set(got) == {(m, c) for m, c, _ in exact}
    for month, channel, count in exact:
        assert abs(got[(month, channel)] - count) <= 0.05 * count


@pytest.mark.parametrize("scale", SCALES)
def test_approx_tvr_quantiles_rank_error(spark, scale):
    tables = _tables(scale)
    _, rows = duckdb_rows(tables, CURRENT + """
        SELECT channel_id, daypart, CAST(tvr AS DOUBLE) FROM current_spots
        WHERE tvr IS NOT NULL AND daypart IS NOT NULL""")
    groups = defaultdict(list)
    for channel, daypart, tvr in rows:
        groups[(channel, daypart)].append(tvr)
    result = jobs.approx_tvr_quantiles(spark, tables).collect()
    assert {(r.channel_id, r.daypart) for r in result} == set(groups)
    for r in result:
        values = groups[(r.channel_id, r.daypart)]
        assert r.n_spots == len(values)
        assert _rank_ok(values, 0.5, r.tvr_p50)
        assert _rank_ok(values, 0.9, r.tvr_p90)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_approx_cprp_quantiles_rank_error(spark, scale):
    tables = _tables(scale)
    groups = defaultdict(list)
    for r in jobs.all_campaign_summaries(spark, tables).collect():
        if r.cprp is not None:
            groups[(r.month_start, r.order_type)].append(r.cprp)
    result = jobs.approx_cprp_quantiles(spark, tables).collect()
    assert {(r.month_start, r.order_type) for r in result} == set(groups)
    for r in result:
        values = groups[(r.month_start, r.order_type)]
        assert r.n_campaigns == len(values)
        for q, got in ((0.1, r.cprp_p10), (0.5, r.cprp_p50), (0.9, r.cprp_p90)):
            assert _rank_ok(values, q, got)


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for node, name in pairs:
        if name is None:
            continue
        parent.setdefault(node, node)
        by_name[name].append(node)
    for nodes in by_name.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for node in parent:
        members[find(node)].add(node)
    names = defaultdict(set)
    for node, name in pairs:
        if name is not None:
            names[find(node)].add(name)
    return {
        node: (min(members[find(node)]), len(members[find(node)]), len(names[find(node)]))
        for node in parent
    }


@pytest.mark.parametrize("scale", SCALES)
def test_brand_identity_groups_match_union_find(spark, scale):
    tables = _tables(scale)
    _, pairs = duckdb_rows(tables, "SELECT brand_id, brand_name FROM brands")
    expected = _union_find_groups(pairs)
    got = {r.brand_id: (r.group_id, r.group_size, r.n_names) for r in jobs.brand_identity_groups(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_program_identity_groups_match_union_find(spark, scale):
    tables = _tables(scale)
    _, pairs = duckdb_rows(tables, "SELECT program_key, program_name FROM programs")
    expected = _union_find_groups(pairs)
    got = {r.program_key: (r.group_key, r.group_size, r.n_names) for r in jobs.program_identity_groups(spark, tables).collect()}
    assert got == expected


def test_identity_groups_follow_links_transitively(spark):
    from airtime.operators.identity import identity_groups

    # Ids 1-2 share "a", 2-3 share "b", 4 stands alone, 5 has no name.
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (4, "c"), (5, None)]
    frame = spark.createDataFrame(rows, "brand_id bigint, brand_name string")
    got = {r.brand_id: tuple(r[1:]) for r in identity_groups(frame, "brand_id", "brand_name", "group_id").collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 4: (4, 1, 1)}
