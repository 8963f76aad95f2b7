"""Reach, rating shifts and shared advertisers against plain versions."""

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from conftest import data_dir

from airtime.operators import reach, sketches
from airtime.operators.spot_log import current_spots
from airtime.sources.tables import Tables


def seen_at_least(chances, least):
    """Chance to see ``least`` spots or more, from the chances of 0, 1, ... spots seen."""
    exactly = [1.0]
    for p in chances:
        exactly = [a * (1 - p) + b * p for a, b in zip([*exactly, 0.0], [0.0, *exactly])]
    return 100 * sum(exactly[least:])


def test_reach_equals_adding_spots_one_by_one(spark):
    rng = random.Random(3)
    ratings = [None, Decimal("-1"), Decimal("0"), Decimal("100"), Decimal("250"), Decimal("7.1234"), Decimal("99.9999"), Decimal("0.5")]
    rows = []
    for po in range(12):
        allowed = ratings if po % 3 else ratings[5:]
        rows += [(dt.date(2024, 3, 1), po, "P", "REG", dt.date(2024, 3, 1 + k // 3), rng.choice(allowed)) for k in range(12)]
    frame = spark.createDataFrame(rows, "month_start date, advertiser_id long, po_no string, order_type string, air_date date, tvr decimal(9,4)")
    found = reach.campaign_reach(frame).orderBy("advertiser_id", "air_date").collect()
    assert len(found) == 48
    for before, row in zip([None, *found], found):
        chances = [min(max(float(r[5] or 0), 0), 100) / 100 for r in rows if r[1] == row["advertiser_id"] and r[4] <= row["air_date"]]
        assert row["n_spots"] == len(chances)
        for least in (1, 2, 3):
            assert row[f"reach_{least}"] == pytest.approx(seen_at_least(chances, least), abs=1e-8)
            if before is not None and before["advertiser_id"] == row["advertiser_id"]:
                assert row[f"reach_{least}"] >= before[f"reach_{least}"]
        if row["reach_1"]:
            assert row["avg_frequency"] == pytest.approx(100 * sum(chances) / row["reach_1"])


def cheapest(ratings):
    """The best of all ways to cut the weeks."""
    n = len(ratings)
    if n < 8 or len(set(ratings)) == 1:
        return [0]
    penalty = 2 * math.log(n) * float(np.mean(np.diff(ratings) ** 2)) / 2
    found = []
    for k in range(n // 4):
        for cuts in itertools.combinations(range(4, n - 3), k):
            edges = [0, *cuts, n]
            parts = [ratings[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= 4:
                total = sum(float(np.sum((np.array(p) - np.mean(p)) ** 2)) + penalty for p in parts)
                found.append((round(total, 9), len(cuts), edges[:-1]))
    return min(found)[2]


def test_shared_advertisers_equal_exact_counts(spark):
    current = current_spots(Tables(spark, data_dir("odd")).spots)
    found = sketches.shared_advertisers(current)
    of_year = current.where("year(air_date) = 2024 AND advertiser_id IS NOT NULL").select("channel_id", "advertiser_id").distinct().collect()
    buyers = {}
    for channel, advertiser in of_year:
        buyers.setdefault(channel, set()).add(advertiser)
    want = {(a, b): (len(buyers[a] & buyers[b]), len(buyers[a] | buyers[b])) for a in buyers for b in buyers if a < b}
    got = found.where("period = 'year' AND period_start = '2024-01-01'").collect()
    assert {(r["channel_a"], r["channel_b"]): (r["est_shared"], r["est_either"]) for r in got} == want
