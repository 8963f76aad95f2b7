"""Short and flat campaigns are judged like long ones."""

import datetime as dt
from decimal import Decimal

from airtime.operators.anomalies import daily_spend_anomalies

ROW = "month_start date, advertiser_id bigint, po_no string, order_type string, air_date date, net decimal(18,2)"


def _campaign(advertiser, nets):
    month = dt.date(2024, 1, 1)
    return [(month, advertiser, "PO", "REG", month + dt.timedelta(i), Decimal(net)) for i, net in enumerate(nets)]


def test_one_huge_day_among_ten_is_flagged_and_steady_days_are_not(spark):
    rows = _campaign(1, [10] * 9 + [9_000_000]) + _campaign(2, [10] * 10) + _campaign(3, [11, 10, 12])
    found = daily_spend_anomalies(spark.createDataFrame(rows, ROW)).collect()
    assert [(r.advertiser_id, r.air_date.day) for r in found] == [(1, 10)]
    assert found[0].score > 3


def test_a_single_day_is_held_against_all_campaigns(spark):
    rows = [row for i in range(20) for row in _campaign(i, [1000 + 10 * i] * 3)] + _campaign(99, [90_000_000])
    assert [r.advertiser_id for r in daily_spend_anomalies(spark.createDataFrame(rows, ROW)).collect()] == [99]


def test_lone_and_empty_campaigns_give_no_flag(spark):
    assert daily_spend_anomalies(spark.createDataFrame(_campaign(1, [500]), ROW)).count() == 0
    assert daily_spend_anomalies(spark.createDataFrame([], ROW)).count() == 0
