"""A hand-computed campaign: eleven spots with planted edge cases (half
weight, zero rating, unknown brand, unknown duration, NULL banner, unknown
program, NULL daypart, other order type, unmapped flag, next month, other
advertiser, other purchase order) and the sections worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from airtime.operators.sections import grid_display, review_display, summary_display
from airtime.plans.postbuy import PostBuy
from airtime.sources.schemas import SCHEMAS
from airtime.sources.tables import Tables

# Request for November 2021, advertiser 7, PO "PO/1" (base64 "UE8vMQ=="), type REG.
PAYLOAD = (
    '{"year":"2021","month":"11","advertiser":"7","no_po":"UE8vMQ==","type_order":"REG",'
    '"client":["a@example.com"],"cc":[]}'
)

LOADED = dt.datetime(2021, 12, 1, 6, 0, 0)

SPOT_ROWS = [
    # air_date, adv, po, brand, channel, banner, daypart, flag, dur, net, tvr, inventory
    ("2021-11-01", 7, "PO/1", 1, 1, "A", "PT(18-22)", "R1", 30, "10000000", "2.0", "C"),
    ("2021-11-01", 7, "PO/1", 1, 1, "A", "NPT(06-18)", "R1", 15, "2500000", "1.0", "N"),
    ("2021-11-02", 7, "PO/1", 2, 2, "B", "PT(18-22)", "R1", 60, "8000000", "0.0", "C"),
    ("2021-11-07", 7, "PO/1", 99, 1, "A", "NPT(22-24)", "R1", 30, "4000000", "3.0", "N"),
    ("2021-11-08", 7, "PO/1", 1, 2, None, "NPT(00-06)", "R1", 20, "1000000", "5.0", "C"),
    ("2021-11-30", 7, "PO/1", 2, 1, "Z", None, "R1", 30, "3000000", "1.5", "C"),
    ("2021-11-03", 7, "PO/1", 1, 1, "A", "PT(18-22)", "B1", 30, "9000000", "9.0", "N"),
    ("2021-11-03", 7, "PO/1", 1, 1, "A", "PT(18-22)", "XX", 30, "9000000", "9.0", "N"),
    ("2021-12-01", 7, "PO/1", 1, 1, "A", "PT(18-22)", "R1", 30, "9000000", "9.0", "N"),
    ("2021-11-01", 8, "PO/1", 1, 1, "A", "PT(18-22)", "R1", 30, "9000000", "9.0", "N"),
    ("2021-11-01", 7, "PO/2", 1, 1, "A", "PT(18-22)", "R1", 30, "9000000", "9.0", "N"),
]


@pytest.fixture(scope="module")
def report(spark):
    spots = [
        (i + 1, dt.date.fromisoformat(d), a, po, b, c, ban, dp, fl, dur, Decimal(n), Decimal(t), inv, LOADED)
        for i, (d, a, po, b, c, ban, dp, fl, dur, n, t, inv) in enumerate(SPOT_ROWS)
    ]
    frames = {
        "spots": spots,
        "advertisers": [(7, "Acme")],
        "brands": [(1, "Alpha"), (1, "Alpha"), (2, "Beta")],
        "channels": [(1, "One"), (2, "Two")],
        "programs": [("1|A", "News"), ("2|B", "Film"), ("2|B", "Film Rerun"), ("2|", "Filler")],
        "duration_weights": [(15, Decimal("0.5")), (30, Decimal("1")), (60, Decimal("2"))],
        "rate_flags": [("R1", "TV", "T1", "U1"), ("B1", "TV", "T3", "U1")],
        "platforms": [("TV", 1)],
        "order_types": [("T1", "REG"), ("T3", "BONUS")],
        "order_units": [("U1", "Network Sales")],
        "staff": [("head@example.com", "Sari", 1, 61, 496, "HEAD")],
        "report_requests": [(1, LOADED, PAYLOAD)],
    }
    overrides = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()}
    return PostBuy(Tables(spark, "unused", overrides))


def _rows(frame, *order):
    return [tuple(r) for r in frame.orderBy(*order).collect()]


def test_daily_delivery(report):
    got = _rows(report.daily_delivery.drop("request_id"), "day_of_month")
    assert got == [("01", 1.5, 2.5), ("02", 2.0, 0.0), ("07", 1.0, 3.0), ("08", 0.0, 0.0), ("30", 1.0, 1.5)]


def test_daypart_grid(report):
    got = _rows(report.daypart_grid.drop("request_id"), "daypart_order")
    none = None
    assert got == [
        ("NPT(00-06)", 1, 0.0, none, none, none, none, none, none),
        ("NPT(06-18)", 2, 0.5, none, none, none, none, none, none),
        ("PT(18-22)", 3, 2.0, 0.0, none, none, none, none, none),
        ("NPT(22-24)", 4, none, none, none, none, none, none, 3.0),
    ]
    axes = report.grid_axes.first()
    assert (axes.dayparts, axes.weekdays) == ("NPT(00-06),NPT(06-18),PT(18-22),NPT(22-24)", "MONDAY,TUESDAY,SUNDAY")


def test_brand_review(report):
    got = _rows(report.brand_review.drop("request_id"), "brand_name", "channel_name")
    assert got == [
        ("Alpha", "One", 12.5, 1.5, 2.5, 5.0),
        ("Alpha", "Two", 1.0, 0.0, 0.0, None),
        ("Beta", "One", 3.0, 1.0, 1.5, 2.0),
        ("Beta", "Two", 8.0, 2.0, 0.0, None),
    ]


def test_program_review(report):
    got = _rows(report.program_review.drop("request_id"), "program_name", "channel_name")
    assert got == [
        ("Filler", "Two", 1.0, 0.0, 0.0, None),
        ("Film", "Two", 8.0, 2.0, 0.0, None),
        ("Film Rerun", "Two", 8.0, 2.0, 0.0, None),
        ("News", "One", 16.5, 2.5, 5.5, 3.0),
    ]


def test_summary_and_status(report):
    summary = report.campaign_summary.first()
    assert (summary.net_m, summary.ntc_net_m, summary.grp, summary.cprp) == (24.5, 6.5, 4.0, 6.125)
    assert report.request_status.first().status == "ok"
    record = report.report_rows.first()
    assert (record.advertiser_name, record.po_no, record.order_type, record.period) == (
        "Acme",
        "PO/1",
        "REG",
        "November 2021",
    )


def test_brand_display_rounds_half_to_even(report):
    rows = review_display(report.brand_review, "brand_name").orderBy("row_no").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, "Alpha", "One", "12", "2", "2", "5"),
        (2, "Alpha", "Two", "1", "0", "0", "inf"),
        (3, "Beta", "One", "3", "1", "2", "2"),
        (4, "Beta", "Two", "8", "2", "0", "inf"),
    ]


def test_manifest_greets_contact_without_adding_a_recipient(report):
    m = report.delivery_manifest.first()
    assert (m.subject, m.to_list, m.cc_list, m.recipients, m.greeting_name) == (
        "Report Postbuy November 2021",
        "a@example.com",
        "",
        "a@example.com",
        "Sari",
    )


def test_summary_and_grid_as_displayed(report, spark):
    assert tuple(report.campaign_summary_display.first())[1:] == ("24", "6", "4", "6")
    rows = _rows(report.daypart_grid_display.drop("request_id"), "daypart_order")
    assert rows[1] == ("NPT(06-18)", 2, "0.50", "", "", "", "", "", "")
    grid = spark.createDataFrame(
        [(1, "PT", 3, 0.125, 0.375, 2.675, -0.001, -1.5, 12345678.0, None)], report.daypart_grid.schema
    )
    assert tuple(grid_display(grid).first())[3:] == ("0.12", "0.38", "2.67", "-0.00", "-1.50", "12345678.00", "")
    totals = spark.createDataFrame([(1, 12.5, 13.5, -0.2, None)], report.campaign_summary.schema)
    assert tuple(summary_display(totals).first())[1:] == ("12", "14", "-0", "inf")


def test_only_requested_campaigns_are_kept(report):
    narrowed = report.for_requested_campaigns()
    assert narrowed.current.count() == 8
    assert narrowed.report_rows.collect() == report.report_rows.collect()
