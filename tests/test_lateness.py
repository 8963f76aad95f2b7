"""Lateness boundaries: a version loaded on the close date (first day of the
next month plus close_days, midnight UTC) is late with days_late 0; one
microsecond earlier it is not.  Rows are built here."""

import datetime as dt
from decimal import Decimal

from airtime.operators.spot_log import late_spot_restatements, late_versions
from airtime.sources.schemas import SPOTS


def _spot(spot_id, loaded_at, net="1000000.00"):
    return (
        spot_id, dt.date(2024, 1, 15), 7, "PO/1", 1, 1, "A", "PT(18-22)", "R1", 30,
        Decimal(net), Decimal("1.0000"), "C", loaded_at,
    )


def test_close_date_boundary(spark):
    close = dt.datetime(2024, 2, 6)  # 2024-02-01 plus 5 days, midnight UTC
    rows = [
        _spot(1, close),
        _spot(1, close),  # an exact repeat counts once
        _spot(2, close - dt.timedelta(microseconds=1)),
        _spot(3, close + dt.timedelta(days=3, hours=23)),
    ]
    spots = spark.createDataFrame(rows, SPOTS)
    late = {(r.spot_id, r.days_late) for r in late_versions(spots, close_days=5).collect()}
    assert late == {(1, 0), (3, 3)}
    summary = late_spot_restatements(spots, close_days=5).first()
    assert (summary.month_start, summary.n_late_versions, summary.n_spots, summary.late_net_m) == (
        dt.date(2024, 1, 1),
        2,
        2,
        2.0,
    )
