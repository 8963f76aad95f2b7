"""The spots of the requested campaigns are found in one pass over the log, and
what is asked of them moves no more rows than it must."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from airtime.operators import campaigns
from airtime.plans import jobs
from airtime.plans.workspace import Steps
from airtime.sources.schemas import SPOTS

SMALL = "sf0.001"


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as if no table were small."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _version(spot_id, day, advertiser, loaded):
    return (spot_id, day, advertiser, "PO/1", 1, 2, "B1", "PT", "RG1", 30, Decimal("5.00"), Decimal("1.0000"), "C",
            dt.datetime(2024, 6, loaded))


def test_other_campaigns_keep_what_decides_the_current_version_only(spark):
    march, april = dt.date(2024, 3, 5), dt.date(2024, 4, 5)
    log = [
        _version(1, march, 7, 1), _version(1, march, 7, 1),
        _version(2, march, 7, 1), _version(2, april, 7, 2),  # moved out of the requested month
        _version(3, april, 7, 1), _version(3, march, 7, 2),  # moved into it
        _version(4, march, 8, 1), _version(5, march, None, 1),
    ]
    asked = spark.createDataFrame([(dt.date(2024, 3, 1), 7, "PO/1")], "month_start date, advertiser_id long, po_no string")
    rows = campaigns.requested_current_spots(spark.createDataFrame(log, SPOTS), asked).collect()
    found = {row.spot_id: (row.air_date, row.is_requested, row.net) for row in rows}
    assert len(rows) == 5 and found == {
        1: (march, True, Decimal("5.00")), 2: (april, None, None), 3: (march, True, Decimal("5.00")),
        4: (march, None, None), 5: (march, None, None),
    }


def test_reports_are_nested_by_campaign(spark):
    assert "ObjectHashAggregate(keys=[request_id" not in _plan(jobs.campaign_reports(spark, data_dir(SMALL)))


def test_review_rows_are_numbered_where_they_lie(spark):
    plan = _plan(jobs.program_review_display(spark, data_dir(SMALL)))
    assert re.search(r"windowspecdefinition\(month_start[^)]*program_name", plan)


def test_campaign_spots_stay_where_they_are(spark, no_small_tables):
    assert "SortMergeJoin" not in _plan(jobs.campaign_spots(spark, data_dir(SMALL)))


def test_campaign_sums_are_brought_together_once(spark):
    assert "REPARTITION_BY_COL" in _plan(jobs.spend_anomalies(spark, data_dir(SMALL)))


def test_a_step_is_read_by_the_session_that_goes_on(spark):
    other = spark.newSession()
    stored = Steps().written(other.range(3).select(F.col("id")), "numbers", spark)
    assert stored.sparkSession is spark and stored.count() == 3
