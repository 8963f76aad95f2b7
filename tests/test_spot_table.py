"""The spot table holds each spot once, also when a spot changes month or a
merge stops between staging and replacing."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from airtime.sources.schemas import SCHEMAS
from airtime.streaming import spot_table

JANUARY, FEBRUARY = dt.date(2024, 1, 20), dt.date(2024, 2, 3)


def _spots(spark, *spots):
    rows = [
        (i, day, 7, "PO", 1, 1, "A", "PT(18-22)", "R1", 30, Decimal(5), Decimal(2), "C", dt.datetime(2024, 3, loaded))
        for i, day, loaded in spots
    ]
    return spark.createDataFrame(rows, SCHEMAS["spots"])


def _stored(spark, table):
    stored = spark.read.schema(spot_table.SPOT_TABLE_SCHEMA).parquet(table)
    return sorted((r.spot_id, r.air_date, str(r.month_start)) for r in stored.collect())


@pytest.fixture
def folders():
    root = tempfile.mkdtemp(prefix="run-")
    return f"{root}/spots", f"{root}/staged"


def test_a_spot_that_changes_month_leaves_its_old_one(spark, folders):
    table, staged = folders
    spot_table.merge_spot_batch(_spots(spark, (1, JANUARY, 1)), table, f"{staged}/0")
    spot_table.merge_spot_batch(_spots(spark, (1, FEBRUARY, 2)), table, f"{staged}/1")
    assert _stored(spark, table) == [(1, FEBRUARY, "2024-02-01")]
    spot_table.merge_spot_batch(_spots(spark, (1, JANUARY, 1)), table, f"{staged}/2")
    assert _stored(spark, table) == [(1, FEBRUARY, "2024-02-01")]
