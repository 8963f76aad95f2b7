"""Totals as they were known at an earlier time equal a run over the log as
it was then."""

import datetime as dt
import tempfile

import pytest
from conftest import data_dir
from airtime.plans import jobs
from airtime.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


def test_only_revised_reports_are_written_again(spark):
    out = tempfile.mkdtemp(prefix="run-")
    revised = {r["request_id"] for r in jobs.report_revisions(spark, data_dir("odd"), out).collect()}
    written = {r["request_id"] for r in spark.read.parquet(f"{out}/summary").select("request_id").collect()}
    assert revised and written == revised


def as_set(frame):
    return {tuple(r) for r in frame.select(sorted(frame.columns)).collect()}
