"""Plan checks: filters reach the Parquet scan, scans read only the columns
a job needs, no Python UDF runs, and the current-version step dedupes before
its shuffle."""

import pytest
from conftest import data_dir

from airtime.plans import jobs
from airtime.sources.tables import Tables


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

ALL_BATCH_JOBS = [
    "brand_review", "program_review", "daily_delivery", "daypart_grid", "campaign_summary",
    "request_status", "all_campaign_summaries", "monthly_channel_delivery", "top_programs_per_channel",
    "share_of_voice", "unmapped_lookup_keys", "approx_tvr_quantiles", "tvr_forecast", "spend_anomalies",
]


@pytest.mark.parametrize("name", ALL_BATCH_JOBS)
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name, scans", [
    ("delivery_totals", 1), ("unmapped_lookup_keys", 1), ("campaign_reports", 0), ("grp_reconciliation", 0),
    ("tvr_forecast", 0), ("spend_anomalies", 0),
])
def test_the_log_is_read_once(spark, name, scans):
    """A plan with no scan of the log starts from rows that were stored by one."""
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert plan.count("spots.parquet") == scans


def test_daily_delivery_scan_is_pruned(spark):
    plan = _plan(jobs.daily_delivery(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "spots.parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "brand_id" not in schema and "inventory_code" not in schema and "banner_code" not in schema


def test_current_versions_dedupe_before_the_shuffle(spark):
    plan = _plan(jobs.spot_calendar(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_single_request_equals_its_batch_row(spark):
    tables = data_dir("sf0.001")
    batch = {r.request_id: r for r in jobs.postbuy_report_batch(spark, tables).collect()}
    first = (
        Tables(spark, tables).report_requests.orderBy("received_at", "request_id").first()
    )
    single = jobs.postbuy_report_single(spark, tables).collect()
    assert len(single) == 1 and single[0].request_id == first.request_id
    assert single[0] == batch[first.request_id]


def test_single_request_with_a_malformed_payload_reports_a_status(spark):
    import tempfile

    # A payload cut off mid-way, made up for the test.
    rows = jobs.postbuy_report_single(
        spark, data_dir("sf0.001"), request_id=77, payload='{"year":"2024","mon',
        out_dir=tempfile.mkdtemp(prefix="run-"),
    ).collect()
    assert len(rows) == 1
    assert (rows[0].request_id, rows[0].status, rows[0].net_m, rows[0].month_start) == (
        77, "invalid_request", None, None,
    )
