"""Streams give the batch answer whatever the batch boundaries, with older
versions arriving after newer ones, and across a stop and restart."""

import tempfile

import pytest
from compare import normalise, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from airtime.plans import jobs
from airtime.sources.schemas import SCHEMAS
from airtime.sources.tables import read_table

LOOKUPS = [name for name in SCHEMAS if name not in ("spots", "report_requests")]


@pytest.fixture(scope="module")
def staged(spark):
    """A copy of the smallest tables whose spot log and request table arrive
    in two waves of several files each: the first wave holds the later half
    of the loads, so older versions arrive after newer ones."""
    source = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-")
    first, second = f"{root}/first", f"{root}/full"
    for name in LOOKUPS:
        table = read_table(spark, source, name)
        table.write.parquet(f"{first}/{name}.parquet")
        table.write.parquet(f"{second}/{name}.parquet")
    spots = read_table(spark, source, "spots")
    middle = spots.selectExpr("percentile_approx(unix_micros(loaded_at), 0.5)").first()[0]
    late_half = spots.filter(F.unix_micros("loaded_at") >= middle)
    early_half = spots.filter(F.unix_micros("loaded_at") < middle)
    requests = read_table(spark, source, "report_requests")
    req_late = requests.filter(F.col("request_id") % 2 == 0)
    req_early = requests.filter(F.col("request_id") % 2 == 1)
    return {"root": root, "source": source, "waves": [
        (late_half, req_late), (early_half, req_early)], "dirs": (first, second)}


def _run_in_waves(spark, staged, job, spots_whole=False):
    """Runs ``job`` over the first wave, then again (a restart from the same
    checkpoint) after the second wave's files arrive.  With ``spots_whole``
    the spot log is complete from the start and only requests arrive."""
    tables = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    for name_ in LOOKUPS:
        read_table(spark, staged["source"], name_).write.parquet(f"{tables}/{name_}.parquet")
    if spots_whole:
        read_table(spark, staged["source"], "spots").write.parquet(f"{tables}/spots.parquet")
    result = None
    for spots, requests in staged["waves"]:
        if not spots_whole:
            spots.repartition(3).write.mode("append").parquet(f"{tables}/spots.parquet")
        requests.repartition(2).write.mode("append").parquet(f"{tables}/report_requests.parquet")
        result = getattr(jobs, job)(spark, tables, out_dir=out, max_files_per_trigger=1)
    return tables, result


@pytest.mark.parametrize(
    "stream_job, batch_job",
    [
        ("streaming_spot_upsert", "spot_log_upsert"),
        ("streaming_daily_delivery", "all_campaign_daily_delivery"),
        ("late_spot_alerts", None),
        ("request_intake_stream", "parse_requests"),
        ("streaming_report_service", "postbuy_report_batch"),
    ],
)
def test_stream_equals_batch_after_restart(spark, staged, stream_job, batch_job):
    tables, streamed = _run_in_waves(
        spark, staged, stream_job, spots_whole=stream_job == "streaming_report_service"
    )
    if batch_job is None:
        from airtime.operators.spot_log import late_versions

        expected = late_versions(read_table(spark, tables, "spots")).select(*streamed.columns)
    elif batch_job == "postbuy_report_batch":
        expected = jobs.postbuy_report_batch(spark, tables, out_dir=tempfile.mkdtemp(prefix="run-"))
    else:
        expected = getattr(jobs, batch_job)(spark, tables)
    assert streamed.columns == expected.columns
    got, want = normalise(spark_rows(streamed)), normalise(spark_rows(expected))
    assert got == want
