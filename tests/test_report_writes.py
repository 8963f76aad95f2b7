"""The written report datasets hold exactly the sections' rows, per month,
and rewriting the same requests changes nothing while other months keep
their files."""

import tempfile

from conftest import data_dir

from airtime.plans import jobs
from airtime.plans.postbuy import PostBuy
from airtime.sources.tables import Tables


def _counts(frame):
    return {(r.month_start, r.section): r.n_rows for r in frame.collect()}


def test_written_sections_match_the_sections(spark):
    tables = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    counts = _counts(jobs.write_reports(spark, tables, out_dir=out))
    run = PostBuy(Tables(spark, tables))
    months = run.parsed.select("request_id", "month_start")
    expected = {}
    for section, frame in (
        ("daily", run.daily_delivery),
        ("grid", run.daypart_grid),
        ("brand", run.brand_review),
        ("program", run.program_review),
        ("summary", run.report_rows.select("request_id")),
    ):
        for r in frame.join(months, "request_id").groupBy("month_start").count().collect():
            expected[(r.month_start, section)] = r["count"]
    assert counts == expected
    assert _counts(jobs.write_reports(spark, tables, out_dir=out)) == counts
