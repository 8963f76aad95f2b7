"""Every job with reference SQL returns exactly the reference's rows, on the
smallest tables and on the copy with nulls, repeated rows and repeated
keys."""

import os

import pytest
from compare import diff, duckdb_rows, normalise, spark_rows
from conftest import data_dir

from airtime.plans import jobs
from airtime.plans.reference_sql import REFERENCE_SQL

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    frame = getattr(jobs, name)(spark, tables)
    columns, expected = duckdb_rows(tables, REFERENCE_SQL[name])
    assert frame.columns == columns
    got, want = normalise(spark_rows(frame)), normalise(expected)
    assert got == want, diff(got, want)
