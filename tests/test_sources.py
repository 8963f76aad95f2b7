"""Declared schemas are enforced when the tables are read."""

import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from airtime.plans import jobs
from airtime.sources.schemas import SCHEMAS
from airtime.sources.tables import read_table


def test_spot_scan_keeps_every_stored_row_with_declared_types(spark):
    frame = jobs.spot_scan(spark, data_dir("sf0.001"))
    assert frame.schema == SCHEMAS["spots"]
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/spots.parquet")
    assert frame.count() == raw.count()


def test_mistyped_spot_file_fails_instead_of_being_altered(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spots = read_table(spark, data_dir("sf0.001"), "spots")
    spots.withColumn("net", F.concat(F.lit("x"), F.col("net").cast("string"))).write.parquet(
        f"{folder}/spots.parquet"
    )
    with pytest.raises(Exception):
        jobs.spot_scan(spark, folder).collect()


def test_lookup_scan_reads_every_lookup(spark):
    tables = data_dir("sf0.001")
    names = {r.table_name for r in jobs.lookup_scan(spark, tables).select("table_name").distinct().collect()}
    assert names == set(SCHEMAS) - {"spots", "report_requests", "campaign_plans"}


def test_missing_column_fails_instead_of_reading_null(spark):
    base = tempfile.mkdtemp(prefix="run-")
    read_table(spark, data_dir("sf0.001"), "spots").drop("net").write.parquet(f"{base}/spots.parquet")
    with pytest.raises(ValueError, match="net"):
        read_table(spark, base, "spots")
