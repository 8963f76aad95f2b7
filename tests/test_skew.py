"""Results stay whole and exact when one campaign holds over a third of all
spot rows: the hot campaign's spots are copied under new spot ids until it
dominates the log, and the sections are compared with the reference SQL."""

import tempfile

import pytest
from compare import diff, duckdb_rows, normalise, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from airtime.plans import jobs
from airtime.plans.reference_sql import REFERENCE_SQL
from airtime.sources.schemas import SCHEMAS
from airtime.sources.tables import read_table

CHECKED = ["brand_review", "daily_delivery", "campaign_summary", "daypart_grid", "request_status"]


@pytest.fixture(scope="module")
def skewed(spark):
    source = data_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="run-")
    for name in SCHEMAS:
        if name != "spots":
            read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")
    spots = read_table(spark, source, "spots")
    hot = (
        spots.filter(F.col("po_no").isNotNull())
        .groupBy("advertiser_id", "po_no")
        .count()
        .orderBy(F.desc("count"), "advertiser_id", "po_no")
        .first()
    )
    campaign = spots.filter((F.col("advertiser_id") == hot.advertiser_id) & (F.col("po_no") == hot.po_no))
    total = spots.count()
    copies = max(1, total // (2 * max(1, campaign.count())))
    grown = campaign.crossJoin(spark.range(1, copies + 1).withColumnRenamed("id", "_copy")).withColumn(
        "spot_id", F.col("spot_id") + F.col("_copy") * F.lit(10**13)
    ).drop("_copy")
    spots.unionByName(grown).write.parquet(f"{target}/spots.parquet")
    share = (campaign.count() * (copies + 1)) / (total + campaign.count() * copies)
    assert share > 1 / 3
    return target


@pytest.mark.parametrize("name", CHECKED)
def test_sections_exact_under_a_hot_campaign(spark, skewed, name):
    frame = getattr(jobs, name)(spark, skewed)
    _, expected = duckdb_rows(skewed, REFERENCE_SQL[name])
    got, want = normalise(spark_rows(frame)), normalise(expected)
    assert got == want, diff(got, want)
