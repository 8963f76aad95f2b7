"""The current spot table, merged from a stream of spot-log loads, and the
daily delivery table maintained from it.

Each micro-batch is merged by ``foreachBatch`` in two steps.  First the merge
is staged: the batch is reduced to its latest version per spot, the months it
touches are found (the months of its spots and of their stored versions, so a
spot whose air date moved leaves its old month), those months are merged
keeping the greatest ``loaded_at`` per spot, and the result is written beside
the table, its list of months last.  Then the staged rows replace those
months.  A stop during the second step can damage the table but not the staged
rows: the replayed batch finds its staged merge complete and only replaces the
months again.  An older version arriving after a newer one cannot win and an
exact repeat changes nothing, so the table equals the latest version of every
spot whatever the batch boundaries.

The daily table is rebuilt for the same touched months from the merged spot
table, so a correction replaces its earlier contribution and a late spot
updates its past date.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtime.functions.calendar import month_start
from airtime.operators import enrich, sections
from airtime.operators.spot_log import SPOT_COLUMNS, current_spots
from airtime.plans.month_tables import distinct_months, in_months, read_if_exists, replace_months
from airtime.plans.task_sizes import sized_for
from airtime.plans.workspace import remove_own
from airtime.sources.schemas import SPOTS

SPOT_TABLE_SCHEMA = T.StructType(SPOTS.fields + [T.StructField("month_start", T.DateType(), True)])
MONTHS = T.StructType([SPOT_TABLE_SCHEMA["month_start"]])
MERGES = "merge string, applied boolean"


def _with_month(frame: DataFrame) -> DataFrame:
    return frame.withColumn("month_start", month_start(F.col("air_date")))


def stage_merge(batch: DataFrame, table: str, staging: str) -> None:
    """Writes the merge of ``batch`` with the table's touched months to
    ``staging``; the list of months, written last, marks it as complete."""
    spark = batch.sparkSession
    stored = read_if_exists(spark, table, SPOT_TABLE_SCHEMA)
    latest = _with_month(current_spots(batch))
    if stored is None:
        with sized_for(batch):
            latest.write.mode("overwrite").parquet(f"{staging}/merged")
        touched = spark.read.schema(SPOT_TABLE_SCHEMA).parquet(f"{staging}/merged").select("month_start")
    else:
        with sized_for(batch):
            latest.write.mode("overwrite").parquet(f"{staging}/incoming")
        incoming = spark.read.schema(SPOT_TABLE_SCHEMA).parquet(f"{staging}/incoming")
        moved_from = stored.join(incoming.select("spot_id"), "spot_id", "left_semi").select("month_start")
        months = distinct_months(incoming.select("month_start").unionByName(moved_from))
        touched = spark.createDataFrame([(month,) for month in months], moved_from.schema)
        existing = stored.where(in_months(months)).select(*SPOT_COLUMNS)
        merged = _with_month(current_spots(existing.unionByName(incoming.select(*SPOT_COLUMNS))))
        with sized_for(existing, incoming):
            merged.write.mode("overwrite").parquet(f"{staging}/merged")
    touched.distinct().coalesce(1).write.mode("overwrite").parquet(f"{staging}/months")


def apply_staged(spark: SparkSession, table: str, staging: str) -> DataFrame:
    """Makes a staged merge the content of its months and returns these."""
    months = spark.read.schema(MONTHS).parquet(f"{staging}/months")
    merged = spark.read.schema(SPOT_TABLE_SCHEMA).parquet(f"{staging}/merged")
    with sized_for(merged):
        replace_months(merged, table, months)
    return months


def merge_spot_batch(
    batch: DataFrame, table: str, staging: str, then: Callable[[DataFrame], None] | None = None
) -> None:
    """Merges one batch of spot versions into the table at ``table``, then
    calls ``then`` with the months (``month_start``) it touched, emptied ones
    included.

    ``staging`` belongs to this batch alone: a merge found complete there was
    left by a stopped run and is applied again instead of being computed from
    the table.  What this call stages it removes at its end."""
    spark = batch.sparkSession
    left_over = read_if_exists(spark, f"{staging}/months", MONTHS) is not None
    if not left_over:
        stage_merge(batch, table, staging)
    months = apply_staged(spark, table, staging)
    if then is not None:
        then(months)
    if not left_over:
        remove_own(spark, staging)


def merge_spot_load(load: DataFrame, table: str, staging: str) -> None:
    """Merges a load that no stream numbers, such as the log of a nightly run.

    ``staging/merges`` notes each merge when it is staged and when it is
    applied.  One that an earlier run left half applied is finished first, as
    the table may lack rows until then."""
    spark, log = load.sparkSession, f"{staging}/merges"

    def note(merge: str, applied: bool) -> None:
        spark.createDataFrame([(merge, applied)], MERGES).coalesce(1).write.mode("append").parquet(log)

    noted = read_if_exists(spark, log, MERGES)
    if noted is not None:
        for row in noted.groupBy("merge").agg(F.max("applied").alias("applied")).where("NOT applied").collect():
            apply_staged(spark, table, f"{staging}/{row['merge']}")
            note(row["merge"], True)
    merge = uuid.uuid4().hex
    stage_merge(load, table, f"{staging}/{merge}")
    note(merge, False)
    apply_staged(spark, table, f"{staging}/{merge}")
    note(merge, True)
    remove_own(spark, f"{staging}/{merge}")


def rebuild_daily(spark, table: str, months: DataFrame, lookups, daily_table: str) -> None:
    """Recomputes every campaign's daily SPOT and GRP for ``months`` from the
    merged spot table and makes them the content of those months."""
    stored = spark.read.schema(SPOT_TABLE_SCHEMA).parquet(table)
    current = stored.where(in_months(distinct_months(months))).select(*SPOT_COLUMNS)
    rows = enrich.campaign_rows(current, lookups["duration_weights"], lookups["type_map"])
    daily = sections.all_campaign_daily_delivery(sections.campaign_daily(rows))
    replace_months(daily, daily_table, months)


class SpotTableWriter:
    """``foreachBatch`` function merging batches into the spot table and,
    when ``daily_table`` is given, refreshing the daily delivery table.

    ``staging`` is a folder kept with the stream's checkpoint, as it is
    addressed by the stream's batch ids."""

    def __init__(self, table: str, staging: str, daily_table: str | None = None, lookups: dict | None = None):
        self.table = table
        self.staging = staging
        self.daily_table = daily_table
        self.lookups = lookups

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_spot_batch(batch, self.table, f"{self.staging}/batch_id={batch_id}", self._refresh_daily)

    def _refresh_daily(self, months: DataFrame) -> None:
        if self.daily_table is not None:
            rebuild_daily(months.sparkSession, self.table, months, self.lookups, self.daily_table)


def start_spot_merge(stream: DataFrame, writer: SpotTableWriter, checkpoint: str, available_now: bool = True):
    query = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()
