"""The stored ledger of campaign changes, booked load by load.

The ledger is partitioned by posting month.  Beside it lies the list of booked
days with a checksum of their loaded rows, written last.  A booking compares
the log with that list and writes the months from the first day that differs
on: a new load adds its day and leaves what earlier days say as it is, a load
that is booked already changes nothing, and after a stop the same months are
written again.  The checksums include the lookups, which all days depend on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.calendar import month_start, utc_date
from airtime.operators.enrich import CAMPAIGN
from airtime.operators.history import campaign_changes
from airtime.operators.spot_log import SPOT_COLUMNS
from airtime.plans.month_tables import read_if_exists, replace_months

DAYS = "posted_on date, checksum decimal(38,0)"
COLUMNS = [*CAMPAIGN, "posted_on", "n_spots", "net_m", "spots_30", "grp"]


def loaded_days(spots: DataFrame) -> DataFrame:
    """The days (UTC) with loads and a checksum of their rows, in any order.
    Exact repeats of a row count once a day, as they change no total."""
    rows = spots.select(utc_date(F.col("loaded_at")).alias("posted_on"), "spot_id", "loaded_at", F.xxhash64(*SPOT_COLUMNS).alias("_hash"))
    once = rows.groupBy("posted_on", "spot_id", "loaded_at").agg(F.min("_hash").alias("_hash"))
    return once.groupBy("posted_on").agg(F.sum(F.col("_hash").cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"))


def lookup_checksum(*lookups: DataFrame) -> int:
    """A number that changes with any row of the lookups, whatever their order."""
    sums = [t.agg(F.sum(F.xxhash64(*t.columns).cast("decimal(20,0)"))).first()[0] for t in lookups]
    return sum(int(x or 0) * k for k, x in enumerate(sums, 1))


def book(spots: DataFrame, duration_weights: DataFrame, type_map: DataFrame, path: str) -> DataFrame:
    """Brings the ledger at ``path`` up to date with the spot log and returns it.

    Only spots loaded in the months to be written are read with their earlier
    versions."""
    spark = spots.sparkSession
    posting_month = month_start(F.col("posted_on"))
    lookups = F.lit(str(lookup_checksum(duration_weights, type_map))).cast("decimal(30,0)")
    days = loaded_days(spots).withColumn("checksum", (F.col("checksum") + lookups).cast("decimal(38,0)"))
    booked = read_if_exists(spark, f"{path}/days", DAYS)
    known = (booked or spark.createDataFrame([], DAYS)).withColumnRenamed("checksum", "_booked")
    both = days.join(known, "posted_on", "full").withColumn("_month", posting_month)
    differs = ~F.col("checksum").eqNullSafe(F.col("_booked"))
    since = both.where(differs).agg(F.min("_month")).first()[0]
    if since is not None or booked is None:
        loaded_since = utc_date(F.col("loaded_at")) >= F.lit(since)
        concerned = spots.join(spots.where(loaded_since).select("spot_id").distinct(), "spot_id", "left_semi")
        changes = campaign_changes(concerned, duration_weights, type_map).where(F.col("posted_on") >= F.lit(since))
        changes = changes.withColumnRenamed("month_start", "air_month").withColumn("month_start", posting_month)
        replace_months(changes, f"{path}/ledger", both.where(F.col("_month") >= F.lit(since)).select(F.col("_month").alias("month_start")))
        days.coalesce(1).write.mode("overwrite").parquet(f"{path}/days")
    kinds = {f.name: f.dataType.simpleString() for f in campaign_changes(spots, duration_weights, type_map).schema}
    stored = ", ".join(f"{'air_month' if name == 'month_start' else name} {kinds[name]}" for name in COLUMNS)
    ledger = spark.read.schema(f"{stored}, month_start date").parquet(f"{path}/ledger").drop("month_start")
    return ledger.withColumnRenamed("air_month", "month_start").select(*COLUMNS)
