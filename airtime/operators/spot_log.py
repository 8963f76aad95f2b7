"""The spot log: schema-checked scan, current versions, validation and
restatement audits.

The log holds one row per loaded version of an aired spot.  Rows equal in
``spot_id`` and ``loaded_at`` are copies; a later ``loaded_at`` restates the
spot.  Every report reads the *current* spots: the latest version of each.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.calendar import month_start, utc_date, utc_midnight_micros
from airtime.functions.measures import millions
from airtime.sources.schemas import SPOTS

SPOT_COLUMNS = [field.name for field in SPOTS.fields]
PLACING_COLUMNS = ("air_date", "advertiser_id", "po_no")


def spot_scan(spots: DataFrame) -> DataFrame:
    """Every stored row of the log, typed and in declared column order."""
    return spots.select(*[F.col(field.name).cast(field.dataType) for field in SPOTS.fields])


def current_spots(spots: DataFrame, keep=()) -> DataFrame:
    """One row per ``spot_id``: its version with the greatest ``loaded_at``.
    ``keep`` names columns to carry along.

    A row-number window keyed by ``spot_id``: one shuffle of the log by spot,
    then one sort per partition.  Spark applies the rank-1 limit partially
    before the shuffle as well, so superseded versions mostly stay on the
    map side.  A spot's versions are few, so no partition grows with a hot
    key.  Ties on ``loaded_at`` are identical copies, so the pick cannot
    differ, and merging the same rows again, in any order, gives the same
    table.
    """
    latest_first = Window.partitionBy("spot_id").orderBy(F.col("loaded_at").desc())
    return (
        spots.withColumn("_version_rank", F.row_number().over(latest_first))
        .filter(F.col("_version_rank") == 1)
        .select(*SPOT_COLUMNS, *keep)
    )


def placed_spots(current: DataFrame) -> DataFrame:
    """Current spots that can belong to a campaign (air date, advertiser and
    purchase order all known), with their campaign month."""
    condition = None
    for name in PLACING_COLUMNS:
        term = F.col(name).isNotNull()
        condition = term if condition is None else condition & term
    return current.filter(condition).withColumn("month_start", month_start(F.col("air_date")))


def quarantine_reason():
    """First missing placing field of a spot row, NULL when it can be placed."""
    return (
        F.when(F.col("air_date").isNull(), F.lit("missing_air_date"))
        .when(F.col("advertiser_id").isNull(), F.lit("missing_advertiser"))
        .when(F.col("po_no").isNull(), F.lit("missing_po"))
    )


def spot_load_split(spots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits an incoming load into rows for the spot table (unchanged) and
    rows for the quarantine table (with their reason)."""
    tagged = spots.withColumn("reason", quarantine_reason())
    passing = tagged.filter(F.col("reason").isNull()).select(*SPOT_COLUMNS)
    rejected = tagged.filter(F.col("reason").isNotNull()).select(
        "spot_id", "air_date", "advertiser_id", "po_no", "loaded_at", "reason"
    )
    return passing, rejected


def spot_corrections(spots: DataFrame) -> DataFrame:
    """Spots restated with differing figures: version count, first and last
    load time, and the change of net and tvr from first to current version.

    Two versions differ when the smallest and largest version (over every
    column but ``loaded_at``) are not null-safe equal, which needs no
    distinct count.
    """
    content = [c for c in SPOT_COLUMNS if c not in ("spot_id", "loaded_at")]
    version = F.struct(*content)
    grouped = spots.groupBy("spot_id").agg(
        F.countDistinct("loaded_at").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min(version).alias("lowest"),
        F.max(version).alias("highest"),
        F.min_by(F.struct("net", "tvr"), "loaded_at").alias("first"),
        F.max_by(F.struct("net", "tvr"), "loaded_at").alias("last"),
    )
    return grouped.filter(~F.col("lowest").eqNullSafe(F.col("highest"))).select(
        "spot_id",
        "n_versions",
        "first_loaded_at",
        "last_loaded_at",
        (F.col("last.net") - F.col("first.net")).cast("decimal(19,2)").alias("net_change"),
        (F.col("last.tvr") - F.col("first.tvr")).cast("decimal(10,4)").alias("tvr_change"),
    )


def close_date(air_date, close_days: int):
    """Date a month's report closes: the first day of the following month
    plus ``close_days`` days."""
    return F.date_add(F.add_months(month_start(air_date), 1), close_days)


def late_rows(spots: DataFrame, close_days: int = 5) -> DataFrame:
    """Stored rows loaded on or after the close date of their air month
    (UTC), with ``days_late`` counted from the close date.  Row by row, so
    it serves a stream as well as a table."""
    closing = close_date(F.col("air_date"), close_days)
    late = spots.filter(
        F.col("air_date").isNotNull()
        & (F.unix_micros(F.col("loaded_at")) >= utc_midnight_micros(closing))
    )
    return late.withColumn("days_late", F.datediff(utc_date(F.col("loaded_at")), closing).cast("int"))


def late_versions(spots: DataFrame, close_days: int = 5) -> DataFrame:
    """Distinct late versions (exact repeats count once)."""
    return late_rows(spots, close_days).dropDuplicates(["spot_id", "loaded_at"])


def late_spot_restatements(spots: DataFrame, close_days: int = 5) -> DataFrame:
    """Per campaign month, advertiser and purchase order (NULLs kept as
    values): late versions, their distinct spots and their spend."""
    return (
        late_versions(spots, close_days)
        .withColumn("month_start", month_start(F.col("air_date")))
        .groupBy("month_start", "advertiser_id", "po_no")
        .agg(
            F.count(F.lit(1)).alias("n_late_versions"),
            F.countDistinct("spot_id").alias("n_spots"),
            millions(F.coalesce(F.sum("net"), F.lit(0))).alias("late_net_m"),
        )
    )
