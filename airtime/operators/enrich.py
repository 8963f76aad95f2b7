"""Spot enrichment: duration weights, order types, calendar fields, program
names and the bulk campaign rows every section is aggregated from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.calendar import (
    daypart_order,
    day_of_month,
    month_start,
    weekday_name,
    weekday_order,
)
from airtime.functions.keys import program_key
from airtime.functions.measures import grp
from airtime.operators.joins import broadcast_if_bounded
from airtime.operators.spot_log import placed_spots

# A campaign: one calendar month of one advertiser's purchase order, for one
# order type.
CAMPAIGN = ["month_start", "advertiser_id", "po_no", "order_type"]
# The spot columns of a campaign, before the order type is known.
CAMPAIGN_SPOT_KEY = ["month_start", "advertiser_id", "po_no"]


def with_weights(spots: DataFrame, duration_weights: DataFrame) -> DataFrame:
    """Adds ``spot_30`` and ``grp`` (exact decimals) to every spot.

    Left join on duration, a NULL duration matching a NULL weight row; a
    duration stored twice gives the spot twice, and no match leaves
    ``spot_30`` NULL.  The weight table is broadcast after a size check.
    """
    weights = broadcast_if_bounded(
        duration_weights.select(F.col("duration_s").alias("_w_duration_s"), "spot_30")
    )
    return (
        spots.join(weights, spots["duration_s"].eqNullSafe(weights["_w_duration_s"]), "left")
        .drop("_w_duration_s")
        .withColumn("grp", grp(F.col("tvr"), F.col("spot_30")))
    )


def weighted_spots(current: DataFrame, duration_weights: DataFrame) -> DataFrame:
    """Weight and GRP per current spot, as doubles."""
    return with_weights(current, duration_weights).select(
        "spot_id",
        "duration_s",
        F.col("tvr").cast("double").alias("tvr"),
        F.col("spot_30").cast("double").alias("spot_30"),
        F.col("grp").cast("double").alias("grp"),
    )


def with_order_types(weighted: DataFrame, type_map: DataFrame, how: str = "left") -> DataFrame:
    """Adds ``order_type`` by rate flag, a NULL flag matching a NULL flag.
    Several mappings give several rows; with ``how='left'`` an unmapped flag
    keeps one row with a NULL order type."""
    mapping = broadcast_if_bounded(
        type_map.select(F.col("rate_flag").alias("_m_rate_flag"), "order_type")
    )
    return weighted.join(
        mapping, weighted["rate_flag"].eqNullSafe(mapping["_m_rate_flag"]), how
    ).drop("_m_rate_flag")


def order_type_spots(current: DataFrame, duration_weights: DataFrame, type_map: DataFrame) -> DataFrame:
    """Order type of every weighted current spot."""
    return with_order_types(with_weights(current, duration_weights), type_map).select(
        "spot_id",
        "rate_flag",
        "order_type",
        F.col("spot_30").cast("double").alias("spot_30"),
        F.col("grp").cast("double").alias("grp"),
    )


def campaign_rows(current: DataFrame, duration_weights: DataFrame, type_map: DataFrame) -> DataFrame:
    """Base rows of every campaign in the log at once.

    Placed current spots times their weight matches times their mappings to
    a non-NULL order type.  ``spot_30`` and ``grp`` stay exact decimals; the
    campaign is (month_start, advertiser_id, po_no, order_type).
    """
    typed = type_map.filter(F.col("order_type").isNotNull())
    return with_order_types(with_weights(placed_spots(current), duration_weights), typed, "inner")


def campaign_rows_output(rows: DataFrame) -> DataFrame:
    """``campaign_rows`` in its published column order and types."""
    return rows.select(
        *CAMPAIGN,
        "spot_id",
        "air_date",
        "brand_id",
        "channel_id",
        "banner_code",
        "daypart",
        "net",
        F.col("spot_30").cast("double").alias("spot_30"),
        F.col("grp").cast("double").alias("grp"),
    )


def spot_calendar(current: DataFrame) -> DataFrame:
    """Calendar fields and daypart order of every current spot."""
    day = F.col("air_date")
    return current.select(
        "spot_id",
        "air_date",
        month_start(day).alias("month_start"),
        day_of_month(day).alias("day_of_month"),
        weekday_name(day).alias("weekday"),
        weekday_order(day).alias("weekday_order"),
        "daypart",
        daypart_order(F.col("daypart")).alias("daypart_order"),
    )


def with_program_key(frame: DataFrame) -> DataFrame:
    return frame.withColumn("program_key", program_key(F.col("channel_id"), F.col("banner_code")))


def spot_programs(
    current: DataFrame, programs_distinct: DataFrame, programs: DataFrame | None = None
) -> DataFrame:
    """Program key and name of every current spot: one row per distinct
    matching (key, name) pair, or one row with a NULL name.  ``programs``,
    when given, is the raw table whose size bounds the list."""
    names = broadcast_if_bounded(programs_distinct, source=programs)
    keyed = with_program_key(current.select("spot_id", "channel_id", "banner_code"))
    return keyed.join(names, "program_key", "left").select("spot_id", "program_key", "program_name")
