"""Cheap aggregates over the whole log: distinct campaigns per channel,
advertisers that channels share, and quantiles of ratings and cost per rating point.

Quantiles use mergeable Greenwald-Khanna summaries, which Spark combines
map-side: memory per group is bounded by the summary size, so a group
holding a large share of the spots never gathers its rows in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.calendar import month_start

# Accuracy of the quantile summaries: rank error at most 1/ACCURACY of n.
QUANTILE_ACCURACY = 10_000
# Base-2 logarithm of the distinct-count sketches' number of buckets.
SKETCH_SIZE = 14
# The same of the sketches that can be intersected.
THETA_SIZE = 15


def approx_distinct_campaigns(current: DataFrame) -> DataFrame:
    """Estimated distinct (advertiser, purchase order) pairs per month and
    channel: one mergeable HyperLogLog sketch a group, combined map-side, so
    spots are never shuffled by campaign.  A sketch this size counts a few
    hundred values exactly and errs by under 1% (one deviation) beyond."""
    placed = current.filter(
        F.col("air_date").isNotNull()
        & F.col("channel_id").isNotNull()
        & F.col("advertiser_id").isNotNull()
        & F.col("po_no").isNotNull()
    )
    campaign = F.concat_ws(":", F.col("advertiser_id").cast("string"), "po_no")
    return placed.groupBy(month_start(F.col("air_date")).alias("month_start"), "channel_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(campaign, F.lit(SKETCH_SIZE))).cast("double").alias("est_campaigns")
    )


def approx_tvr_quantiles(current: DataFrame) -> DataFrame:
    """Exact count and approximate median and 90th percentile of the spot
    rating per channel and daypart (exact text)."""
    rated = current.filter(F.col("tvr").isNotNull() & F.col("daypart").isNotNull())
    quantiles = F.percentile_approx(
        F.col("tvr").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY
    )
    return (
        rated.groupBy("channel_id", "daypart")
        .agg(F.count(F.lit(1)).alias("n_spots"), quantiles.alias("_q"))
        .select(
            "channel_id",
            "daypart",
            "n_spots",
            F.col("_q")[0].alias("tvr_p50"),
            F.col("_q")[1].alias("tvr_p90"),
        )
    )


def approx_cprp_quantiles(summaries: DataFrame) -> DataFrame:
    """Per month and order type, the number of campaigns with a defined CPRP
    and approximate 10th, 50th and 90th percentiles of it."""
    priced = summaries.filter(F.col("cprp").isNotNull())
    quantiles = F.percentile_approx(F.col("cprp"), [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        priced.groupBy("month_start", "order_type")
        .agg(F.count(F.lit(1)).alias("n_campaigns"), quantiles.alias("_q"))
        .select(
            "month_start",
            "order_type",
            "n_campaigns",
            F.col("_q")[0].alias("cprp_p10"),
            F.col("_q")[1].alias("cprp_p50"),
            F.col("_q")[2].alias("cprp_p90"),
        )
    )


def shared_advertisers(current: DataFrame) -> DataFrame:
    """For every two channels, how many advertisers were on both and on either
    of them in each month, quarter and year.

    One theta sketch is made per channel and month.  Those of longer periods
    are unions of them, and pairs of channels intersect theirs, so advertisers
    are hashed once and never shuffled.  Sketches count exactly up to
    ``2 ** THETA_SIZE`` advertisers and err by about 0.6% beyond."""
    placed = current.where("advertiser_id IS NOT NULL AND channel_id IS NOT NULL AND air_date IS NOT NULL")
    size = F.lit(THETA_SIZE)
    monthly = placed.groupBy(month_start(F.col("air_date")).alias("month_start"), "channel_id").agg(
        F.theta_sketch_agg("advertiser_id", size).alias("buyers")
    )
    kinds = F.array(
        *(F.struct(F.lit(kind).alias("period"), F.trunc("month_start", kind).alias("period_start")) for kind in ("month", "quarter", "year"))
    )
    periods = (
        monthly.select(F.inline(kinds), "channel_id", "buyers")
        .groupBy("period", "period_start", "channel_id")
        .agg(F.theta_union_agg("buyers", size).alias("buyers"))
    )
    side = lambda x: periods.select("period", "period_start", F.col("channel_id").alias(f"channel_{x}"), F.col("buyers").alias(f"buyers_{x}"))
    pairs = side("a").join(side("b"), ["period", "period_start"]).where("channel_a < channel_b")
    both = F.theta_sketch_estimate(F.theta_intersection("buyers_a", "buyers_b")).cast("double")
    either = F.theta_sketch_estimate(F.theta_union("buyers_a", "buyers_b", size)).cast("double")
    return pairs.select("period", "period_start", "channel_a", "channel_b", F.least(both, either).alias("est_shared"), either.alias("est_either"))
