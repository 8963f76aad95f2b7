"""Campaign selections: the current spots of the requested campaigns, which
the report sections are summed from, and row-level selections per request.

The report sections never need rows per request (they join per-campaign
aggregates instead); these exist for inspection and export.  The requests go
to the spot rows, which stay where they are; only beyond ``REQUESTS_MAX_ROWS``
are both shuffled on the campaign key, and a campaign holding a large share of
all spots is then split by adaptive skew-join handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.calendar import month_start
from airtime.operators.enrich import CAMPAIGN, CAMPAIGN_SPOT_KEY
from airtime.operators.joins import broadcast_if_bounded
from airtime.operators.spot_log import SPOT_COLUMNS, current_spots, placed_spots

# Most campaigns whose hashes, 8 bytes each, are shipped to every executor.
HASHES_MAX_ROWS = 5_000_000
# Most requests shipped to every executor, about 150 bytes each.
REQUESTS_MAX_ROWS = 2_000_000

CAMPAIGN_SPOT_COLUMNS = [
    "request_id",
    "spot_id",
    "air_date",
    "brand_id",
    "channel_id",
    "banner_code",
    "daypart",
    "rate_flag",
    "duration_s",
    "net",
    "tvr",
    "inventory_code",
]


def _campaign_hash(month: Column) -> Column:
    return F.xxhash64(month, F.col("advertiser_id"), F.col("po_no"))


def with_requested(spots: DataFrame, requests: DataFrame) -> DataFrame:
    """Adds ``is_requested``: true for spots of a requested month, advertiser
    and purchase order, else NULL.

    Campaigns are compared by hash, which keeps even a large list small enough
    to broadcast.  A spot of another campaign may pass by a rare equal hash; it
    drops out where its campaign is joined to the requests."""
    hashes = requests.select(_campaign_hash(F.col("month_start")).alias("_campaign")).distinct()
    wanted = broadcast_if_bounded(hashes, HASHES_MAX_ROWS).withColumn("is_requested", F.lit(True))
    hashed = spots.withColumn("_campaign", _campaign_hash(month_start(F.col("air_date"))))
    return hashed.join(wanted, "_campaign", "left").drop("_campaign")


def requested_current_spots(spots: DataFrame, requests: DataFrame) -> DataFrame:
    """The current spots of a log with ``is_requested``; those of other
    campaigns keep their id, load time and air date only.

    Any version may replace a requested one, so all of them are compared, but
    only requested ones are shuffled with their other columns."""
    kept = ("spot_id", "loaded_at", "air_date")
    marked = with_requested(spots, requests)
    columns = [F.col(c) if c in kept else F.when(F.col("is_requested"), F.col(c)).alias(c) for c in SPOT_COLUMNS]
    return current_spots(marked.select(*columns, "is_requested"), keep=["is_requested"])


def campaign_spots(requests: DataFrame, current: DataFrame) -> DataFrame:
    """One row per valid request and current spot of its calendar month,
    advertiser and purchase order (exact text)."""
    spots = placed_spots(current)
    asked = broadcast_if_bounded(requests.select("request_id", *CAMPAIGN_SPOT_KEY), REQUESTS_MAX_ROWS)
    return asked.join(spots, CAMPAIGN_SPOT_KEY).select(
        *CAMPAIGN_SPOT_COLUMNS
    )


def campaign_base(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Each valid request's campaign rows: weighted, classified and of the
    requested order type."""
    return broadcast_if_bounded(requests, REQUESTS_MAX_ROWS).join(rows, CAMPAIGN).select(
        "request_id",
        "spot_id",
        "air_date",
        "brand_id",
        "channel_id",
        "banner_code",
        "daypart",
        "net",
        rows["spot_30"].cast("double").alias("spot_30"),
        rows["grp"].cast("double").alias("grp"),
    )
