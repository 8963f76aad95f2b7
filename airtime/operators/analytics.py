"""Analyses across all campaigns: channel and advertiser delivery, pacing,
flights, program rankings, share of voice and data-quality reports.

All of them aggregate before they join or rank, so windows run over
aggregated rows (at most one per campaign day, or per program of a channel
month), never over raw spots.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.calendar import daypart_order, month_start, weekday_order
from airtime.functions.keys import program_key
from airtime.functions.measures import cprp, millions
from airtime.operators.enrich import CAMPAIGN, with_weights
from airtime.operators.joins import broadcast_if_bounded


def _total(exact):
    return F.coalesce(exact, F.lit(0)).cast("double")


def _delivery_measures(net_x, spots_x, grp_x) -> list:
    net_m = millions(F.coalesce(net_x, F.lit(0)))
    grp_total = _total(grp_x)
    return [
        net_m.alias("net_m"),
        _total(spots_x).alias("spots_30"),
        grp_total.alias("grp"),
        cprp(net_m, grp_total).alias("cprp"),
    ]


def monthly_channel_delivery(rows: DataFrame) -> DataFrame:
    """Per month, channel (NULL a value) and order type: distinct spots and
    spend, SPOT, GRP and CPRP over every campaign row (copies count)."""
    grouped = rows.groupBy("month_start", "channel_id", "order_type").agg(
        F.countDistinct("spot_id").alias("n_spots"),
        F.sum("net").alias("net_x"),
        F.sum("spot_30").alias("spots_x"),
        F.sum("grp").alias("grp_x"),
    )
    return grouped.select(
        "month_start",
        "channel_id",
        "order_type",
        "n_spots",
        *_delivery_measures(F.col("net_x"), F.col("spots_x"), F.col("grp_x")),
    )


def advertiser_monthly_delivery(rows: DataFrame) -> DataFrame:
    """Per month, advertiser and order type: distinct purchase orders and
    spots, and spend, SPOT, GRP and CPRP over all rows."""
    grouped = rows.groupBy("month_start", "advertiser_id", "order_type").agg(
        F.countDistinct("po_no").alias("n_pos"),
        F.countDistinct("spot_id").alias("n_spots"),
        F.sum("net").alias("net_x"),
        F.sum("spot_30").alias("spots_x"),
        F.sum("grp").alias("grp_x"),
    )
    return grouped.select(
        "month_start",
        "advertiser_id",
        "order_type",
        "n_pos",
        "n_spots",
        *_delivery_measures(F.col("net_x"), F.col("spots_x"), F.col("grp_x")),
    )


#: What each level of ``delivery_totals`` adds up, from single campaign parts to whole months.
TOTAL_LEVELS = {
    "campaign_brand": [*CAMPAIGN, "brand_id"],
    "campaign_channel": [*CAMPAIGN, "channel_id"],
    "campaign": CAMPAIGN,
    "advertiser": ["month_start", "advertiser_id"],
    "channel": ["month_start", "channel_id"],
    "order_type": ["month_start", "order_type"],
    "month": ["month_start"],
}


def delivery_totals(rows: DataFrame) -> DataFrame:
    """Spend, SPOT, GRP and CPRP at every level of TOTAL_LEVELS.

    The log is read and summed once, by campaign, brand and channel; all
    levels are grouping sets over these sums, which are exact decimals, so
    every level adds up to the ones above it.  Columns that a level sums over
    are NULL; ``level`` tells them from brands and channels that are NULL."""
    keys = [*CAMPAIGN, "brand_id", "channel_id"]
    sums = ["net_x", "spots_x", "grp_x"]
    parts = rows.groupBy(*keys).agg(*[F.sum(c).alias(x) for c, x in zip(["net", "spot_30", "grp"], sums)])
    # The grouping id has one bit for each key, first key highest, set where the level sums over it.
    ids = {name: int("".join("01"[key not in of] for key in keys), 2) for name, of in TOTAL_LEVELS.items()}
    level = F.coalesce(*[F.when(F.col("_id") == number, F.lit(name)) for name, number in ids.items()])
    totals = parts.groupingSets([[F.col(key) for key in of] for of in TOTAL_LEVELS.values()], *keys).agg(
        F.grouping_id().alias("_id"), *[F.sum(x).alias(x) for x in sums]
    )
    return totals.select(level.alias("level"), *keys, *_delivery_measures(*[F.col(x) for x in sums]))


def channel_daypart_weekday_grp(rows: DataFrame) -> DataFrame:
    """GRP and SPOT sold per month, channel, daypart and weekday across all
    advertisers."""
    return (
        rows.filter(F.col("daypart").isNotNull() & F.col("channel_id").isNotNull())
        .withColumn("weekday_order", weekday_order(F.col("air_date")))
        .groupBy("month_start", "channel_id", "daypart", "weekday_order")
        .agg(F.sum("spot_30").alias("spots_x"), F.sum("grp").alias("grp_x"))
        .select(
            "month_start",
            "channel_id",
            "daypart",
            daypart_order(F.col("daypart")).alias("daypart_order"),
            "weekday_order",
            _total(F.col("spots_x")).alias("spots_30"),
            _total(F.col("grp_x")).alias("grp"),
        )
    )


def campaign_cumulative_grp(daily_x: DataFrame) -> DataFrame:
    """Running GRP and SPOT through the month per campaign.  The window runs
    over the campaign's daily rows (at most 31), on exact sums."""
    order = Window.partitionBy(*CAMPAIGN).orderBy("air_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    grp_day = F.coalesce(F.col("grp_x"), F.lit(0))
    spots_day = F.coalesce(F.col("spots_30_x"), F.lit(0))
    return daily_x.select(
        *CAMPAIGN,
        "air_date",
        grp_day.cast("double").alias("day_grp"),
        spots_day.cast("double").alias("day_spots_30"),
        F.sum(grp_day).over(order).cast("double").alias("cum_grp"),
        F.sum(spots_day).over(order).cast("double").alias("cum_spots_30"),
    )


def campaign_flights(daily_x: DataFrame) -> DataFrame:
    """Maximal runs of consecutive air days per campaign.  Consecutive days
    share ``air_date - row_number``, which labels each run without a
    self-join; runs stay inside the campaign's month by construction."""
    order = Window.partitionBy(*CAMPAIGN).orderBy("air_date")
    labelled = daily_x.withColumn(
        "_run", F.date_sub(F.col("air_date"), F.row_number().over(order))
    )
    return (
        labelled.groupBy(*CAMPAIGN, "_run")
        .agg(
            F.min("air_date").alias("flight_start"),
            F.max("air_date").alias("flight_end"),
            F.count(F.lit(1)).cast("int").alias("n_days"),
            F.sum("grp_x").alias("grp_x"),
            F.sum("spots_30_x").alias("spots_x"),
        )
        .select(
            *CAMPAIGN,
            "flight_start",
            "flight_end",
            "n_days",
            _total(F.col("grp_x")).alias("grp"),
            _total(F.col("spots_x")).alias("spots_30"),
        )
    )


def _weighted_current(current: DataFrame, duration_weights: DataFrame, *required: str) -> DataFrame:
    condition = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    return with_weights(current.filter(condition), duration_weights).withColumn(
        "month_start", month_start(F.col("air_date"))
    )


def top_programs_per_channel(
    current: DataFrame,
    duration_weights: DataFrame,
    programs_distinct: DataFrame,
    top: int = 10,
    programs: DataFrame | None = None,
) -> DataFrame:
    """The ``top`` programs by GRP per channel and month, ties by name.

    GRP is summed per channel, month and banner before the names are
    attached (one name row copies the sum), then per program name; the
    ranking window holds one row per program of a channel month.
    """
    spots = _weighted_current(current, duration_weights, "air_date", "channel_id")
    by_banner = spots.groupBy("month_start", "channel_id", "banner_code").agg(
        F.sum("grp").alias("grp_x")
    )
    names = broadcast_if_bounded(
        programs_distinct.filter(F.col("program_name").isNotNull()), source=programs
    )
    named = by_banner.withColumn(
        "program_key", program_key(F.col("channel_id"), F.col("banner_code"))
    ).join(names, "program_key")
    per_program = named.groupBy("month_start", "channel_id", "program_name").agg(
        F.sum("grp_x").alias("grp_x")
    )
    grp_total = F.coalesce(F.col("grp_x"), F.lit(0))
    order = Window.partitionBy("month_start", "channel_id").orderBy(
        grp_total.desc(), F.col("program_name").asc()
    )
    return (
        per_program.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= top)
        .select("month_start", "channel_id", "rank", "program_name", grp_total.cast("double").alias("grp"))
    )


def share_of_voice(current: DataFrame, duration_weights: DataFrame) -> DataFrame:
    """Each advertiser's share of a channel's monthly GRP.  Channel totals
    are an aggregate of the advertiser totals joined back by channel and
    month, not a window over an unbounded partition."""
    spots = _weighted_current(current, duration_weights, "air_date", "channel_id", "advertiser_id")
    per_advertiser = spots.groupBy("month_start", "channel_id", "advertiser_id").agg(
        F.sum("grp").alias("adv_x")
    )
    per_channel = per_advertiser.groupBy("month_start", "channel_id").agg(
        F.sum("adv_x").alias("chan_x")
    )
    joined = per_advertiser.join(per_channel, ["month_start", "channel_id"])
    adv = _total(F.col("adv_x"))
    chan = _total(F.col("chan_x"))
    return joined.select(
        "month_start",
        "channel_id",
        "advertiser_id",
        adv.alias("advertiser_grp"),
        chan.alias("channel_grp"),
        F.when(chan != 0, adv / chan).alias("share"),
    )


def advertiser_month_over_month(current: DataFrame, duration_weights: DataFrame) -> DataFrame:
    """Monthly spend and GRP per advertiser beside the previous calendar
    month's (NULL when the advertiser had no rows then)."""
    spots = _weighted_current(current, duration_weights, "air_date", "advertiser_id")
    monthly = spots.groupBy("advertiser_id", "month_start").agg(
        F.sum("net").alias("net_x"), F.sum("grp").alias("grp_x")
    )
    previous = monthly.select(
        "advertiser_id",
        F.add_months(F.col("month_start"), 1).alias("month_start"),
        F.col("net_x").alias("prev_net_x"),
        F.col("grp_x").alias("prev_grp_x"),
        F.lit(True).alias("_has_prev"),
    )
    joined = monthly.join(previous, ["advertiser_id", "month_start"], "left")
    grp_now = _total(F.col("grp_x"))
    has_prev = F.col("_has_prev").isNotNull()
    prev_grp = F.when(has_prev, _total(F.col("prev_grp_x")))
    return joined.select(
        "advertiser_id",
        "month_start",
        millions(F.coalesce(F.col("net_x"), F.lit(0))).alias("net_m"),
        grp_now.alias("grp"),
        F.when(has_prev, millions(F.coalesce(F.col("prev_net_x"), F.lit(0)))).alias("prev_net_m"),
        prev_grp.alias("prev_grp"),
        F.when(prev_grp != 0, grp_now / prev_grp - 1).alias("grp_change"),
    )


def canonical_po(po_no):
    """A purchase order without surrounding white space, upper-cased."""
    return F.upper(F.regexp_replace(po_no, r"^\s+|\s+$", ""))


def po_variants(placed: DataFrame) -> DataFrame:
    """Purchase orders spelled several ways for one advertiser and month."""
    per_po = placed.groupBy("month_start", "advertiser_id", "po_no").agg(
        F.count(F.lit(1)).alias("n_spots")
    ).withColumn("canonical", canonical_po(F.col("po_no")))
    variants = per_po.groupBy("month_start", "advertiser_id", "canonical").agg(
        F.count(F.lit(1)).alias("n_variants")
    )
    return (
        per_po.join(variants, ["month_start", "advertiser_id", "canonical"])
        .filter(F.col("n_variants") > 1)
        .select("month_start", "advertiser_id", "po_no", "canonical", "n_spots", "n_variants")
    )


def unrequested_campaigns(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """Campaigns with rows in the log but no valid request."""
    asked = requests.select(*CAMPAIGN).distinct()
    return summaries.join(asked, CAMPAIGN, "left_anti").select(*CAMPAIGN, "net_m", "grp")


def unmapped_lookup_keys(current: DataFrame, lookups: dict, type_map: DataFrame) -> DataFrame:
    """Spot keys finding no lookup row, per kind, with distinct spots and
    their spend.

    Each current spot names its six keys, which are summed per kind and value
    in one pass over the log, so the anti-join sees one row per key value.
    A NULL key is found by a lookup row with a NULL key."""
    keys = {
        "advertiser": (F.col("advertiser_id"), lookups["advertisers"], "advertiser_id"),
        "brand": (F.col("brand_id"), lookups["brands"], "brand_id"),
        "channel": (F.col("channel_id"), lookups["channels"], "channel_id"),
        "program": (program_key(F.col("channel_id"), F.col("banner_code")), lookups["programs"], "program_key"),
        "duration": (F.col("duration_s"), lookups["duration_weights"], "duration_s"),
        "rate_flag": (F.col("rate_flag"), type_map.filter(F.col("order_type").isNotNull()), "rate_flag"),
    }
    named = [F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key_value")) for kind, (key, _, _) in keys.items()]
    per_key = (
        current.select(F.explode(F.array(*named)).alias("of"), "net")
        .groupBy("of.kind", "of.key_value")
        .agg(F.count(F.lit(1)).alias("n_spots"), F.sum("net").alias("net_x"))
    )
    known = reduce(
        DataFrame.union,
        [
            table.select(F.lit(kind).alias("known_kind"), F.col(column).cast("string").alias("known_key"))
            for kind, (_, table, column) in keys.items()
        ],
    ).distinct()
    found = (F.col("kind") == F.col("known_kind")) & F.col("key_value").eqNullSafe(F.col("known_key"))
    return per_key.join(known, found, "left_anti").select(
        "kind", "key_value", "n_spots", millions(F.coalesce(F.col("net_x"), F.lit(0))).alias("net_m")
    )
