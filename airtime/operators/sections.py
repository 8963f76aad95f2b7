"""Report sections, per campaign and per request.

Every section is first aggregated per campaign from the campaign rows (exact
decimal sums, combined map-side before the shuffle), then joined to the
valid requests on the campaign key.  A request's section therefore equals
its campaign's section, and a campaign requested several times is computed
once.  Sums skip NULLs and an empty sum is 0; ``*_x`` columns hold the exact
decimal sums that the published doubles are derived from.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.calendar import (
    WEEKDAY_COLUMNS,
    daypart_order,
    day_of_month,
    weekday_name,
    weekday_order,
)
from airtime.functions.display import cprp_text, two_decimals, whole_number
from airtime.functions.keys import program_key
from airtime.functions.measures import cprp, millions
from airtime.operators.enrich import CAMPAIGN, CAMPAIGN_SPOT_KEY
from airtime.operators.joins import broadcast_if_bounded
from airtime.operators.spot_log import placed_spots


def _total(exact):
    """An exact sum as double, 0 when it is NULL."""
    return F.coalesce(exact, F.lit(0)).cast("double")


def _net_m(exact):
    return millions(F.coalesce(exact, F.lit(0)))


def _measures(frame: DataFrame) -> list:
    net_m = _net_m(F.col("net_x"))
    grp_total = _total(F.col("grp_x"))
    return [
        net_m.alias("net_m"),
        _total(F.col("spots_30_x")).alias("spots_30"),
        grp_total.alias("grp"),
        cprp(net_m, grp_total).alias("cprp"),
    ]


def for_requests(requests: DataFrame, campaign_frame: DataFrame, keys=CAMPAIGN) -> DataFrame:
    """Gives each valid request the rows of its campaign."""
    return requests.join(campaign_frame, list(keys), "inner")


# Daily delivery -------------------------------------------------------------


def campaign_daily(rows: DataFrame) -> DataFrame:
    """Exact 30-second spots and GRP per campaign and air date."""
    return rows.groupBy(*CAMPAIGN, "air_date").agg(
        F.sum("spot_30").alias("spots_30_x"), F.sum("grp").alias("grp_x")
    )


def all_campaign_daily_delivery(daily: DataFrame) -> DataFrame:
    return daily.select(
        *CAMPAIGN,
        "air_date",
        _total(F.col("spots_30_x")).alias("spots_30"),
        _total(F.col("grp_x")).alias("grp"),
    )


def daily_delivery(requests: DataFrame, daily: DataFrame, keep=()) -> DataFrame:
    """Per request and day of month with base rows: SPOT and GRP.  ``keep``
    names request columns to carry along (the report month, for writing)."""
    return for_requests(requests, daily).select(
        "request_id",
        *keep,
        day_of_month(F.col("air_date")).alias("day_of_month"),
        _total(F.col("spots_30_x")).alias("spots_30"),
        _total(F.col("grp_x")).alias("grp"),
    )


# Daypart by weekday ----------------------------------------------------------


def campaign_daypart_weekday(rows: DataFrame) -> DataFrame:
    """Exact GRP per campaign, daypart (exact text) and weekday; rows with a
    NULL daypart leave the grid."""
    day = F.col("air_date")
    return (
        rows.filter(F.col("daypart").isNotNull())
        .withColumn("weekday_order", weekday_order(day))
        .withColumn("weekday", weekday_name(day))
        .groupBy(*CAMPAIGN, "daypart", "weekday_order", "weekday")
        .agg(F.sum("grp").alias("grp_x"))
    )


def daypart_weekday_grp(requests: DataFrame, cells: DataFrame, keep=()) -> DataFrame:
    return _grid_cells(for_requests(requests, cells), ["request_id", *keep])


def all_campaign_daypart_grid(cells: DataFrame) -> DataFrame:
    return daypart_grid(_grid_cells(cells, CAMPAIGN), key=CAMPAIGN)


def _grid_cells(cells: DataFrame, keys: list) -> DataFrame:
    return cells.select(
        *keys,
        "daypart",
        daypart_order(F.col("daypart")).alias("daypart_order"),
        "weekday",
        "weekday_order",
        _total(F.col("grp_x")).alias("grp"),
    )


def daypart_grid(cells: DataFrame, key: str = "request_id") -> DataFrame:
    """Reshapes daypart-by-weekday GRP into one row per daypart with the
    seven weekday columns; a cell without spots is NULL, not 0."""
    keys = [key] if isinstance(key, str) else list(key)
    wide = cells.groupBy(*keys, "daypart", "daypart_order").pivot(
        "weekday_order", list(range(1, 8))
    ).agg(F.first("grp"))
    return wide.select(
        *keys,
        "daypart",
        "daypart_order",
        *[F.col(str(i + 1)).alias(name) for i, name in enumerate(WEEKDAY_COLUMNS)],
    )


def grid_display(grid: DataFrame) -> DataFrame:
    """The matrix as the heatmap labels it: two decimals, and empty text where
    a daypart had no spots on that weekday."""
    cells = [F.coalesce(two_decimals(F.col(name)), F.lit("")).alias(name) for name in WEEKDAY_COLUMNS]
    return grid.select("request_id", "daypart", "daypart_order", *cells)


def grid_axes(cells: DataFrame) -> DataFrame:
    """Per request, the daypart labels present (by daypart order, then label)
    and the weekday names present (by weekday order), comma-joined."""
    dayparts = F.array_sort(F.collect_set(F.struct("daypart_order", "daypart")))
    weekdays = F.array_sort(F.collect_set(F.struct("weekday_order", "weekday")))
    return cells.groupBy("request_id").agg(
        F.array_join(F.transform(dayparts, lambda x: x["daypart"]), ",").alias("dayparts"),
        F.array_join(F.transform(weekdays, lambda x: x["weekday"]), ",").alias("weekdays"),
    )


# Brand and program reviews --------------------------------------------------


def _named_channels(channels: DataFrame) -> DataFrame:
    return broadcast_if_bounded(
        channels.filter(F.col("channel_name").isNotNull()).select(
            F.col("channel_id").alias("_c_id"), "channel_name"
        )
    )


def _review_sums(frame: DataFrame, keys: list) -> DataFrame:
    """Sums by name.  A campaign has one row per pair of ids here, however many
    spots it has, so its rows are brought together: what joins or orders the
    review by campaign then moves none of them again."""
    return frame.repartition(*CAMPAIGN).groupBy(*keys).agg(
        F.sum("net_x").alias("net_x"),
        F.sum("spots_30_x").alias("spots_30_x"),
        F.sum("grp_x").alias("grp_x"),
    )


def by_ids(rows: DataFrame, ids: list) -> DataFrame:
    """Exact spend, SPOT and GRP per campaign and the given id columns."""
    return _by_ids(rows, ids)


def _by_ids(rows: DataFrame, ids: list) -> DataFrame:
    return rows.groupBy(*CAMPAIGN, *ids).agg(
        F.sum("net").alias("net_x"),
        F.sum("spot_30").alias("spots_30_x"),
        F.sum("grp").alias("grp_x"),
    )


def campaign_brand_review(
    rows: DataFrame,
    brands_distinct: DataFrame,
    channels: DataFrame,
    brands: DataFrame | None = None,
    by_brand_ids: DataFrame | None = None,
) -> DataFrame:
    """Exact spend, SPOT and GRP per campaign, brand name and channel name.

    Rows are summed per brand and channel id first; each id sum is then
    matched to every (id, name) pair of the brand list and every channel row
    (equal or both NULL) and summed again by name, which equals matching
    every spot, because a match only copies a spot.  Matches with a NULL
    name are dropped; ids sharing a name merge.  ``brands``, when given, is
    the raw table whose size bounds the brand list.
    """
    names = broadcast_if_bounded(
        brands_distinct.filter(F.col("brand_name").isNotNull()).select(
            F.col("brand_id").alias("_b_id"), "brand_name"
        ),
        source=brands,
    )
    chans = _named_channels(channels)
    by_ids = by_brand_ids if by_brand_ids is not None else _by_ids(rows, ["brand_id", "channel_id"])
    named = by_ids.join(names, by_ids["brand_id"].eqNullSafe(names["_b_id"])).join(
        chans, by_ids["channel_id"].eqNullSafe(chans["_c_id"])
    )
    return _review_sums(named, [*CAMPAIGN, "brand_name", "channel_name"])


def campaign_program_review(
    rows: DataFrame, programs_distinct: DataFrame, channels: DataFrame, programs: DataFrame | None = None
) -> DataFrame:
    """Exact spend, SPOT and GRP per campaign, program name and channel name;
    the program is named through the ``channel_id|banner_code`` key.
    ``programs``, when given, is the raw table whose size bounds the list."""
    names = broadcast_if_bounded(
        programs_distinct.filter(F.col("program_name").isNotNull()), source=programs
    )
    chans = _named_channels(channels)
    by_ids = _by_ids(rows, ["channel_id", "banner_code"]).withColumn(
        "program_key", program_key(F.col("channel_id"), F.col("banner_code"))
    )
    named = by_ids.join(names, "program_key").join(
        chans, by_ids["channel_id"].eqNullSafe(chans["_c_id"])
    )
    return _review_sums(named, [*CAMPAIGN, "program_name", "channel_name"])


def all_campaign_review(review: DataFrame, name: str) -> DataFrame:
    return review.select(*CAMPAIGN, name, "channel_name", *_measures(review))


def review(requests: DataFrame, campaign_review: DataFrame, name: str, keep=()) -> DataFrame:
    """A request's brand or program review: its campaign's rows."""
    joined = for_requests(requests, campaign_review)
    return joined.select("request_id", *keep, name, "channel_name", *_measures(joined))


def review_display(review_rows: DataFrame, name: str, keys=("request_id",)) -> DataFrame:
    """Review rows numbered from 1 per request (or other ``keys``) by name, then
    channel, and written as whole numbers; every row is kept."""
    order = Window.partitionBy(*keys).orderBy(F.col(name), F.col("channel_name"))
    return review_rows.select(
        *keys,
        F.row_number().over(order).cast("int").alias("row_no"),
        name,
        "channel_name",
        whole_number(F.col("net_m")).alias("net"),
        whole_number(F.col("spots_30")).alias("spots"),
        whole_number(F.col("grp")).alias("grp"),
        cprp_text(F.col("cprp"), F.col("net_m")).alias("cprp"),
    )


def request_review_display(requests: DataFrame, campaign_review: DataFrame, name: str) -> DataFrame:
    """``review_display`` of each request's campaign.  Rows are numbered once
    per campaign, where they lie together, not per request."""
    shown = review_display(all_campaign_review(campaign_review, name), name, CAMPAIGN)
    return for_requests(requests, shown).select(
        "request_id", "row_no", name, "channel_name", "net", "spots", "grp", "cprp"
    )


# NTC spend --------------------------------------------------------------------


def campaign_ntc_by_rate_flag(current: DataFrame) -> DataFrame:
    """Exact NTC spend (inventory code exactly 'N') per campaign month,
    advertiser, purchase order and rate flag, a NULL flag being a group.  No
    weight, brand or channel match is involved."""
    return (
        placed_spots(current)
        .filter(F.col("inventory_code") == F.lit("N"))
        .groupBy(*CAMPAIGN_SPOT_KEY, "rate_flag")
        .agg(F.sum("net").alias("ntc_x"))
    )


def ntc_by_rate_flag(requests: DataFrame, ntc_flags: DataFrame) -> DataFrame:
    """A request's NTC spend per rate flag; NULL when every net is NULL."""
    return for_requests(requests, ntc_flags, CAMPAIGN_SPOT_KEY).select(
        "request_id", "rate_flag", millions(F.col("ntc_x")).alias("ntc_net_m")
    )


def _mapped_ntc(ntc: DataFrame, type_map: DataFrame) -> DataFrame:
    mapping = broadcast_if_bounded(
        type_map.select(F.col("rate_flag").alias("_m_flag"), F.col("order_type").alias("_m_type"))
    )
    return ntc.join(mapping, ntc["rate_flag"].eqNullSafe(mapping["_m_flag"]))


def ntc_by_order_type(requests: DataFrame, ntc_flags: DataFrame, type_map: DataFrame) -> DataFrame:
    """A request's NTC spend per rate flag, copied once per mapping of the
    flag and kept where the mapped order type is the requested one."""
    ntc = for_requests(requests, ntc_flags, CAMPAIGN_SPOT_KEY)
    return (
        _mapped_ntc(ntc, type_map)
        .filter(F.col("_m_type") == F.col("order_type"))
        .select("request_id", "rate_flag", "order_type", millions(F.col("ntc_x")).alias("ntc_net_m"))
    )


def campaign_ntc(ntc_flags: DataFrame, type_map: DataFrame) -> DataFrame:
    """Exact NTC spend per campaign (flags mapped to each order type)."""
    return (
        _mapped_ntc(ntc_flags, type_map)
        .filter(F.col("_m_type").isNotNull())
        .withColumnRenamed("_m_type", "order_type")
        .groupBy(*CAMPAIGN)
        .agg(F.sum("ntc_x").alias("ntc_x"))
    )


# Summary ------------------------------------------------------------------------


def campaign_summaries(
    by_brand_ids: DataFrame,
    brands_distinct: DataFrame,
    channels: DataFrame,
    ntc_x: DataFrame,
    brands: DataFrame | None = None,
) -> DataFrame:
    """Exact totals per campaign having rows: spend and GRP of its brand
    review, and NTC spend.

    One aggregation gives both the campaigns and their brand-review totals:
    the per-id sums are left-joined to the brand names and channels (a match
    copies the sum, as in the review), and only copies with both names count
    towards the totals, while every campaign keeps its row.
    """
    names = broadcast_if_bounded(
        brands_distinct.filter(F.col("brand_name").isNotNull()).select(
            F.col("brand_id").alias("_b_id"), "brand_name"
        ),
        source=brands,
    )
    chans = _named_channels(channels)
    joined = by_brand_ids.join(names, by_brand_ids["brand_id"].eqNullSafe(names["_b_id"]), "left").join(
        chans, by_brand_ids["channel_id"].eqNullSafe(chans["_c_id"]), "left"
    )
    named = F.col("brand_name").isNotNull() & F.col("channel_name").isNotNull()
    totals = joined.groupBy(*CAMPAIGN).agg(
        F.sum(F.when(named, F.col("net_x"))).alias("net_x"),
        F.sum(F.when(named, F.col("grp_x"))).alias("grp_x"),
    )
    return totals.join(ntc_x, CAMPAIGN, "left")


def summary_measures() -> list:
    net_m = _net_m(F.col("net_x"))
    grp_total = _total(F.col("grp_x"))
    return [
        net_m.alias("net_m"),
        _net_m(F.col("ntc_x")).alias("ntc_net_m"),
        grp_total.alias("grp"),
        cprp(net_m, grp_total).alias("cprp"),
    ]


def all_campaign_summaries(summaries_x: DataFrame) -> DataFrame:
    return summaries_x.select(*CAMPAIGN, *summary_measures())


def campaign_summary(requests: DataFrame, summaries_x: DataFrame) -> DataFrame:
    """The four totals per valid request; zeros and a NULL CPRP when its
    campaign has no rows."""
    joined = requests.join(summaries_x, CAMPAIGN, "left")
    return joined.select("request_id", *summary_measures())


def summary_display(summary: DataFrame) -> DataFrame:
    """The four totals as the summary table shows them: whole numbers."""
    return summary.select(
        "request_id",
        whole_number(F.col("net_m")).alias("net"),
        whole_number(F.col("ntc_net_m")).alias("ntc_net"),
        whole_number(F.col("grp")).alias("grp"),
        cprp_text(F.col("cprp"), F.col("net_m")).alias("cprp"),
    )
