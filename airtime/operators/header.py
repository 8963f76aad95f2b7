"""Report identity and delivery: advertiser name, period, status, header,
recipients and the GRP reconciliation audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.calendar import month_start, period_label
from airtime.functions.measures import millions
from airtime.operators.enrich import CAMPAIGN

# Subject line of every report e-mail, followed by the period label.
SUBJECT_PREFIX = "Report Postbuy "


def advertiser_lookup(requests: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Per valid request: whether the advertiser exists, and its smallest
    non-NULL name in code point order, as stored."""
    names = advertisers.groupBy("advertiser_id").agg(
        F.min("advertiser_name").alias("advertiser_name"), F.lit(True).alias("found")
    )
    return requests.join(names, "advertiser_id", "left").select(
        "request_id",
        "advertiser_id",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "advertiser_name",
    )


def spot_months(current: DataFrame) -> DataFrame:
    """Calendar months holding the air date of at least one current spot."""
    return (
        current.filter(F.col("air_date").isNotNull())
        .select(month_start(F.col("air_date")).alias("month_start"))
        .distinct()
    )


def report_periods(requests: DataFrame, months: DataFrame) -> DataFrame:
    """Period label of each valid request whose month has spots."""
    return requests.join(months, "month_start", "inner").select(
        "request_id", "month_start", period_label(F.col("month_start")).alias("period")
    )


def request_status(
    parsed: DataFrame, lookup: DataFrame, periods: DataFrame, present: DataFrame
) -> DataFrame:
    """First that applies: invalid_request, unknown_advertiser, no_period,
    no_spots, ok.  Every request gets a status; none fails the batch."""
    joined = (
        parsed.join(lookup.select("request_id", "found"), "request_id", "left")
        .join(periods.select("request_id", "period"), "request_id", "left")
        .join(present, CAMPAIGN, "left")
    )
    status = (
        F.when(~F.col("is_valid"), F.lit("invalid_request"))
        .when(~F.coalesce(F.col("found"), F.lit(False)), F.lit("unknown_advertiser"))
        .when(F.col("period").isNull(), F.lit("no_period"))
        .when(F.col("_has_rows").isNull(), F.lit("no_spots"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("request_id", status.alias("status"))


def report_header(parsed: DataFrame, lookup: DataFrame, periods: DataFrame) -> DataFrame:
    return (
        parsed.join(lookup.select("request_id", "advertiser_name"), "request_id", "left")
        .join(periods.select("request_id", "period"), "request_id", "left")
        .select("request_id", "advertiser_name", "po_no", "order_type", "period")
    )


def delivery_manifest(parsed: DataFrame, periods: DataFrame, contact: DataFrame, keep=()) -> DataFrame:
    """Subject, recipients and greeting per valid request with a period.

    Recipients are the client list followed by the cc list, order and
    duplicates kept.  The contact (at most one row, so a broadcast of proven
    size) is greeted but never added to the recipients.
    """
    greeting = F.broadcast(
        contact.limit(1).select(F.col("user_name").alias("greeting_name"), F.lit(1).alias("_k"))
    )
    return (
        parsed.filter(F.col("is_valid"))
        .join(periods.select("request_id", "period"), "request_id")
        .withColumn("_k", F.lit(1))
        .join(greeting, "_k", "left")
        .select(
            "request_id",
            *[parsed[name] for name in keep],
            F.concat(F.lit(SUBJECT_PREFIX), F.col("period")).alias("subject"),
            F.array_join(F.col("client"), ",").alias("to_list"),
            F.array_join(F.col("cc"), ",").alias("cc_list"),
            F.array_join(F.concat(F.col("client"), F.col("cc")), ",").alias("recipients"),
            "greeting_name",
        )
    )


def grp_reconciliation(
    status: DataFrame,
    requests: DataFrame,
    daily_x: DataFrame,
    cells_x: DataFrame,
    brand_x: DataFrame,
    program_x: DataFrame,
) -> DataFrame:
    """GRP and spend totals of every section side by side, per ok request.
    Totals come from the exact per-campaign sums."""

    def totals(frame, alias_grp, alias_net=None):
        aggs = [F.sum("grp_x").alias(alias_grp)]
        if alias_net:
            aggs.append(F.sum("net_x").alias(alias_net))
        return frame.groupBy(*CAMPAIGN).agg(*aggs)

    ok = requests.join(status.filter(F.col("status") == "ok").select("request_id"), "request_id")
    joined = (
        ok.join(totals(daily_x, "g_daily"), CAMPAIGN, "left")
        .join(totals(cells_x, "g_grid"), CAMPAIGN, "left")
        .join(totals(brand_x, "g_brand", "n_brand"), CAMPAIGN, "left")
        .join(totals(program_x, "g_program", "n_program"), CAMPAIGN, "left")
    )
    def as_double(name):
        return F.coalesce(F.col(name), F.lit(0)).cast("double")

    return joined.select(
        "request_id",
        as_double("g_daily").alias("grp_daily"),
        as_double("g_grid").alias("grp_grid"),
        as_double("g_brand").alias("grp_brand"),
        as_double("g_program").alias("grp_program"),
        millions(F.coalesce(F.col("n_brand"), F.lit(0))).alias("net_brand_m"),
        millions(F.coalesce(F.col("n_program"), F.lit(0))).alias("net_program_m"),
    )
