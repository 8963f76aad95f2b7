"""Spend anomalies: campaign days and channel prices that depart sharply
from the usual pattern.

Two kinds of flags, both computed from aggregates (never raw spots):

* ``daily_spend``: a campaign day whose spend lies ``threshold`` deviations
  or more from what the campaign's other days lead one to expect;
* ``channel_cprp``: a campaign's cost per rating point on one channel that
  is at least ``ratio_threshold`` times above or below the usual one.

Small groups are judged too: what a campaign or a channel month lacks in rows
is made up by the pattern of all campaigns, or of the channel's other months,
which counts as one more row of the group.  Sums and medians are mergeable, so
a campaign or a channel holding a large share of the spots is combined
map-side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.measures import millions
from airtime.operators.enrich import CAMPAIGN
from airtime.plans.workspace import written_once

# Spend differs by this much, as a logarithm, between days that are alike.
USUAL_SPREAD = 0.1


def _log_spend(net: Column) -> Column:
    """Spend on a scale where equal ratios are equal distances; refunds mirror
    spend, and 0 stays 0."""
    return F.signum(net) * F.log1p(F.abs(net))


def daily_spend_anomalies(rows: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Each day is compared with the campaign's other days, so a huge day
    cannot hide in its own mean and deviation.

    The expected level is the other days' mean drawn towards the mean of all
    campaigns by their respective spreads; a campaign of a single day is held
    against all campaigns."""
    spend = F.coalesce(F.sum("net"), F.lit(0)).cast("double")
    daily = rows.groupBy(*CAMPAIGN, "air_date").agg(spend.alias("net")).withColumn("y", _log_spend(F.col("net")))
    campaigns = daily.groupBy(*CAMPAIGN).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("net").alias("sum_net"),
        F.avg("y").alias("mean_y"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("squares"),
    )
    usual = campaigns.agg(
        (F.sum("squares") / F.greatest(F.sum(F.col("n") - 1), F.lit(1))).alias("within"),
        F.avg("mean_y").alias("level"),
        F.var_samp("mean_y").alias("between"),
    )
    others = F.col("n") - 1
    away = F.col("y") - F.col("mean_y")
    # Mean and squared deviations of the other days, from those of all days.
    mean_others = F.when(others > 0, F.col("mean_y") - away / others)
    squares_others = F.when(others > 0, F.greatest(F.col("squares") - away * away * F.col("n") / others, F.lit(0.0)))
    variance = (F.coalesce(squares_others, F.lit(0.0)) + F.col("within")) / F.greatest(others, F.lit(1)) + F.lit(
        USUAL_SPREAD**2
    )
    trust_others = others / F.col("variance")
    trust_usual = F.coalesce(1 / (F.col("between") + USUAL_SPREAD**2), F.lit(0.0))
    trust = trust_others + trust_usual
    level = F.coalesce(trust_others * mean_others, F.lit(0.0)) + trust_usual * F.col("level")
    expected = F.try_divide(level, trust)
    scored = (
        daily.join(campaigns, CAMPAIGN)
        .join(F.broadcast(usual))
        .withColumn("variance", variance)
        .withColumn("expected", expected)
        .withColumn("score", (F.col("y") - F.col("expected")) / F.sqrt(F.col("variance") + F.try_divide(F.lit(1.0), trust)))
    )
    return scored.filter(F.abs(F.col("score")) >= threshold).select(
        *CAMPAIGN,
        F.lit("daily_spend").alias("kind"),
        "air_date",
        F.lit(None).cast("bigint").alias("channel_id"),
        millions(F.col("net")).alias("value"),
        millions(F.signum("expected") * F.expm1(F.abs(F.col("expected")))).alias("baseline"),
        "score",
    )


def channel_cprp_anomalies(rows: DataFrame, ratio_threshold: float = 3.0) -> DataFrame:
    """The usual price is the channel's median in the month, with the
    channel's median over all months counting as one more campaign."""
    per_channel = (
        rows.filter(F.col("channel_id").isNotNull())
        .groupBy(*CAMPAIGN, "channel_id")
        .agg(F.sum("net").alias("net_x"), F.sum("grp").alias("grp_x"))
        .withColumn("cprp", F.when(F.col("grp_x") > 0, millions(F.col("net_x")) / F.col("grp_x").cast("double")))
        .filter(F.col("cprp") > 0)
    )
    median = F.percentile_approx("cprp", 0.5, 10_000)
    in_month = per_channel.groupBy("month_start", "channel_id").agg(
        median.alias("month_median"), F.count(F.lit(1)).alias("n")
    )
    overall = per_channel.groupBy("channel_id").agg(median.alias("channel_median"))
    blended = F.exp((F.col("n") * F.log("month_median") + F.log("channel_median")) / (F.col("n") + 1))
    usual = in_month.join(overall, "channel_id").select("month_start", "channel_id", blended.alias("usual"))
    scored = per_channel.join(usual, ["month_start", "channel_id"]).withColumn("score", F.col("cprp") / F.col("usual"))
    return scored.filter(
        (F.col("score") >= ratio_threshold) | (F.col("score") <= 1.0 / ratio_threshold)
    ).select(
        *CAMPAIGN,
        F.lit("channel_cprp").alias("kind"),
        F.lit(None).cast("date").alias("air_date"),
        "channel_id",
        F.col("cprp").alias("value"),
        F.col("usual").alias("baseline"),
        "score",
    )


def spend_anomalies(rows: DataFrame) -> DataFrame:
    """Both kinds of flags, one row per flagged campaign day or campaign
    channel.  Both start from the same stored sums, so the log is read once.

    A campaign has one sum a day and channel, however many spots it has.  So
    its sums are brought together once, and its days, its channels and its
    totals are taken from them where they are."""
    sums = rows.groupBy(*CAMPAIGN, "air_date", "channel_id").agg(F.sum("net").alias("net"), F.sum("grp").alias("grp"))
    sums = written_once(sums, "campaign_day_channels")
    # The joins need these filters; set here, all parts read the same rows.
    for name in CAMPAIGN:
        sums = sums.where(F.col(name).isNotNull())
    sums = sums.repartition(*CAMPAIGN)
    return daily_spend_anomalies(sums).unionByName(channel_cprp_anomalies(sums))
