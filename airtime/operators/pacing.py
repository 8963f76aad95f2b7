"""Delivery against plan: while a campaign is running, and what is owed after it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.calendar import month_start
from airtime.functions.measures import millions, sum0
from airtime.operators.enrich import CAMPAIGN


def campaign_plan_totals(plans: DataFrame) -> DataFrame:
    """Exact planned GRP and spend per campaign: its plan lines, each in its
    latest saved version, added up.  Lines that name no campaign are left out."""
    latest_first = Window.partitionBy("plan_id").orderBy(F.col("saved_at").desc())
    return (
        plans.withColumn("_version_rank", F.row_number().over(latest_first))
        .where("_version_rank = 1 AND advertiser_id IS NOT NULL AND po_no IS NOT NULL AND order_type IS NOT NULL")
        .withColumn("month_start", month_start(F.col("plan_month")))
        .groupBy(*CAMPAIGN)
        .agg(sum0(F.col("planned_grp")).alias("planned_grp_x"), sum0(F.col("planned_net")).alias("planned_net_x"))
    )


def campaign_pacing(plans: DataFrame, rows: DataFrame) -> DataFrame:
    """What every planned campaign had delivered by the end of each day of its
    month, beside the part of its plan due by then (the plan spread evenly).

    Spots are summed by campaign day before they meet the plans, so the
    running sums go over at most 31 rows a campaign."""
    daily = rows.groupBy(*CAMPAIGN, "air_date").agg(F.sum("grp").alias("grp_x"), F.sum("net").alias("net_x"))
    last = F.last_day("month_start")
    days = campaign_plan_totals(plans).withColumn("air_date", F.explode(F.sequence(F.col("month_start"), last)))
    due = F.dayofmonth("air_date") / F.dayofmonth(last)
    so_far = Window.partitionBy(*CAMPAIGN).orderBy("air_date").rowsBetween(Window.unboundedPreceding, 0)
    planned_grp = F.col("planned_grp_x").cast("double") * due
    grp = F.coalesce(F.sum("grp_x").over(so_far), F.lit(0))
    net = F.coalesce(F.sum("net_x").over(so_far), F.lit(0))
    return (
        days.join(daily, [*CAMPAIGN, "air_date"], "left")
        .select(
            *CAMPAIGN,
            "air_date",
            planned_grp.alias("planned_grp"),
            grp.cast("double").alias("grp"),
            (millions(F.col("planned_net_x")) * due).alias("planned_net_m"),
            millions(net).alias("net_m"),
        )
        .withColumn("grp_pace", F.when(F.col("planned_grp") != 0, F.col("grp") / F.col("planned_grp")))
        .select(*CAMPAIGN, "air_date", "planned_grp", "grp", "grp_pace", "planned_net_m", "net_m")
    )


def makegood_balance(plans: DataFrame, rows: DataFrame) -> DataFrame:
    """The planned GRP that each purchase order is still owed after each month.

    A surplus pays back what is owed but is not saved up.  So the debt is the
    running sum of planned minus delivered GRP, less the lowest that this sum
    has been so far, if below 0: every surplus that found no debt lies below it."""
    order = [c for c in CAMPAIGN if c != "month_start"]
    # Wide enough for any sum, and narrow enough for differences to stay exact.
    exact = lambda total: total.cast("decimal(30,8)")
    planned = campaign_plan_totals(plans).select(*CAMPAIGN, exact(F.col("planned_grp_x")).alias("planned_x"))
    delivered = rows.groupBy(*CAMPAIGN).agg(exact(sum0(F.col("grp"))).alias("grp_x"))
    both = planned.join(delivered, CAMPAIGN, "full")
    spans = both.groupBy(*order).agg(F.min(F.when(F.col("planned_x").isNotNull(), F.col("month_start"))).alias("first"), F.max("month_start").alias("last"))
    every_month = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    months = spans.where("first IS NOT NULL").select(*order, every_month.alias("month_start"))
    so_far = Window.partitionBy(*order).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    known = months.join(both, CAMPAIGN, "left").fillna(0, ["planned_x", "grp_x"])
    short = known.withColumn("_short", exact(F.sum(F.col("planned_x") - F.col("grp_x")).over(so_far)))
    owed = F.col("_short") - F.least(F.min("_short").over(so_far), F.lit(0))
    return short.select(
        *order,
        "month_start",
        F.col("planned_x").cast("double").alias("planned_grp"),
        F.col("grp_x").cast("double").alias("grp"),
        owed.cast("double").alias("owed_grp"),
    )
