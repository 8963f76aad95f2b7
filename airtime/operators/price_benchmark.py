"""What a campaign paid beside what others paid for the same air time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.measures import millions, sum0
from airtime.operators.enrich import CAMPAIGN

#: Air time that is sold at comparable prices.
CELL = ["month_start", "channel_id", "daypart", "order_type"]


def campaign_price_benchmark(rows: DataFrame) -> DataFrame:
    """One row per campaign: its spend in cells with a market price, the same
    GRP at that price, and the ratio.

    A cell's market price leaves out the advertiser's own spots.  Rows are
    summed per campaign and cell once; the advertisers' and the cells' sums are
    made of these, so no cell gathers its spots in one task."""

    def total(column: str, name: str) -> Column:
        """An exact sum, narrow enough for differences to stay exact."""
        return sum0(F.col(column)).cast("decimal(30,8)").alias(name)

    spend = rows.groupBy(*CAMPAIGN, "channel_id", "daypart").agg(total("net", "net_x"), total("grp", "grp_x"))
    own = spend.groupBy(*CELL, "advertiser_id").agg(total("net_x", "own_net"), total("grp_x", "own_grp"))
    every = own.groupBy(*CELL).agg(total("own_net", "all_net"), total("own_grp", "all_grp"))
    others_grp = F.col("all_grp") - F.col("own_grp")
    price = millions(F.col("all_net") - F.col("own_net")) / others_grp.cast("double")
    prices = own.join(every, CELL).where(others_grp > 0).select(*CELL, "advertiser_id", price.alias("price"))
    priced = spend.join(prices, [*CELL, "advertiser_id"], "left")
    has_price = F.col("price").isNotNull()
    return (
        priced.groupBy(*CAMPAIGN)
        .agg(
            millions(sum0(F.when(has_price, F.col("net_x")))).alias("net_m"),
            sum0(F.when(has_price, F.col("grp_x"))).cast("double").alias("grp"),
            sum0(F.col("grp_x").cast("double") * F.col("price")).cast("double").alias("market_net_m"),
            millions(sum0(F.when(~has_price, F.col("net_x")))).alias("unpriced_net_m"),
        )
        .withColumn("price_index", F.when(F.col("market_net_m") > 0, F.col("net_m") / F.col("market_net_m")))
        .select(*CAMPAIGN, "net_m", "grp", "market_net_m", "price_index", "unpriced_net_m")
    )
