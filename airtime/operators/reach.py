"""How many viewers a campaign has reached, from the ratings of its spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators.enrich import CAMPAIGN


def campaign_reach(spots: DataFrame) -> DataFrame:
    """Per campaign and day, the expected percentages of viewers who have seen
    at least one, two and three of its spots so far.

    ``spots`` has one row per campaign and spot.  A spot is seen by ``tvr`` per
    cent of the viewers, independently of the others.  With p the chance to
    see a spot and r = p / (1 - p), the chance to see none is the product of
    all 1 - p; to see exactly one, that times the sum of r; to see exactly two,
    that times half of the squared sum less the sum of squares.  So four sums a
    day are enough, and they add up over days.  Spots that everyone sees only
    shift how many are seen."""
    tvr = F.coalesce(F.col("tvr").cast("double"), F.lit(0.0))
    share = F.least(F.greatest(tvr, F.lit(0.0)), F.lit(100.0)) / 100
    odds = F.when(F.col("_p") < 1, F.col("_p") / (1 - F.col("_p"))).otherwise(0.0)
    daily = (
        spots.withColumn("_p", share)
        .groupBy(*CAMPAIGN, "air_date")
        .agg(
            F.count("*").alias("n_spots"),
            F.sum("_p").alias("seen"),
            F.count_if(F.col("_p") >= 1).alias("certain"),
            F.sum(F.when(F.col("_p") < 1, F.log1p(-F.col("_p"))).otherwise(0.0)).alias("log_none"),
            F.sum(odds).alias("odds"),
            F.sum(odds * odds).alias("squares"),
        )
    )
    so_far = Window.partitionBy(*CAMPAIGN).orderBy("air_date").rowsBetween(Window.unboundedPreceding, 0)
    sums = ["n_spots", "seen", "certain", "log_none", "odds", "squares"]
    known = daily.select(*CAMPAIGN, "air_date", *(F.sum(x).over(so_far).alias(x) for x in sums))
    none = F.exp("log_none")
    exactly = [none, none * F.col("odds"), none * (F.col("odds") * F.col("odds") - F.col("squares")) / 2]
    reached = []
    for least in (1, 2, 3):
        missed = F.lit(0.0)
        for certain in range(least):
            fewer = sum(exactly[: least - certain], F.lit(0.0))
            missed = F.when(F.col("certain") == certain, fewer).otherwise(missed)
        reached.append(F.round(100 * F.greatest(1 - missed, F.lit(0.0)), 9).alias(f"reach_{least}"))
    measured = known.select(*CAMPAIGN, "air_date", "n_spots", *reached, "seen")
    frequency = F.when(F.col("reach_1") > 0, 100 * F.col("seen") / F.col("reach_1"))
    return measured.withColumn("avg_frequency", frequency).drop("seen")
