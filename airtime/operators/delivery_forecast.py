"""Month-end delivery predicted at the middle of the month.

What a campaign still has to air is estimated from what it has delivered, in
how many spots, and from its plan.  Campaigns without a plan have weights of
their own.  The weights minimise the absolute error over campaigns of finished
months, so a few that end far from plan do not decide them.  Only months before
the first predicted one are learned from, and of a predicted month only its
first days are read, so spots that air later cannot change a prediction.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.operators.enrich import CAMPAIGN
from airtime.operators.pacing import campaign_plan_totals

#: Last day of the month whose spots are known.
KNOWN_DAYS = 15
#: Finished campaigns that the weights are learned from at most, chosen by a hash.
SAMPLE_CAMPAIGNS = 50_000
ROUNDS = 50

MEASURES = ("to_date", "n_to_date", "planned", "to_date_unplanned", "n_unplanned", "one")


def delivery_so_far(rows: DataFrame, plans: DataFrame, known_days: int = KNOWN_DAYS) -> DataFrame:
    """Per campaign with a spot by ``known_days``: GRP and spots until then,
    GRP of the whole month, planned GRP (NULL without a plan), and the
    measures that a prediction is made from."""
    early = F.dayofmonth("air_date") <= known_days
    delivered = rows.groupBy(*CAMPAIGN).agg(
        F.coalesce(F.sum(F.when(early, F.col("grp"))), F.lit(0)).cast("double").alias("to_date"),
        F.count(F.when(early, 1)).cast("double").alias("n_to_date"),
        F.coalesce(F.sum("grp"), F.lit(0)).cast("double").alias("grp"),
    )
    planned = campaign_plan_totals(plans).select(*CAMPAIGN, F.col("planned_grp_x").cast("double").alias("planned_grp"))
    unplanned = F.col("planned_grp").isNull().cast("double")
    return (
        delivered.where("n_to_date > 0")
        .join(planned, CAMPAIGN, "left")
        .withColumn("planned", F.coalesce("planned_grp", F.lit(0.0)))
        .withColumn("to_date_unplanned", F.col("to_date") * unplanned)
        .withColumn("n_unplanned", F.col("n_to_date") * unplanned)
        .withColumn("one", F.lit(1.0))
    )


def least_absolute_weights(measures: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Weights of a linear estimate with the least total absolute error, by
    least squares whose rows count less the further off they are."""
    trust = np.ones(len(wanted))
    for _ in range(ROUNDS):
        scale = np.sqrt(trust)
        weights = np.linalg.lstsq(measures * scale[:, None], wanted * scale, rcond=None)[0]
        trust = 1 / np.maximum(np.abs(wanted - measures @ weights), 0.05)
    return weights


def learned_rest(finished: DataFrame) -> Column:
    """The GRP still to come, as a function of a campaign's measures.  Without
    finished campaigns the second half of a month is like the first."""
    order = [F.xxhash64(*CAMPAIGN), *CAMPAIGN]
    sample = finished.orderBy(*order).limit(SAMPLE_CAMPAIGNS).select(*MEASURES, "grp").collect()
    if not sample:
        return F.col("to_date")
    table = np.array(sample, float)
    weights = least_absolute_weights(table[:, :-1], table[:, -1] - table[:, 0])
    return sum((F.lit(float(w)) * F.col(name) for w, name in zip(weights, MEASURES)), F.lit(0.0))


def campaign_delivery_forecast(rows: DataFrame, plans: DataFrame, cutoff: str = "2024-07-01") -> DataFrame:
    """Predicted and actual GRP of every campaign from month ``cutoff`` on
    that aired by the 15th."""
    campaigns = delivery_so_far(rows, plans)
    first = F.to_date(F.lit(cutoff))
    rest = learned_rest(campaigns.where(F.col("month_start") < first))
    return campaigns.where(F.col("month_start") >= first).select(
        *CAMPAIGN,
        F.col("to_date").alias("grp_to_date"),
        (F.col("to_date") + F.greatest(rest, F.lit(0.0))).alias("predicted_grp"),
        "grp",
        "planned_grp",
    )
