"""The month-end forecast beats carrying on at the same pace, and never looks
at spots that air after the 15th."""

import numpy as np
from conftest import data_dir
from pyspark.sql import functions as F

from airtime.operators import delivery_forecast
from airtime.plans.postbuy import PostBuy
from airtime.sources.tables import Tables

CUTOFF = "2024-07-01"


def test_error_is_well_below_that_of_an_even_pace(spark):
    tables = Tables(spark, data_dir("sf0.01"))
    found = delivery_forecast.campaign_delivery_forecast(PostBuy(tables).rows, tables.campaign_plans, CUTOFF)
    even = F.col("grp_to_date") * F.dayofmonth(F.last_day("month_start")) / 15
    error = lambda guess: F.avg(F.abs(guess - F.col("grp")))
    ours, yardstick = found.agg(error(F.col("predicted_grp")), error(even)).first()
    assert ours < 0.8 * yardstick


def test_later_spots_never_change_a_prediction(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    rows = PostBuy(tables).rows
    early = rows.where((F.col("month_start") < CUTOFF) | (F.dayofmonth("air_date") <= 15))
    keys = ["month_start", "advertiser_id", "po_no", "order_type"]
    predicted = lambda r: sorted(
        tuple(x) for x in delivery_forecast.campaign_delivery_forecast(r, tables.campaign_plans, CUTOFF).select(*keys, "predicted_grp").collect()
    )
    assert predicted(rows) == predicted(early)


def test_nothing_to_learn_from(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    found = delivery_forecast.campaign_delivery_forecast(PostBuy(tables).rows, tables.campaign_plans, "2023-01-01")
    assert found.where("predicted_grp != 2 * grp_to_date").count() == 0


def test_weights_ignore_a_few_wild_rows():
    rng = np.random.RandomState(0)
    measures = rng.rand(400, 3)
    wanted = measures @ [1.0, 2.0, -1.0]
    wanted[:40] += 1000
    np.testing.assert_allclose(delivery_forecast.least_absolute_weights(measures, wanted), [1, 2, -1], atol=0.02)
