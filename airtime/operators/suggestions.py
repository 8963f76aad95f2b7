"""Campaigns that a request without spots may have meant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.analytics import canonical_po
from airtime.operators.enrich import CAMPAIGN

#: What a request and a campaign are compared in, besides the month.
FIELDS = ["advertiser_id", "po_no", "order_type"]


def request_suggestions(requests: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For each request without a campaign, those of its month that agree with
    it in at least two of advertiser, purchase order and order type.

    ``campaigns`` has one row per campaign with ``n_spots``.  Texts agree when
    they are equal but for case and outer white space.  ``differs`` names the
    field that does not agree, or is ``spelling``.  ``edits`` counts the
    characters to change in all three.

    Each pair of fields is an equality join, so no request meets all campaigns
    of its month."""
    unmet = requests.join(campaigns, CAMPAIGN, "left_anti").select("request_id", "month_start", *(F.col(f).alias(f"asked_{f}") for f in FIELDS))
    forms = lambda frame, prefix: frame.withColumns(
        {f"_{f}": F.col(prefix + f) if f == "advertiser_id" else canonical_po(F.col(prefix + f)) for f in FIELDS}
    )
    asked, aired = forms(unmet, "asked_"), forms(campaigns.select(*CAMPAIGN, "n_spots"), "")
    others = {f: aired.withColumnRenamed(f"_{f}", f"_aired_{f}") for f in FIELDS}
    found = [
        asked.join(others[f], ["month_start", *(f"_{g}" for g in FIELDS if g != f)])
        .withColumn("differs", F.when(F.col(f"_{f}") == F.col(f"_aired_{f}"), "spelling").otherwise(f))
        .drop(*(f"_{g}" for g in FIELDS), f"_aired_{f}")
        for f in FIELDS
    ]
    # Where all three agree, each join finds the campaign; one row stays.
    once = reduce(DataFrame.unionByName, found).distinct()
    edits = sum((F.levenshtein(F.col(f"asked_{f}").cast("string"), F.col(f).cast("string")) for f in FIELDS), F.lit(0))
    return once.select("request_id", "differs", *FIELDS, "n_spots", edits.alias("edits"))
