"""airtime: TV campaign post-buy analytics on Spark.

Measures what purchased TV advertising campaigns delivered. From a log of
aired spots, its lookup tables and a table of report requests, the library
computes duration-weighted spot counts (30-second equivalents), gross rating
points (GRP), net spend and cost per rating point (CPRP), and assembles
daily series, daypart-by-weekday grids, brand and program reviews and
campaign summaries for many campaigns at once.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own DataFrame operators so that Catalyst plans it and the work is
partitioned across the cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
