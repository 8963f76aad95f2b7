"""Join helpers: size-checked broadcast of lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.  Bigger
# lookups are joined with a shuffle (sort-merge, or AQE's runtime choice).
BROADCAST_MAX_ROWS = 200_000


def is_bounded(frame: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``frame`` holds at most ``max_rows`` rows, checked with a
    count that stops after ``max_rows + 1`` rows."""
    return frame.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(
    frame: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, source: DataFrame | None = None
) -> DataFrame:
    """Returns ``frame`` marked for broadcast when it holds at most
    ``max_rows`` rows; otherwise returns it unchanged so Spark shuffles both
    sides of the join.

    ``source`` is a table whose row count bounds ``frame``'s (the table a
    distinct list or a filter was taken from); counting it stops after
    ``max_rows + 1`` scanned rows, where counting ``frame`` itself would run
    its whole aggregation first."""
    return F.broadcast(frame) if is_bounded(source if source is not None else frame, max_rows) else frame
