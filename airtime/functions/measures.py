"""Campaign measures as column expressions.

Sums run on the exact decimal values and are cast to double once, at the
end, so that every section built from the same spots agrees to the last bit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000


def grp(tvr: Column, spot_30: Column) -> Column:
    """Duration-weighted rating of one spot: ``tvr * spot_30`` (exact
    decimal product, NULL when either side is NULL)."""
    return tvr * spot_30


def sum0(column: Column) -> Column:
    """Sum skipping NULLs, 0 when no value is non-NULL."""
    return F.coalesce(F.sum(column), F.lit(0))


def millions(amount: Column) -> Column:
    """An exact decimal amount expressed in millions, as double: the exact
    sum is converted once, then divided (a decimal division would be cut to
    six decimals once the sum's precision has widened)."""
    return amount.cast("double") / F.lit(float(MILLION))


def cprp(net_m: Column, grp_total: Column) -> Column:
    """Cost per rating point, a ratio of totals; NULL when GRP is 0 or NULL."""
    return F.when(grp_total != 0, net_m / grp_total)
