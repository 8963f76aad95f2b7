"""Display formats of the report tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(value: Column) -> Column:
    """A double written as a whole number: half to even on the exact binary
    value (12.5 -> '12', 13.5 -> '14'), '-0' for negatives that round to
    zero, no thousands separators."""
    return F.call_function("format_number", value, F.lit("0"))


def two_decimals(value: Column) -> Column:
    """A double with two decimals, half to even on the binary value."""
    return F.call_function("format_number", value, F.lit("0.00"))


def cprp_text(cprp: Column, net_m: Column) -> Column:
    """CPRP as a whole number; an undefined CPRP (zero GRP) is written as
    the floating-point result it stands for: 'inf', '-inf' or 'nan'."""
    undefined = (
        F.when(net_m > 0, F.lit("inf")).when(net_m < 0, F.lit("-inf")).otherwise(F.lit("nan"))
    )
    return F.when(cprp.isNull(), undefined).otherwise(whole_number(cprp))
