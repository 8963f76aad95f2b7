"""Calendar fields and the fixed orders the delivery sections sort by."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display order of the four broadcast dayparts; any other label sorts after
# them with order 5.
DAYPART_ORDER = {
    "NPT(00-06)": 1,
    "NPT(06-18)": 2,
    "PT(18-22)": 3,
    "NPT(22-24)": 4,
}
UNKNOWN_DAYPART_ORDER = 5

# Weekday column names of the daypart grid, Monday first.
WEEKDAY_COLUMNS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def month_start(day: Column) -> Column:
    """First day of the day's calendar month."""
    return F.trunc(day, "month")


def day_of_month(day: Column) -> Column:
    """Two-digit day of month, '01' to '31'."""
    return F.date_format(day, "dd")


def weekday_name(day: Column) -> Column:
    """Upper-case English day name without padding, MONDAY to SUNDAY."""
    return F.upper(F.date_format(day, "EEEE"))


def weekday_order(day: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(day) + 1).cast("int")


def daypart_order(daypart: Column) -> Column:
    """Order of a daypart label: 1-4 for the known labels compared exactly,
    5 for any other text, NULL for NULL."""
    order = F.when(daypart.isNull(), F.lit(None).cast("int"))
    for label, position in DAYPART_ORDER.items():
        order = order.when(daypart == F.lit(label), F.lit(position))
    return order.otherwise(F.lit(UNKNOWN_DAYPART_ORDER))


def period_label(month: Column) -> Column:
    """English month name and four-digit year, e.g. 'November 2024'."""
    return F.date_format(month, "MMMM yyyy")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight_micros(day: Column) -> Column:
    """Microseconds since the epoch of a date's midnight in UTC."""
    return F.unix_date(day).cast("long") * F.lit(86_400_000_000)
