"""Declared schemas of the spot log, its lookups, staff and report requests.

Every table is read with one of these schemas so that types are fixed once,
at load, instead of being inferred per file.  All columns are nullable; no
lookup key is assumed unique.
"""

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SPOTS = _schema(
    ("spot_id", _LONG),
    ("air_date", T.DateType()),
    ("advertiser_id", _LONG),
    ("po_no", _STR),
    ("brand_id", _LONG),
    ("channel_id", _LONG),
    ("banner_code", _STR),
    ("daypart", _STR),
    ("rate_flag", _STR),
    ("duration_s", _INT),
    ("net", T.DecimalType(18, 2)),
    ("tvr", T.DecimalType(9, 4)),
    ("inventory_code", _STR),
    ("loaded_at", T.TimestampType()),
)

ADVERTISERS = _schema(("advertiser_id", _LONG), ("advertiser_name", _STR))
BRANDS = _schema(("brand_id", _LONG), ("brand_name", _STR))
PROGRAMS = _schema(("program_key", _STR), ("program_name", _STR))
CHANNELS = _schema(("channel_id", _LONG), ("channel_name", _STR))
DURATION_WEIGHTS = _schema(("duration_s", _INT), ("spot_30", T.DecimalType(9, 4)))
RATE_FLAGS = _schema(
    ("rate_flag", _STR),
    ("platform_code", _STR),
    ("order_type_code", _STR),
    ("unit_code", _STR),
)
PLATFORMS = _schema(("platform_code", _STR), ("platform_group_id", _LONG))
ORDER_TYPES = _schema(("order_type_code", _STR), ("order_type", _STR))
ORDER_UNITS = _schema(("unit_code", _STR), ("unit_name", _STR))
STAFF = _schema(
    ("user_id", _STR),
    ("user_name", _STR),
    ("active", _INT),
    ("business_unit_id", _INT),
    ("section_id", _INT),
    ("job_position", _STR),
)
REPORT_REQUESTS = _schema(
    ("request_id", _LONG),
    ("received_at", T.TimestampType()),
    ("payload", _STR),
)
# One row per saved version of a campaign's plan line.
CAMPAIGN_PLANS = _schema(
    ("plan_id", _LONG),
    ("plan_month", T.DateType()),
    ("advertiser_id", _LONG),
    ("po_no", _STR),
    ("order_type", _STR),
    ("planned_grp", T.DecimalType(12, 4)),
    ("planned_net", T.DecimalType(18, 2)),
    ("saved_at", T.TimestampType()),
)

SCHEMAS = {
    "spots": SPOTS,
    "advertisers": ADVERTISERS,
    "brands": BRANDS,
    "programs": PROGRAMS,
    "channels": CHANNELS,
    "duration_weights": DURATION_WEIGHTS,
    "rate_flags": RATE_FLAGS,
    "platforms": PLATFORMS,
    "order_types": ORDER_TYPES,
    "order_units": ORDER_UNITS,
    "staff": STAFF,
    "report_requests": REPORT_REQUESTS,
    "campaign_plans": CAMPAIGN_PLANS,
}

# Parsed report parameters, one row per request.
PARSED_REQUESTS = _schema(
    ("request_id", _LONG),
    ("received_at", T.TimestampType()),
    ("month_start", T.DateType()),
    ("advertiser_id", _LONG),
    ("po_no", _STR),
    ("order_type", _STR),
    ("client", T.ArrayType(_STR)),
    ("cc", T.ArrayType(_STR)),
    ("is_valid", T.BooleanType()),
)
