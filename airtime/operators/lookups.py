"""Lookup tables: the rate-flag hierarchy, name lists, the sales contact and
key-quality audits."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_type_map(
    rate_flags: DataFrame,
    platforms: DataFrame,
    order_types: DataFrame,
    order_units: DataFrame,
) -> DataFrame:
    """Maps each rate flag to its order type.

    Every rate-flag row is left-joined to platforms, order types and units
    with plain equality (NULL matches nothing).  Only the order type adds a
    column, but the other joins stay: a code stored twice in any lookup
    repeats the flag's rows, and with them the spots classified by it.
    """
    platform = platforms.select(F.col("platform_code").alias("_platform_code"))
    kind = order_types.select(F.col("order_type_code").alias("_order_type_code"), "order_type")
    unit = order_units.select(F.col("unit_code").alias("_unit_code"))
    return (
        rate_flags.join(platform, F.col("platform_code") == F.col("_platform_code"), "left")
        .join(kind, F.col("order_type_code") == F.col("_order_type_code"), "left")
        .join(unit, F.col("unit_code") == F.col("_unit_code"), "left")
        .select("rate_flag", "order_type")
    )


def distinct_brands(brands: DataFrame) -> DataFrame:
    """Distinct (brand_id, brand_name) pairs; a NULL name is a value and an
    id with two names keeps both."""
    return brands.select("brand_id", "brand_name").distinct()


def distinct_programs(programs: DataFrame) -> DataFrame:
    """Distinct (program_key, program_name) pairs."""
    return programs.select("program_key", "program_name").distinct()


# The sales contact greeted in every report: an active head or manager of
# business unit 61 in section 496, 513 or 497.
CONTACT_BUSINESS_UNIT = 61
CONTACT_SECTIONS = (496, 513, 497)
CONTACT_POSITIONS = ("HEAD", "MNG")


def sales_contact(
    staff: DataFrame,
    business_unit: int = CONTACT_BUSINESS_UNIT,
    sections=CONTACT_SECTIONS,
    positions=CONTACT_POSITIONS,
) -> DataFrame:
    """At most one row: the candidate with the smallest user_id, then the
    smallest user_name (NULL last).  Positions compare exactly."""
    candidates = staff.filter(
        (F.col("active") == 1)
        & (F.col("business_unit_id") == business_unit)
        & F.col("section_id").isin(*sections)
        & F.col("job_position").isin(*positions)
    )
    return (
        candidates.orderBy(F.col("user_id").asc(), F.col("user_name").asc_nulls_last())
        .limit(1)
        .select("user_id", "user_name")
    )


# Key column of each lookup, in the order the audit lists them.
LOOKUP_KEYS = (
    ("advertisers", "advertiser_id"),
    ("brands", "brand_id"),
    ("channels", "channel_id"),
    ("programs", "program_key"),
    ("duration_weights", "duration_s"),
    ("rate_flags", "rate_flag"),
    ("platforms", "platform_code"),
    ("order_types", "order_type_code"),
    ("order_units", "unit_code"),
)


def duplicate_keys(name: str, table: DataFrame, key: str) -> DataFrame:
    """Keys of one lookup stored in more than one row: row count and number
    of distinct full rows (1 means exact repeats)."""
    return (
        table.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct(*table.columns)).alias("n_variants"),
        )
        .filter(F.col("n_rows") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "n_rows", "n_variants")
    )


def duplicate_lookup_keys(lookups: dict) -> DataFrame:
    """Union of ``duplicate_keys`` over every lookup in ``lookups``
    (name -> DataFrame)."""
    parts = [duplicate_keys(name, lookups[name], key) for name, key in LOOKUP_KEYS if name in lookups]
    return reduce(DataFrame.unionByName, parts)


def scan_lookups(tables) -> DataFrame:
    """Every lookup and the staff table, typed, as (table_name, row) with the
    row written as JSON text."""
    names = [name for name, _ in LOOKUP_KEYS] + ["staff"]
    parts = [
        getattr(tables, name).select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*getattr(tables, name).columns)).alias("row"),
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)
