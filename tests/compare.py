"""Helpers comparing a Spark job's rows with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "spots",
    "advertisers",
    "brands",
    "programs",
    "channels",
    "duration_weights",
    "rate_flags",
    "platforms",
    "order_types",
    "order_units",
    "staff",
    "report_requests",
    "campaign_plans",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(frame) -> list[tuple]:
    return [tuple(row) for row in frame.collect()]


def diff(spark_side: Counter, reference: Counter, limit: int = 5) -> str:
    extra = list((spark_side - reference).elements())[:limit]
    missing = list((reference - spark_side).elements())[:limit]
    return f"only in spark: {extra}\nonly in reference: {missing}"
