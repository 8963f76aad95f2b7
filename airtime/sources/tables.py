"""Loading the input tables with their declared schemas.

``Tables`` gives lazy access to every input of a report run stored as one
Parquet dataset per table under a base path (``<base>/<name>.parquet``).  A
dataset whose stored columns cannot be read as the declared types fails the
job; nothing is altered or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads one input table with its declared schema (column pruning and
    filter pushdown reach the Parquet scan).  A declared column that is not
    stored is an error; a declared schema alone would read it as NULL."""
    path = table_path(base, name)
    stored = {column.lower() for column in spark.read.parquet(path).columns}
    missing = [field.name for field in SCHEMAS[name].fields if field.name.lower() not in stored]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Reads a table from a database over JDBC and casts it to the declared
    schema of ``name``.

    Connection options always come from the caller.  For the spot log pass a
    numeric ``partition_column`` with bounds so that the read is split into
    ``num_partitions`` parallel range queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    raw = reader.load()
    lowered = {c.lower(): c for c in raw.columns}
    return raw.select(
        [
            F.col(lowered[field.name.lower()]).cast(field.dataType).alias(field.name)
            for field in SCHEMAS[name].fields
        ]
    )


class Tables:
    """Lazy, schema-enforced access to the input tables under ``base``.

    Attributes are DataFrames named after the tables (``tables.spots``,
    ``tables.brands`` ...).  ``overrides`` replaces a table by a DataFrame,
    which is how a single on-demand report narrows the spot log before any
    work starts.
    """

    def __init__(self, spark: SparkSession, base: str, overrides: dict | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def with_table(self, name: str, frame: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = frame
        return Tables(self.spark, self.base, frames)
