"""Readers and writers: declared schemas, table loading and report sinks."""

from airtime.sources.schemas import SCHEMAS
from airtime.sources.tables import Tables, read_table, read_jdbc_table

__all__ = ["SCHEMAS", "Tables", "read_table", "read_jdbc_table"]
