"""Exactly-once intake of report requests.

The request stream is de-duplicated by request_id in the stream's state
(a repeat arriving in any later batch, in any order, is dropped), parsed
row by row, and appended to a Parquet table by the file sink, whose commit
log makes every batch land exactly once across stops and restarts.  The
state holds one key per request ever seen; it is kept in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.operators.requests import parse_request_rows
from airtime.sources.schemas import PARSED_REQUESTS


def start_request_intake(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    parsed = parse_request_rows(stream.dropDuplicates(["request_id"]))
    writer = (
        parsed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def read_request_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(PARSED_REQUESTS).parquet(table)
