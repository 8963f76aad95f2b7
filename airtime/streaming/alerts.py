"""Alerts for spot versions loaded after their month's report was closed.

Lateness is decided row by row; exact repeats of a late version are dropped
by the stream's state keyed by (spot_id, loaded_at), so each late version
alerts once across batches and restarts, and the file sink appends each
batch exactly once.  Only late versions enter the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtime.operators.spot_log import late_rows

ALERT_COLUMNS = ["spot_id", "loaded_at", "air_date", "advertiser_id", "po_no", "days_late"]


def late_spot_alert_stream(spots: DataFrame, close_days: int = 5) -> DataFrame:
    return late_rows(spots, close_days).dropDuplicates(["spot_id", "loaded_at"]).select(*ALERT_COLUMNS)


def start_late_alerts(stream: DataFrame, table: str, checkpoint: str, close_days: int = 5, available_now: bool = True):
    writer = (
        late_spot_alert_stream(stream, close_days)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)
