"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (one ``<name>.parquet`` dataset per table) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; each reads only
the tables it needs, with declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators import enrich, lookups, requests, sections, spot_log
from airtime.plans.postbuy import PostBuy
from airtime.plans.task_sizes import sized_for
from airtime.sources.tables import Tables


def _run(spark: SparkSession, tables_dir: str) -> PostBuy:
    return PostBuy(Tables(spark, tables_dir))


def _run_of_requests(spark: SparkSession, tables_dir: str) -> PostBuy:
    """A run that aggregates the requested campaigns only."""
    return _run(spark, tables_dir).for_requested_campaigns()


# Sources and the spot table ---------------------------------------------------


def spot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of the spot log with its declared schema."""
    return spot_log.spot_scan(Tables(spark, tables_dir).spots)


def lookup_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup table read with its declared types, as one long table of
    (table_name, row as JSON text) so that a single frame shows them all."""
    from airtime.operators.lookups import scan_lookups

    return scan_lookups(Tables(spark, tables_dir))


def spot_log_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the spot log into the current spot table (latest loaded version
    per spot, partitioned by air month) and returns the table.  Merging the
    same rows again leaves it unchanged, and a run that was stopped loses
    nothing: the next one finishes its merge first."""
    from airtime.plans.workspace import output_dir
    from airtime.streaming import spot_table

    out = out_dir or output_dir(spark, "spot_table", tables_dir)
    spot_table.merge_spot_load(Tables(spark, tables_dir).spots, f"{out}/spots", f"{out}/staged")
    table = spark.read.schema(spot_table.SPOT_TABLE_SCHEMA).parquet(f"{out}/spots")
    return table.select(*spot_log.SPOT_COLUMNS)


def spot_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates the spot log: rows that can be placed go to the spot table
    unchanged, rows missing a placing field go to the quarantine table with
    the reason.  Returns the quarantine table."""
    from airtime.plans.workspace import output_dir

    out = out_dir or output_dir(spark, "spot_load", tables_dir)
    passing, rejected = spot_log.spot_load_split(Tables(spark, tables_dir).spots)
    passing.write.mode("overwrite").parquet(f"{out}/spots")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(rejected.schema).parquet(f"{out}/quarantine")


def spot_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spots restated with differing figures and the change they made."""
    return spot_log.spot_corrections(Tables(spark, tables_dir).spots)


def late_spot_restatements(spark: SparkSession, tables_dir: str, close_days: int = 5) -> DataFrame:
    """Spot versions loaded after their month closed, per campaign month."""
    return spot_log.late_spot_restatements(Tables(spark, tables_dir).spots, close_days)


# Requests ---------------------------------------------------------------------


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and validated report parameters per request."""
    return _run(spark, tables_dir).parsed


def request_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each invalid request was rejected."""
    return requests.request_rejections(Tables(spark, tables_dir).report_requests)


def repeated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests resending an earlier request's payload."""
    return requests.repeated_requests(Tables(spark, tables_dir).report_requests)


# Lookups ------------------------------------------------------------------------


def order_type_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate flag to order type, every fan-out row kept."""
    return _run(spark, tables_dir).type_map


def distinct_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).brands_distinct


def distinct_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).programs_distinct


def sales_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).sales_contact


def duplicate_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys stored more than once."""
    t = Tables(spark, tables_dir)
    return lookups.duplicate_lookup_keys({name: getattr(t, name) for name, _ in lookups.LOOKUP_KEYS})


# Enrichment -----------------------------------------------------------------------


def weighted_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    pb = _run(spark, tables_dir)
    return enrich.weighted_spots(pb.current, pb.tables.duration_weights)


def order_type_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    pb = _run(spark, tables_dir)
    return enrich.order_type_spots(pb.current, pb.tables.duration_weights, pb.type_map)


def spot_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.spot_calendar(_run(spark, tables_dir).current)


def spot_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pb = _run(spark, tables_dir)
    return enrich.spot_programs(pb.current, pb.programs_distinct, pb.tables.programs)


def campaign_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows of every campaign in the spot log."""
    return enrich.campaign_rows_output(_run(spark, tables_dir).rows)


def campaign_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current spots of each valid request's month, advertiser and PO."""
    from airtime.operators.campaigns import campaign_spots as spots_of_requests

    pb = _run_of_requests(spark, tables_dir)
    return spots_of_requests(pb.requests, pb.current)


def campaign_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request's weighted, classified spots of its order type."""
    from airtime.operators.campaigns import campaign_base as base_of_requests

    pb = _run_of_requests(spark, tables_dir)
    return base_of_requests(pb.requests, pb.rows)


# Report sections per request -------------------------------------------------------


def daily_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_of_requests(spark, tables_dir).daily_delivery


def daypart_weekday_grp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_of_requests(spark, tables_dir).daypart_weekday_grp


def daypart_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_of_requests(spark, tables_dir).daypart_grid


def grid_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_of_requests(spark, tables_dir).grid_axes


def brand_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_of_requests(spark, tables_dir).brand_review


def program_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_of_requests(spark, tables_dir).program_review


def brand_review_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    pb = _run_of_requests(spark, tables_dir)
    return sections.request_review_display(pb.requests, pb.brand_x, "brand_name")


def program_review_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    pb = _run_of_requests(spark, tables_dir)
    return sections.request_review_display(pb.requests, pb.program_x, "program_name")


def ntc_by_rate_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_of_requests(spark, tables_dir).ntc_by_rate_flag


def ntc_by_order_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_of_requests(spark, tables_dir).ntc_by_order_type


def campaign_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_of_requests(spark, tables_dir).campaign_summary


def campaign_summary_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four totals of each request as its report shows them."""
    return _run_of_requests(spark, tables_dir).campaign_summary_display


def daypart_grid_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's GRP matrix as its heatmap labels the cells."""
    return _run_of_requests(spark, tables_dir).daypart_grid_display


def advertiser_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).advertiser_lookup


def report_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).report_periods


def request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_of_requests(spark, tables_dir).request_status


def report_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).report_header


def delivery_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).delivery_manifest


def grp_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GRP and spend of every report section side by side."""
    from airtime.plans import report_batch

    return report_batch.materialised(_run(spark, tables_dir)).grp_reconciliation


# Every campaign at once ---------------------------------------------------------------


def all_campaign_daily_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sections.all_campaign_daily_delivery(_run(spark, tables_dir).daily_x)


def all_campaign_brand_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sections.all_campaign_review(_run(spark, tables_dir).brand_x, "brand_name")


def all_campaign_program_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sections.all_campaign_review(_run(spark, tables_dir).program_x, "program_name")


def all_campaign_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sections.all_campaign_summaries(_run(spark, tables_dir).summaries_x)


# Analyses across campaigns ------------------------------------------------------------


def monthly_channel_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import analytics

    return analytics.monthly_channel_delivery(_run(spark, tables_dir).rows)


def advertiser_monthly_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import analytics

    return analytics.advertiser_monthly_delivery(_run(spark, tables_dir).rows)


def delivery_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery of every month by campaign, brand, channel, advertiser and
    order type, each level adding up to the month."""
    from airtime.operators import analytics

    return analytics.delivery_totals(_run(spark, tables_dir).rows)


def channel_daypart_weekday_grp(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import analytics

    return analytics.channel_daypart_weekday_grp(_run(spark, tables_dir).rows)


def campaign_cumulative_grp(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import analytics

    return analytics.campaign_cumulative_grp(_run(spark, tables_dir).daily_x)


def campaign_pacing_vs_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery against plan for every planned campaign and day."""
    from airtime.operators import pacing

    pb = _run(spark, tables_dir)
    return pacing.campaign_pacing(pb.tables.campaign_plans, pb.rows)


def makegood_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The planned GRP each purchase order is still owed after every month."""
    from airtime.operators import pacing

    pb = _run(spark, tables_dir)
    return pacing.makegood_balance(pb.tables.campaign_plans, pb.rows)


def campaign_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers each campaign has reached once, twice and three times, by day."""
    from airtime.operators import history, reach

    pb = _run(spark, tables_dir)
    return reach.campaign_reach(history.campaign_effects(pb.current, pb.tables.duration_weights, pb.type_map))


def campaign_price_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each campaign paid beside the market price of the same air time."""
    from airtime.operators import price_benchmark

    return price_benchmark.campaign_price_benchmark(_run(spark, tables_dir).rows)


def request_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns that requests without spots may have meant."""
    from airtime.operators import history, suggestions
    from airtime.operators.enrich import CAMPAIGN

    pb = _run(spark, tables_dir)
    spots = history.campaign_effects(pb.current, pb.tables.duration_weights, pb.type_map)
    return suggestions.request_suggestions(pb.requests, spots.groupBy(*CAMPAIGN).agg(F.count("*").alias("n_spots")))


def program_rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady rating of every program."""
    from airtime.operators import rating_shifts

    return rating_shifts.program_rating_shifts(_run(spark, tables_dir).current)


def shared_advertisers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertisers that each pair of channels shares, by month, quarter and year."""
    from airtime.operators import sketches

    return sketches.shared_advertisers(_run(spark, tables_dir).current)


def campaign_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import analytics

    return analytics.campaign_flights(_run(spark, tables_dir).daily_x)


def top_programs_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import analytics

    pb = _run(spark, tables_dir)
    return analytics.top_programs_per_channel(
        pb.current, pb.tables.duration_weights, pb.programs_distinct, programs=pb.tables.programs
    )


def share_of_voice(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import analytics

    pb = _run(spark, tables_dir)
    return analytics.share_of_voice(pb.current, pb.tables.duration_weights)


def advertiser_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import analytics

    pb = _run(spark, tables_dir)
    return analytics.advertiser_month_over_month(pb.current, pb.tables.duration_weights)


def po_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import analytics

    return analytics.po_variants(spot_log.placed_spots(_run(spark, tables_dir).current))


def unrequested_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import analytics

    pb = _run(spark, tables_dir)
    return analytics.unrequested_campaigns(sections.all_campaign_summaries(pb.summaries_x), pb.requests)


def unmapped_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import analytics

    pb = _run(spark, tables_dir)
    t = pb.tables
    lookups_by_name = {
        "advertisers": t.advertisers,
        "brands": t.brands,
        "channels": t.channels,
        "programs": t.programs,
        "duration_weights": t.duration_weights,
    }
    return analytics.unmapped_lookup_keys(pb.current, lookups_by_name, pb.type_map)


# The report ---------------------------------------------------------------------------


def postbuy_report_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds and writes the report of every request; returns one record per
    request (status, parameters, header and summary)."""
    from airtime.plans import report_batch
    from airtime.plans.workspace import output_dir

    out = out_dir or output_dir(spark, "reports", tables_dir)
    pb = _run(spark, tables_dir)
    with sized_for(pb.tables.spots):
        return report_batch.postbuy_report_batch(pb, out)


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every request's report sections partitioned by report month and
    counts the written rows per month and section."""
    from airtime.plans import report_batch
    from airtime.plans.workspace import output_dir

    out = out_dir or output_dir(spark, "reports", tables_dir)
    pb = _run(spark, tables_dir)
    with sized_for(pb.tables.spots):
        frames = report_batch.write_reports(pb, out)
    schemas = {name: frames[name].schema for name in report_batch.SECTIONS}
    return report_batch.section_counts(spark, out, schemas)


def postbuy_report_single(
    spark: SparkSession,
    tables_dir: str,
    request_id: int = 0,
    payload: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Builds the report of one request payload, as an on-demand call does.

    Without arguments the earliest received request of the request table is
    served; a payload without an id is served as request 0.  The request's
    sections replace its own folder; the spot log is narrowed to the request's
    month before any work.
    """
    from airtime.plans import report_batch
    from airtime.plans.workspace import output_dir
    from airtime.sources.schemas import REPORT_REQUESTS

    tables = Tables(spark, tables_dir)
    if payload is None:
        first = (
            tables.report_requests.orderBy("received_at", "request_id")
            .select("request_id", "payload")
            .first()
        )
        request_id, payload = first["request_id"], first["payload"]
    one = spark.createDataFrame([(request_id, None, payload)], REPORT_REQUESTS).withColumn(
        "received_at", F.current_timestamp()
    )
    narrowed, _ = report_batch.single_request_tables(tables, one)
    out = out_dir or f"{output_dir(spark, 'single_reports', tables_dir)}/request_id={request_id}"
    return report_batch.postbuy_report_batch(PostBuy(narrowed, report_requests=one), out, sole_owner=True)


def campaign_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested report row per request."""
    from airtime.plans import report_batch

    return report_batch.campaign_reports(report_batch.materialised(_run(spark, tables_dir)))


def report_revisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests whose totals changed after their report was sent.

    The current sections of these reports are written to a folder of their
    own, ready to be sent again; the reports as sent stay as they are."""
    from airtime.operators import history
    from airtime.plans import report_batch
    from airtime.plans.workspace import output_dir, written_once

    pb = _run(spark, tables_dir)
    t = pb.tables
    sent = pb.parsed.where("is_valid")
    found = history.report_revisions(sent, t.spots, t.duration_weights, pb.type_map, pb.brands_distinct, t.channels)
    out = out_dir or output_dir(spark, "revised_reports", tables_dir)
    with sized_for(t.spots):
        revisions = written_once(found, "revisions")
        again = t.report_requests.join(revisions.select("request_id"), "request_id", "left_semi")
        report_batch.write_reports(PostBuy(t, report_requests=again), out, sole_owner=True)
    return revisions


def campaign_change_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Books new loads of the spot log into the stored ledger of campaign
    changes and returns the ledger."""
    from airtime.plans import change_ledger
    from airtime.plans.workspace import output_dir

    pb = _run(spark, tables_dir)
    out = out_dir or output_dir(spark, "change_ledger", tables_dir)
    return change_ledger.book(pb.tables.spots, pb.tables.duration_weights, pb.type_map, out)


# Sketches, identity groups, forecasting and anomalies ---------------------------------


def approx_distinct_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import sketches

    return sketches.approx_distinct_campaigns(_run(spark, tables_dir).current)


def approx_tvr_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import sketches

    return sketches.approx_tvr_quantiles(_run(spark, tables_dir).current)


def approx_cprp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import sketches

    pb = _run(spark, tables_dir)
    return sketches.approx_cprp_quantiles(sections.all_campaign_summaries(pb.summaries_x))


def brand_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import identity

    return identity.brand_identity_groups(Tables(spark, tables_dir).brands)


def program_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import identity

    return identity.program_identity_groups(Tables(spark, tables_dir).programs)


def tvr_forecast(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01") -> DataFrame:
    from airtime.operators import forecast

    return forecast.tvr_forecast(_run(spark, tables_dir).current, cutoff)


def campaign_delivery_forecast(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Each campaign's month-end GRP as predicted on the 15th."""
    from airtime.operators import delivery_forecast

    pb = _run(spark, tables_dir)
    return delivery_forecast.campaign_delivery_forecast(pb.rows, pb.tables.campaign_plans, cutoff)


def spend_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    from airtime.operators import anomalies

    return anomalies.spend_anomalies(_run(spark, tables_dir).rows)


# Streams --------------------------------------------------------------------------------


def request_intake_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the request table into an exactly-once table of parsed
    requests and returns that table."""
    from airtime.plans.workspace import output_dir
    from airtime.streaming import intake
    from airtime.streaming.sources import stream_table

    out = out_dir or output_dir(spark, "request_intake", tables_dir)
    stream = stream_table(spark, tables_dir, "report_requests", max_files_per_trigger)
    intake.start_request_intake(stream, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return intake.read_request_table(spark, f"{out}/table")


def streaming_spot_upsert(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the spot log into the current spot table and returns it."""
    from airtime.operators.spot_log import SPOT_COLUMNS
    from airtime.plans.workspace import output_dir
    from airtime.streaming import spot_table
    from airtime.streaming.sources import stream_table

    out = out_dir or output_dir(spark, "spot_upsert", tables_dir)
    writer = spot_table.SpotTableWriter(f"{out}/spots", f"{out}/staged")
    stream = stream_table(spark, tables_dir, "spots", max_files_per_trigger)
    with sized_for(Tables(spark, tables_dir).spots):  # the stream's files are cut as this session says
        spot_table.start_spot_merge(stream, writer, f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(spot_table.SPOT_TABLE_SCHEMA).parquet(f"{out}/spots").select(*SPOT_COLUMNS)


def streaming_daily_delivery(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the spot log into the current spot table and keeps every
    campaign's daily SPOT and GRP up to date; returns the daily table."""
    from airtime.plans.workspace import output_dir
    from airtime.streaming import spot_table
    from airtime.streaming.sources import stream_table

    out = out_dir or output_dir(spark, "daily_delivery_stream", tables_dir)
    pb = _run(spark, tables_dir)
    lookups = {"duration_weights": pb.tables.duration_weights, "type_map": pb.type_map}
    writer = spot_table.SpotTableWriter(f"{out}/spots", f"{out}/staged", f"{out}/daily", lookups)
    stream = stream_table(spark, tables_dir, "spots", max_files_per_trigger)
    with sized_for(Tables(spark, tables_dir).spots):  # the stream's files are cut as this session says
        spot_table.start_spot_merge(stream, writer, f"{out}/checkpoint").awaitTermination()
    columns = ["month_start", "advertiser_id", "po_no", "order_type", "air_date", "spots_30", "grp"]
    return spark.read.parquet(f"{out}/daily").select(*columns)


def late_spot_alerts(
    spark: SparkSession,
    tables_dir: str,
    close_days: int = 5,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streams the spot log and alerts once per spot version loaded after
    its month closed; returns the alert table."""
    from airtime.plans.workspace import output_dir
    from airtime.streaming import alerts
    from airtime.streaming.sources import stream_table

    out = out_dir or output_dir(spark, f"late_alerts_{close_days}", tables_dir)
    stream = stream_table(spark, tables_dir, "spots", max_files_per_trigger)
    alerts.start_late_alerts(stream, f"{out}/alerts", f"{out}/checkpoint", close_days).awaitTermination()
    return spark.read.parquet(f"{out}/alerts").select(*alerts.ALERT_COLUMNS)


def streaming_report_service(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Serves the request stream: each new request gets its report sections,
    record and delivery manifest; returns the report records."""
    from airtime.plans.postbuy import REPORT_COLUMNS
    from airtime.plans.workspace import output_dir
    from airtime.streaming import report_service
    from airtime.streaming.sources import stream_table

    out = out_dir or output_dir(spark, "report_service", tables_dir)
    writer = report_service.ReportWriter(Tables(spark, tables_dir), out)
    stream = stream_table(spark, tables_dir, "report_requests", max_files_per_trigger)
    report_service.start_report_service(stream, writer, f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/summary").select(*REPORT_COLUMNS)
