"""The post-buy report over a whole table of requests.

``PostBuy`` wires the operators together once per set of input tables.  Each
attribute is a lazy DataFrame built on first use, so a job that needs only
one section plans only that section, and a job that needs several shares the
same sub-plans (Spark reuses identical exchanges within one query).
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airtime.functions.calendar import month_start
from airtime.operators import campaigns, enrich, header, lookups, requests, sections, spot_log
from airtime.operators.enrich import CAMPAIGN
from airtime.plans.workspace import Steps
from airtime.sources.tables import Tables

REPORT_COLUMNS = [
    "request_id",
    "status",
    "month_start",
    "advertiser_id",
    "po_no",
    "order_type",
    "advertiser_name",
    "period",
    "net_m",
    "ntc_net_m",
    "grp",
    "cprp",
]


class PostBuy:
    """Derived frames of one report run.

    ``current`` may be given to reuse a materialised current spot table;
    ``report_requests`` replaces the request table (one on-demand request,
    or a micro-batch of a stream).
    """

    def __init__(
        self,
        tables: Tables,
        report_requests: DataFrame | None = None,
        current: DataFrame | None = None,
    ):
        self.tables = tables
        self._report_requests = report_requests
        if current is not None:
            self.__dict__["current"] = current

    def materialise(self, *names: str, steps: Steps | None = None) -> "PostBuy":
        """Stores the named frames (in order) as Parquet in the shared folder,
        so that every later use reads the columns it needs instead of
        recomputing them.  ``steps``, when given, can remove them early."""
        steps = steps or Steps()
        for name in names:
            self.__dict__[name] = steps.written(getattr(self, name), name)
        return self

    def for_requested_campaigns(self) -> "PostBuy":
        """The same run over the spots of the requested campaigns only, cut
        before weights, types and sums are computed.  The months on air still
        come from all current spots, as any advertiser's spot counts there."""
        if "current" in self.__dict__:
            asked = campaigns.with_requested(self.current, self.requests)
        else:
            asked = campaigns.requested_current_spots(self.tables.spots, self.requests)
        return self._over(asked.where("is_requested"), self.months)

    def store_requested_campaigns(self) -> "PostBuy":
        """The same run over the stored spots of the requested campaigns.  One
        pass over the log finds them and the months on air."""
        self.materialise("parsed")
        on_air = Observation()
        months = F.array_join(F.collect_set(month_start(F.col("air_date")).cast("string")), ",")
        found = campaigns.requested_current_spots(self.tables.spots, self.requests)
        found = found.observe(on_air, months.alias("months"))
        run = self._over(found.where("is_requested"), None).materialise("current")
        seen = [(date.fromisoformat(month),) for month in (on_air.get["months"] or "").split(",") if month]
        run.__dict__["months"] = self.tables.spark.createDataFrame(seen, "month_start date")
        return run

    def _over(self, spots: DataFrame, months: DataFrame | None) -> "PostBuy":
        run = PostBuy(self.tables, self._report_requests, spots.select(*spot_log.SPOT_COLUMNS))
        run.__dict__.update(parsed=self.parsed, months=months)
        return run

    # inputs ---------------------------------------------------------------
    @cached_property
    def report_requests(self) -> DataFrame:
        if self._report_requests is not None:
            return self._report_requests
        return self.tables.report_requests

    @cached_property
    def current(self) -> DataFrame:
        return spot_log.current_spots(self.tables.spots)

    @cached_property
    def type_map(self) -> DataFrame:
        t = self.tables
        return lookups.order_type_map(t.rate_flags, t.platforms, t.order_types, t.order_units)

    @cached_property
    def brands_distinct(self) -> DataFrame:
        return lookups.distinct_brands(self.tables.brands)

    @cached_property
    def programs_distinct(self) -> DataFrame:
        return lookups.distinct_programs(self.tables.programs)

    @cached_property
    def rows(self) -> DataFrame:
        return enrich.campaign_rows(self.current, self.tables.duration_weights, self.type_map)

    # requests ---------------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return requests.parse_requests(self.report_requests)

    @cached_property
    def requests(self) -> DataFrame:
        return requests.valid_requests(self.parsed)

    # per-campaign sections ----------------------------------------------------
    @cached_property
    def daily_x(self) -> DataFrame:
        return sections.campaign_daily(self.rows)

    @cached_property
    def cells_x(self) -> DataFrame:
        return sections.campaign_daypart_weekday(self.rows)

    @cached_property
    def by_brand_ids(self) -> DataFrame:
        return sections.by_ids(self.rows, ["brand_id", "channel_id"])

    @cached_property
    def present(self) -> DataFrame:
        """Campaigns having rows."""
        return self.summaries_x.select(*CAMPAIGN).withColumn("_has_rows", F.lit(True))

    @cached_property
    def brand_x(self) -> DataFrame:
        return sections.campaign_brand_review(
            self.rows, self.brands_distinct, self.tables.channels, self.tables.brands, self.by_brand_ids
        )

    @cached_property
    def program_x(self) -> DataFrame:
        return sections.campaign_program_review(
            self.rows, self.programs_distinct, self.tables.channels, self.tables.programs
        )

    @cached_property
    def ntc_flags(self) -> DataFrame:
        return sections.campaign_ntc_by_rate_flag(self.current)

    @cached_property
    def ntc_x(self) -> DataFrame:
        return sections.campaign_ntc(self.ntc_flags, self.type_map)

    @cached_property
    def summaries_x(self) -> DataFrame:
        return sections.campaign_summaries(
            self.by_brand_ids, self.brands_distinct, self.tables.channels, self.ntc_x, self.tables.brands
        )

    # per-request sections -------------------------------------------------------
    @cached_property
    def daily_delivery(self) -> DataFrame:
        return sections.daily_delivery(self.requests, self.daily_x)

    @cached_property
    def daypart_weekday_grp(self) -> DataFrame:
        return sections.daypart_weekday_grp(self.requests, self.cells_x)

    @cached_property
    def daypart_grid(self) -> DataFrame:
        return sections.daypart_grid(self.daypart_weekday_grp)

    @cached_property
    def grid_axes(self) -> DataFrame:
        return sections.grid_axes(self.daypart_weekday_grp)

    @cached_property
    def brand_review(self) -> DataFrame:
        return sections.review(self.requests, self.brand_x, "brand_name")

    @cached_property
    def program_review(self) -> DataFrame:
        return sections.review(self.requests, self.program_x, "program_name")

    @cached_property
    def ntc_by_rate_flag(self) -> DataFrame:
        return sections.ntc_by_rate_flag(self.requests, self.ntc_flags)

    @cached_property
    def ntc_by_order_type(self) -> DataFrame:
        return sections.ntc_by_order_type(self.requests, self.ntc_flags, self.type_map)

    @cached_property
    def campaign_summary(self) -> DataFrame:
        return sections.campaign_summary(self.requests, self.summaries_x)

    @cached_property
    def campaign_summary_display(self) -> DataFrame:
        return sections.summary_display(self.campaign_summary)

    @cached_property
    def daypart_grid_display(self) -> DataFrame:
        return sections.grid_display(self.daypart_grid)

    # identity and status ----------------------------------------------------------
    @cached_property
    def advertiser_lookup(self) -> DataFrame:
        return header.advertiser_lookup(self.requests, self.tables.advertisers)

    @cached_property
    def months(self) -> DataFrame:
        return header.spot_months(self.current)

    @cached_property
    def report_periods(self) -> DataFrame:
        return header.report_periods(self.requests, self.months)

    @cached_property
    def request_status(self) -> DataFrame:
        return header.request_status(
            self.parsed,
            self.advertiser_lookup,
            self.report_periods,
            self.present,
        )

    @cached_property
    def report_header(self) -> DataFrame:
        return header.report_header(self.parsed, self.advertiser_lookup, self.report_periods)

    @cached_property
    def sales_contact(self) -> DataFrame:
        return lookups.sales_contact(self.tables.staff)

    @cached_property
    def delivery_manifest(self) -> DataFrame:
        return header.delivery_manifest(self.parsed, self.report_periods, self.sales_contact)

    @cached_property
    def grp_reconciliation(self) -> DataFrame:
        return header.grp_reconciliation(
            self.request_status, self.requests, self.daily_x, self.cells_x, self.brand_x, self.program_x
        )

    # the report ---------------------------------------------------------------------
    @cached_property
    def report_rows(self) -> DataFrame:
        """One row per distinct request: status, parameters, header fields
        and the summary totals (NULL totals for invalid requests)."""
        return (
            self.parsed.select("request_id", *CAMPAIGN)
            .join(self.request_status, "request_id", "left")
            .join(self.advertiser_lookup.select("request_id", "advertiser_name"), "request_id", "left")
            .join(self.report_periods.select("request_id", "period"), "request_id", "left")
            .join(self.campaign_summary, "request_id", "left")
            .select(*REPORT_COLUMNS)
        )

    def sections_by_month(self) -> dict[str, DataFrame]:
        """Every written section with the month of its request (carried from
        the campaign join, so no section is joined back to the requests)."""
        month = ["month_start"]
        cells = sections.daypart_weekday_grp(self.requests, self.cells_x, keep=month)
        return {
            "daily": sections.daily_delivery(self.requests, self.daily_x, keep=month),
            "grid": sections.daypart_grid(cells, key=["request_id", "month_start"]),
            "brand": sections.review(self.requests, self.brand_x, "brand_name", keep=month),
            "program": sections.review(self.requests, self.program_x, "program_name", keep=month),
            "manifest": header.delivery_manifest(
                self.parsed, self.report_periods, self.sales_contact, keep=month
            ),
            "summary": self.report_rows,
        }

