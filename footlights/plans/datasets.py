"""Cleaned datasets used as inputs to marts, reports and checks.

Each dataset is read from the warehouse table maintained by its load job. Without a warehouse, it
is derived on the fly from the landing zone using the same transformations, yielding the same rows.
Passing `first_day` returns only rows on or after that date and prunes earlier partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, start_of_day
from footlights.functions.numbers import to_money, sum_money
from footlights.functions.tags import UTM_COLUMNS
from footlights.functions.times import is_between_dates
from footlights.operators.cities import canonical_city
from footlights.operators.frames import union_with_label
from footlights.plans.ads.export import AD_STAGING, build_ad_staging
from footlights.plans.ads.figures import (
    AD_ENTRIES,
    latest_ad_metrics,
    entry_versions,
    is_day_complete,
)
from footlights.plans.ads.search import SEARCH_ADS, parse_search_reports
from footlights.plans.ads.social import (
    SOCIAL_ADS,
    extract_ad_details,
    build_social_ads_daily,
)
from footlights.plans.marts.order_state import CHANGE_LOG, live_orders, build_change_log
from footlights.plans.marts.report_lines import REPORT_LINES, report_line_versions
from footlights.plans.ticketing.events import EVENTS, event_versions
from footlights.plans.ticketing.facts import SALES_DAILY, sum_sales
from footlights.plans.ticketing.inventory import (
    INVENTORY_SNAPSHOTS,
    KNOWN_STOCK,
    inventory_snapshots,
    last_known_stock,
)
from footlights.plans.ticketing.lists import CLIENTS
from footlights.plans.ticketing.orders import (
    SALES,
    current_sales,
    is_sold_between,
    sales_since,
    stored_sales_between,
)
from footlights.plans.uploads.mail import MAIL_SALES, mailed_rows
from footlights.plans.uploads.sales_plan import SALES_PLAN, plan_records
from footlights.plans.uploads.sheets import SheetTab
from footlights.sources import folders
from footlights.sources.landing import Landing
from footlights.warehouse import JOB_RUNS, Run, Table, Warehouse

log = logging.getLogger(__name__)


class Datasets:
    """Lazy access to the cleaned datasets, stored in `warehouse_dir` or derived from `input_dir`.

    Pass `landed_before` to derive them as of an earlier point in time.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        warehouse_dir: str | None = None,
        now: datetime = DEFAULT_NOW,
        landed_before: datetime | None = None,
    ) -> None:
        self.now = now
        self.landed = Landing(spark, input_dir, before=landed_before).read
        self._warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
        if self._warehouse and not folders.list_dir(spark, self._warehouse.root):
            raise FileNotFoundError(f"there is no warehouse in {warehouse_dir}")

    @classmethod
    def of_run(
        cls,
        run: Run,
        input_dir: str,
        staged: bool,
        landed_before: datetime | None = None,
    ) -> Datasets:
        """Create a run's datasets, backed by its warehouse if `staged`, else the landing zone."""
        warehouse_dir = run.warehouse.root if staged else None
        return cls(
            run.warehouse.spark, input_dir, warehouse_dir, run.now, landed_before
        )

    def stored_or(
        self,
        table: Table,
        derive: Callable[[], DataFrame],
        first_day: date | None = None,
        lineage: bool = False,
    ) -> DataFrame:
        """Read `table` from the warehouse, or call `derive` if no warehouse is configured."""
        if self._warehouse is None:
            return derive().filter(is_between_dates(table.layout.source, first_day))
        if not self._warehouse.holds(table):
            log.warning("table %s is empty; has its load run?", table.name)
        return self._warehouse.read(table, lineage=lineage, first_day=first_day)

    def _merged(
        self, table: Table, parse: Callable, source: str, first_day: date | None = None
    ) -> DataFrame:
        """Read an upserted table, or derive it from the `source` rows that `parse` accepts."""
        return self.stored_or(
            table,
            lambda: table.current(parse(self.landed(source)).filter("accepted")),
            first_day,
        )

    def aliases(self) -> DataFrame:
        """Return the mapping from city codes and spellings to canonical cities."""
        return self.landed("city_aliases")

    def sales(self, first_day: date | None = None) -> DataFrame:
        """Return one sale per paid order, with its `sales_date` and `client_id`."""

        def derive() -> DataFrame:
            orders = self.landed("ticket_orders")
            return (
                sales_since(orders, start_of_day(first_day))
                if first_day
                else current_sales(orders)
            )

        return self.stored_or(SALES, derive, first_day, lineage=True)

    def sales_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the sales made in [start, end)."""
        if self._warehouse:
            return stored_sales_between(self._warehouse, start, end)
        recent_sales = sales_since(self.landed("ticket_orders"), start)
        return SALES.as_read(recent_sales.filter(is_sold_between(start, end)))

    def daily_sales(self, first_day: date | None = None) -> DataFrame:
        """Return tickets and revenue from paid orders per day, event and city."""
        return self.stored_or(
            SALES_DAILY, lambda: sum_sales(self.sales(first_day)), first_day
        )

    def events(self) -> DataFrame:
        """Return the event dimension."""
        return self.stored_or(
            EVENTS, lambda: EVENTS.current(event_versions(self.landed("event_catalog")))
        )

    def inventory(self) -> DataFrame:
        """Return the history of inventory snapshots per event."""
        return self.stored_or(
            INVENTORY_SNAPSHOTS,
            lambda: inventory_snapshots(self.landed("api_responses"), self.events()),
        )

    def known_stock(self, group_cols: Sequence[str]) -> DataFrame:
        """Return the last known stock per event (or event and city) without reading stored history."""
        return last_known_stock(self.stored_or(KNOWN_STOCK, self.inventory), group_cols)

    def clients(self) -> DataFrame:
        """Return the latest client profiles."""
        return self._merged(CLIENTS.table, CLIENTS.versions, "api_responses")

    def plan(self, first_day: date | None = None) -> DataFrame:
        """Return planned tickets and revenue per day, event and city."""
        return self._merged(SALES_PLAN, plan_records, "report_files", first_day)

    def mail_sales(self, first_day: date | None = None) -> DataFrame:
        """Return the latest emailed sales metrics per day, city and event."""
        return self._merged(MAIL_SALES, mailed_rows, "mail_contents", first_day)

    def sheet(self, tab: SheetTab) -> DataFrame:
        """Return the latest rows for the given spreadsheet tab type."""
        return self._merged(tab.table, tab.versions, "sheet_reads")

    def report_lines(self, first_day: date | None = None) -> DataFrame:
        """Return the latest version of each sales report line, with its `row_id`."""

        def derive() -> DataFrame:
            return REPORT_LINES.one_per_key(
                report_line_versions(self.landed("sales_reports"))
            )

        return self.stored_or(REPORT_LINES, derive, first_day, lineage=True)

    def change_log(self, first_day: date | None = None) -> DataFrame:
        """Return valid order changes. The derived log includes duplicate deliveries."""
        return self.stored_or(
            CHANGE_LOG,
            lambda: build_change_log(self.landed("order_changes")),
            first_day,
        )

    def orders_by_city(self, first_day: date | None = None) -> DataFrame:
        """Return active orders from the change log, with business date `d` and canonical city."""
        orders = live_orders(self.change_log(first_day)).withColumnRenamed(
            "event_date", "d"
        )
        return canonical_city(orders, self.aliases())

    def city_sales(self) -> DataFrame:
        """Return active orders' net revenue, tickets and last load time by day and canonical city."""
        return (
            self.orders_by_city()
            .groupBy("d", "city")
            .agg(
                sum_money("net_revenue").alias("revenue"),
                F.sum("tickets_sold").alias("tickets_sold"),
                F.max("loaded_at").alias("loaded_at"),
            )
        )

    def ad_figures_by_city(self, first_day: date | None = None) -> DataFrame:
        """Return the latest captured social ad metrics for complete days, with canonical cities."""
        entries = self.stored_or(
            AD_ENTRIES, lambda: entry_versions(self.landed("ad_stats")), first_day
        )
        metrics = latest_ad_metrics(
            entries.filter(is_day_complete(self.now)), self.landed("ad_objects")
        )
        return canonical_city(metrics, self.aliases())

    def staged_ads(self, first_day: date | None = None) -> DataFrame:
        """Return daily social ad metrics with names, an inferred city and spend in minor units."""

        def derive() -> DataFrame:
            return build_ad_staging(self.landed("ad_stats"), self.landed("ad_objects"))

        return self.stored_or(AD_STAGING, derive, first_day)

    def ad_days(self, first_day: date | None = None) -> DataFrame:
        """Union both networks: one row per ad and date `d`, with `source`, metrics and UTM tags."""

        def derive_social() -> DataFrame:
            return build_social_ads_daily(
                self.landed("ad_stats"), extract_ad_details(self.landed("ad_objects"))
            )

        def derive_search() -> DataFrame:
            valid_df = parse_search_reports(self.landed("report_files")).filter(
                "accepted"
            )
            return SEARCH_ADS.one_per_key(valid_df)

        networks = {
            "social": self.stored_or(SOCIAL_ADS, derive_social, first_day),
            "search": self.stored_or(SEARCH_ADS, derive_search, first_day),
        }
        metric_cols = ["impressions", "clicks", to_money("spend").alias("spend")]
        columns = [F.col("stat_date").alias("d"), *metric_cols, *UTM_COLUMNS]
        return union_with_label(
            "source", {k: df.select(columns) for k, df in networks.items()}
        )

    def job_runs(self) -> DataFrame:
        """Return the run log from the warehouse if configured, else from the landing zone."""
        return self.stored_or(JOB_RUNS, lambda: self.landed("job_runs"))
