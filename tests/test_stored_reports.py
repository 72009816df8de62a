"""Tests that reports from a warehouse loaded in two increments match those from the raw inputs."""

from functools import partial
from inspect import signature

import pytest

from footlights.catalog import JOBS, REPORTS
from footlights.session import run_concurrently
from footlights.sources.landing import ARRIVAL_TIME_COLUMNS
from tests.inputs import at, append_landing_rows
from tests.messy_inputs import MessyInputs
from tests.support import SQL_FILES, Definitions, computed_ahead, get_selected_params

LOAD_JOBS = (
    "ticketing_api_load",
    "social_ads_ingest",
    "social_ads_export",
    "search_ads_ingest",
    "plan_load",
    "sheet_sales_upsert",
    "sheet_events_upsert",
    "sheet_inventory_upsert",
    "order_cdc_ingest",
    "ads_cdc_ingest",
    "sales_reports_compaction",
)
# These report on the warehouse's own runs or marts, so they cannot be derived from the inputs.
WAREHOUSE_MONITORING_REPORTS = {
    "job_health",
    "job_run_stats",
    "job_error_digest",
    "recent_job_runs",
    "staging_mart_reconciliation",
}
TABLE_BACKED_REPORTS = [
    name
    for name, report in REPORTS.items()
    if name in SQL_FILES.keys() - WAREHOUSE_MONITORING_REPORTS
    and "warehouse_dir" in signature(report).parameters
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    inputs, output = (
        str(tmp_path_factory.mktemp(name)) for name in ("landing", "warehouse")
    )
    tables = MessyInputs(2).tables()

    def is_late(table, row):
        # Snapshots store the event name and city as of load time, so the catalogue must land first.
        is_feed = table in ARRIVAL_TIME_COLUMNS and table != "event_catalog"
        return is_feed and row[ARRIVAL_TIME_COLUMNS[table]] >= at(20, 0)

    for late in (False, True):
        batch = {
            name: [r for r in rows if is_late(name, r) == late]
            for name, rows in tables.items()
        }
        append_landing_rows(inputs, **batch)
        run_concurrently(
            spark, [partial(JOBS[name], spark, inputs, output) for name in LOAD_JOBS]
        )
    for name in ("refresh_sales_mart", "refresh_ads_mart"):
        JOBS[name](spark, inputs, output, staged=True)
    tasks = {
        name: partial(REPORTS[name], spark, inputs, output)
        for name in get_selected_params(request, "name")
    }
    with computed_ahead(tasks) as futures:
        yield futures, Definitions(inputs)


@pytest.mark.parametrize("name", TABLE_BACKED_REPORTS)
def test_report_from_stored_tables_matches_reference_sql(results, name):
    futures, reference_db = results
    reference_db.assert_matches(futures[name].result(), name)
