"""Tests for the physical plan properties that determine whether a report scales."""

import re
from datetime import date

import pytest

from footlights.catalog import JOBS, REPORTS
from footlights.plans.datasets import Datasets
from tests.inputs import ad_fetch, change, jan, append_landing_rows, report_line
from tests.support import list_parquet_files, get_query_plan


@pytest.mark.parametrize(
    "name",
    [
        "roi_daily",
        "romi_daily",
        "campaign_performance",
        "city_performance",
        "named_period_totals",
        "event_sales_dashboard",
        "sanity_totals",
    ],
)
def test_plan_has_no_cartesian_join_or_row_wise_python_udf(spark, sample_dir, name):
    plan = get_query_plan(REPORTS[name](spark, sample_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_versions_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(Datasets(spark, sample_dir).sales()),
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("top_cities", "GreaterThanOrEqual(report_date,2026-01-13)"),
        ("dashboard_kpis", "GreaterThanOrEqual(event_date,2025-12-21)"),
        ("sanity_totals", "EqualTo(event_date,2026-01-19)"),
        ("seat_map_summary", "EqualTo(http_status,200)"),
    ],
)
def test_filters_are_pushed_down_through_deduplication_and_joins(
    spark, sample_dir, name, pushed
):
    assert pushed in get_query_plan(REPORTS[name](spark, sample_dir))


def test_sales_scan_prunes_pii_and_note_columns(spark, sample_dir):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", get_query_plan(Datasets(spark, sample_dir).sales())
    )
    assert "baskets" in read_schema and not re.search("email|phone|note", read_schema)


def test_filters_do_not_duplicate_timestamp_parsing(spark, sample_dir):
    datasets = Datasets(spark, sample_dir)
    assert get_query_plan(datasets.sales()).count("unix_seconds") == 1
    # Parsed once to select the recent order versions, then again for only those rows.
    assert get_query_plan(datasets.sales(jan(6))).count("unix_seconds") == 2


def test_seat_maps_are_parsed_once(spark, sample_dir):
    plan = get_query_plan(Datasets(spark, sample_dir).inventory())
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("sales_by_city", ["net_revenue"]),
        ("campaign_performance", ["romi"]),
        ("event_sales_dashboard", ["revenue_today", "revenue_14d"]),
    ],
)
def test_ranked_reports_sort_descending_with_nulls_last(
    spark, sample_dir, name, columns
):
    rows = REPORTS[name](spark, sample_dir).collect()
    sort_keys = [
        [(row[column] is None, -(row[column] or 0)) for column in columns]
        for row in rows
    ]
    assert len(rows) > 1 and sort_keys == sorted(sort_keys)


def test_recent_reports_and_refreshes_prune_older_month_partitions(
    spark, inputs, output
):
    days = dict(enumerate([date(2025, 11, 5), jan(19)]))
    append_landing_rows(
        inputs,
        sales_reports=[report_line(n, day) for n, day in days.items()],
        order_changes=[change(n, n, event_date=day) for n, day in days.items()],
        ad_stats=[ad_fetch(n, 5, {str(day): "1"}) for n, day in days.items()],
    )
    refresh_jobs = (JOBS["refresh_sales_mart"], JOBS["refresh_ads_mart"])
    load_job_names = ("sales_reports_compaction", "order_cdc_ingest", "ads_cdc_ingest")
    for job in (*map(JOBS.get, load_job_names), *refresh_jobs):
        job(spark, inputs, output)
    november_files = [
        file
        for file in list_parquet_files(output)
        if file.parent.name == "month=2025-11-01"
    ]
    for file in november_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("not Parquet")
    assert len(november_files) == 3
    assert REPORTS["top_city_days"](spark, inputs, output).count() == 1
    assert REPORTS["dashboard_kpis"](spark, inputs, output).first().roas == 100
    assert [
        job(spark, inputs, output, staged=True).count() for job in refresh_jobs
    ] == [2, 2]
