from decimal import Decimal

from footlights.plans.marts.incremental import LIVE_SALES_MART, refresh_sales_mart
from footlights.plans.marts.order_state import ORDER_STATE, order_cdc_state
from footlights.plans.marts.rebuild import (
    ADS_MART,
    SALES_MART,
    marts_backfill,
    rebuild_sales_mart,
)
from footlights.plans.marts.report_lines import sales_reports_compaction
from footlights.plans.marts.retention import (
    RetentionPolicy,
    compact_versions,
    staging_retention,
)
from footlights.plans.monitoring.controls import staging_mart_reconciliation
from footlights.plans.monitoring.indicators import INDICATORS
from footlights.warehouse import Warehouse
from tests.inputs import (
    ad_fetch,
    at,
    cancellation,
    change,
    jan,
    append_landing_rows,
    report_line,
)
from tests.support import (
    list_parquet_files,
    get_last_run,
    stopping_at,
    collect_sorted_tuples,
)


def test_deleted_order_ignores_stale_upsert_and_is_restored_by_newer_upsert(
    spark, inputs, output
):
    append_landing_rows(inputs, order_changes=[cancellation(2, 1), cancellation(4, 2)])
    order_cdc_state(spark, inputs, output)
    append_landing_rows(
        inputs, order_changes=[change(1, 1), change(5, 2, tickets_count=3)]
    )
    assert collect_sorted_tuples(
        order_cdc_state(spark, inputs, output), "order_id", "tickets_sold"
    ) == [(2, 3)]
    assert (
        dict(compact_versions(spark, inputs, output).collect())[ORDER_STATE.name] == 2
    )
    assert collect_sorted_tuples(
        order_cdc_state(spark, inputs, output), "order_id", "tickets_sold"
    ) == [(2, 3)]


def test_reconciliation_flags_stale_partition_after_partial_rebuild(
    spark, inputs, output
):
    append_landing_rows(
        inputs, sales_reports=[report_line(1, jan(18)), report_line(2, jan(19))]
    )
    rebuild_sales_mart(spark, inputs, output)
    partition_files = list_parquet_files(
        f"{output}/{SALES_MART.name}/event_date={jan(18)}"
    )
    append_landing_rows(
        inputs,
        sales_reports=[
            report_line(day, jan(day), revenue=Decimal(7)) for day in (18, 19)
        ],
    )
    mart_df = rebuild_sales_mart(spark, inputs, output, days=2)
    assert collect_sorted_tuples(mart_df, "event_date", "net_minor") == [
        (jan(18), 10_000),
        (jan(19), 700),
    ]
    assert partition_files and partition_files <= list_parquet_files(output)
    sales_reports_compaction(spark, inputs, output)
    reconciliation_df = staging_mart_reconciliation(spark, inputs, output)
    assert collect_sorted_tuples(reconciliation_df, "event_date", "matches") == [
        (jan(18), False),
        (jan(19), True),
    ]


def test_missing_mart_triggers_full_rebuild(spark, inputs, output):
    append_landing_rows(
        inputs, sales_reports=[report_line(1, jan(1)), report_line(2, jan(19))]
    )
    assert rebuild_sales_mart(spark, inputs, output, days=2).count() == 2


def test_refresh_clears_recent_dates_with_only_deleted_orders(spark, inputs, output):
    append_landing_rows(
        inputs,
        order_changes=[change(day, day, event_date=jan(day)) for day in (10, 18, 19)],
    )
    refresh_sales_mart(spark, inputs, output)
    append_landing_rows(
        inputs,
        order_changes=[
            cancellation(day + 20, day, event_date=jan(day)) for day in (10, 18)
        ],
    )
    mart_df = refresh_sales_mart(spark, inputs, output, now=at(20, 12 + 19 / 60))
    assert mart_df.columns == LIVE_SALES_MART.schema.names
    assert collect_sorted_tuples(mart_df, "event_date") == [(jan(10),), (jan(19),)]
    append_landing_rows(inputs, order_changes=[change(50, 50, fetched_at=at(20, 16.5))])
    refresh_sales_mart(spark, inputs, output)
    freshness_df = Warehouse(spark, output).read(INDICATORS)
    assert collect_sorted_tuples(freshness_df, "d", "value") == [
        (jan(19), 1.5),
        (jan(20), 24.0),
    ]


def test_backfill_stops_at_failed_stage_and_can_resume_in_chunks(spark, inputs, output):
    spend_by_date = {str(jan(day)): "1.50" for day in (1, 2, 3, 4)}
    append_landing_rows(
        inputs,
        ad_stats=[ad_fetch(1, 5, spend_by_date)],
        sales_reports=[report_line(1, jan(2))],
    )
    with stopping_at(ADS_MART):
        marts_backfill(spark, inputs, output, date_from=jan(1), date_to=jan(3))
    assert get_last_run(spark, output)["status"] == "error"
    assert not Warehouse(spark, output).holds(SALES_MART)
    for start_day, end_day in [(1, 2), (2, 3)]:
        summary_df = marts_backfill(
            spark, inputs, output, date_from=jan(start_day), date_to=jan(end_day)
        )
    expected_ads = [("ads", jan(day), 1, 10, 150) for day in (1, 2, 3)]
    assert collect_sorted_tuples(summary_df) == [
        *expected_ads,
        ("sales", jan(2), 1, 1, 10_000),
    ]


def test_retention_is_idempotent_and_preserves_input_files(spark, inputs, output):
    def apply_retention():
        policies = [RetentionPolicy("changes", "order_changes", lifetime_days=2)]
        return collect_sorted_tuples(
            staging_retention(spark, inputs, output, copies=policies)
        )

    fetch_times = [at(1), at(18, 18), at(18, 19), at(18, 19)]
    append_landing_rows(
        inputs, order_changes=[change(1, 1, fetched_at=ts) for ts in fetch_times]
    )
    input_files = list_parquet_files(inputs)
    assert apply_retention() == [("changes", 2, 2, at(18, 19))]
    assert apply_retention() == [("changes", 2, 0, at(18, 19))]
    assert list_parquet_files(inputs) == input_files
    append_landing_rows(inputs, order_changes=[change(2, 2)])
    assert apply_retention() == [("changes", 3, 0, at(18, 19))]
    same_timestamp_change = change(2, 2) | {"change_id": 3}
    late_change = change(4, 4, fetched_at=fetch_times[2])
    append_landing_rows(inputs, order_changes=[same_timestamp_change, late_change])
    assert apply_retention() == [("changes", 5, 0, at(18, 19))]
