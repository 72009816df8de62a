"""Tests that streams match a full batch run despite restarts and out-of-order input."""

import os

import pytest

from footlights.plans.ads.figures import AD_ENTRIES
from footlights.plans.marts.order_state import CHANGE_LOG
from footlights.streaming import order_changes, order_totals
from footlights.streaming.ad_stats import ads_cdc_ingest
from footlights.streaming.capture import PROGRESS_MARKS
from footlights.warehouse import Warehouse
from tests.inputs import at, cancellation, change, jan, append_landing_rows, order_copy
from tests.messy_inputs import MessyInputs
from tests.support import (
    Definitions,
    list_parquet_files,
    get_last_run,
    stopping_at,
    collect_sorted_tuples,
)

# Each entry is (job, source, table whose write is interrupted mid-batch).
STREAMS = [
    (order_changes.order_cdc_ingest, "order_changes", PROGRESS_MARKS),
    (
        order_changes.stream_sales_mart,
        "order_changes",
        order_changes.STREAMED_SALES_MART,
    ),
    (
        order_changes.stream_change_dedup,
        "order_changes",
        order_changes.DISTINCT_CHANGES,
    ),
    (order_changes.stream_late_changes, "order_changes", order_changes.LATENESS_COUNTS),
    (order_totals.stream_daily_city_totals, "ticket_orders", order_totals.CITY_TOTALS),
    (order_totals.stream_event_totals, "ticket_orders", order_totals.EVENT_TOTALS),
    (ads_cdc_ingest, "ad_stats", AD_ENTRIES),
]


@pytest.mark.parametrize(
    ("job", "source", "table"), STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_interrupted_stream_resumes_without_data_loss_or_duplicates(
    spark, inputs, output, job, source, table
):
    tables = MessyInputs(3).tables()
    append_landing_rows(
        inputs, ad_objects=tables["ad_objects"], **{source: tables[source][::2]}
    )
    job(spark, inputs, output, batches=1)
    append_landing_rows(inputs, **{source: tables[source][1::2]})
    with stopping_at(table):
        job(spark, inputs, output, batches=1)
    Definitions(inputs).assert_matches(
        job(spark, inputs, output, batches=1), job.__name__
    )


def test_bulk_file_is_split_into_micro_batches_and_read_once(spark, sample_dir, output):
    for day, expected_batches in [(19, 3), (20, 0)]:
        order_changes.stream_change_dedup(spark, sample_dir, output, now=at(day))
        assert get_last_run(spark, output)["batches"] == expected_batches


def test_new_file_is_ingested_regardless_of_modification_time(spark, inputs, output):
    order_changes.order_cdc_ingest(
        spark, append_landing_rows(inputs, order_changes=[change(1, 1)]), output
    )
    existing_files = list_parquet_files(inputs)
    (new_file,) = (
        list_parquet_files(append_landing_rows(inputs, order_changes=[change(2, 2)]))
        - existing_files
    )
    os.utime(new_file, (0, 0))
    change_log = order_changes.order_cdc_ingest(spark, inputs, output)
    assert collect_sorted_tuples(change_log, "change_id") == [(1,), (2,)]


def test_high_water_mark_advances_only_after_successful_write(spark, inputs, output):
    warehouse = Warehouse(spark, output)
    append_landing_rows(
        inputs,
        order_changes=[
            change(1, 1, fetched_at=at(19)),
            change(2, 2, event_id=None, fetched_at=at(18)),
        ],
    )
    with stopping_at(CHANGE_LOG):
        order_changes.order_cdc_ingest(spark, inputs, output)
    assert not warehouse.holds(PROGRESS_MARKS)
    order_changes.order_cdc_ingest(spark, inputs, output)
    assert collect_sorted_tuples(warehouse.read(PROGRESS_MARKS), "loaded_until") == [
        (at(19),)
    ]
    assert collect_sorted_tuples(
        warehouse.read(order_changes.QUARANTINED_CHANGES), "change_id"
    ) == [(2,)]


def test_streamed_mart_overwrites_only_affected_date_partitions(spark, inputs, output):
    append_landing_rows(
        inputs, order_changes=[change(1, 1, event_date=jan(1)), change(2, 2)]
    )
    order_changes.stream_sales_mart(spark, inputs, output, batches=1)
    unaffected_files = list_parquet_files(
        f"{output}/{order_changes.STREAMED_SALES_MART.name}/event_date={jan(19)}"
    )
    append_landing_rows(inputs, order_changes=[cancellation(3, 1, event_date=jan(1))])
    assert collect_sorted_tuples(
        order_changes.stream_sales_mart(spark, inputs, output), "event_date"
    ) == [(jan(19),)]
    assert unaffected_files and unaffected_files <= list_parquet_files(output)


def test_event_totals_window_advances_without_new_orders(spark, inputs, output):
    append_landing_rows(
        inputs,
        ticket_orders=[
            order_copy(1, 1, payed_at="2026-01-06"),
            order_copy(2, 2, event_id=2),
        ],
    )
    for day, expected_events in [(20, [(1,), (2,)]), (21, [(2,)])]:
        totals = order_totals.stream_event_totals(
            spark, inputs, output, now=at(day), batches=1
        )
        assert collect_sorted_tuples(totals, "event_id") == expected_events
