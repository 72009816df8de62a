"""Tests for reading stored sales within a time window of a few hours."""

from datetime import timedelta

import pyarrow.parquet as pq

from footlights.plans.reports.order_sales import sales_in_window
from footlights.plans.ticketing.orders import SALES
from footlights.plans.ticketing.staging import orders_ingest
from tests.inputs import at, append_landing_rows, sold_order_copy
from tests.support import list_parquet_files


def get_scan_row_counts(df):
    """Return the number of rows read by each scan of an already executed query."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return [
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    ]


def test_one_hour_window_skips_row_groups_and_applies_later_versions(
    spark, inputs, output
):
    session, count = spark.newSession(), 6 * 24 * 120
    session.conf.set("parquet.block.size", "8192")
    orders = [
        sold_order_copy(n, n, at(10, 0) + timedelta(seconds=30 * n))
        for n in range(count)
    ]
    orders_ingest(session, append_landing_rows(inputs, ticket_orders=orders), output)
    ids_in_window = range(2 * 24 * 120 + 1200, 2 * 24 * 120 + 1320)
    updates = [
        sold_order_copy(count, ids_in_window[0], at(12, 20)),
        sold_order_copy(count + 1, ids_in_window[1], at(12, 10), payed="0"),
    ]
    orders_ingest(session, append_landing_rows(inputs, ticket_orders=updates), output)
    assert (
        sum(
            pq.read_metadata(f).num_row_groups
            for f in list_parquet_files(f"{output}/{SALES.name}")
        )
        > 50
    )

    session.conf.set("spark.sql.adaptive.enabled", False)
    sales = sales_in_window(session, inputs, output, now=at(12, 11), hours=1)
    assert sorted(row.order_id for row in sales.collect()) == list(ids_in_window[2:])
    data_scan_rows, key_scan_rows = sorted(get_scan_row_counts(sales))
    assert data_scan_rows < count / 30 and key_scan_rows < count / 5
