"""Tests for watermarked streams: state retention, eviction and late data across restarts and failures."""

from datetime import datetime, timedelta
from functools import partial

from footlights.streaming.ad_days import SETTLED_ENTRIES, close_ad_days
from footlights.streaming.change_capture import (
    ACCEPTED_CHANGES,
    CHANGES_BEHIND_WATERMARK,
    capture_changes,
)
from footlights.streaming.deliveries import delivery_log_table
from footlights.streaming.event_feed import (
    EVENT_FEED,
    EVENT_DELTAS,
    publish_event_changes,
)
from footlights.streaming.replays import stream_watermark_dedup
from footlights.streaming.sales_days import (
    CLOSED_COPIES,
    CLOSED_SALES_DAYS,
    LATE_COPIES,
    UNDATED_COPIES,
    close_sales_days,
)
from footlights.warehouse import Warehouse
from tests.inputs import (
    ad,
    ad_fetch,
    at,
    basket,
    change,
    jan,
    append_landing_rows,
    order_copy,
    overwrite_snapshots,
    sold_order_copy,
)
from tests.support import (
    Definitions,
    list_parquet_files,
    get_last_run,
    stopping_at,
    collect_sorted_tuples,
)


def read_delivery_log(spark, output, job, *columns):
    log_df = Warehouse(spark, output).read(delivery_log_table(job.__name__))
    return [row[1:] for row in collect_sorted_tuples(log_df, "delivery", *columns)]


def test_watermark_dedup_matches_reference_query(spark, any_dir):
    reference_rows = Definitions(any_dir).result("change_acceptance").fetchall()
    expected = {row[:2]: row[2:] for row in reference_rows}
    actual = stream_watermark_dedup(spark, any_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for row in actual:
        accepted_in, change_ids, late_rows = expected[row[:2]]
        assert (row.accepted_in, row.late_rows) == (accepted_in, late_rows)
        assert row.change_id in (change_ids or [None])


def test_capture_restores_watermark_and_state_across_time_zones_and_evicts_expired_keys(
    spark, inputs, output
):
    def run_batch(hour, time_zone, *rows):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", time_zone)
        append_landing_rows(
            inputs,
            order_changes=[
                change(n, order_id, updated_at=ts) for n, order_id, ts in rows
            ],
        )
        return capture_changes(session, inputs, output, now=at(20, hour))

    noon = at(19)
    watermark = at(19, 11.25)
    microsecond = timedelta(microseconds=1)
    recent_changes = [(n, n, noon + 999 * microsecond) for n in range(1, 6)]
    run_batch(1, "Asia/Tokyo", *recent_changes, (6, 6, datetime.min))
    file_contents = {
        file: file.read_bytes()
        for file in list_parquet_files(f"{output}/{ACCEPTED_CHANGES.name}")
    }
    for file in file_contents:
        # Corrupted on purpose: duplicates must be detected without reading the file.
        file.write_text("not Parquet")
    run_batch(
        2,
        "UTC",
        (7, *recent_changes[0][1:]),
        (8, 8, watermark),
        (8, 8, watermark),
        (9, 9, watermark + microsecond),
    )
    assert get_last_run(spark, output)["dropped_by_watermark"] == 2
    for file, content in file_contents.items():
        file.write_bytes(content)
    outcomes_df = run_batch(3, "America/Lima", (10, 10, at(20)))

    assert collect_sorted_tuples(
        outcomes_df, "order_id", "accepted_in", "change_id", "late_rows"
    ) == [
        *((n, 1, n, 0) for n in range(1, 7)),
        (8, None, None, 2),
        (9, 2, 9, 0),
        (10, 3, 10, 0),
    ]
    log = read_delivery_log(
        spark, output, capture_changes, "mark", "remembered", "late_rows"
    )
    assert log == [(None, 5, 0), (watermark, 6, 2), (watermark, 1, 0)]


def test_capture_recovers_from_failure_without_data_loss_or_duplicates(
    spark, inputs, output
):
    capture = partial(capture_changes, spark, inputs, output)
    append_landing_rows(inputs, order_changes=[change(1, 1)])
    capture()
    append_landing_rows(
        inputs, order_changes=[change(2, 2), change(3, 3, updated_at=at(1))]
    )
    for table in (CHANGES_BEHIND_WATERMARK, delivery_log_table("capture_changes")):
        with stopping_at(table):
            capture()
    capture()
    assert collect_sorted_tuples(capture(), "accepted_in", "late_rows") == [
        (None, 1),
        (1, 0),
        (2, 0),
    ]
    assert Warehouse(spark, output).read(ACCEPTED_CHANGES).count() == 2
    assert read_delivery_log(
        spark, output, capture_changes, "remembered", "late_rows"
    ) == [(1, 0), (2, 1)]


def test_sales_day_is_written_once_and_late_records_become_corrections(
    spark, inputs, output
):
    def run_batch(*order_copies):
        return close_sales_days(
            spark, append_landing_rows(inputs, ticket_orders=order_copies), output
        )

    closing_time = at(19, 0.75)
    order_before_close = sold_order_copy(3, 3, closing_time - timedelta(seconds=1))
    daily_sales_df = run_batch(
        sold_order_copy(1, 1, at(18)),
        sold_order_copy(2, 2, at(18)),
        order_before_close,
        sold_order_copy(4, None, at(25)),
    )
    assert collect_sorted_tuples(daily_sales_df, "closed_in", "order_count") == [
        (None, 1),
        (None, 2),
    ]
    with stopping_at(CLOSED_COPIES):
        run_batch(
            sold_order_copy(5, 1, at(18), baskets=[basket("50")]),
            sold_order_copy(6, 6, closing_time, payed="0"),
        )
    close_sales_days(spark, inputs, output)
    closed_day_files = list_parquet_files(f"{output}/{CLOSED_SALES_DAYS.name}")
    undated_order = order_copy(9, 2, payed_at="?")
    daily_sales_df = run_batch(
        sold_order_copy(7, 1, at(18), payed="0"),
        sold_order_copy(8, 8, at(2)),
        undated_order,
    )

    assert collect_sorted_tuples(
        daily_sales_df.drop("city", "tickets_sold", "correction_tickets")
    ) == [
        (jan(2), 1, 0, 0, 1, 100),
        (jan(18), 2, 2, 150, -2, -150),
        (jan(19), None, 1, 100, 0, 0),
    ]
    assert len(closed_day_files) == 1 and closed_day_files == list_parquet_files(
        f"{output}/{CLOSED_SALES_DAYS.name}"
    )
    for table, expected_ids in (
        (LATE_COPIES, [(7,), (8,)]),
        (UNDATED_COPIES, [(4,), (9,)]),
    ):
        assert (
            collect_sorted_tuples(Warehouse(spark, output).read(table), "copy_id")
            == expected_ids
        )
    assert read_delivery_log(spark, output, close_sales_days, "remembered") == [
        (3,),
        (2,),
        (2,),
    ]


def test_ad_day_is_finalized_once_with_latest_metrics(spark, inputs, output):
    def run_batch(*fetches):
        return close_ad_days(
            spark, append_landing_rows(inputs, ad_stats=fetches), output
        )

    run_batch(ad_fetch(1, 5, {"2026-01-16": "1", "2026-01-17": "1", "2026-01-20": "1"}))
    with stopping_at(SETTLED_ENTRIES):
        run_batch(
            ad_fetch(2, 5, {"2026-01-16": "2"}), ad_fetch(3, 6, {"2026-01-18": "1"})
        )
    close_ad_days(spark, inputs, output)
    overwrite_snapshots(inputs, ad_objects=[ad(5)])
    metrics_df = run_batch(
        *[ad_fetch(4, 5, {"2026-01-16": "3", "2026-01-17": "3"})] * 2
    )

    columns = (
        "stat_date",
        "campaign_id",
        "closed_in",
        "spend",
        "late_entries",
        "restated_spend",
    )
    assert collect_sorted_tuples(metrics_df, *columns) == [
        (jan(16), 900, 2, 2, 1, 3),
        (jan(17), 900, None, 3, 0, None),
        (jan(18), 6, None, 1, 0, None),
    ]
    assert read_delivery_log(spark, output, close_ad_days, "remembered") == [(2,)] * 3


def test_feed_emits_only_changed_events_across_reassignment_failure_and_expiry(
    spark, inputs, output
):
    publish = partial(publish_event_changes, spark, inputs, output)
    initial_orders = [
        sold_order_copy(1, 1, at(6)),
        sold_order_copy(2, 2, at(18)),
        sold_order_copy(3, 3, at(19), event_id=2),
    ]
    append_landing_rows(inputs, ticket_orders=initial_orders)
    with stopping_at(EVENT_DELTAS):
        publish()
    publish()
    # Event 1's latest sale is reassigned to event 3, and event 2's order is re-ingested unchanged.
    append_landing_rows(
        inputs,
        ticket_orders=[
            sold_order_copy(4, 2, at(18), event_id=3),
            sold_order_copy(5, 3, at(19), event_id=2),
        ],
    )
    with stopping_at(EVENT_FEED):
        publish()
    append_landing_rows(
        inputs,
        ticket_orders=[
            sold_order_copy(6, 3, at(19), payed="0"),
            sold_order_copy(0, 2, at(18), event_id=9),
        ],
    )
    publish()
    feed_df = publish(now=at(21))

    assert collect_sorted_tuples(feed_df.drop("city", "revenue_14d")) == [
        (1, 1, "UPSERT", at(18), 2),
        (1, 2, "UPSERT", at(19), 1),
        (2, 1, "UPSERT", at(6), 1),
        (2, 3, "UPSERT", at(18), 1),
        (3, 1, "DELETE", None, None),
        (3, 2, "DELETE", None, None),
    ]
