"""Tests for ticketing loads across multiple runs. Emails and phone numbers are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from footlights.plans.reports.event_sales import event_sales_dashboard
from footlights.plans.ticketing import lists
from footlights.plans.ticketing.events import events_dimension_load
from footlights.plans.ticketing.facts import SALES_DAILY, SALES_UTM_DAILY
from footlights.plans.ticketing.full_load import TABLES, ticketing_api_load
from footlights.plans.ticketing.inventory import (
    INVENTORY_LATEST,
    inventory_snapshot_load,
)
from footlights.plans.ticketing.ledgers import order_ledger_append, show_capacity_append
from footlights.plans.ticketing.orders import SALES
from footlights.plans.ticketing.staging import (
    REJECTED_ORDERS,
    orders_ingest,
    refresh_recent_sales,
)
from footlights.sources.api_pages import api_page_unwrap
from footlights.warehouse import Warehouse
from tests.inputs import (
    at,
    basket,
    event_copy,
    jan,
    append_landing_rows,
    order_copy,
    response,
)
from tests.support import (
    Definitions,
    list_parquet_files,
    get_last_run,
    stopping_at,
    collect_sorted_tuples,
)

ONLY_ORDERS = [
    "inventory",
    "clients",
    "price_shades",
    "discounts",
    "promo_codes",
    "barcodes",
]


def paid_on(day, hour=10):
    return f"2026-01-{day:02}T{hour:02}:00:00+03:00"


def test_orders_ingest_excludes_refunds_and_pii_and_quarantines_rejects(
    spark, inputs, output
):
    line_items = [
        basket("0.004"),
        basket("0.001", "0"),
        basket("50", "two"),
        basket(status="refund"),
        None,
    ]
    buyer = {"email": "buyer@example.test", "phone": "+000000001"}
    orders = [
        order_copy(1, 1, baskets=line_items, client=buyer),
        order_copy(2, 2, payed="0", client=buyer),
    ]
    append_landing_rows(inputs, ticket_orders=orders * 2)
    sales_df = orders_ingest(spark, inputs, output)
    assert collect_sorted_tuples(sales_df, "order_id", "tickets_sold", "revenue") == [
        (1, 3, Decimal("0.01"))
    ]
    assert collect_sorted_tuples(Warehouse(spark, output).read(REJECTED_ORDERS)) == [
        (2, 2, "not_paid")
    ]
    assert get_last_run(spark, output)["rejected_copies"] == {"not_paid": 1}
    for table in (SALES, REJECTED_ORDERS):
        stored_text = str(spark.read.parquet(f"{output}/{table.name}").collect())
        assert not any(value in stored_text for value in buyer.values())


def test_full_load_row_counts_match_between_dry_run_and_real_run(
    spark, messy_dir, output
):
    reference_db = Definitions(messy_dir)
    expected = {
        t.name: len(reference_db.result(t.name))
        for t in TABLES
        if t is not INVENTORY_LATEST
    }
    expected[INVENTORY_LATEST.name] = len(reference_db.result("last_known_stock"))
    assert (
        dict(ticketing_api_load(spark, messy_dir, output, dry_run=True).collect())
        == expected
    )
    assert not Path(output).exists()
    assert dict(ticketing_api_load(spark, messy_dir, output).collect()) == expected


def test_lookback_load_rebuilds_full_days_and_recovers_from_failure(
    spark, inputs, output
):
    def run_load(day):
        ticketing_api_load(
            spark, inputs, output, now=at(day), lookback_hours=24, skip=ONLY_ORDERS
        )

    paid_days = {1: 10, 2: 11, 3: 12}
    initial_orders = [
        order_copy(n, n, payed_at=paid_on(day), fetched_at=at(12))
        for n, day in paid_days.items()
    ]
    forbidden_response = response(1, "partner_tickets", None, http_status=403)
    append_landing_rows(
        inputs,
        ticket_orders=initial_orders,
        api_responses=[forbidden_response, response(2, "clients", [{"id": 1}])],
    )
    run_load(15)
    assert get_last_run(spark, output)["skipped_pages"] == {"partner_tickets": 1}
    assert not Warehouse(spark, output).holds(lists.CLIENTS.table)

    redated_order = order_copy(4, 1, payed_at=paid_on(11))
    unpaid_order = order_copy(5, 3, payed="0")
    append_landing_rows(inputs, ticket_orders=[redated_order, unpaid_order])
    with stopping_at(SALES):
        run_load(20)
    assert get_last_run(spark, output)["status"] == "error"
    # Retry well after the new order versions have left the 24-hour lookback window.
    run_load(25)
    for fact_table in (SALES_DAILY, SALES_UTM_DAILY):
        stored_df = Warehouse(spark, output).read(fact_table)
        assert collect_sorted_tuples(stored_df, "sales_date", "tickets_sold") == [
            (jan(11), 2)
        ]


def test_incremental_batch_appends_only_changed_rows(spark, inputs, output):
    initial_orders = [
        order_copy(n, n, payed_at=paid_on(1 + n % 18), fetched_at=at(19))
        for n in range(5000)
    ]
    orders_ingest(
        spark,
        append_landing_rows(inputs, ticket_orders=initial_orders),
        output,
        now=at(19),
    )
    initial_files = list_parquet_files(output)
    append_landing_rows(
        inputs, ticket_orders=[order_copy(6000, 6000), order_copy(6001, 7)]
    )
    assert orders_ingest(spark, inputs, output).count() == 5001
    # The new sale, the sale whose date changed, and a tombstone for its previous date.
    assert get_last_run(spark, output)["written"][SALES.name] == 3
    assert get_last_run(spark, output)[
        "rows_processed"
    ] == 5 and initial_files <= list_parquet_files(output)


def test_order_redated_again_after_failed_run_is_not_duplicated(spark, inputs, output):
    def load_order_version(copy_id, day):
        append_landing_rows(
            inputs, ticket_orders=[order_copy(copy_id, 1, payed_at=paid_on(day))]
        )
        ticketing_api_load(
            spark, inputs, output, skip=[*ONLY_ORDERS, "partner_tickets"]
        )

    load_order_version(1, 10)
    with stopping_at(SALES_DAILY):
        load_order_version(2, 11)
    load_order_version(3, 12)
    for table in (SALES, SALES_DAILY):
        stored_df = Warehouse(spark, output).read(table, lineage=True)
        assert collect_sorted_tuples(stored_df, "sales_date") == [(jan(12),)]


def test_skip_rejects_unknown_steps(spark, inputs):
    with pytest.raises(ValueError, match="orders"):
        ticketing_api_load(spark, inputs, skip=["orders"])


def test_refresh_does_not_overwrite_day_with_partial_data(spark, inputs, output):
    sale_times = [(19, 10), (19, 20), (20, 9)]
    orders = [
        order_copy(n, n, payed_at=paid_on(*t), fetched_at=at(*t))
        for n, t in enumerate(sale_times)
    ]
    append_landing_rows(inputs, ticket_orders=orders)
    for now in (at(20, 0), at(20, 18), at(20, 18)):
        facts_df = refresh_recent_sales(spark, inputs, output, now=now)
    expected = [(jan(19), 2, at(20, 0)), (jan(20), 1, at(20, 18))]
    assert (
        collect_sorted_tuples(facts_df, "sales_date", "tickets_sold", "run_at")
        == expected
    )


def test_rerunning_earlier_refresh_ignores_later_order_versions(spark, inputs, output):
    append_landing_rows(
        inputs,
        ticket_orders=[
            order_copy(1, 1),
            order_copy(2, 1, payed="0", fetched_at=at(20)),
        ],
    )
    for now in (at(20, 0), at(20, 18), at(20, 0)):
        facts_df = refresh_recent_sales(spark, inputs, output, now=now)
    assert collect_sorted_tuples(facts_df, "sales_date", "tickets_sold") == [
        (jan(19), 1)
    ]


def test_order_ledger_keeps_first_seen_version(spark, inputs, output):
    append_landing_rows(
        inputs,
        ticket_orders=[order_copy(1, 1, price=Decimal(10))],
        event_catalog=[event_copy(1, 1)],
    )
    order_ledger_append(spark, inputs, output, now=at(19))
    append_landing_rows(
        inputs,
        ticket_orders=[
            order_copy(2, 1, price=Decimal(99)),
            order_copy(3, 2, event_id=5),
        ],
    )
    ledger_df = order_ledger_append(spark, inputs, output)
    assert collect_sorted_tuples(ledger_df, "order_id", "city", "revenue") == [
        (1, "аск", 10),
        (2, "", 0),
    ]
    assert get_last_run(spark, output)["rows_processed"] == 1


def test_capacity_skips_malformed_responses_and_is_recorded_once_per_day(
    spark, inputs, output
):
    def make_capacity_response(response_id, body):
        return response(response_id, "show_capacity", body, event_id=1, show_id=1)

    append_landing_rows(
        inputs,
        api_responses=[
            make_capacity_response(1, "[{"),
            make_capacity_response(2, [{"max_quantity": 5}]),
        ],
    )
    show_capacity_append(spark, inputs, output, now=at(19))
    assert get_last_run(spark, output)["broken_responses"] == 1
    append_landing_rows(
        inputs, api_responses=[make_capacity_response(0, [{"max_quantity": 9}])]
    )
    assert collect_sorted_tuples(show_capacity_append(spark, inputs, output)) == [
        (jan(19), 1, 5, 0)
    ]


def test_inventory_falls_back_to_partner_seat_maps_and_tracks_latest_snapshot(
    spark, inputs, output
):
    available_seats = [{"seat_id": 1, "available": True}]
    unavailable_seats = [{"seat_id": 1, "available": False}]
    initial_responses = [response(1, "event_seats", {}, event_id=1)]
    initial_responses += [
        response(n, "partner_show_seats", available_seats, event_id=1, show_id=n)
        for n in (2, 3)
    ]
    append_landing_rows(
        inputs, api_responses=initial_responses, event_catalog=[event_copy(1, 1)]
    )
    inventory_snapshot_load(spark, inputs, output)
    append_landing_rows(
        inputs,
        api_responses=[
            response(4, "event_seats", unavailable_seats, event_id=1, fetched_at=at(20))
        ],
    )
    history_df = inventory_snapshot_load(spark, inputs, output)
    columns = ("snapshot_ts", "tickets_total", "tickets_left")
    assert collect_sorted_tuples(history_df, *columns) == [
        (at(19), 2, 2),
        (at(20), 1, None),
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, output).read(INVENTORY_LATEST), *columns
    ) == [(at(20), 1, None)]


def test_snapshot_split_across_two_runs_matches_single_run(spark, inputs, output):
    def make_seats_response(response_id, show_id, seat_count):
        body = [{"available": True}] * seat_count
        return response(response_id, "show_seats", body, event_id=1, show_id=show_id)

    append_landing_rows(
        inputs,
        api_responses=[make_seats_response(1, 1, 1)],
        event_catalog=[event_copy(1, 1)],
    )
    inventory_snapshot_load(spark, inputs, output)
    relocated_event = event_copy(2, 1, city="Бёрск")
    append_landing_rows(
        inputs,
        api_responses=[make_seats_response(2, 2, 10), make_seats_response(3, 1, 2)],
        event_catalog=[relocated_event],
    )
    history_df = inventory_snapshot_load(spark, inputs, output, since=at(19))
    for df in (history_df, Warehouse(spark, output).read(INVENTORY_LATEST)):
        assert collect_sorted_tuples(df, "city", "tickets_total") == [("бёрск", 12)]


def test_last_known_inventory_avoids_history_scan_and_reflects_corrections(
    spark, inputs, output
):
    def load_and_read_dashboard(response_id, fetched_at, available_count):
        body = [{"available": seat < available_count} for seat in range(5)]
        seats_response = response(
            response_id, "event_seats", body, event_id=1, fetched_at=fetched_at
        )
        append_landing_rows(inputs, api_responses=[seats_response])
        history_df = inventory_snapshot_load(spark, inputs, output, since=fetched_at)
        dashboard_df = event_sales_dashboard(spark, inputs, output)
        assert set(history_df.inputFiles()).isdisjoint(dashboard_df.inputFiles())
        return collect_sorted_tuples(
            dashboard_df, "tickets_left", "inventory_updated_at"
        )

    december_ts = datetime(2025, 12, 31, 23)
    events_dimension_load(
        spark, append_landing_rows(inputs, event_catalog=[event_copy(1, 1)]), output
    )
    assert load_and_read_dashboard(1, december_ts, available_count=4) == [
        (4, december_ts)
    ]
    assert load_and_read_dashboard(2, at(19), available_count=1) == [(1, at(19))]
    # A retry finds no available seats, which is treated as unknown, so December's value is restored.
    assert load_and_read_dashboard(3, at(19), available_count=0) == [(4, at(19))]


def test_latest_client_record_replaces_profile_and_raw_json_keeps_both_versions(
    spark, inputs, output
):
    initial_client = {
        "id": 1,
        "email": "USER@Example.test",
        "details": {"phone": "+000000001"},
        "score": 7.0,
    }
    append_landing_rows(
        inputs, api_responses=[response(1, "clients", [initial_client])]
    )
    profiles_df = lists.client_profiles_load(spark, inputs, output)
    assert collect_sorted_tuples(profiles_df, "client_id", "email", "phone") == [
        ("1", "user@example.test", "+000000001")
    ]
    append_landing_rows(
        inputs, api_responses=[response(2, "clients", {"data": [{"client_id": "1"}]})]
    )
    assert collect_sorted_tuples(
        lists.client_profiles_load(spark, inputs, output), "email", "phone"
    ) == [("", "")]
    stored_rows = collect_sorted_tuples(
        Warehouse(spark, output).stored(lists.CLIENTS.table), "response_id", "item_json"
    )
    assert (
        json.dumps(json.loads(stored_rows[0][1])) == json.dumps(initial_client)
        and len(stored_rows) == 2
    )


def test_unwrapped_pages_match_reference_parser(spark, any_dir):
    expected = (
        Definitions(any_dir)
        .result("api_items")
        .select("*, json_text(item.id)")
        .fetchall()
    )
    columns = (
        "response_id",
        "resource",
        "fetched_at",
        "item_no",
        "item_json",
        "item_id",
    )

    def normalize_rows(rows):
        return [
            (*row[:4], json.dumps(json.loads(row[4])), row[5]) for row in sorted(rows)
        ]

    assert normalize_rows(
        collect_sorted_tuples(api_page_unwrap(spark, any_dir), *columns)
    ) == normalize_rows(expected)
