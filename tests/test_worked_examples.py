"""Report tests with hand-calculated results on small datasets that cover every boundary."""

from datetime import date
from decimal import Decimal

import pytest

from footlights.catalog import JOBS, REPORTS
from tests.inputs import (
    ad,
    ad_fetch,
    at,
    basket,
    change,
    event_copy,
    jan,
    append_landing_rows,
    mail_part,
    order_copy,
    report_file,
    report_line,
    response,
    sheet_read,
)
from tests.support import collect_sorted_tuples

ALIASES = [{"alias_id": 1, "alias": "ASK", "city": "Аск"}]
UTM_TAGGED_URL = "/?utm_campaign=tour&utm_content=ask_14_02"
THIRTY_DAYS_AGO = date(2025, 12, 21)
THE_DAY_BEFORE = date(2025, 12, 20)


@pytest.fixture
def result(spark, inputs):
    def run_and_collect(name, *columns, **tables):
        return collect_sorted_tuples(
            (JOBS | REPORTS)[name](spark, append_landing_rows(inputs, **tables)),
            *columns,
        )

    return run_and_collect


def sale_on(day, order_id, **fields):
    return order_copy(order_id, order_id, payed_at=f"{day}T00:00:00+03:00", **fields)


def test_response_health_distinguishes_http_errors_from_malformed_bodies(result):
    responses = [
        response(1, "clients", []),
        response(2, "clients", "[{", fetched_at=at(18)),
    ]
    responses += [
        response(n, "clients", "", http_status=n, fetched_at=at(20)) for n in (403, 500)
    ]
    health = result("api_response_health", api_responses=responses)
    assert health == [("clients", 4, 2, 1, 1, at(19))]


def test_14_day_window_ends_today(result):
    days = (6, 7, 20, 21)
    orders = [sale_on(jan(day), day) for day in days] + [sale_on(jan(8), 1, event_id=2)]
    totals = result(
        "event_sales_14d", ticket_orders=orders, event_catalog=[event_copy(1, 1)]
    )
    assert totals == [(1, "Шоу", "аск", 2, 200), (2, "", "аск", 1, 100)]
    report_lines = [
        report_line(day, jan(day), refunds_amount=Decimal(day)) for day in days
    ]
    attachment_csv = (
        "date,city,tickets_sold,revenue\n2026-01-20,Аск,3,50\n2026-01-21,Аск,9,9"
    )
    mail_parts = [mail_part(1, attachment_csv.encode(), "a.csv")]
    assert result(
        "sales_14d_totals", sales_reports=report_lines, mail_contents=mail_parts
    ) == [
        ("mail", jan(20), 3, 50),
        ("reports", jan(7), 1, 93),
        ("reports", jan(20), 1, 80),
    ]


def test_campaign_reports_aggregate_both_ad_networks_over_30_days(result):
    search_tsv = "Date\tAdId\tImpressions\tClicks\tCost\tUtmCampaign\tUtmContent\n"
    search_tsv += "2026-01-10\t1\t300\t0\t30\ttour\task_15_02"
    totals = result(
        "ad_channel_totals",
        ad_objects=[ad(5, link_url=UTM_TAGGED_URL)],
        ad_stats=[
            ad_fetch(1, 5, {str(THE_DAY_BEFORE): "99", str(THIRTY_DAYS_AGO): "20"})
        ],
        report_files=[report_file(1, "search_ads", search_tsv)],
        city_aliases=ALIASES,
    )
    assert totals == [
        ("search", "tour", "аск", 300, 0, 30, 0.0, 0.0),
        ("social", "tour", "аск", 100, 10, 20, 0.1, 2.0),
    ]
    utm = {"content": "ask_01_03"}
    orders = [sale_on(THE_DAY_BEFORE, 1, utm=utm), sale_on(THIRTY_DAYS_AGO, 2, utm=utm)]
    columns = ("campaign", "city", "spend", "ctr", "cpc", "city_revenue", "romi")
    actual = result(
        "campaign_performance", *columns, ticket_orders=[*orders, sale_on(jan(5), 3)]
    )
    assert actual == [("tour", "аск", 50, 0.025, 5.0, 100, 2.0)]


def test_campaign_without_stats_is_kept_with_zero_metrics(result):
    campaigns = [
        ad(900, kind="campaign", name="Tour"),
        ad(901, kind="campaign", name="Idle"),
    ]
    ad_stats = [ad_fetch(n, n, {"2026-01-18": "1.25"}) for n in (5, 6, 7)]
    ad_objects = [ad(5), ad(6), *campaigns]
    assert result(
        "social_campaigns_daily", ad_objects=ad_objects, ad_stats=ad_stats
    ) == [
        (7, "", jan(18), 1, 100, 10, Decimal("1.25")),
        (900, "Tour", jan(18), 2, 200, 20, Decimal("2.5")),
        (901, "Idle", None, 0, 0, 0, 0),
    ]


def test_quality_checks_count_violations_per_rule(result):
    orders = [
        sale_on(jan(20), 1, baskets=[basket("-5")]),
        sale_on(jan(21), 2, baskets=[]),
    ]
    inventory_rows = [["event_id", "city", "tickets_total", "tickets_left"]]
    inventory_rows += ["1", "Аск", "5", "5"], ["2", "Аск", "5", "6"]
    checks = result(
        "load_quality_checks",
        ticket_orders=orders,
        event_catalog=[event_copy(1, 1, name=" ", start_date="2026-02-01")],
        sheet_reads=[sheet_read(1, "inventory", inventory_rows)],
    )
    assert [row[:4] for row in checks if not row[4]] == [
        ("daily_sales", "future_dates", 2, 1),
        ("daily_sales", "negative_revenue", 2, 1),
        ("daily_sales", "zero_revenue", 2, 1),
        ("daily_sales", "zero_tickets", 2, 1),
        ("events", "empty_event_name", 1, 1),
        ("sheet_inventory", "more_left_than_total", 2, 1),
    ]


def test_rejected_read_does_not_update_sheet_freshness(result):
    inventory_rows = [["event_id", "city"], ["1", "Аск"], ["", "Аск"]]
    reads = [
        sheet_read(1, "inventory", inventory_rows, read_at=at(18)),
        sheet_read(2, "inventory", [["x"]]),
    ]
    assert result("sheet_load_summary", sheet_reads=reads) == [
        ("events", 0, 0, 0, 0, None, None, "error"),
        ("inventory", 2, 1, 1, 1, at(18), 2, "warning"),
        ("sales", 0, 0, 0, 0, None, None, "error"),
    ]


def test_mart_profile_and_capture_windows(result):
    changes = [change(1, 1, fetched_at=at(20, 17))]
    changes.append(change(2, 2, event_date=jan(3), fetched_at=at(3)))
    ad_stats_row = ad_fetch(
        1, 5, {"2026-01-09": "1", "2026-01-20": "1"}, fetched_at=at(10)
    )
    assert result("mart_profile", order_changes=changes, ad_stats=[ad_stats_row]) == [
        ("ads", 1, jan(9), jan(9), 1, at(10), at(10), 246.0),
        ("sales", 2, jan(3), jan(19), 2, at(3), at(20, 17), 1.0),
    ]
    assert result("capture_windows") == [
        ("ad_stats", at(10), at(16, 0), at(19, 0)),
        ("order_changes", at(20, 17), at(20, 15.5), at(20, 17.25)),
    ]


def test_dashboard_trend_and_city_rankings(result):
    days = [THE_DAY_BEFORE, THIRTY_DAYS_AGO, jan(19), jan(21)]
    changes = [change(n, n, event_date=day) for n, day in enumerate(days)]
    changes.append(change(9, 9, city="Б"))
    ad_stats = [
        ad_fetch(n, n, {"2026-01-19": "25"}, city_tag=c)
        for n, c in enumerate(["аск", "в"])
    ]
    assert result("dashboard_trend", order_changes=changes, ad_stats=ad_stats) == [
        (THIRTY_DAYS_AGO, 100, 1, None, None, None, None, 0.0),
        (jan(19), 200, 2, 50, 4.0, 2.5, 25.0, 4 / 3),
    ]
    assert result(
        "city_performance", "city", "roas", "top_position", "bottom_position"
    ) == [
        ("аск", 8.0, 1, 2),
        ("б", None, 2, None),
        ("в", None, 3, 1),
    ]


def test_event_dashboard_keeps_last_known_value_of_each_metric(result):
    orders = [sale_on(jan(day), day) for day in (5, 6, 20)] + [
        sale_on(jan(20), 1, city="Бёрск")
    ]
    seat_maps = [
        response(1, "event_seats", [{"available": 1}], event_id=1, fetched_at=at(18)),
        response(2, "event_seats", [{"available": 0}] * 3, event_id=1),
    ]
    events = [event_copy(1, 1), event_copy(2, 2, name=None)]
    tables = {
        "ticket_orders": orders,
        "api_responses": seat_maps,
        "event_catalog": events,
    }
    assert result("event_sales_dashboard", **tables) == [
        (1, "Шоу", "аск", 1, 100, 2, 200, 3, 1, at(19), None, None),
        (2, "Unknown Event", "аск", *[None] * 9),
    ]


def test_city_sales_anomaly_and_spend_response_models(result):
    tickets_by_day = dict(enumerate([1, 2, 3, 4, 5, 6, 24], 1)) | {20: 99}
    changes = [
        change(
            n,
            n,
            event_date=jan(n),
            tickets_count=count,
            total_amount=Decimal(5 + 3 * n),
        )
        for n, count in tickets_by_day.items()
    ]
    scored_days = result("sales_anomaly_days", order_changes=changes)
    assert [row[-1] for row in scored_days] == [False] * 6 + [True]
    assert scored_days[-1] == ("аск", jan(7), 24, 4.0, 2.0, pytest.approx(6.745), True)
    ad_stats_row = ad_fetch(
        1, 5, {str(jan(day)): str(day) for day in (1, 2, 4, 9)}, city_tag="аск"
    )
    [fit] = result("spend_response_model", ad_stats=[ad_stats_row])
    assert fit == pytest.approx(("аск", 3, 3.0, 5.0, 1.0))


@pytest.mark.parametrize(
    ("resource", "items", "expected"),
    [
        (
            "price_shades",
            [{"id": 0, "shade_id": 4, "hex": " #f00"}, {}],
            ("4", "", "#f00"),
        ),
        (
            "discounts",
            [{"id": 1, "value": 9}, {"id": "1", "value": "7.5"}],
            ("1", "", "", 7.5),
        ),
        (
            "promo_codes",
            [{"id": 2, "code": "X", "valid_from": "18.01.2026", "valid_to": "soon"}],
            ("2", "X", "", None, at(18, 3), None),
        ),
        (
            "barcodes",
            [{"code": 77, "event_id": 1.5, "scanned_at": "2026-01-19T21:00:00Z"}],
            ("77", "", "", "", at(20, 0)),
        ),
        (
            "partner_tickets",
            [{"id": 3, "paid": "true", "price": "0.005"}],
            ("3", "", "", "", "", "", 1, Decimal("0.01")),
        ),
    ],
)
def test_list_loads_use_fallback_field_names_and_coerce_types(
    result, resource, items, expected
):
    assert result(f"{resource}_load", api_responses=[response(1, resource, items)]) == [
        expected
    ]


def test_city_spellings_match_aliases_ignoring_punctuation(result):
    aliases = [*ALIASES, {"alias_id": 2, "alias": "a.s.k.", "city": " Новый Аск"}]
    aliases.append({"alias_id": 3, "alias": "?", "city": "Нигде"})
    changes = [
        change(1, 1, city=city) for city in ("A sk!", "A sk!", "г. Ёж-2", "", None)
    ]
    assert result(
        "city_spelling_standardise", order_changes=changes, city_aliases=aliases
    ) == [
        ("", 1, "", False, ""),
        ("A sk!", 2, "ask", True, "новый аск"),
        ("г. Ёж-2", 1, "гёж-2", False, "гёж-2"),
    ]


def test_sales_overview_applies_combined_filters(spark, inputs):
    sales = [
        (9, "а", 1),
        (10, "а", 1),
        (11, "б", 1),
        (11, "а", 2),
        (11, "в", 1),
        (12, "а", 1),
    ]
    changes = [
        change(n, n, event_date=jan(day), city=city, event_id=event_id)
        for n, (day, city, event_id) in enumerate(sales)
    ]
    append_landing_rows(inputs, order_changes=changes)
    filters = {
        "date_from": jan(10),
        "date_to": jan(11),
        "cities": ["а", "б"],
        "events": [1],
    }
    assert collect_sorted_tuples(
        REPORTS["sales_overview"](spark, inputs, **filters)
    ) == [
        ("day", "2026-01-10", None, 1, 100, 100.0),
        ("day", "2026-01-11", None, 1, 100, 100.0),
        ("top_city", "а", 1, 1, 100, 100.0),
        ("top_city", "б", 2, 1, 100, 100.0),
        ("total", "", None, 2, 200, 100.0),
    ]
    details = REPORTS["sales_details"](spark, inputs, **filters).collect()
    assert [row[:2] for row in details] == [(jan(11), "б"), (jan(10), "а")]
