"""Tests that very large individual records are parsed completely and in linear time."""

from footlights.catalog import JOBS, REPORTS
from tests.inputs import (
    ad,
    ad_fetch,
    basket,
    append_landing_rows,
    mail_part,
    order_copy,
    report_file,
    response,
    sheet_read,
)
from tests.support import collect_sorted_tuples

LARGE_COUNT = 40_000


def test_aggregates_order_with_many_baskets(spark, inputs):
    append_landing_rows(
        inputs, ticket_orders=[order_copy(1, 1, baskets=[basket("0.01")] * LARGE_COUNT)]
    )
    facts_df = JOBS["sales_daily_fact"](spark, inputs)
    assert collect_sorted_tuples(facts_df, "tickets_sold", "revenue") == [
        (LARGE_COUNT, LARGE_COUNT / 100)
    ]


def test_ingests_large_report_files(spark, inputs):
    plan_csv = "sales_date,event_id\n" + "".join(
        f'2026-01-19,"{n}"\n' for n in range(LARGE_COUNT)
    )
    search_tsv = "Date\tAdId\n" + "".join(
        f"2026-01-19\t{n}\n" for n in range(LARGE_COUNT)
    )
    append_landing_rows(
        inputs,
        report_files=[
            report_file(1, "plan", plan_csv),
            report_file(2, "search_ads", search_tsv),
        ],
    )
    for job in ("plan_load", "search_ads_ingest"):
        assert JOBS[job](spark, inputs).count() == LARGE_COUNT


def test_ingests_large_spreadsheet(spark, inputs):
    grid = [["event_id", "city"], *([str(n), "Аск"] for n in range(LARGE_COUNT))]
    append_landing_rows(inputs, sheet_reads=[sheet_read(1, "inventory", grid)])
    for job in ("sheet_inventory_upsert", "sheet_new_rows_archive"):
        assert JOBS[job](spark, inputs).count() == LARGE_COUNT


def test_ingests_large_emails(spark, inputs):
    attachment = "Дата;Город\n" + "".join(
        f"18.01.2026;Аск {n}\n" for n in range(LARGE_COUNT)
    )
    html_rows = "".join(
        f"<tr><td>19.01.2026</td><td>Аск&nbsp;{n}</td></tr>" for n in range(LARGE_COUNT)
    )
    body = f"<table><tr><th>date</th><th>city</th></tr>{html_rows}</table>"
    parts = [
        mail_part(1, attachment.encode("cp1251"), "a.csv"),
        mail_part(2, body.encode(), None),
    ]
    assert (
        JOBS["mail_sales_ingest"](
            spark, append_landing_rows(inputs, mail_contents=parts)
        ).count()
        == 2 * LARGE_COUNT
    )


def test_parses_large_api_pages_and_wide_seat_maps(spark, inputs):
    seats = {f"s{n}": {"seat_id": n + 1, "max_quantity": 1} for n in range(LARGE_COUNT)}
    responses = [
        response(1, "barcodes", {"results": [{"code": n} for n in range(LARGE_COUNT)]}),
        response(2, "event_seats", {"seats": seats}),
        response(3, "show_capacity", {"data": seats}, event_id=1, show_id=1),
    ]
    append_landing_rows(inputs, api_responses=responses)
    assert JOBS["barcodes_load"](spark, inputs).count() == LARGE_COUNT
    assert collect_sorted_tuples(
        REPORTS["seat_map_summary"](spark, inputs), "seats_total"
    ) == [(LARGE_COUNT,)]
    assert collect_sorted_tuples(
        JOBS["show_capacity_append"](spark, inputs), "tickets_total"
    ) == [(LARGE_COUNT,)]


def test_parses_deeply_nested_seat_maps(spark, inputs):
    def make_nested_json(inner):
        return '{"note": "]}\\"[", "data": [' * LARGE_COUNT + inner + "]}" * LARGE_COUNT

    seat = '{"seat_id": 1, "available": true}'
    bodies = [
        make_nested_json(seat),
        make_nested_json(seat)[:-1],
        make_nested_json(seat) + "]",
        make_nested_json(f"{seat}, NaN"),
    ]
    append_landing_rows(
        inputs,
        api_responses=[
            response(n, "event_seats", body) for n, body in enumerate(bodies)
        ],
    )
    actual = collect_sorted_tuples(
        REPORTS["seat_map_summary"](spark, inputs), "response_id", "seats_left"
    )
    assert actual == [(0, 1), (1, 0), (2, 0), (3, 0)]


def test_export_handles_trailing_utm_tag_in_long_url_and_long_ad_name(spark, inputs):
    link = "/e?" + "a=%&" * LARGE_COUNT + "utm_source=net"
    ad_object = ad(1, link_url=link, name="аск " * LARGE_COUNT)
    append_landing_rows(
        inputs, ad_objects=[ad_object], ad_stats=[ad_fetch(1, 1, {"2026-01-19": "1"})]
    )
    exported_df = JOBS["social_ads_export"](spark, inputs)
    assert collect_sorted_tuples(exported_df, "utm_source", "city") == [
        ("net", ("аск " * LARGE_COUNT).strip())
    ]
