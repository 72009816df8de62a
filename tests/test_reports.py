"""Tests for reports using small, hand-verifiable inputs and non-default options."""

from decimal import Decimal

import pytest

from footlights.plans.reports.attribution import marketing_daily_status, romi_daily
from footlights.plans.reports.city_returns import dashboard_kpis, roi_daily
from footlights.plans.reports.order_sales import named_period_totals, plan_vs_fact
from tests.inputs import (
    ad,
    ad_fetch,
    at,
    change,
    jan,
    append_landing_rows,
    order_copy,
    report_file,
    report_line,
)
from tests.support import collect_sorted_tuples


def test_spend_is_counted_once_for_city_with_multiple_events(spark, inputs):
    append_landing_rows(
        inputs,
        order_changes=[
            change(1, 1),
            change(2, 2, event_id=2),
            change(3, 3, city="Бёрск"),
        ],
        ad_stats=[
            ad_fetch(1, 1, {"2026-01-18": "5", "2026-01-19": "50"}, city_tag="ask")
        ],
        city_aliases=[{"alias_id": 1, "alias": "ASK", "city": "Аск"}],
    )
    assert collect_sorted_tuples(
        roi_daily(spark, inputs), "d", "city", "revenue", "spend", "roas", "profit"
    ) == [
        (jan(18), "аск", None, 5, 0, None),
        (jan(19), "аск", 200, 50, 4, 150),
        (jan(19), "бёрск", 100, None, 0, None),
    ]
    kpis = dashboard_kpis(spark, inputs, days=1, cities=["аск"])
    assert collect_sorted_tuples(kpis, "revenue", "spend", "cities") == [(200, 50, 1)]


def test_untagged_sales_join_to_spend_with_unknown_source(spark, inputs):
    append_landing_rows(
        inputs,
        ticket_orders=[order_copy(1, 1), order_copy(2, 2, utm={"source": "Unknown"})],
        ad_objects=[ad(1, link_url="/?utm_source=unknown")],
        ad_stats=[ad_fetch(1, 1, {"2026-01-19": "40"})],
    )
    expected = [("Unknown", None), ("unknown", 2.5)]
    assert (
        collect_sorted_tuples(romi_daily(spark, inputs), "utm_source", "roas")
        == expected
    )


def test_plan_vs_fact_keeps_unmatched_sales_and_plans(spark, inputs):
    plan = (
        "sales_date,event_id,city,plan_tickets\n2026-01-19,1,аск,4\n2026-01-25,1,аск,2"
    )
    orders = [order_copy(1, 1), order_copy(2, 2, event_id=2)]
    append_landing_rows(
        inputs, ticket_orders=orders, report_files=[report_file(1, "plan", plan)]
    )
    columns = ("sales_date", "event_id", "diff_tickets", "diff_tickets_pct")
    assert collect_sorted_tuples(plan_vs_fact(spark, inputs), *columns) == [
        (jan(19), "1", -3, -0.75),
        (jan(19), "2", 1, None),
        (jan(25), "1", -2, None),
    ]


def test_periods_are_relative_to_now_and_unknown_periods_raise(spark, inputs):
    append_landing_rows(inputs, ticket_orders=[order_copy(1, 1)])
    totals = named_period_totals(
        spark, inputs, now=at(19), periods=["today", "yesterday"]
    )
    assert collect_sorted_tuples(totals, "period", "revenue") == [
        ("today", 100),
        ("yesterday", 0),
    ]
    with pytest.raises(ValueError, match="someday"):
        named_period_totals(spark, inputs, periods=["someday"])


def test_romi_status_is_yellow_at_both_thresholds(spark, inputs):
    revenues = {1: "0.46", 2: "0.45", 3: "0.30", 4: "0.29", 5: "9"}
    append_landing_rows(
        inputs,
        sales_reports=[
            report_line(d, jan(d), revenue=Decimal(r)) for d, r in revenues.items()
        ],
        ad_stats=[ad_fetch(1, 1, {str(jan(day)): "0.30" for day in range(1, 5)})],
    )
    daily_statuses = collect_sorted_tuples(
        marketing_daily_status(spark, inputs), "d", "romi_status"
    )
    assert [status for _, status in daily_statuses] == [
        "green",
        "yellow",
        "yellow",
        "red",
        "red",
    ]
