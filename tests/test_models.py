"""Test approximate aggregates against exact results, and the forecast against a holdout period."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footlights.clock import DateRange
from footlights.operators.frames import constant_rows
from footlights.plans.models.buyers import buyer_identity_groups, resolve_identities
from footlights.plans.models.estimates import (
    approx_buyers_by_city,
    approx_load_lag_quantiles,
)
from footlights.plans.models.forecast import (
    absolute_errors,
    forecast_tickets,
    sales_forecast,
)
from footlights.sources.landing import Landing
from tests.inputs import at, change, jan, append_landing_rows, order_copy
from tests.support import Definitions, brute_force_groups, collect_sorted_tuples

HOLDOUT_RANGE = DateRange(jan(6), jan(19))


def assert_buyers_are_close(spark, input_dir):
    exact = sorted(Definitions(input_dir).result("exact_buyers_by_city").fetchall())
    estimated = collect_sorted_tuples(approx_buyers_by_city(spark, input_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert all(
        abs(a[4] - b[4]) <= max(2, 0.05 * b[4]) for a, b in zip(estimated, exact)
    )


def assert_quantiles_are_close(spark, input_dir):
    lags_by_date = defaultdict(list)
    for row in Landing(spark, input_dir).read("order_changes").distinct().collect():
        lags_by_date[row.fetched_at.date()].append(
            int((row.fetched_at - row.updated_at).total_seconds())
        )
    estimates = collect_sorted_tuples(approx_load_lag_quantiles(spark, input_dir))
    assert [row[0] for row in estimates] == sorted(lags_by_date)
    for day, n, *quantiles, max_lag in estimates:
        sorted_lags = sorted(lags_by_date[day])
        assert (n, max_lag) == (
            len(sorted_lags),
            sorted_lags[-1],
        ) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(sorted_lags, value) + 1
            max_rank = bisect_right(sorted_lags, value)
            assert (
                min_rank <= max_rank
                and min_rank - 1 - 0.005 * n <= q * n <= max_rank + 1 + 0.005 * n
            )


def test_estimates_are_within_tolerance(spark, any_dir):
    assert_buyers_are_close(spark, any_dir)
    assert_quantiles_are_close(spark, any_dir)


def test_estimates_are_within_tolerance_beyond_sketch_capacity(spark, inputs):
    ids = range(30_000)
    append_landing_rows(
        inputs,
        ticket_orders=[
            order_copy(n, n, client_id=n // 2, city="аб"[n % 2]) for n in ids
        ],
        order_changes=[
            change(
                n,
                n,
                fetched_at=at(19),
                updated_at=at(19) - timedelta(seconds=n * n % 99_991),
            )
            for n in ids
        ],
    )
    assert_buyers_are_close(spark, inputs)
    assert_quantiles_are_close(spark, inputs)


def test_buyer_groups_match_brute_force_connected_components(spark, any_dir):
    profiles = Definitions(any_dir).result("client_profiles_load").fetchall()
    edges = [
        (p[0], (field_idx, p[field_idx]))
        for p in profiles
        for field_idx in range(3)
        if p[field_idx]
    ]
    roots = brute_force_groups(edges)
    group_sizes = Counter(roots.values())
    expected = sorted(
        (client, root, group_sizes[root]) for client, root in roots.items()
    )
    assert collect_sorted_tuples(buyer_identity_groups(spark, any_dir)) == expected


def test_identity_resolution_ignores_blank_contacts_and_email_to_phone_matches(spark):
    # Synthetic contact details.
    profiles = [
        ("9", "a", ""),
        ("10", "a", "1"),
        ("8", "", "1"),
        ("7", "1", ""),
        ("6", "", ""),
    ]
    profiles_df = constant_rows(
        spark, "client_id string, email string, phone string", profiles
    )
    expected = [
        ("10", "10", 3),
        ("6", "6", 1),
        ("7", "7", 1),
        ("8", "10", 3),
        ("9", "10", 3),
    ]
    assert collect_sorted_tuples(resolve_identities(profiles_df)) == expected


def test_checkpoints_exclude_contact_details(spark):
    # Synthetic contact details.
    profiles = [
        ("1", "buyer@example.test", "+000000001"),
        ("2", "buyer@example.test", ""),
    ]
    profiles_df = constant_rows(
        spark, "client_id string, email string, phone string", profiles
    )
    df_class = type(profiles_df)
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as mock_checkpoint:
        assert collect_sorted_tuples(resolve_identities(profiles_df), "buyer_id") == [
            ("1",),
            ("1",),
        ]
    checkpoint_data = str(
        [call.args[0].collect() for call in mock_checkpoint.call_args_list]
    )
    assert (
        mock_checkpoint.called
        and "example" not in checkpoint_data
        and "+000" not in checkpoint_data
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_holdout_error_does_not_exceed_mean_baseline(spark, data_root, size):
    input_dir = str(data_root / size)
    sales = (
        Definitions(input_dir)
        .result("city_sales")
        .select("city, d, tickets_sold")
        .fetchall()
    )
    tickets = Counter({(city, day): count for city, day, count in sales})
    cities = sorted({city for city, day in tickets if day < HOLDOUT_RANGE.first})
    means = {
        c: sum(tickets[c, d] for d in DateRange.ending(jan(5), 28)) / 28 for c in cities
    }
    forecast_df = sales_forecast(spark, input_dir)
    rows = collect_sorted_tuples(forecast_df)
    assert [r[:4] for r in rows] == [
        (c, d, tickets[c, d], means[c]) for c in cities for d in HOLDOUT_RANGE
    ]
    assert all(row[4] >= 0 for row in rows)
    assert 0.5 <= sum(row[4] for row in rows) / sum(row[3] for row in rows) <= 2
    errors = absolute_errors(forecast_df)
    assert errors["model"] <= errors["baseline"]


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    days = DateRange.ending(HOLDOUT_RANGE.last, 80)
    sales = [("аск", day, 300 if day.weekday() == 5 else 100) for day in days]
    tickets_df = constant_rows(spark, "city string, d date, tickets bigint", sales)
    forecast_df = forecast_tickets(tickets_df, HOLDOUT_RANGE)
    errors = absolute_errors(forecast_df)
    assert errors["model"] < 0.2 * errors["baseline"]
    perturbed_tickets = F.when(
        F.col("d") < HOLDOUT_RANGE.first, F.col("tickets")
    ).otherwise(9999)
    perturbed_forecast_df = forecast_tickets(
        tickets_df.withColumn("tickets", perturbed_tickets), HOLDOUT_RANGE
    )
    assert collect_sorted_tuples(
        perturbed_forecast_df, "d", "predicted_tickets"
    ) == collect_sorted_tuples(forecast_df, "d", "predicted_tickets")


def test_forecast_trains_on_full_history(spark):
    history_range = DateRange.ending(jan(5), 365)
    recent_range = DateRange.ending(jan(5), 100)
    sales = [
        ("аск", d, 300 if d.weekday() == 5 and d < recent_range.first else 100)
        for d in history_range
    ]
    tickets_df = constant_rows(spark, "city string, d date, tickets bigint", sales)
    predictions = dict(
        collect_sorted_tuples(
            forecast_tickets(tickets_df, HOLDOUT_RANGE), "d", "predicted_tickets"
        )
    )
    assert predictions[jan(10)] > 2 * predictions[jan(9)]
