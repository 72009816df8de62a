import json
from decimal import Decimal

import pytest

from footlights.operators.frames import constant_rows
from footlights.plans.monitoring.alerts import (
    ALERTS,
    OBJECTIVES,
    ServiceLevelObjective,
    failure_alerts,
    recent_alerts,
    slo_guard,
    find_slo_violations,
)
from footlights.plans.monitoring.controls import smoke_check_suite
from footlights.plans.monitoring.indicators import (
    COMPLETENESS,
    FRESHNESS,
    INDICATORS,
    sli_daily,
)
from footlights.plans.monitoring.loads import mart_health_guard
from footlights.sources.landing import SchemaError
from footlights.warehouse import Warehouse
from tests.inputs import at, change, jan, append_landing_rows, run_record
from tests.support import Definitions, get_last_run, collect_sorted_tuples


def test_smoke_checks_match_reference_sql(spark, any_dir):
    checks = smoke_check_suite(spark, any_dir).filter("message <> ''").drop("message")
    Definitions(any_dir).assert_matches(checks, "smoke_check_statuses")


def test_smoke_checks_report_all_missing_tables_and_columns(spark, tmp_path):
    spark.sql("SELECT 1 AS run_id, 'a' AS job").write.parquet(
        f"{tmp_path}/job_runs.parquet"
    )
    with pytest.raises(SchemaError) as exc_info:
        smoke_check_suite(spark, str(tmp_path))
    errors = str(exc_info.value).split("; ")
    assert "table ad_stats is missing" in errors
    assert "column job_runs.status is missing" in errors
    assert "column job_runs.run_id is int, not string" in errors
    assert len(errors) == 4 + 7


def test_indicators_are_upserted_by_day_mart_and_metric(spark, inputs, output):
    append_landing_rows(inputs, order_changes=[change(0, 1)])
    for now in (at(19, 13), at(20, 15)):
        indicators = sli_daily(spark, inputs, output, now=now, days=2)
    freshness = indicators.filter(f"mart = 'sales' AND metric = '{FRESHNESS}'")
    assert collect_sorted_tuples(freshness, "d", "value") == [
        (jan(19), 27.0),
        (jan(20), 24.0),
    ]
    assert Warehouse(spark, output).read(INDICATORS).count() == 3 * 2 * 3


def test_slo_thresholds_are_exclusive(spark):
    metrics = [(FRESHNESS, value) for value in (3.0, 6.0, 6.1)]
    metrics += [(COMPLETENESS, value) for value in (0.9, 18 / 25, 0.71)]
    indicators = constant_rows(
        spark, INDICATORS.columns, [(jan(20), "ads", *m) for m in metrics]
    )
    violations = collect_sorted_tuples(
        find_slo_violations(indicators, OBJECTIVES, at(20)), "value", "severity"
    )
    assert violations == [
        (0.71, "critical"),
        (0.72, "warning"),
        (6.0, "warning"),
        (6.1, "critical"),
    ]


def test_guards_do_not_append_duplicate_alerts(spark, inputs, output):
    append_landing_rows(
        inputs, job_runs=[run_record("r1", "load", "failed", at(20), message="boom")]
    )
    for _ in range(2):
        slo_guard(
            spark,
            inputs,
            output,
            objectives=[ServiceLevelObjective("ads", FRESHNESS, 1, 99)],
        )
    for hour in (19, 20):
        failure_alerts(spark, inputs, output, now=at(20, hour))
    assert get_last_run(spark, output)["alerts_last_day"] == {
        "SLO_VIOLATION": 1,
        "failed_job": 1,
    }
    slo, failure = collect_sorted_tuples(
        Warehouse(spark, output).read(ALERTS), "raised_at", "details"
    )
    assert (json.loads(slo[1])["threshold"], json.loads(failure[1])["message"]) == (
        1,
        "boom",
    )
    alerts = recent_alerts(spark, inputs, output, now=at(21, 18.5))
    expected = [(1, "failed_job", 1), (2, "SLO_VIOLATION", 0)]
    assert (
        collect_sorted_tuples(alerts, "rank_no", "alert_type", "same_type_last_day")
        == expected
    )


def test_mart_health_guard_alerts_on_empty_or_negative_previous_day(
    spark, inputs, output
):
    append_landing_rows(
        inputs, order_changes=[change(1, 1, refund_amount=Decimal(101))]
    )
    mart_health_guard(spark, inputs, output)
    assert collect_sorted_tuples(Warehouse(spark, output).read(ALERTS), "message") == [
        ("the ads mart is empty on 2026-01-19",),
        ("the sales mart is negative on 2026-01-19",),
    ]
