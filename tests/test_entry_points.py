"""Tests for the job runner and the CLI."""

from pathlib import Path

import pytest

from footlights.catalog import JOBS, REPORTS
from footlights.cli import build_parser, main
from footlights.plans.marts.incremental import LIVE_SALES_MART
from footlights.plans.marts.rebuild import SALES_MART
from footlights.plans.monitoring.alerts import ALERTS
from footlights.plans.monitoring.jobs import job_health
from footlights.runner import REFRESH_CYCLE, scheduled_job_runner
from footlights.warehouse import Warehouse
from tests.inputs import change, jan, append_landing_rows, report_line, sheet_read
from tests.support import collect_sorted_tuples

NOW_ARGS = ["--now", "2026-01-20T18:00"]


def test_default_cycle_captures_changes_and_refreshes_marts(spark, inputs, output):
    append_landing_rows(inputs, order_changes=[change(1, 1)])
    runs_df = scheduled_job_runner(spark, inputs, output)
    assert collect_sorted_tuples(runs_df, "job", "status") == [
        (job, "success") for job in sorted(REFRESH_CYCLE)
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, output).read(LIVE_SALES_MART), "net_minor"
    ) == [(10_000,)]
    assert not Warehouse(spark, output).holds(ALERTS)


def test_runner_records_failures_raises_alerts_and_continues(spark, inputs, output):
    jobs = ["ticketing_api_load", "rebuild_sales_mart", "plan_load"]
    options = {
        "ticketing_api_load": {"skip": ["everything"]},
        "rebuild_sales_mart": {"days": 0},
    }
    scheduled_job_runner(spark, inputs, output, jobs=jobs, options=options)
    health = dict(
        collect_sorted_tuples(job_health(spark, inputs, output), "job", "health")
    )
    assert [health[job] for job in jobs] == ["error", "error", "ok"]
    alerts = collect_sorted_tuples(Warehouse(spark, output).read(ALERTS), "message")
    assert alerts == [
        ("job rebuild_sales_mart failed",),
        ("job ticketing_api_load failed",),
    ]


def test_runner_rejects_unknown_jobs_and_options_before_running(spark, inputs, output):
    with pytest.raises(ValueError, match="tidy_up"):
        scheduled_job_runner(spark, inputs, output, jobs=["plan_load", "tidy_up"])
    with pytest.raises(TypeError, match="fast"):
        scheduled_job_runner(
            spark, inputs, output, options={"rebuild_ads_mart": {"fast": True}}
        )
    assert not Path(output).exists()


def test_every_job_and_report_is_a_subcommand():
    usage = build_parser().format_help()
    assert all(name in usage for name in JOBS | REPORTS)


def test_cli_passes_options_to_job(spark, inputs, output):
    append_landing_rows(
        inputs, sales_reports=[report_line(day, jan(day)) for day in (1, 2, 3)]
    )
    argv = ["rebuild_sales_mart", "--input", inputs, "--warehouse", output, *NOW_ARGS]
    assert main([*argv, "--date-from", "2026-01-02", "--date-to", "2026-01-02"]) == 0
    assert collect_sorted_tuples(
        Warehouse(spark, output).read(SALES_MART), "event_date"
    ) == [(jan(2),)]


def test_cli_exits_nonzero_on_validation_errors(spark, inputs, output):
    append_landing_rows(
        inputs, sheet_reads=[sheet_read(1, "sales", [["wrong header"]])]
    )
    argv = [
        "sheet_cell_validation",
        "--input",
        inputs,
        "--warehouse",
        output,
        *NOW_ARGS,
    ]
    assert main(argv) == 1
    assert main([*argv, "--columns", "wrong header:integer!"]) == 0


def test_cli_parses_service_level_objectives():
    argv = ["slo_guard", "--input", "in", "--warehouse", "out", *NOW_ARGS]
    options = build_parser().parse_args(
        [*argv, "--objectives", "ads:latency_hours:1:2.5"]
    )
    assert options.objectives == [("ads", "latency_hours", 1, 2.5)]


def test_report_raises_if_warehouse_is_missing(spark, inputs, output):
    with pytest.raises(FileNotFoundError):
        job_health(spark, inputs, output)


def test_reports_can_be_printed_or_queried_and_saved(spark, inputs, output, capsys):
    append_landing_rows(inputs, sales_reports=[report_line(1, jan(19))])
    assert main(["top_cities", "--input", inputs, *NOW_ARGS, "--top", "1"]) == 0
    assert "Аск" in capsys.readouterr().out
    assert (
        main(
            [
                "missing_sales_dates",
                "--input",
                inputs,
                *NOW_ARGS,
                "--fail-if",
                "is_missing",
            ]
        )
        == 1
    )
    query = "SELECT count(*) AS gaps FROM missing_sales_dates WHERE is_missing"
    main(["sql", "--input", inputs, *NOW_ARGS, "--query", query, "--save", output])
    assert collect_sorted_tuples(spark.read.parquet(output)) == [(6,)]
