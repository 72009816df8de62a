"""Post-load control totals, reconciliation and smoke checks for operators."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW, days_ago
from footlights.functions.numbers import from_minor_units, label_by_threshold, sum_money
from footlights.functions.text import or_default
from footlights.operators.frames import union_by_name, union_with_label, summarise_each
from footlights.plans import replays
from footlights.plans.datasets import Datasets
from footlights.plans.marts.rebuild import SALES_MART
from footlights.plans.monitoring.alerts import recent_runs
from footlights.plans.monitoring.freshness import WARNING_DAYS
from footlights.plans.reports.attribution import marketing_daily_status, romi
from footlights.plans.reports.city_returns import bi_ads_daily
from footlights.plans.reports.order_sales import bi_sales_daily, plan_vs_fact
from footlights.sources.landing import Landing
from footlights.warehouse import Warehouse
from footlights.warehouse.runs import FAILURE_STATUSES, SUCCESS_STATUSES

SMOKE_INPUTS = ("sales_reports", "ad_stats", "ad_objects", "report_files", "job_runs")
# Up to this many failed checks are a warning; more are an error.
MAX_FAILURES = 2


def reconcile(report_lines: DataFrame, sales_mart: DataFrame) -> DataFrame:
    """Compare staging and mart totals per business date, treating missing totals as 0."""
    staging = report_lines.groupBy("event_date").agg(
        F.sum("tickets_sold").alias("staging_tickets"),
        sum_money("revenue").alias("staging_revenue"),
        sum_money("refunds_amount").alias("staging_refunds"),
    )
    mart = sales_mart.groupBy("event_date").agg(
        F.sum("tickets_sold").alias("mart_tickets"),
        from_minor_units(F.sum("revenue_minor")).alias("mart_revenue"),
        from_minor_units(F.sum("refunds_minor")).alias("mart_refunds"),
    )
    metrics = ("tickets", "revenue", "refunds")
    match_condition = " AND ".join(
        f"staging_{metric} = mart_{metric}" for metric in metrics
    )
    metric_cols = (
        f"{layer}_{metric}" for metric in metrics for layer in ("staging", "mart")
    )
    joined = staging.join(mart, "event_date", "full").fillna(0)
    return joined.select(
        "event_date", *metric_cols, F.expr(match_condition).alias("matches")
    )


def staging_mart_reconciliation(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare current report lines with the sales mart to find dates that need a rebuild.

    Without a warehouse, the mart is built by replaying the default rebuild schedule.
    """
    if warehouse_dir:
        mart = Warehouse(spark, warehouse_dir).read(SALES_MART)
    else:
        mart = replays.sales_mart_rebuild(spark, input_dir)
    return reconcile(Datasets(spark, input_dir, warehouse_dir).report_lines(), mart)


def sanity_totals(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return control totals: yesterday's marts, 7-day sales and spend, 30-day plan vs. actual."""
    common_args = (spark, input_dir, warehouse_dir)
    is_yesterday = F.col("d") == days_ago(now, 1)
    in_last_week = F.col("d") >= days_ago(now, 7)
    report_lines = (
        Datasets(*common_args)
        .report_lines(days_ago(now, 7))
        .withColumnRenamed("event_date", "d")
    )
    sales = bi_sales_daily(*common_args, date_from=days_ago(now, 1))
    ads = bi_ads_daily(*common_args, now=now, date_from=days_ago(now, 1))
    plan_vs_actual = plan_vs_fact(
        *common_args, date_from=days_ago(now, 30)
    ).withColumnRenamed("sales_date", "d")

    def select_measure(
        df: DataFrame, amount_col: str, romi_col: Column | None = None
    ) -> DataFrame:
        romi_col = F.lit(None).cast("double") if romi_col is None else romi_col
        return df.select("d", F.col(amount_col).alias("amount"), romi_col.alias("romi"))

    date_bounds = [F.min("d").alias("min_date"), F.max("d").alias("max_date")]
    recent_totals = summarise_each(
        "measure",
        {
            "sales_yesterday": select_measure(sales.filter(is_yesterday), "revenue"),
            "ads_yesterday": select_measure(ads.filter(is_yesterday), "spend"),
            "sales_7d": select_measure(
                report_lines.filter(in_last_week), "net_revenue"
            ),
            "marketing_7d": select_measure(
                marketing_daily_status(*common_args).filter(in_last_week),
                "spend_total",
                F.col("romi"),
            ),
        },
        F.count("*").alias("row_count"),
        sum_money("amount").alias("amount"),
        *date_bounds,
        F.avg("romi").alias("avg_romi"),
    )
    revenue_cols = {"plan_30d": "plan_revenue", "fact_30d": "fact_revenue"}
    revenue_sums = (
        sum_money(column).alias(name) for name, column in revenue_cols.items()
    )
    totals_30d = plan_vs_actual.agg(
        F.count("*").alias("row_count"), *date_bounds, *revenue_sums
    )
    id_cols = ["row_count", "min_date", "max_date"]
    return union_by_name(
        [
            recent_totals,
            totals_30d.unpivot(id_cols, list(revenue_cols), "measure", "amount"),
        ]
    )


def _smoke_test_metrics(datasets: Datasets) -> DataFrame:
    """Compute all smoke check metrics as a single row, scanning each input once."""
    sales = (
        datasets.report_lines()
        .groupBy(F.col("event_date").alias("d"), "city", "event_name")
        .agg(F.sum("net_revenue").alias("net_revenue"), F.count("*").alias("lines"))
    )
    runs = recent_runs(
        datasets.job_runs(), SUCCESS_STATUSES + FAILURE_STATUSES, datasets.now
    ).select("status")
    source, status = F.col("source"), F.col("status")
    daily_metrics = (
        union_by_name(
            [
                datasets.ad_days(),
                union_with_label("source", {"sales": sales, "runs": runs}),
            ]
        )
        .groupBy("d")
        .agg(
            *(
                F.bool_or(source == name).alias(name)
                for name in ("sales", "social", "search")
            ),
            F.sum("net_revenue").alias("net_revenue"),
            F.sum("spend").alias("spend"),
            F.count_if(F.col("lines") > 1).alias("duplicates"),
            F.count_if(status.isin(*SUCCESS_STATUSES)).alias("successes"),
            F.count_if(status.isin(*FAILURE_STATUSES)).alias("failures"),
        )
    )
    has_recent_positive_romi = (F.col("d") >= days_ago(datasets.now, 7)) & (
        romi("net_revenue", "spend") > 0
    )
    return daily_metrics.agg(
        *(
            F.max(F.when(F.col(s), F.col("d"))).alias(s)
            for s in ("sales", "social", "search")
        ),
        *(
            or_default(F.sum(n), 0).alias(n)
            for n in ("duplicates", "successes", "failures")
        ),
        F.count_if(has_recent_positive_romi).alias("days_with_return"),
    )


def smoke_check_suite(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run end-to-end checks on sources, marketing metrics and job runs, and report overall health.

    Raises a SchemaError first if an input table or column is missing or has the wrong type.
    """
    Landing(spark, input_dir).require(SMOKE_INPUTS)

    def build_result(
        name: str, status: Column, description: str, metric: Column
    ) -> Column:
        message = F.concat(
            F.lit(f"{description}: "), or_default(metric.cast("string"), "none")
        )
        fields = {"check_name": F.lit(name), "status": status, "message": message}
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    def check(name: str, metric: str, condition: str, description: str) -> Column:
        status = F.when(F.expr(f"{metric} {condition}"), "OK").otherwise("ERROR")
        return build_result(name, status, description, F.col(metric))

    freshness_condition = f">= DATE '{days_ago(now, WARNING_DAYS)}'"
    checks = F.array(
        check("sales_freshness", "sales", freshness_condition, "latest reported day"),
        check(
            "social_ads_freshness",
            "social",
            freshness_condition,
            "latest social ad day",
        ),
        check(
            "search_ads_freshness",
            "search",
            freshness_condition,
            "latest search ad day",
        ),
        check(
            "no_duplicates", "duplicates", "= 0", "event days with several report lines"
        ),
        check(
            "romi_calculations",
            "days_with_return",
            "> 0",
            "days with a return this week",
        ),
        check("job_runs_success", "successes", "> 0", "successful runs in 24 hours"),
        check("no_critical_alerts", "failures", "= 0", "failed runs in 24 hours"),
    )
    failed_count = F.array_size(F.array_remove("checks.status", "OK"))
    overall_status = label_by_threshold(
        failed_count, {"OK": 0, "WARNING": MAX_FAILURES}, "ERROR"
    )
    results = F.array_append(
        "checks",
        build_result("system_health", overall_status, "failed checks", failed_count),
    )
    metrics = _smoke_test_metrics(Datasets(spark, input_dir, warehouse_dir, now))
    return metrics.select(checks.alias("checks")).select(F.inline(results))
