"""Registry of all jobs and reports, keyed by the name that schedulers and the CLI use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from footlights.plans import backfill, replays
from footlights.plans.ads import export, search, social
from footlights.plans.marts import (
    incremental,
    order_state,
    rebuild,
    report_lines,
    retention,
)
from footlights.plans.models import buyers, city_models, estimates, forecast
from footlights.plans.monitoring import (
    alerts,
    controls,
    freshness,
    indicators,
    jobs,
    loads,
    quality,
    spellings,
)
from footlights.plans.raw import landing
from footlights.plans.reports import (
    attribution,
    city_returns,
    event_sales,
    order_sales,
    reported_sales,
    sales_overview,
)
from footlights.plans.ticketing import (
    events,
    facts,
    full_load,
    inventory,
    ledgers,
    lists,
    offline,
    recovery,
    staging,
)
from footlights.plans.uploads import mail, sales_plan, sheet_checks, sheets
from footlights.sources import api_pages
from footlights.streaming import (
    ad_days,
    ad_stats,
    change_capture,
    event_feed,
    order_changes,
    order_totals,
    raw_returns,
    sales_days,
)
from footlights.streaming import replays as stream_replays


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


# Jobs write to a warehouse and record their run: f(spark, input_dir, output_dir, *, now, ...).
JOBS = _index_by_name(
    landing.land_raw_input,
    landing.raw_orders_landing,
    landing.raw_changes_landing,
    landing.raw_events_landing,
    landing.raw_ad_objects_landing,
    landing.raw_ad_stats_landing,
    raw_returns.raw_to_roi_refresh,
    full_load.ticketing_api_load,
    offline.load_offline_folders,
    staging.orders_ingest,
    staging.orders_reject_report,
    facts.sales_daily_fact,
    facts.sales_utm_daily_fact,
    staging.refresh_recent_sales,
    events.events_dimension_load,
    inventory.inventory_snapshot_load,
    ledgers.order_ledger_append,
    ledgers.show_capacity_append,
    lists.client_profiles_load,
    lists.price_shades_load,
    lists.discounts_load,
    lists.promo_codes_load,
    lists.barcodes_load,
    lists.partner_tickets_load,
    lists.legacy_sales_load,
    social.social_ads_ingest,
    export.social_ads_export,
    search.search_ads_ingest,
    sales_plan.plan_load,
    sheets.sheet_sales_upsert,
    sheets.sheet_events_upsert,
    sheets.sheet_inventory_upsert,
    sheets.sheet_reports_load,
    sheet_checks.sheet_cell_validation,
    sheet_checks.sheet_new_rows_archive,
    mail.mail_sales_ingest,
    order_changes.order_cdc_ingest,
    ad_stats.ads_cdc_ingest,
    order_changes.stream_sales_mart,
    order_changes.stream_change_dedup,
    order_changes.stream_late_changes,
    order_totals.stream_daily_city_totals,
    order_totals.stream_event_totals,
    change_capture.capture_changes,
    sales_days.close_sales_days,
    ad_days.close_ad_days,
    event_feed.publish_event_changes,
    order_state.order_cdc_state,
    report_lines.sales_reports_compaction,
    rebuild.rebuild_sales_mart,
    rebuild.rebuild_ads_mart,
    rebuild.marts_backfill,
    backfill.sources_backfill,
    incremental.refresh_sales_mart,
    incremental.refresh_ads_mart,
    retention.staging_retention,
    retention.compact_versions,
    indicators.sli_daily,
    alerts.slo_guard,
    alerts.failure_alerts,
    loads.mart_health_guard,
)

# Reports do not modify the warehouse: f(spark, input_dir, ...).
REPORTS = _index_by_name(
    api_pages.api_page_unwrap,
    api_pages.api_response_health,
    inventory.seat_map_summary,
    export.ad_city_extraction,
    sheet_checks.sheet_header_check,
    mail.mail_csv_extract,
    mail.mail_html_extract,
    reported_sales.sales_14d,
    reported_sales.sales_14d_totals,
    reported_sales.sales_by_city,
    reported_sales.top_cities,
    reported_sales.top_city_days,
    reported_sales.latest_loaded_reports,
    reported_sales.sales_combined,
    order_sales.sales_in_window,
    order_sales.bi_sales_daily,
    order_sales.revenue_by_period,
    order_sales.named_period_totals,
    order_sales.utm_content_parse,
    order_sales.plan_vs_fact,
    event_sales.event_sales_dashboard,
    event_sales.recent_sales_with_inventory,
    event_sales.event_sales_14d,
    event_sales.top_inventory_sold,
    sales_overview.sales_details,
    sales_overview.sales_overview,
    sales_overview.sales_overview_dashboard,
    city_returns.bi_ads_daily,
    city_returns.roi_daily,
    city_returns.roi_on_sales_days,
    city_returns.dashboard_kpis,
    city_returns.dashboard_trend,
    city_returns.city_performance,
    attribution.marketing_costs_daily,
    attribution.romi_daily,
    attribution.marketing_daily_status,
    attribution.marketing_by_channel,
    attribution.ad_channel_totals,
    attribution.social_campaigns_daily,
    attribution.campaign_performance,
    freshness.source_freshness,
    freshness.load_freshness_lights,
    freshness.missing_sales_dates,
    jobs.job_health,
    jobs.job_run_stats,
    jobs.job_error_digest,
    jobs.recent_job_runs,
    quality.order_duplicate_keys,
    quality.version_profile,
    quality.sales_quality_profile,
    quality.sales_distribution,
    quality.utm_coverage,
    spellings.city_spelling_standardise,
    loads.load_quality_checks,
    loads.sheet_load_summary,
    loads.mart_profile,
    loads.capture_windows,
    alerts.recent_alerts,
    controls.staging_mart_reconciliation,
    controls.sanity_totals,
    controls.smoke_check_suite,
    estimates.approx_buyers_by_city,
    estimates.approx_load_lag_quantiles,
    buyers.buyer_identity_groups,
    forecast.sales_forecast,
    city_models.sales_anomaly_days,
    city_models.spend_response_model,
    replays.land_raw_files,
    replays.orders_lookback_refresh,
    replays.sales_mart_rebuild,
    replays.ads_mart_rebuild,
    replays.sales_mart_incremental,
    replays.ads_mart_incremental,
    recovery.interrupted_load_recovery,
    stream_replays.stream_watermark_dedup,
    stream_replays.stream_sales_day_close,
    stream_replays.stream_ad_day_close,
    stream_replays.stream_event_change_feed,
)
