"""Tests for ingesting raw API pages, from the landing zone through to the ROI report."""

import json

import pytest

from footlights.catalog import JOBS
from footlights.sources.api_pages import api_page_unwrap
from footlights.sources.landing import Landing
from footlights.streaming.raw_returns import raw_to_roi_refresh
from tests.inputs import at, jan, append_landing_rows
from tests.support import (
    collect_sorted_tuples,
)


def page(page_id, feed, items, day=19):
    body = items if isinstance(items, str) else json.dumps(items)
    return {
        "page_id": page_id,
        "fetched_at": at(day),
        "feed": feed,
        "account_id": 1,
        "body": body,
    }


def test_roi_refresh_uses_latest_ad_state_and_excludes_current_day(
    spark, inputs, output
):
    def ingest_and_report(*pages, day):
        append_landing_rows(inputs, raw_pages=pages)
        report = raw_to_roi_refresh(spark, inputs, output, now=at(day), batches=1)
        return collect_sorted_tuples(report, "d", "city", "spend")

    def make_ads_page(day, city):
        return page(day, "ads", [{"id": 5, "link_url": f"/?utm_content={city}"}], day)

    daily_spend = [
        {"day": "2026-01-02", "spent": 10},
        {"day": "2026-01-19", "spent": 1},
    ]
    stats = page(1, "ad_stats", [{"id": 5, "stats": daily_spend}])
    assert ingest_and_report(stats, make_ads_page(10, "ask"), day=19) == [
        (jan(2), "ask", 10)
    ]
    after_retag = ingest_and_report(
        make_ads_page(12, "bersk"), make_ads_page(11, "late"), day=20
    )
    assert after_retag == [(jan(2), "bersk", 10), (jan(19), "bersk", 1)]
    after_delete = ingest_and_report(page(13, "ads", [], 13), day=20)
    assert after_delete == [(jan(2), "unknown", 10), (jan(19), "unknown", 1)]


def make_order_changes(*order_ids):
    return [{"id": order_id, "updated_at": "2026-01-19"} for order_id in order_ids]
