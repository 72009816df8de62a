"""Tests for the ticketing load from folders of JSON files. All file contents are synthetic."""

from pathlib import Path

import pytest

from footlights.plans.ticketing.events import EVENTS
from footlights.plans.ticketing.offline import load_offline_folders
from tests.inputs import at
from tests.support import get_last_run


def order(order_id, price, **fields):
    sale = {
        "payed": True,
        "payed_at": "2026-01-19",
        "event_id": 7,
        "baskets": [{"price": price}],
    }
    return {"id": order_id, **sale, **fields}


FILES = {
    "a/orders.json": [order(1, 1), order(2, 2), order(3, 3), "junk", order(3, 30)],
    "a/orders_sample.json": [order(9, 9)],
    "a/events_fixture.json": {"data": [{"id": 7, "name": "Шоу"}]},
    "a/notes.txt": "not JSON",
    "b b/orders_fixture.json": {"data": [order(1, 10), order(2, 2, payed=False)]},
    "b b/events.json": "",
    "b b/events_sample.json": [{"id": 8}],
    "c/orders.json": {"results": [order(5, 5)]},
}
EXPECTED_LOAD_REPORT = [
    ("a", "events_fixture.json", "loaded", 1, 0, 0),
    ("a", "notes.txt", "ignored", 0, 0, 0),
    ("a", "orders.json", "loaded", 4, 1, 30),
    ("a", "orders_sample.json", "shadowed", 0, 0, 0),
    ("b b", "events.json", "refused", 0, 0, 0),
    ("b b", "events_sample.json", "shadowed", 0, 0, 0),
    ("b b", "orders_fixture.json", "loaded", 2, 1, 10),
    ("c", "events.json", "missing", 0, 0, 0),
    ("c", "orders.json", "refused", 0, 0, 0),
    ("d", "events.json", "missing", 0, 0, 0),
    ("d", "orders.json", "missing", 0, 0, 0),
]


def test_missing_folder_fails_the_run(spark, tmp_path, output):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_offline_folders(spark, str(tmp_path / "nowhere"), output)
    assert get_last_run(spark, output)["status"] == "error"
