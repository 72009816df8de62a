"""Generate random raw API pages from synthetic edge-case values, some intentionally malformed."""

from __future__ import annotations

import json
import random

from tests.inputs import Row, at
from tests.messy_inputs import CITIES, TIMESTAMP_STRINGS

EDGE_CASE_VALUES = [None, "", " ", 0, 0.0, False, True, [], {}, [1], {"a": 1}, "x"]
IDS = [1, 2, 3, 4, "5", " 6", 7.9, -2.5, "1.5", "0", 10**20]
AMOUNTS = [1, 2, "3", " 2 ", 2.5, "0.005", 1e-7, "0", -4, "1,5", 12.345]
DAYS = [
    "2026-01-17",
    " 2026-01-18T23:00:00Z",
    "2026-01-19",
    "2026-01-20",
    "2026-02-30",
    "2026-01",
]


class MessyPages(random.Random):
    """Each public method except `pages` generates an item for the feed of the same name."""

    def pages(self, count: int = 300) -> list[Row]:
        feeds = ["orders", "order_changes", "events", "campaigns", "ads", "ad_stats"]
        rows = [self._page(page_id, self.choice(feeds)) for page_id in range(-2, count)]
        return [*rows, rows[0] | {"page_id": count, "feed": "Orders"}]

    def _page(self, page_id: int, feed: str) -> Row:
        items = [getattr(self, feed)() for _ in range(self.randrange(12))] + [
            None,
            7,
            [{"id": 1}],
        ]
        self.shuffle(items)
        payloads = [
            items,
            {"data": items},
            {"data": {}, "results": items},
            {"response": items},
        ]
        body = json.dumps(self.choice([*payloads, {"response": {"items": items}}]))
        return {
            "page_id": page_id,
            "fetched_at": at(self.randrange(12, 21), self.choice([0, 12])),
            "feed": feed,
            "account_id": self.choice([1, 1, 2, 3, None]),
            "body": self.choice(
                [body] * 20 + [body[:-1], body + "]", '{"error": 1}', None]
            ),
        }

    def _fields(self, **pools: list) -> dict:
        """Generate a random subset of the fields. Names joined by `__` share a value pool."""
        return {
            name: self.choice(pool if self.random() < 0.75 else EDGE_CASE_VALUES)
            for names, pool in pools.items()
            for name in names.split("__")
            if self.random() < 0.6
        }

    def _placed(self) -> dict:
        entities = [
            self._fields(id__event_id__show_id=IDS, city=[*CITIES, 7]) for _ in range(3)
        ]
        return self._fields(
            event_id__show_id=IDS + EDGE_CASE_VALUES, event__show__venue__place=entities
        )

    def _tags(self) -> list[dict]:
        return [
            self._fields(utm_source__utm_term=[*"abcdef", 7, *EDGE_CASE_VALUES])
            for _ in range(4)
        ]

    def _basket(self) -> dict:
        return self._placed() | self._fields(
            quantity__count__amount__price__cost__total=AMOUNTS,
            status=["active"] * 8 + ["refund", " cancelled"],
            is_refund__cancelled_at=[None],
        )

    def orders(self) -> dict:
        baskets = [[self._basket() for _ in range(size)] + ["x"] for size in (1, 3)]
        return (
            self._placed()
            | self._tags()[0]
            | self._fields(
                id__order_id=IDS,
                payed__paid=[True, 1, "1", "true", "True", 2],
                payed_at__paid_at__created_at=TIMESTAMP_STRINGS,
                baskets__items__order_items=baskets,
                city=CITIES,
                currency=[" usd", "RUB"],
                utm__utm_params__utm_data__analytics__tracking=self._tags(),
                meta__metadata=[
                    t | self._fields(utm__utm_params=self._tags()) for t in self._tags()
                ],
            )
        )

    def order_changes(self) -> dict:
        defaults = {
            "updated_at": "2026-01-19",
            "event_id": 1,
            "event_date": "2026-01-19",
        }
        return defaults | self._fields(
            id__order_id__event_id=IDS,
            updated_at=TIMESTAMP_STRINGS,
            event_date=DAYS,
            city=CITIES,
            status__currency=["paid", "cancelled", " RUB"],
            tickets_count__total_amount__refund_amount=[*AMOUNTS, 10**11],
        )

    def events(self) -> dict:
        shows = [
            [self._fields(id__show_id=IDS), *self.sample(IDS + EDGE_CASE_VALUES, 3)]
            for _ in range(3)
        ]
        return self._fields(
            id__event_id=IDS,
            name__event_name__city=[" Шоу ", 12],
            start_date__start_at__begin_date__start_time=TIMESTAMP_STRINGS,
            finish_date__end_date__finish_at__end_time=TIMESTAMP_STRINGS,
            deleted_at=[None],
            shows__sessions__seances=shows,
        )

    def campaigns(self) -> dict:
        return self._fields(
            id=[1, 900, 901], name__title=[" Tour", "Gala"], cities__domain=["x"]
        )

    def ads(self) -> dict:
        links = ["/?utm_content=ask", "/?utm_content=bersk", "example.test"]
        return self._fields(
            id=IDS,
            campaign_id=[900, "901"],
            name__cities=CITIES,
            link_url__link_href__domain=links,
        )

    def ad_stats(self) -> dict:
        stats = [
            self._fields(day__month=DAYS, impressions__clicks__spent=AMOUNTS)
            for _ in range(4)
        ]
        return stats[0] | self._fields(
            id=IDS, campaign_id=[900, 902], utm_content=CITIES, stats=[[*stats[1:], 1]]
        )
