"""Generate random landing tables from edge-case values.

IDs and timestamps have low cardinality to force key collisions and version ties. All text is
synthetic, and the malformed JSON, HTML and numbers are intentional.
"""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from tests.inputs import Row, at, jan

TIMESTAMPS = [
    datetime(2025, 11, 30, 23, 59, 59),
    datetime(2025, 12, 21, 18),
    datetime(2026, 1, 20, 15, 59, 59, 500000),
    *(at(day, hour) for day in (4, 5, 13, 18, 19, 20) for hour in (0, 12, 17, 18)),
]
DAYS = [date(2025, 11, 1), date(2025, 12, 21), date(2025, 12, 31), date(2026, 3, 1)] + [
    jan(day) for day in (2, 3, 6, 13, 15, 16, 17, 18, 19, 20)
]
CITIES = [
    "Аск",
    " аск\xa0",
    "АСК",
    "ask",
    "Бёрск",
    "bersk",
    "\tВельск\n",
    "",
    " ",
    None,
]
TIMESTAMP_STRINGS = [
    "2026-01-19T23:30:00+03:00",
    "2026-01-19T21:00:00Z",
    " 2026-01-20 10:00:00.123456789 ",
    "2026-01-13T09:30:00-05:30",
    "2026-01-06T00:00:00+03:00",
    "2025-12-19T21:00:00",
    "2025-11-30",
    "31.12.2025",
    "06.01.2026 22:15:00",
] * 3 + [
    "2026-02-30",
    "2026-01-19T24:00:00",
    "2026-01-19T10:00",
    "2026-01-19Z",
    "19.01.2026T10:00:00",
    "2026-1-9",
    "0000-01-01",
    "0001-01-01T00:00:00",
    "0001-01-01T00:00:00+05:00",
    "1582-10-10",
    "9999-12-31",
    "9999-12-31T23:59:59Z",
    "soon",
    " ",
    "",
    None,
]
NUMBERS = [
    "1",
    "2",
    " 3\u2003",
    "0",
    "0.0",
    "-1",
    "007",
    "10.005",
    "-10.005",
    "0.29",
    "2.9",
] * 2 + [
    "1,5",
    "1 200,50",
    "+4",
    "1e3",
    ".5",
    "5.",
    "1234567890123",
    "٣",
    "two",
    " ",
    "",
]
DATE_STRINGS = [
    "2026-01-19",
    "19.01.2026",
    "13/01/2026",
    "01/18/2026",
    "02/01/2026",
    "2026-01-18",
]
DATE_STRINGS += [*DATE_STRINGS, " 2026-01-20 ", "2026-02-30", "1.1.2026", "#REF!", ""]
TAGS = [
    "ask_14_02",
    "ASK_31_02",
    "бёрск_01_01",
    "Вельск_32_01",
    "a-b_00_05",
    "zed_01_12",
]
TAGS += ["unknown", "net", "Net", " net ", " ", "", None]
AMOUNTS = [Decimal(text) for text in ("0", "0.29", "100", "150", "-20.50", "2000000")]
JSON_IDS = [
    1,
    "1",
    " 2 ",
    3,
    "03",
    -4,
    0,
    "",
    " ",
    None,
    False,
    True,
    1.0,
    2.5,
    [1],
    {},
]
JSON_NUMBERS = [0, 0.0, 7, -2.5, 10.005, "0.00", " 12.9 ", "1,5", "", None, True, [3]]
JSON_FLAGS = [True, 1, 1.0, "1", "true", "True", False, 0, "yes", " 1", None]
JSON_WORDS = [
    "Партер ",
    "a@example.test",
    " A@EXAMPLE.TEST",
    "+000000001",
    17,
    "",
    None,
    False,
    [],
]
LIST_FIELDS = {
    "clients": dict.fromkeys(
        ["email", "phone", "name", "surname", "middlename"], JSON_WORDS
    )
    | {
        "client_id": JSON_IDS,
        "details": [{"phone": "+000000002", "name": ""}, [], "x", None],
    },
    "price_shades": {"shade_id": JSON_IDS}
    | dict.fromkeys(["name", "color", "hex"], JSON_WORDS),
    "discounts": {
        "discount_id": JSON_IDS,
        "value": JSON_NUMBERS,
        "discount_value": JSON_NUMBERS,
    }
    | dict.fromkeys(["name", "type", "discount_type"], JSON_WORDS),
    "promo_codes": {
        "promo_code_id": JSON_IDS,
        "code": JSON_WORDS,
        "discount_value": JSON_NUMBERS,
    }
    | {"valid_from": TIMESTAMP_STRINGS, "valid_to": [*TIMESTAMP_STRINGS, 20260119]},
    "barcodes": {
        "barcode": JSON_IDS,
        "code": JSON_IDS,
        "event_id": JSON_IDS,
        "status": JSON_WORDS,
    }
    | {"checked_at": TIMESTAMP_STRINGS, "scanned_at": TIMESTAMP_STRINGS},
    "partner_tickets": {
        "ticket_id": JSON_IDS,
        "external_order_id": JSON_IDS,
        "barcode": JSON_IDS,
    }
    | {"paid": JSON_FLAGS, "price": JSON_NUMBERS},
    "daily_sales": {
        "event_date": TIMESTAMP_STRINGS,
        "city": CITIES,
        "event_id": JSON_IDS,
    }
    | dict.fromkeys(["event_name", "currency"], JSON_WORDS)
    | dict.fromkeys(["tickets_sold", "revenue", "refunds"], JSON_NUMBERS),
}
SEAT_MAPS = ["event_seats", "show_seats", "partner_event_seats", "partner_show_seats"]
SHEET_HEADERS = {
    "sales": "date event_id event_name city tickets_sold revenue refunds currency".split(),
    "events": "event_id event_name event_date city tickets_total tickets_left".split(),
    "inventory": "event_id city tickets_total tickets_left".split(),
    "notes": ["event_id", "city"],
}
MAIL_HEADERS = {
    "Дата события:": DATE_STRINGS,
    " date": DATE_STRINGS,
    "ГОРОД": ["Аск", "АСК", " Бёрск ", ""],
    "Событие": ['Шоу "Аск"', "Шоу; часть 2, финал", "две\nстроки", "Шоу"],
    "ИД события": ["1", " 2"],
    "Билетов": NUMBERS,
    "Сумма продажи *": ["12 345,67 RUB", "1\xa0000", "-5", "-", "10 руб.", "1.005"],
    "refund": NUMBERS,
    "Валюта": ["", "kzt", "российский рубль"],
    "Примечание": ["x"],
}


class MessyInputs(random.Random):
    """Each public method except `tables` generates a row for the landing table of the same name."""

    def tables(self) -> dict[str, list[Row]]:
        sizes = {
            "ticket_orders": 500,
            "order_changes": 600,
            "sales_reports": 400,
            "event_catalog": 25,
            "api_responses": 600,
            "ad_objects": 60,
            "ad_stats": 250,
            "report_files": 40,
            "sheet_reads": 60,
            "mail_contents": 60,
            "job_runs": 120,
        }
        tables = {
            name: [getattr(self, name)(i) for i in range(n)]
            for name, n in sizes.items()
        }
        for name in ("ticket_orders", "order_changes", "sales_reports", "ad_stats"):
            tables[name] += self.sample(tables[name], 30)
            self.shuffle(tables[name])
        aliases = [
            ("ask", "Зет"),
            ("ASK", " Аск "),
            ("bersk", "Бёрск"),
            ("бёрск", "Зет"),
            (" zed", "Зет"),
        ]
        tables["city_aliases"] = [
            {"alias_id": i, "alias": alias, "city": city}
            for i, (alias, city) in enumerate(aliases)
        ]
        return tables

    def _row(self, **pools: Sequence) -> Row:
        return {name: self.choice(pool) for name, pool in pools.items()}

    def _some(self, **pools: Sequence) -> Row:
        return {
            name: value
            for name, value in self._row(**pools).items()
            if self.random() < 0.7
        }

    def _or_null(self, value: object) -> object:
        return None if self.random() < 0.1 else value

    def _list(self, make_item: Callable[[], object]) -> list | None:
        return self._or_null(
            [self._or_null(make_item()) for _ in range(self.randrange(5))]
        )

    def _grid(self, pools: dict[str, Sequence]) -> list[list]:
        header = list(pools)
        if self.random() < 0.5:
            header = self.sample(header, len(header) - 1) + self.choices(header, k=2)
        rows = [
            [self.choice(pools[name]) or "" for name in header]
            for _ in range(self.randrange(25))
        ]
        return [header] + [
            self.choice([row] * 8 + [row[:2], [*row, "more"], []]) for row in rows
        ]

    def _csv(self, grid: list[list], separator: str) -> str:
        buffer = io.StringIO()
        newline = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, delimiter=separator, lineterminator=newline, quoting=quoting
        )
        writer.writerows(grid)
        return self.choice([buffer.getvalue(), buffer.getvalue().removesuffix(newline)])

    def ticket_orders(self, i: int) -> Row:
        def make_utm_tags() -> object:
            other_pools = dict.fromkeys(
                ["medium", "campaign", "term"], ["", None, None, " x"]
            )
            return self._or_null(self._row(source=TAGS, content=TAGS, **other_pools))

        def make_line_item() -> Row:
            return self._row(
                event_id=[None, None, 2],
                show_id=[None, 30],
                city=CITIES,
                quantity=[*NUMBERS, None],
                price=[*NUMBERS, None],
                status=["active", "Refund", None] * 3 + ["refund", "cancelled"],
                is_refund=[False, None] * 4 + [True],
                cancelled_at=["", None] * 4 + [" "],
                refunded_amount=[*AMOUNTS, None],
            )

        nested = {
            "copy_id": i,
            "utm": make_utm_tags(),
            "tracking": make_utm_tags(),
            "baskets": self._list(make_line_item),
        }
        return nested | self._row(
            fetched_at=TIMESTAMPS,
            order_id=[*range(200), *[7] * 100, *[None] * 10],
            event_id=[1, 1, 2, 3, 0, 99, None],
            client_id=[*range(20), None],
            payed=["1", "true"] * 6 + ["True", "0", None],
            payed_at=TIMESTAMP_STRINGS + [None, ""] * 4,
            created_at=TIMESTAMP_STRINGS + [None, ""] * 4,
            city=CITIES,
            currency=["rub", "KZT", " ", "", None],
            price=[*AMOUNTS, None],
        )

    def order_changes(self, i: int) -> Row:
        order_id = self.randrange(40)
        return {"change_id": i, "order_id": order_id} | self._row(
            fetched_at=TIMESTAMPS,
            updated_at=[*TIMESTAMPS, at(20, 10 + 1 / 3), at(15, 11.25)],
            event_id=[1] * 8 + [2, None],
            event_date=[DAYS[order_id % len(DAYS)]] * 8 + [jan(19), None],
            city=CITIES,
            status=["paid", "refunded", "cancelled", "Cancelled", None],
            tickets_count=[0, 1, 2, 3, 90, -1, None],
            total_amount=[*AMOUNTS, None],
            refund_amount=[*AMOUNTS, None],
            currency=["RUB", "kzt", "", None],
        )

    def sales_reports(self, i: int) -> Row:
        return {"row_id": i} | self._row(
            ingested_at=TIMESTAMPS,
            report_date=[jan(5), jan(6), jan(13)],
            event_date=DAYS,
            event_id=[1, None],
            event_name=["Шоу", "шоу", ""],
            city=["Аск", "АСК", "😀", "Ａ", ""],
            tickets_sold=[0, 3, -1, 10_000, 10_001],
            revenue=AMOUNTS,
            refunds_amount=AMOUNTS,
            currency=["RUB", ""],
        )

    def event_catalog(self, i: int) -> Row:
        shows = self._list(lambda: self._row(id=[30, 31, 32, None]))
        timestamp_pools = dict.fromkeys(
            ["start_date", "start_at", "finish_date", "end_date"],
            TIMESTAMP_STRINGS + [""] * 9,
        )
        return {
            "copy_id": i,
            "shows": shows,
            "sessions": self._list(lambda: 31),
        } | self._row(
            fetched_at=TIMESTAMPS[:3],
            event_id=[0, 1, 2, 3, 4, 5, None],
            name=[" Шоу ", "", None],
            city=CITIES,
            deleted_at=[None] * 5 + [""],
            **timestamp_pools,
        )

    def _seat_map(self, depth: int) -> object:
        def make_list() -> object:
            return self._list(lambda: self._seat_map(depth - 1))

        def make_dict() -> Row:
            return {key: self._seat_map(depth - 1) for key in self.sample("zyxab", 3)}

        flags = dict.fromkeys(
            ["available", "admission", "is_free"], JSON_FLAGS + [False] * 9
        )
        node = self._some(seat_id=JSON_IDS, id=JSON_IDS, **flags)
        if depth == 0:
            return node
        names = self.sample(["zones", "seats", "offers", "data", "rows"], 2)
        nested = {name: self.choice([make_list, make_dict])() for name in names}
        return self.choice([nested, nested | node, [nested], {"data": nested}, {}])

    def api_responses(self, i: int) -> Row:
        resource = self.choice([*LIST_FIELDS, *SEAT_MAPS, "show_capacity"])
        if resource in SEAT_MAPS:
            payload = self._seat_map(self.randrange(4))
        else:
            counts = dict.fromkeys(
                ["max_quantity", "free_quantity"], JSON_NUMBERS + [5] * 6
            )
            fields = LIST_FIELDS.get(resource, counts)
            items = [self._some(id=JSON_IDS, **fields) for _ in range(4)]
            items += ['{"id": 9}', [{}], None]
            self.shuffle(items)
            items_by_key = dict(zip("abcdefg", items))
            payload = self.choice(
                [
                    items,
                    {"data": items},
                    {"data": items_by_key, "results": items},
                    items_by_key,
                    5,
                ]
                + [{"data": [], "results": items}, {"data": "", "results": items}]
            )
        body = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        return {"response_id": i, "resource": resource} | self._row(
            fetched_at=TIMESTAMPS[-6:],
            event_id=[1, 2, 3, 99, None],
            show_id=[30, 31, None],
            http_status=[200] * 12 + [403, 502],
            body=[body, f"\n {body} "] * 8
            + [body[:-1], f"{body} x", f"{body}]", "", None],
        )

    def ad_objects(self, i: int) -> Row:
        values = [
            "net",
            "Net",
            "ask_14_02",
            "%D0%90%D1%81%D0%BA",
            "50%+off",
            "a b",
            "+",
            "",
            "x=y",
        ]
        names = [
            "utm_source",
            "utm_content",
            "utm_term",
            "utm_campaign",
            "UTM_TERM",
            "xutm_source",
        ]
        query = "&".join(
            f"{self.choice(names)}={self.choice(values)}" for _ in range(5)
        )
        labels = [
            "Акция",
            " Бёрск  --  Южный ",
            "г.  Аск!",
            "г Ask",
            "Аск (Юг) 2",
            "Городок №1",
            "я",
        ]
        return {"object_id": i, "account_id": 1} | self._row(
            kind=["ad", "ad", "ad", "campaign"],
            campaign_id=[*range(10), None, None],
            name=[*labels, "Ad 1", "Ad 2", "", None],
            link_url=[
                f"https://example.test/e?{query}",
                f"/e?{query}#utm_term=z",
                f"/e#?{query}",
                None,
            ],
            cities=[*labels, "17,204", None],
        )

    def ad_stats(self, i: int) -> Row:
        days = [
            *map(str, DAYS),
            "2026-01-19 10:00:00",
            "2026-01",
            " 2026-01-19",
            "2026-02-30",
            None,
        ]
        counts = [0, 0, 7, 1000, None]
        entries = self._list(
            lambda: self._row(
                day=days, impressions=counts, clicks=counts, spent=[*NUMBERS, None]
            )
        )
        return {"stat_id": i, "stats": entries} | self._row(
            fetched_at=TIMESTAMPS,
            account_id=[1, 1, 1, 2],
            ad_id=[*range(30), *[3] * 15, 777, 777, None],
            campaign_id=[1, 2, None],
            city_tag=CITIES,
        )

    def report_files(self, i: int) -> Row:
        if i % 2:
            pools = {
                "sales_date": DATE_STRINGS,
                "event_id": ["1", " 2", "01", ""],
                "city": CITIES,
            }
            pools |= {
                "note": ['a "b",\nc'],
                "plan_tickets": NUMBERS,
                "plan_revenue": NUMBERS,
            }
            kind = "plan"
            body = self._csv(self._grid(pools), ",")
        else:
            pools = {
                "Date": DATE_STRINGS,
                "Cost": NUMBERS,
                "UtmSource": TAGS,
                "UtmContent": TAGS,
            }
            for name in ("CampaignId", "AdGroupId", "AdId", "Impressions", "Clicks"):
                pools[name] = ["0", " 1"] * 12 + ["", "1.0"]
            kind = "search_ads"
            body = "\n".join(map("\t".join, self._grid(pools)))
        base_row = {"file_id": i, "kind": kind}
        return base_row | self._row(
            landed_at=TIMESTAMPS[:3], account="ab", body=[body] * 9 + [""]
        )

    def sheet_reads(self, i: int) -> Row:
        tab = self.choice([*SHEET_HEADERS, "sales"])
        pools = {"date": DATE_STRINGS, "event_date": DATE_STRINGS, "city": CITIES}
        pools |= {"event_id": ["1", " 1", "a", "A", ""], "currency": [" kzt", ""]}
        header, *rows = self._grid(
            {name: pools.get(name, NUMBERS) for name in SHEET_HEADERS[tab]}
        )
        header = self.choice(
            [header] * 5 + [[f" {name.title()}" for name in header] + [None], None]
        )
        grid = self.choice([[header, *rows, None, [None] * 3]] * 9 + [[]])
        return {"read_id": i, "sheet_id": "book", "tab": tab, "grid": grid} | self._row(
            read_at=TIMESTAMPS
        )

    def _html_table(self, grid: list[list]) -> str:
        def render_cell(text: str) -> str:
            text = (
                text.replace('"', "&quot;")
                .replace("\xa0", "&nbsp;")
                .replace("А", "&#x410;")
            )
            return self.choice(
                [f"<td>{text}</td>", f"<TH title='a>b'>\n <b>{text}</b> </TH>"] * 4
                + [
                    f"<td colspan=2>{text}<br/>&laquo;&amp;lt;&apos;&#150;&lt;td&gt; 1 < 2</td >"
                ]
            )

        rows = "\n".join(f"<tr>{''.join(map(render_cell, row))}</tr>" for row in grid)
        return f'<Table border="1"><caption>x</caption><tbody>{rows}</tbody></TABLE>'

    def mail_contents(self, i: int) -> Row:
        if i % 2:
            text = self._csv(self._grid(MAIL_HEADERS), self.choice(";,"))
            encoding = self.choice(["utf-8", "utf-8-sig", "cp1251"])
            content = (self.choice(["", "\r\n"]) + text).encode(
                encoding, errors="replace"
            )
            filenames = ["r.csv", "R.CSV"] * 4 + ["r.Csv", "r.txt"]
        else:
            first, second = (
                self._html_table(self._grid(MAIL_HEADERS)) for _ in range(2)
            )
            outer_table = f"<table><tr><td>{first}</td></tr><tr><td>x</td></tr></table>"
            content = f"<!-- <table> --><table></table>{outer_table}<p>&copy;</p>{second}".encode()
            filenames = ["", None] * 4 + ["r.html"]
        return {"content_id": i, "message_id": f"m{i // 2}"} | self._row(
            received_at=TIMESTAMPS[-3:],
            mime_type=["text/html"] * 6 + ["text/plain"],
            filename=filenames,
            content=[content] * 12 + [b"", b"\x89PNG\x00\xff\x98", None],
        )

    def job_runs(self, i: int) -> Row:
        durations = [
            '{"duration": 7}',
            '{"duration": 7.0}',
            '{"duration": "7"}',
            '{"duration": 9} x',
        ]
        return {"run_id": f"r{i}"} | self._row(
            job=["a", "A", "b", "c", "d", "e", "f", "g"],
            started_at=TIMESTAMPS,
            finished_at=[*TIMESTAMPS, None],
            status=["ok", "success", "error", "failed", "running", "OK"],
            rows_processed=[0, 5],
            message=["boom", "boom\n" * 500, "", None],
            metrics=[*durations, '{"duration": 3', "[]", "", None],
        )
