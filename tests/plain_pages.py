"""Pure Python reference parsers that read raw pages item by item to validate the landing jobs."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from footlights.clock import LOCAL_ZONE
from footlights.functions.tags import UTM_COLUMNS


def get(holder, *keys):
    """Return the first truthy value among the keys, falling back to the last key's value."""
    values = [holder.get(key) if isinstance(holder, dict) else None for key in keys]
    return next(filter(None, values), values[-1])


def written(value):
    return value if isinstance(value, str) else None


def text(value) -> str:
    return str(value).strip() if type(value) in (str, int) else ""


def integer(value, bits=64):
    is_numeric = type(value) in (int, Decimal) or re.fullmatch(
        r"-?[0-9]{1,18}", text(value)
    )
    return int(value) if is_numeric and abs(int(value)) < 2 ** (bits - 1) else None


def number(value):
    is_numeric = type(value) in (int, Decimal) or re.fullmatch(
        r"-?\d{1,12}(\.\d+)?", text(value)
    )
    return Decimal(value) if is_numeric else None


def parse_money(amount, precision=18):
    in_range = amount is not None and abs(amount) < 10 ** (precision - 2)
    return (
        Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
    )


def parse_date(value):
    try:
        return date.fromisoformat(re.match(r"\d{4}-\d\d-\d\d|", text(value))[0])
    except ValueError:
        return None


def parse_timestamp(value):
    iso_text = re.sub(
        r"^(\d\d)\.(\d\d)\.(\d{4})($| [\d:]{8}$)", r"\3-\2-\1\4", text(written(value))
    )
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", iso_text
    ):
        return None
    try:
        parsed = datetime.fromisoformat(iso_text).replace(microsecond=0)
        offset = LOCAL_ZONE.utcoffset(None) - (parsed.tzinfo or UTC).utcoffset(None)
        return parsed.replace(tzinfo=None) + offset
    except (ValueError, OverflowError):
        return None


def filter_objects(value) -> list[dict] | None:
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else None
    )


def extract_items(page) -> list[dict] | None:
    try:
        body = json.loads(page.body or "", parse_float=Decimal)
    except ValueError:
        return None
    candidates = [body, *(get(body, key) for key in ("data", "results", "response"))]
    return next(
        (
            filter_objects(c)
            for c in [*candidates, get(candidates[-1], "items")]
            if type(c) is list
        ),
        None,
    )


def enumerate_items(pages, *feeds) -> Iterator[tuple]:
    for page in sorted(pages):
        if page.feed in feeds:
            yield from (
                (page, *pair) for pair in enumerate(extract_items(page) or (), 1)
            )


def _extract_event_id(holder):
    nested_id = get(get(holder, "event", "show"), "id", "event_id", "show_id")
    return integer(get(holder, "event_id", "show_id") or nested_id)


def _parse_sale(item) -> tuple:
    baskets = filter_objects(get(item, "baskets", "items", "order_items")) or []
    city_sources = [item, get(item, "event", "show")]
    city_sources += [
        get(b, *keys)
        for b in baskets
        for keys in (("event", "show"), ("venue", "place"))
    ]
    meta = get(item, "meta", "metadata")
    utm_sources = [item, *(get(item, key) for key in ("utm", "utm_params", "utm_data"))]
    utm_sources += [
        meta,
        get(meta, "utm"),
        get(meta, "utm_params"),
        get(item, "analytics", "tracking"),
    ]
    tickets = revenue = 0
    for basket in baskets:
        is_voided = text(get(basket, "status")) in ("refund", "cancelled")
        if not is_voided and not get(basket, "is_refund", "cancelled_at"):
            count = integer(get(basket, "quantity", "count", "amount") or 1)
            price = number(get(basket, "price", "cost", "amount", "total"))
            tickets += 1 if count is None else count
            revenue += (price or 0) * (
                number(get(basket, "quantity", "count") or 1) or 0
            )
    return (
        parse_timestamp(get(item, "payed_at", "paid_at", "created_at")),
        next(
            (
                event_id
                for event_id in map(_extract_event_id, [item, *baskets])
                if event_id is not None
            ),
            None,
        ),
        text(
            next(filter(None, (get(source, "city") for source in city_sources)), "")
        ).lower(),
        text(get(item, "currency")).upper() or "RUB",
        *(
            next(
                filter(None, (text(get(source, tag)) for source in utm_sources[::-1])),
                "",
            )
            for tag in UTM_COLUMNS
        ),
        tickets,
        parse_money(revenue),
    )


def parse_orders(pages) -> Iterator[tuple]:
    for page, item_no, item in enumerate_items(pages, "orders"):
        order_id = integer(get(item, "id", "order_id"))
        paid = get(item, "payed", "paid")
        yield page.page_id, item_no, page.fetched_at, order_id, paid in (
            1,
            "1",
            "true",
        ), *_parse_sale(item)


def order_changes(pages) -> Iterator[tuple]:
    for page, item_no, item in enumerate_items(pages, "order_changes"):
        required = parse_timestamp(item.get("updated_at")), integer(
            get(item, "id", "order_id")
        )
        if None not in required:
            yield (
                *(page.page_id, item_no, page.fetched_at, *required),
                *(integer(item.get("event_id")), parse_date(item.get("event_date"))),
                *(written(item.get("city")), written(item.get("status"))),
                integer(item.get("tickets_count"), 32),
                *(
                    parse_money(number(item.get(key)), 12)
                    for key in ("total_amount", "refund_amount")
                ),
                written(item.get("currency")),
            )


def events(pages) -> Iterator[tuple]:
    for page, item_no, item in enumerate_items(pages, "events"):
        start = parse_timestamp(
            get(item, "start_date", "start_at", "begin_date", "start_time")
        )
        end = parse_timestamp(
            get(item, "finish_date", "end_date", "finish_at", "end_time")
        )
        show_lists = (item.get(key) for key in ("shows", "sessions", "seances"))
        shows = [
            show for shows in show_lists if isinstance(shows, list) for show in shows
        ]
        show_ids = [
            integer(s.get("show_id", s.get("id")) if isinstance(s, dict) else s)
            for s in shows
        ]
        yield (
            *(
                page.page_id,
                item_no,
                page.fetched_at,
                integer(get(item, "id", "event_id")),
            ),
            *(text(get(item, "name", "event_name")), text(item.get("city")).lower()),
            *(
                start and start.date(),
                end and end.date(),
                item.get("deleted_at") is not None,
            ),
            ",".join(
                str(show_id)
                for show_id in dict.fromkeys(show_ids)
                if show_id is not None
            ),
        )


def ad_stats(pages) -> Iterator[tuple]:
    for page, item_no, item in enumerate_items(
        [p for p in pages if p.account_id is not None], "ad_stats"
    ):
        entries = filter_objects(item.get("stats"))
        if entries is None and get(item, "day", "month"):
            entries = [item]
        for entry_no, entry in enumerate(entries, 1) if entries else [(0, {})]:
            yield (
                *(page.page_id, item_no, entry_no, page.fetched_at, page.account_id),
                *(integer(item.get("id")), integer(item.get("campaign_id"))),
                *(
                    written(item.get("utm_content")),
                    parse_date(get(entry, "day", "month")),
                ),
                *(integer(entry.get("impressions")), integer(entry.get("clicks"))),
                parse_money(number(entry.get("spent"))),
            )


def ad_objects(pages) -> list[tuple]:
    pages = [
        p for p in pages if p.feed in ("ads", "campaigns") and p.account_id is not None
    ]
    invalid_snapshots = {page[1:4] for page in pages if extract_items(page) is None}
    valid_snapshots = sorted({page[1:4] for page in pages} - invalid_snapshots)
    latest_snapshots = {key[1:]: key for key in valid_snapshots}.values()
    rows_by_id = {}
    items = enumerate_items(
        [page for page in pages if page[1:4] in latest_snapshots], "ads", "campaigns"
    )
    for page, _, item in sorted(items, key=lambda entry: entry[0].fetched_at):
        row = (
            "campaign",
            page.account_id,
            None,
            written(get(item, "name", "title")),
            None,
            None,
        )
        if page.feed == "ads":
            link = get(item, "link_url", "link_href", "domain")
            text_fields = item.get("name"), link, item.get("cities")
            row = (
                "ad",
                page.account_id,
                integer(item.get("campaign_id")),
                *map(written, text_fields),
            )
        rows_by_id[integer(item.get("id"))] = row
    return [
        (object_id, *rows_by_id[object_id])
        for object_id in sorted(rows_by_id.keys() - {None})
    ]
