"""Builders for small landing areas. All names, email addresses and phone numbers are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footlights.sources.landing import SCHEMAS

Row = dict[str, object]


def jan(day: int) -> date:
    return date(2026, 1, day)


def at(day: int, hour: float = 12) -> datetime:
    return datetime(2026, 1, day) + timedelta(hours=hour)


def append_landing_rows(landing_dir: Path | str, **tables: Iterable[Row]) -> str:
    """Append one Parquet file to each named table and create any other missing tables as empty."""
    for name in SCHEMAS:
        table_dir = Path(landing_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            _write_part(table_dir, len(list(table_dir.iterdir())), tables.get(name, ()))
    return str(landing_dir)


def overwrite_snapshots(landing_dir: str, **tables: Iterable[Row]) -> None:
    """Overwrite each named snapshot table with the given rows."""
    for name, rows in tables.items():
        table_dir = Path(landing_dir, f"{name}.parquet")
        for part_index, _ in enumerate(list(table_dir.iterdir())):
            _write_part(table_dir, part_index, () if part_index else rows)


def _write_part(table_dir: Path, part_index: int, rows: Iterable[Row]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_dir.stem]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{part_index}.parquet",
    )


def basket(
    price: str | None = "100", quantity: str | None = "1", **fields: object
) -> Row:
    return {"price": price, "quantity": quantity, "status": "active", **fields}


def order_copy(copy_id: int, order_id: int | None, **fields: object) -> Row:
    return {
        "copy_id": copy_id,
        "fetched_at": at(19) + timedelta(minutes=copy_id),
        "order_id": order_id,
        "event_id": 1,
        "payed": "true",
        "payed_at": "2026-01-19T10:00:00+03:00",
        "city": "Аск",
        "baskets": [basket()],
        **fields,
    }


def sold_order_copy(
    copy_id: int, order_id: int | None, sold_at: datetime, **fields: object
) -> Row:
    return order_copy(
        copy_id, order_id, payed_at=f"{sold_at.isoformat()}+03:00", **fields
    )


def change(change_id: int, order_id: int, **fields: object) -> Row:
    return {
        "change_id": change_id,
        "fetched_at": at(19) + timedelta(minutes=change_id),
        "updated_at": at(19, 11) + timedelta(minutes=change_id),
        "order_id": order_id,
        "event_id": 1,
        "event_date": jan(19),
        "city": "Аск",
        "status": "paid",
        "tickets_count": 1,
        "total_amount": Decimal(100),
        **fields,
    }


def cancellation(change_id: int, order_id: int, **fields: object) -> Row:
    return change(
        change_id, order_id, status="cancelled", refund_amount=Decimal(100), **fields
    )


def report_line(row_id: int, day: date, **fields: object) -> Row:
    return {
        "row_id": row_id,
        "ingested_at": at(19) + timedelta(minutes=row_id),
        "report_date": day,
        "event_date": day,
        "event_id": 1,
        "event_name": "Шоу",
        "city": "Аск",
        "tickets_sold": 1,
        "revenue": Decimal(100),
        "refunds_amount": Decimal(0),
        "currency": "RUB",
        **fields,
    }


def event_copy(copy_id: int, event_id: int | None, **fields: object) -> Row:
    fetched_at = at(1) + timedelta(minutes=copy_id)
    base_row = {"copy_id": copy_id, "fetched_at": fetched_at, "event_id": event_id}
    return {**base_row, "name": "Шоу", "city": "Аск", **fields}


def response(response_id: int, resource: str, body: object, **fields: object) -> Row:
    """Build an API response row, serializing `body` to JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "fetched_at": at(19),
        "resource": resource,
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **fields,
    }


def ad(object_id: int, **fields: object) -> Row:
    return {
        "object_id": object_id,
        "kind": "ad",
        "account_id": 1,
        "campaign_id": 900,
        **fields,
    }


def ad_fetch(
    stat_id: int,
    ad_id: int | None,
    daily_spend: dict[str | None, str],
    **fields: object,
) -> Row:
    """Build a row of fetched statistics for one ad from its daily spend."""
    stats = [
        {"day": d, "impressions": 100, "clicks": 10, "spent": s}
        for d, s in daily_spend.items()
    ]
    fetched_at = at(20, 6) + timedelta(minutes=stat_id)
    base_row = {
        "stat_id": stat_id,
        "fetched_at": fetched_at,
        "account_id": 1,
        "ad_id": ad_id,
    }
    return {**base_row, "stats": stats, **fields}


def report_file(file_id: int, kind: str, body: str, **fields: object) -> Row:
    base_row = {"file_id": file_id, "landed_at": at(19), "kind": kind, "body": body}
    return {**base_row, "account": "main", **fields}


def sheet_read(read_id: int, tab: str, grid: list, **fields: object) -> Row:
    base_row = {"read_id": read_id, "read_at": at(19), "tab": tab, "grid": grid}
    return {**base_row, "sheet_id": "book", **fields}


def mail_part(
    content_id: int, content: bytes | None, filename: str | None, **fields: object
) -> Row:
    return {
        "content_id": content_id,
        "received_at": at(19),
        "message_id": f"message-{content_id}",
        "mime_type": "text/csv" if filename else "text/html",
        "filename": filename,
        "content": content,
        **fields,
    }


def run_record(
    run_id: str, job: str, status: str, started_at: datetime, **fields: object
) -> Row:
    base_row = {
        "run_id": run_id,
        "job": job,
        "started_at": started_at,
        "status": status,
    }
    return {**base_row, "rows_processed": 0, **fields}
