"""Test email report ingestion against a reference implementation using Python's CSV and HTML parsers."""

import csv
import io
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from pathlib import Path

from footlights.plans.reports.reported_sales import sales_14d_totals, sales_combined
from footlights.plans.uploads import mail
from footlights.sources.landing import Landing
from footlights.warehouse import Warehouse
from tests.inputs import jan, append_landing_rows, mail_part
from tests.support import Definitions, collect_sorted_tuples


class InnermostTableParser(HTMLParser):
    def __init__(self, text):
        super().__init__()
        self.grids, self.grid, self.cell = [], None, None
        self.feed(text)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.grid, self.cell = [], None
        elif self.grid is not None and tag == "tr":
            self.grid.append([])
        elif self.grid is not None and tag in ("td", "th"):
            self.cell = ""

    def handle_data(self, data):
        if self.cell is not None:
            self.cell += data

    def handle_endtag(self, tag):
        if self.cell is not None and tag in ("td", "th"):
            self.grid[-1].append(" ".join(self.cell.split()))
            self.cell = None
        elif self.grid is not None and tag == "table":
            self.grids.append(self.grid)
            self.grid = None


def csv_grids(part):
    if part.content is None or not (part.filename or "").endswith((".csv", ".CSV")):
        return []
    try:
        text = part.content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = part.content.decode("cp1251", errors="replace")
    separator = ";" if ";" in text.lstrip("\r\n").split("\n")[0] else ","
    return [
        list(
            filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=separator))
        )
    ]


def body_grids(part):
    if part.content is None or part.filename or part.mime_type != "text/html":
        return []
    return InnermostTableParser(part.content.decode(errors="replace")).grids


def read_data_rows(spark, input_dir, *parsers):
    """Yield each data row's position and (header, value) pairs, in arrival order."""
    parts_df = (
        Landing(spark, input_dir)
        .read("mail_contents")
        .orderBy("received_at", "content_id")
    )
    for part in parts_df.collect():
        for table_no, grid in enumerate(
            (g for parse in parsers for g in parse(part)), 1
        ):
            for row_no, row in enumerate(grid[1:], 1):
                yield (part.content_id, table_no, row_no), list(
                    zip(grid[0], row + [""] * len(grid[0]))
                )


def flatten_cells(rows):
    return sorted(
        (*position, col_no, *pair)
        for position, row in rows
        for col_no, pair in enumerate(row, 1)
    )


def parse_date(text):
    for date_format in ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y"):
        try:
            return (
                datetime.strptime(text, date_format).date() if len(text) == 10 else None
            )
        except ValueError:
            continue


def parse_number(text):
    digits = re.sub("[^0-9.,-]", "", text).replace(",", ".")
    return Decimal(digits if re.fullmatch(r"-?\d{1,12}(\.\d+)?", digits) else 0)


def reference_mail_sales(spark, input_dir):
    latest_by_key = {}
    for _, row in read_data_rows(spark, input_dir, csv_grids, body_grids):
        normalized_cells = [
            (re.sub(r"[^\w ]", "", name.lower()).strip(), text.strip())
            for name, text in row
        ]
        day, event_id, name, city, tickets, revenue, refunds, currency = (
            next((text for header, text in normalized_cells if header in synonyms), "")
            for synonyms in mail.HEADER_SYNONYMS.values()
        )
        amounts = (
            parse_number(t).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for t in (revenue, refunds)
        )
        values = (event_id, int(parse_number(tickets)), *amounts, currency[:8] or "RUB")
        if parse_date(day) and city:
            latest_by_key[parse_date(day), city.lower(), name] = (
                parse_date(day),
                city,
                name,
                *values,
            )
    return sorted(latest_by_key.values())


def test_csv_cells_match_reference(spark, any_dir):
    assert collect_sorted_tuples(
        mail.mail_csv_extract(spark, any_dir)
    ) == flatten_cells(read_data_rows(spark, any_dir, csv_grids))


def test_html_cells_match_reference(spark, any_dir):
    assert collect_sorted_tuples(
        mail.mail_html_extract(spark, any_dir)
    ) == flatten_cells(read_data_rows(spark, any_dir, body_grids))


def test_mail_sales_match_reference(spark, any_dir):
    assert collect_sorted_tuples(
        mail.mail_sales_ingest(spark, any_dir)
    ) == reference_mail_sales(spark, any_dir)


def test_combined_sales_and_daily_totals_match_reference(spark, messy_dir):
    reported_sales = Definitions(messy_dir).result("sales_reports_compaction")
    expected = reported_sales.select(
        "'reports', event_date, event_name, city, tickets_sold, revenue, refunds_amount,"
        " net_revenue, currency"
    ).fetchall()
    for day, city, name, _, tickets, revenue, refunds, currency in reference_mail_sales(
        spark, messy_dir
    ):
        expected.append(
            (
                "mail",
                day,
                name,
                city,
                tickets,
                revenue,
                refunds,
                revenue - refunds,
                currency,
            )
        )
    assert collect_sorted_tuples(sales_combined(spark, messy_dir)) == sorted(expected)

    metrics_by_source_date = defaultdict(list)
    for row in expected:
        if jan(7) <= row[1] <= jan(20):
            metrics_by_source_date[row[:2]].append((row[4], row[7]))
    totals = sorted(
        (*key, *map(sum, zip(*metrics)))
        for key, metrics in metrics_by_source_date.items()
    )
    assert collect_sorted_tuples(sales_14d_totals(spark, messy_dir)) == totals


def test_staging_deduplicates_rows_and_dry_run_writes_nothing(spark, inputs, output):
    # A synthetic report with a duplicate row, and an intentionally corrupt attachment.
    report = "Дата;Город;Выручка\n" + "18.01.2026;Аск;12 345,67 RUB\n" * 2 + "Итого;;1"
    parts = [
        mail_part(1, report.encode("cp1251"), "a.csv"),
        mail_part(2, b'\x00"\xff\n\x98', "b.csv"),
    ]
    append_landing_rows(inputs, mail_contents=parts)
    dry_run_rows = collect_sorted_tuples(
        mail.mail_sales_ingest(spark, inputs, output, dry_run=True)
    )
    assert not Path(output).exists()
    for _ in range(2):
        assert (
            collect_sorted_tuples(mail.mail_sales_ingest(spark, inputs, output))
            == dry_run_rows
        )
    staged_df = Warehouse(spark, output).stored(mail.MAIL_STAGING)
    assert collect_sorted_tuples(staged_df, "message_id", "revenue") == [
        ("message-1", Decimal("12345.67"))
    ]
