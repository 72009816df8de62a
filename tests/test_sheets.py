import hashlib
import json
from itertools import zip_longest
from pathlib import Path

import pytest

from footlights.plans.marts.rebuild import rebuild_sales_mart
from footlights.plans.uploads import sheets
from footlights.plans.uploads.sales_plan import plan_load
from footlights.plans.uploads.sheet_checks import (
    KEY_CELLS,
    SheetColumn,
    SheetValidationError,
    sheet_cell_validation,
    sheet_new_rows_archive,
)
from footlights.sources.landing import Landing
from footlights.sources.sheets import REQUIRED_HEADERS
from footlights.warehouse import Warehouse
from tests.inputs import at, jan, append_landing_rows, report_file, sheet_read
from tests.support import get_last_run, collect_sorted_tuples

SALES_HEADER = [" Date", "event_id", "CITY", "tickets_sold", "revenue"]


def sales_read(read_id, *days_and_revenues):
    rows = [[day, "7", " Аск ", "2", revenue] for day, revenue in days_and_revenues]
    return sheet_read(read_id, "sales", [SALES_HEADER, *rows])


def test_sales_upsert_merges_rows_and_counts_invalid_reads_and_rows(
    spark, inputs, output
):
    bad_header_read = sheet_read(2, "sales", [["date", "city"], ["2026-01-18", "Аск"]])
    first_read = sales_read(1, ("17.01.2026", "1"), ("18.01.2026", "2"), ("#REF!", "3"))
    append_landing_rows(inputs, sheet_reads=[first_read, bad_header_read])
    sheets.sheet_sales_upsert(spark, inputs, output, now=at(19))
    last_run = get_last_run(spark, output)
    assert (last_run["refused_reads"], last_run["dropped_rows"]) == (1, 1)
    append_landing_rows(inputs, sheet_reads=[sales_read(3, ("2026-01-18", "2 500,00"))])
    facts = sheets.sheet_sales_upsert(spark, inputs, output)
    assert collect_sorted_tuples(facts, "sale_date", "revenue", "currency") == [
        (jan(17), 1, "RUB"),
        (jan(18), 2500, "RUB"),
    ]
    assert Warehouse(spark, output).read(sheets.SALES_TAB.staging).count() == 3


def test_dry_run_applies_date_filter_and_writes_nothing(spark, inputs, output):
    append_landing_rows(
        inputs, sheet_reads=[sales_read(1, ("17.01.2026", "1"), ("18.01.2026", "2"))]
    )
    df = sheets.sheet_sales_upsert(
        spark, inputs, output, date_from=jan(18), dry_run=True
    )
    assert collect_sorted_tuples(df, "revenue") == [(2,)] and not Path(output).exists()


def test_negative_stock_is_kept_and_reported(spark, inputs, output):
    grid = [
        ["event_id", "city", "tickets_total", "tickets_left"],
        ["7", "Аск", "100", "-5"],
    ]
    append_landing_rows(inputs, sheet_reads=[sheet_read(1, "inventory", grid)])
    assert collect_sorted_tuples(
        sheets.sheet_inventory_upsert(spark, inputs, output)
    ) == [("7", "аск", 100, -5, 105)]
    assert get_last_run(spark, output)["negative_stock_rows"] == 1


def test_overlapping_reads_are_deduplicated_in_sales_mart(spark, inputs, output):
    for read in (
        sales_read(1, ("01.01.2026", "1"), ("18.01.2026", "2")),
        sales_read(2, ("18.01.2026", "5")),
    ):
        append_landing_rows(inputs, sheet_reads=[read])
        sheets.sheet_reports_load(spark, inputs, output)
    mart = rebuild_sales_mart(spark, inputs, output, staged=True)
    assert collect_sorted_tuples(mart, "event_date", "tickets_sold", "net_minor") == [
        (jan(18), 2, 500)
    ]


def test_validation_accepts_custom_schema_and_reports_failure(spark, inputs, output):
    columns = [
        SheetColumn("at", "time", required=True),
        SheetColumn("count", "integer"),
    ]
    append_landing_rows(
        inputs,
        sheet_reads=[sheet_read(1, "log", [["at", "count"], ["19.01.2026 10:00:00"]])],
    )

    def validate(**options):
        return sheet_cell_validation(
            spark, inputs, output, tab="log", columns=columns, **options
        )

    assert validate(now=at(19), strict=True).isEmpty()
    append_landing_rows(
        inputs, sheet_reads=[sheet_read(2, "log", [["at", "count"], ["", "1.5"]])]
    )
    assert collect_sorted_tuples(validate()) == [
        (2, 2, "at", "required", ""),
        (2, 2, "count", "type", "1.5"),
    ]
    assert get_last_run(spark, output)["status"] == "error"
    with pytest.raises(SheetValidationError, match="2 violations"):
        validate(strict=True)


def test_archive_matches_brute_force_implementation(spark, any_dir):
    expected = {}
    for read in (
        Landing(spark, any_dir)
        .read("sheet_reads")
        .orderBy("read_at", "read_id")
        .collect()
    ):
        header = [
            (name or "").strip().lower() for name in (read.grid or [None])[0] or []
        ]
        if read.tab in REQUIRED_HEADERS and set(REQUIRED_HEADERS[read.tab]) <= set(
            header
        ):
            for row_no, row in enumerate(read.grid[1:], 2):
                cells = {
                    n: c or ""
                    for n, c in zip_longest(header, (row or [])[: len(header)])
                }
                key = "|".join(cells[name] for name in KEY_CELLS[read.tab])
                record = (read.read_id, row_no, sorted(cells.items()))
                expected.setdefault(
                    (read.tab, hashlib.sha256(key.encode()).hexdigest()), record
                )
    archive = sheet_new_rows_archive(spark, any_dir).collect()
    assert len(archive) == len(expected)
    assert {
        r[:2]: (*r[2:4], list(json.loads(r.payload_json).items())) for r in archive
    } == expected


def test_archive_appends_only_new_keys(spark, inputs, output):
    for read in (
        sales_read(2, ("17.01.2026", "1")),
        sales_read(1, ("18.01.2026", "1"), ("x", "2")),
    ):
        append_landing_rows(inputs, sheet_reads=[read])
        archive = sheet_new_rows_archive(
            spark, inputs, output, key_cells={"sales": ["revenue"]}
        )
    assert collect_sorted_tuples(archive, "read_id", "row_no") == [(1, 3), (2, 2)]


def test_plan_load_upserts_revisions_and_counts_unparseable_dates(
    spark, inputs, output
):
    initial_csv = 'sales_date,city,plan_tickets\r\n2026-01-18,"Аск, юг",5\r\n'
    initial_csv += "2026-01-19,Аск,6\r\nsoon,Аск,7\r\n"
    revised_csv = "plan_tickets,sales_date,city\n12.5,2026-01-19, АСК"
    for file_id, body in enumerate([initial_csv, revised_csv]):
        append_landing_rows(inputs, report_files=[report_file(file_id, "plan", body)])
        plan = plan_load(spark, inputs, output)
    assert collect_sorted_tuples(plan, "city", "plan_tickets") == [
        ("аск", 0),
        ("аск, юг", 5),
    ]
    assert get_last_run(spark, output)["records_with_unreadable_date"] == 1


def test_incremental_validation_preserves_earlier_violations(spark, inputs, output):
    reads = [sheet_read(n, "sales", [["wrong"]], read_at=at(19, n)) for n in (1, 2)]
    sheet_cell_validation(spark, append_landing_rows(inputs, sheet_reads=reads), output)
    for options in ({"since": at(19, 2)}, {"tab": "events"}):
        violations = sheet_cell_validation(spark, inputs, output, **options)
        assert collect_sorted_tuples(violations, "read_id") == [(1,), (2,)]
