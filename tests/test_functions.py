"""Tests for the column-level parsing functions. All malformed input here is synthetic."""

import csv
import io
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footlights.functions import json_values as J
from footlights.functions import numbers, tags, times
from footlights.functions.city_names import looks_like_city, normalize_city_name
from footlights.functions.deep_json import unfolded
from footlights.functions.seat_maps import count_seats
from footlights.functions.text import folded
from footlights.operators.frames import constant_rows
from footlights.sources.delimited import parse_csv, sniffed_csv_grid
from footlights.sources.html_tables import parse_html_tables
from footlights.sources.sheets import parse_sheet_amount, parse_sheet_date


def create_text_df(spark, values):
    return constant_rows(spark, "text string", [(value,) for value in values])


def assert_parses(spark, column, cases):
    assert dict(create_text_df(spark, cases).select("text", column).collect()) == cases


def assert_parses_json(spark, column, cases):
    parsed_df = J.with_parsed_json(create_text_df(spark, cases), "text")
    assert dict(parsed_df.select("text", column).collect()) == cases


def test_trims_and_lowercases_unicode_text(spark):
    cases = {
        "\xa0ЁЛКА\u2003\n": "ёлка",
        " a  B ": "a  b",
        "\u200bx": "\u200bx",
        None: "",
    }
    assert_parses(spark, folded("text"), cases)


def test_parses_numbers(spark):
    invalid_cases = dict.fromkeys(["+1", "1e3", ".5", "1,5", "٣", "1" * 19, "", None])
    decimal_cases = {
        " 1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1" * 13: None,
    }
    assert_parses(spark, numbers.parse_number("text"), decimal_cases | invalid_cases)
    assert_parses(
        spark,
        numbers.read_integer("text"),
        {"-07\xa0": -7, "1.0": None} | invalid_cases,
    )
    assert_parses(
        spark,
        numbers.read_count("text"),
        {"-2.9": -2, "0." + "9" * 50: 0} | invalid_cases,
    )
    assert_parses(
        spark, numbers.to_minor_units(numbers.parse_number("text")), {"0.29": 29}
    )


def test_parses_timestamps_to_local_time(spark):
    cases = {
        "2026-01-19T23:30:00+03:00": datetime(2026, 1, 19, 23, 30),
        "2026-01-19T21:00:00.999Z": datetime(2026, 1, 20),
        "2026-01-19 10:00:00-05:30": datetime(2026, 1, 19, 18, 30),
        " 19.01.2026 ": datetime(2026, 1, 19, 3),
        # This hour falls in the session time zone's DST gap.
        "08.03.2026 02:30:00": datetime(2026, 3, 8, 5, 30),
        "2026-03-08T02:30:00+03:00": datetime(2026, 3, 8, 2, 30),
    }
    invalid_values = ["2026-02-30", "2026-01-19T10:00", "0000-01-01", "", None]
    invalid_values += ["0001-01-01T00:00:00+05:00", "9999-12-31 23:59:59"]
    assert_parses(
        spark, times.parse_timestamp("text"), cases | dict.fromkeys(invalid_values)
    )


def test_parses_spreadsheet_dates_and_amounts(spark):
    date_cases = {
        "24.10.2025": date(2025, 10, 24),
        "02/01/2026": date(2026, 1, 2),
        "1.1.2026": None,
    }
    assert_parses(
        spark, parse_sheet_date("text"), date_cases | {"01/18/2026": date(2026, 1, 18)}
    )
    assert_parses(
        spark,
        parse_sheet_amount("text"),
        {"2 500,50": Decimal("2500.50"), "#REF!": 0, None: 0},
    )


def test_extracts_url_query_params(spark):
    cases = {
        "/e?utm_term=&utm_term=sale+50%25&utm_term=late": "sale 50%",
        "/e?a=1&utm_term=%D0%90%D1%81%D0%BA 100%#x": "Аск 100%",
        "/e?xutm_term=a&UTM_TERM=b": "",
        "/e#?utm_term=a": "",
        None: "",
    }
    assert_parses(spark, tags.extract_query_param("text", "utm_term"), cases)


def test_detects_and_normalizes_city_names(spark):
    cities = dict.fromkeys(["нижний аск", "г ask", "аск (юг) 2", "городок №1"], True)
    non_cities = dict.fromkeys(["акция", "я", "ad 1", "г. аск"], False)
    assert_parses(spark, looks_like_city(F.col("text")), cities | non_cities)
    spellings = {"бёрск  --  южный": "берск-южный", "аск\xa0(юг)!": "аск юг"}
    assert_parses(spark, normalize_city_name(F.col("text")), spellings)


def test_json_parser_validates_entire_document(spark):
    invalid_cases = dict.fromkeys(
        ["[1] x", "[1]]", "1, 2", '{"a": 1', "[NaN]", "", None], False
    )
    valid_cases = dict.fromkeys([" [1]\n", '{"a": 1, "a": 2}', "null"], True)
    assert_parses_json(spark, F.isnotnull("document"), invalid_cases | valid_cases)


def test_json_field_lookup_falls_back_and_preserves_type(spark):
    expected_by_value = {
        "7": "7",
        '" 7 "': "7",
        '"0"': "0",
        "7.0": "",
        "[]": "",
        "true": "",
        "9" * 25: "9" * 25,
    }
    expected_by_value |= dict.fromkeys(["0", "0.0", '""', "false", "null"], "second")
    cases = {
        f'{{"a": {value}, "b": "second"}}': expected
        for value, expected in expected_by_value.items()
    }
    assert_parses_json(spark, J.as_text(J.get_field("document", "a", "b")), cases)


def test_counts_total_and_available_seats(spark):
    def make_seat(seat_id, available):
        return {"seat_id": seat_id, "available": available}

    nested_map = [make_seat("a", "True")]
    for _ in range(300):
        nested_map = {"data": nested_map}
    base_map = {"zones": [{"seats": [make_seat("x", True), make_seat("y", False)]}]}
    seat_maps = [
        (base_map, (2, 1)),
        (
            {
                "offers": {
                    "o": {"seats": {"1": make_seat("x", False), "2": make_seat("z", 1)}}
                }
            }
            | base_map,
            (3, 2),
        ),
        ({"seats": {"z": make_seat(1, True), "a": make_seat("1", False)}}, (1, 1)),
        ([{"admission": None}, {"admission": "1"}, {"is_free": True}], (2, 1)),
        ({"rows": [make_seat("a", True)]}, (0, 0)),
        (nested_map, (1, 1)),
    ]
    cases = {json.dumps(document): totals for document, totals in seat_maps}
    assert_parses(
        spark, count_seats("text"), cases | {'{"zones": [': (0, 0), None: (0, 0)}
    )


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    grid=st.lists(
        st.lists(st.text('я,;" \r\n', max_size=6), min_size=1, max_size=4), max_size=8
    )
)
def test_csv_round_trip(spark, grid):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(grid)
    assert_parses(spark, parse_csv("text"), {buffer.getvalue(): grid})


def test_csv_parser_handles_malformed_quotes_and_large_fields(spark):
    large_field = 'a"b\n' * 100_000
    cases = {
        '\n12" disc;"a"b\n\n;': [['12" disc', "ab"], ["", ""]],
        'a,b\n"open;1,2': [["a", "b"], ["open;1,2"]],
        '"' + large_field.replace('"', '""') + '",end': [[large_field, "end"]],
    }
    assert_parses(spark, sniffed_csv_grid("text"), cases)


def test_html_parser_handles_omitted_end_tags_scripts_and_large_tables(spark):
    malformed_html = (
        "<script>'<table>'</script><table><tr><th>a<th>b<tr><td>1<td>&lt;2&gt;"
    )
    large_html = "<table>" + "<tr><td><b>x</b></td></tr>" * 50_000 + "</table>"
    grids = [
        row.grid
        for row in parse_html_tables(
            create_text_df(spark, [malformed_html, large_html, "none"]), "text"
        ).collect()
    ]
    assert grids == [[["a", "b"], ["1", "<2>"]], [["x"]] * 50_000]


def test_html_parser_leaves_oversized_numeric_entity_undecoded(spark):
    oversized_entity = f"&#{'9' * 5000};"
    assert parse_html_tables(
        create_text_df(spark, [f"<table><tr><td>{oversized_entity}"]), "text"
    ).first().grid == [[oversized_entity]]


@pytest.mark.parametrize("depth", [3, 999, 1000, 1501])
def test_json_parser_validates_entire_document_at_any_depth(spark, depth):
    def make_nested_json(inner, opening='[0, {"a\\"]": ', closing="}]"):
        return f'{{"deep": {opening * depth}{inner}{closing * depth}, "id": 7}}'

    # All but the first two cases are intentionally malformed.
    cases = {
        make_nested_json('"[["'): 7,
        make_nested_json("[], {}", "[", "]"): 7,
        make_nested_json("tru"): None,
    }
    cases |= dict.fromkeys(
        [
            make_nested_json("1", closing="]}"),
            make_nested_json("1")[:-1],
            make_nested_json("1") + "]",
        ]
    )
    parsed_df = J.with_parsed_json(create_text_df(spark, cases), "text")
    actual_df = parsed_df.select(
        unfolded("text"), J.as_integer(J.get_field("document", "id"))
    )
    assert dict(actual_df.collect()) == cases
