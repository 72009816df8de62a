"""Count the seats in a JSON seat map.

Seat maps nest to any depth, and duplicate seats keep their first occurrence. Column expressions
cannot recurse and VARIANT does not preserve object key order, so this uses an Arrow UDF. It
processes one response at a time and returns two counts, so individual seats are never shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from footlights.functions.text import WHITESPACE, ColumnOrName

# An object with any of these fields is a seat. It is available if any flag is in FREE_VALUES.
SEAT_FIELDS = frozenset({"seat_id", "available", "admission"})
FREE_FLAGS = ("available", "admission", "is_free")
FREE_VALUES = (True, "1", "true", "True")
# Only these fields are traversed when searching for nested seats.
CONTAINER_FIELDS = frozenset({"zones", "seats", "offers", "data"})

# Matches a JSON string, a bracket, or a non-standard constant that Python's parser accepts.
_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|([][{}])|(NaN|Infinity)')


def count_seats(body: ColumnOrName) -> Column:
    """Return a struct of seats_total and seats_left. Both are 0 for a null or invalid body."""
    # The helpers are nested so they are pickled by value and executors do not need this package.

    def reject_token(token: str) -> None:
        raise ValueError(f"{token} is not JSON")

    def parse_level(parts: list[str], nested_values: list) -> object:
        values = iter(nested_values)
        return json.loads("NaN".join(parts), parse_constant=lambda _: next(values))

    def parse_iteratively(text: str) -> object:
        """Parse each array or object separately, using NaN as a placeholder for nested ones."""
        stack, offset = [([], [])], 0
        for token in _JSON_TOKEN_PATTERN.finditer(text):
            if token[1] in ("[", "{"):
                stack[-1][0].append(text[offset : token.start()])
                stack.append(([], []))
                offset = token.start()
            elif token[1] and len(stack) > 1:
                parts, nested_values = stack.pop()
                stack[-1][1].append(
                    parse_level([*parts, text[offset : token.end()]], nested_values)
                )
                offset = token.end()
            elif token[1] or token[2]:
                reject_token(token[0])
        if len(stack) > 1:
            reject_token("an open bracket")
        return parse_level([*stack[0][0], text[offset:]], stack[0][1])

    def parse_json(text: str) -> object:
        try:
            return json.loads(text, parse_constant=reject_token)
        except RecursionError:
            return parse_iteratively(text)

    def get_children(node: dict) -> list:
        zones = node.get("zones")
        seats = node.get("seats")
        offers = node.get("offers")
        return [
            zones if isinstance(zones, list) else None,
            list(seats.values()) if isinstance(seats, dict) else seats,
            list(offers.values()) if isinstance(offers, dict) else None,
            node.get("data"),
        ]

    def iter_seats(document: object) -> Iterator[dict]:
        stack = [document]
        while stack:
            node = stack.pop()
            if isinstance(node, dict):
                if not SEAT_FIELDS.isdisjoint(node):
                    yield node
                if not CONTAINER_FIELDS.isdisjoint(node):
                    stack += reversed(get_children(node))
            elif isinstance(node, list):
                stack += reversed(node)

    def get_seat_id(seat: dict) -> str:
        value = seat.get("seat_id")
        if value in (None, "", 0):
            value = seat.get("id")
        return str(value).strip(WHITESPACE) if type(value) in (str, int) else ""

    def compute_totals(text: pa.Scalar) -> tuple[int, int]:
        try:
            document = parse_json(text.as_py() or "")
        except ValueError:
            return 0, 0
        availability_by_seat = {}
        for position, seat in enumerate(iter_seats(document)):
            is_available = any(seat.get(flag) in FREE_VALUES for flag in FREE_FLAGS)
            availability_by_seat.setdefault(get_seat_id(seat) or position, is_available)
        return len(availability_by_seat), sum(availability_by_seat.values())

    @F.arrow_udf("seats_total bigint, seats_left bigint")
    def seat_totals(bodies: pa.Array) -> pa.Array:
        result_type = pa.struct({"seats_total": pa.int64(), "seats_left": pa.int64()})
        return pa.array([compute_totals(text) for text in bodies], result_type)

    return seat_totals(body)
