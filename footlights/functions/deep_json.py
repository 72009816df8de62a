"""Handle JSON that exceeds the 1,000-level nesting limit of Spark's parsers.

No field is ever read at that depth. Values beyond a safe depth are therefore validated in layers
that Spark can parse, then reversibly encoded ("folded") as strings.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LAYER_DEPTH = 500
_FOLD_MARKER = "footlights:folded"
# Matches everything up to and including the next bracket outside a string.
_NEXT_BRACKET_PATTERN = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)*+[\[\]{}]'


@cache
def folded(text: str) -> Column:
    """Encode deeply nested values as strings. Return null if there are none or any is invalid."""

    def slice_text(start: Column, end: Column) -> Column:
        return F.substr(text, start + 1, end - start)

    def make_state(layers: Column, offset: Column, fold_start: Column) -> Column:
        return F.struct(
            layers.alias("layers"), offset.alias("done"), fold_start.alias("outermost")
        )

    def process_boundary(acc: Column, boundary: Column) -> Column:
        """Push or pop a layer. `layers` holds each open layer's text so far, innermost first."""
        layers, offset = acc["layers"], F.abs(boundary)
        inner = F.concat(F.get(layers, 0), slice_text(acc["done"], offset))
        num_layers = F.size(layers)
        pushed = F.concat(F.array(F.lit(""), inner), F.slice(layers, 2, num_layers))
        encoded = F.when(
            num_layers == 2, F.hex(slice_text(acc["outermost"], offset))
        ).otherwise("")
        outer = F.concat(
            F.get(layers, 1),
            F.lit(f'"{_FOLD_MARKER}'),
            encoded,
            F.lit(f'{_FOLD_MARKER}"'),
        )
        outer = F.when(F.try_parse_json(inner).isNotNull(), outer)
        popped = F.concat(F.array(outer), F.slice(layers, 3, num_layers))
        fold_start = F.when(num_layers == 1, offset).otherwise(acc["outermost"])
        return make_state(
            F.when(boundary > 0, pushed).otherwise(popped), offset, fold_start
        )

    def finish(acc: Column) -> Column:
        folded_text = F.concat(F.get(acc["layers"], 0), F.substr(text, acc["done"] + 1))
        return F.when((acc["done"] > 0) & (F.size(acc["layers"]) == 1), folded_text)

    initial_state = make_state(F.array(F.lit("")), F.lit(0), F.lit(0))
    return F.aggregate(
        _find_layer_boundaries(text), initial_state, process_boundary, finish
    )


@cache
def unfolded(text: str) -> Column:
    """Restore the original text of any JSON fragment encoded by `folded`."""
    parts = F.split(text, f'"{_FOLD_MARKER}|{_FOLD_MARKER}"')
    decoded = F.transform(
        parts,
        lambda part, i: F.when(i % 2 == 1, F.unhex(part).cast("string")).otherwise(
            part
        ),
    )
    return F.when(
        F.col(text).contains(_FOLD_MARKER), F.array_join(decoded, "")
    ).otherwise(F.col(text))


def _find_layer_boundaries(text: str) -> Column:
    """Return layer boundary offsets: positive where a layer starts, negative where it ends."""

    def make_state(depth: Column, offset: Column, boundaries: Column) -> Column:
        return F.struct(
            depth.alias("depth"), offset.alias("offset"), boundaries.alias("cuts")
        )

    def process_chunk(acc: Column, chunk: Column) -> Column:
        is_opening = chunk.endswith("[") | chunk.endswith("{")
        offset = acc["offset"] + F.length(chunk)
        depth = acc["depth"] + F.when(is_opening, 1).otherwise(-1)
        outer_depth = F.least(depth, acc["depth"])
        boundaries = F.array_append(
            acc["cuts"], F.when(is_opening, offset - 1).otherwise(-offset)
        )
        is_boundary = (outer_depth > 0) & (outer_depth % _MAX_LAYER_DEPTH == 0)
        return make_state(
            depth, offset, F.when(is_boundary, boundaries).otherwise(acc["cuts"])
        )

    chunks = F.regexp_extract_all(text, F.lit(_NEXT_BRACKET_PATTERN), 0)
    initial_state = make_state(F.lit(0), F.lit(0), F.array().cast("array<int>"))
    return F.aggregate(chunks, initial_state, process_chunk)["cuts"]
