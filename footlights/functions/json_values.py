"""Parse JSON whose field names and types vary between records.

Values are VARIANT columns, which preserve the JSON type, so 7, '7' and 7.5 remain distinguishable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footlights.functions.deep_json import folded
from footlights.functions.numbers import MONEY, read_count, read_integer, parse_number
from footlights.functions.text import ColumnOrName, as_column, trimmed

# JSON literals that trigger a fallback to an alternative field name, and those treated as true.
_FALSY_LITERALS = ("null", '""', "0", "0.0", "-0.0", "false")
_TRUE_LITERALS = ("true", "1", '"1"', '"true"')

# Integers that overflow a bigint are parsed as decimals with scale 0.
_INTEGER_TYPE_PATTERN = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))"
_NUMBER_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"
_END_SENTINEL = "footlights: end of document"


def with_parsed_json(
    df: DataFrame, text_col: str, output_col: str = "document"
) -> DataFrame:
    """Add a column with the parsed JSON of `text_col`, null unless the entire text is valid.

    Text nested too deeply for Spark is replaced by its `folded` form, which is parsed instead.
    """
    # Duplicate keys are valid JSON (the last value is used), but Spark rejects them by default.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    folded_text = F.when(F.isnull(output_col), folded(text_col))
    df = _parse_json_strict(
        _parse_json_strict(df, text_col, output_col).withColumn("_text", folded_text),
        "_text",
        "_again",
    )
    resolved_cols = {
        output_col: F.coalesce(output_col, "_again"),
        text_col: F.coalesce("_text", text_col),
    }
    return df.withColumns(resolved_cols).drop("_text", "_again")


def _parse_json_strict(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    # Spark stops parsing after the first value and ignores trailing content. To reject it, wrap
    # the text in an array and require the second element to be the end sentinel.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text_col, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_complete = F.try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    return df.withColumn(output_col, wrapped).withColumn(
        output_col,
        F.when(is_complete, F.try_variant_get(output_col, "$[0]", "variant")),
    )


def get_field(item: ColumnOrName, *paths: str) -> Column:
    """Get the value at a dotted path, trying the next path if missing, null, '', 0 or false."""
    *preferred, fallback = (
        F.try_variant_get(item, f"$.{path}", "variant") for path in paths
    )
    candidates = (
        F.when(~F.to_json(value).isin(*_FALSY_LITERALS), value) for value in preferred
    )
    return F.coalesce(*candidates, fallback) if preferred else fallback


def is_set(value: ColumnOrName) -> Column:
    """Check whether a value is present and is not null, '', 0, false, [] or {}."""
    return F.coalesce(
        ~F.to_json(value).isin(*_FALSY_LITERALS, "[]", "{}"), F.lit(False)
    )


def first_truthy(*values: Column) -> Column:
    """Return the first value that satisfies `is_set`, falling back to the last value."""
    *preferred, fallback = values
    return (
        F.coalesce(F.get(F.filter(F.array(*preferred), is_set), 0), fallback)
        if preferred
        else fallback
    )


def get_array_elements(value: ColumnOrName, path: str = "$") -> Column:
    """Return the elements of the array at `path`, or null if there is no array."""
    return F.try_variant_get(value, path, "array<variant>")


def get_collection_values(value: ColumnOrName, path: str = "$") -> Column:
    """Return an array's elements or an object's values, or null for other types."""
    object_values = F.map_values(F.try_variant_get(value, path, "map<string,variant>"))
    return F.coalesce(get_array_elements(value, path), object_values)


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object, the only type that can be cast to a struct."""
    return value.try_cast("struct<any_field:variant>").isNotNull()


def is_true_flag(value: Column) -> Column:
    """Check whether the value is true, 1, '1' or 'true'."""
    return F.coalesce(F.to_json(value).isin(*_TRUE_LITERALS), F.lit(False))


def as_text(value: ColumnOrName) -> Column:
    """Convert a JSON string or integer to a trimmed string. Return '' for anything else."""
    variant_type = F.schema_of_variant(value)
    is_supported = (variant_type == "STRING") | variant_type.rlike(
        _INTEGER_TYPE_PATTERN
    )
    return trimmed(F.when(is_supported, as_column(value).try_cast("string")))


def as_raw_string(value: Column) -> Column:
    """Return a JSON string unchanged, or null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_plain_text(value: ColumnOrName) -> Column:
    """Render strings as is, numbers without an exponent, and other non-null values as JSON."""
    value = as_column(value)
    fixed_point = F.call_function(
        "format_number", value.try_cast("double"), F.lit("0." + "#" * 18)
    )
    has_exponent = F.schema_of_variant(value) == "DOUBLE"
    return F.when(has_exponent, fixed_point).otherwise(value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer to bigint. Return null for anything else, including '7' and 7.0."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column, as_type: str = MONEY) -> Column:
    """Cast a JSON number or numeric string to `as_type`. Return null for anything else."""
    return _cast_or_parse(value, as_type, lambda text: parse_number(text, as_type))


def as_count(value: Column) -> Column:
    """Convert like `as_number`, but truncate toward zero."""
    return _cast_or_parse(value, "bigint", read_count)


def coerce_to_integer(value: Column) -> Column:
    """Truncate a JSON number toward zero or parse an integer string. Return null otherwise."""
    return _cast_or_parse(value, "bigint", read_integer)


def _cast_or_parse(
    value: Column, as_type: str, parse: Callable[[Column], Column]
) -> Column:
    variant_type = F.schema_of_variant(value)
    parsed = F.when(variant_type == "STRING", parse(value.try_cast("string")))
    return parsed.when(
        variant_type.rlike(_NUMBER_TYPE_PATTERN), value.try_cast(as_type)
    )
