"""Strict, type-preserving parsing of JSON lines.

By default, Spark's reader ignores content after the first value on a line, matches field names
case-sensitively, and can't distinguish 17 from "17" in a string column. Each line is therefore first parsed into
field names and *marked* values: text whose prefix identifies the JSON type, with a marker prepended to strings.

The line is passed to `from_json` wrapped in an array and followed by an unmarked sentinel that no input can forge.
The line is exactly one JSON value if the array contains only those two elements. This costs several times as much
as a plain read, so lines in a feed's usual layout are parsed by a regex fast path instead.

Numbers and strings may have any length. Spark can't return values nested more than 1,000 levels deep, so
lines containing them are treated as malformed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stridelake.functions.text import canonical_field

STRING_MARKER = "'"
STRING = r'"((?:[^"\\]++|\\.)*+"?)'
INTEGER = r"-?(?:0|[1-9][0-9]*+)"
NUMBER = INTEGER + r"(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}
# The parser's limit of 50,000 UTF-16 code units per field name isn't configurable, so longer names are truncated.
MAX_NAME_LENGTH = 24_000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
OVERLONG_NAME = rf'("{STRING_MARKER}(?<!\\..){_CHARACTER}{{{MAX_NAME_LENGTH}}}+){_CHARACTER}++(?="\s*+:)'
_UNESCAPED_TEXT = r'[^"\\\x00-\x1f]*+'


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so that it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _parse_as_array(line: Column, sentinel: str, element_type: str) -> Column:
    marked = F.regexp_replace(line, STRING, f'"{STRING_MARKER}$1')
    truncated = F.when(
        F.octet_length(line) > MAX_NAME_LENGTH,
        F.regexp_replace(marked, OVERLONG_NAME, "$1"),
    )
    document = F.concat(
        F.lit('{"items":['), truncated.otherwise(marked), F.lit(f",{sentinel}]}}")
    )
    return F.from_json(
        document, f"items array<{element_type}>, broken string", STRICT_OPTIONS
    )


def _is_valid_pair(parsed: Column) -> Column:
    return parsed["broken"].isNull() & (F.size(parsed["items"]) == 2)


def _strip_marker(text: Column) -> Column:
    return F.substr(text, F.lit(2))


def _parse_object(
    line: Column, build_result: Callable[[Column, Column], Column]
) -> Column:
    """Apply `build_result` to the field names and marked values. Return null unless the line is one JSON object."""

    def build_if_valid(parsed: Column) -> Column:
        fields = F.get(parsed["items"], 0)
        sentinel = F.get(parsed["items"], 1)
        is_valid = (
            _is_valid_pair(parsed) & fields.isNotNull() & sentinel["end"].isNotNull()
        )
        return F.when(
            is_valid,
            build_result(
                F.transform(F.map_keys(fields), _strip_marker), F.map_values(fields)
            ),
        )

    return _let(
        _parse_as_array(line, '{"end":0}', "map<string,string>"), build_if_valid
    )


def _fields_struct(names: Column, values: Column) -> Column:
    return F.struct(names.alias("names"), values.alias("values"))


def parse_object_fields(line: Column) -> Column:
    """Parse a line into canonical `names` and marked `values`, or null if it isn't exactly one JSON object."""
    return _parse_object(
        line,
        lambda names, values: _fields_struct(
            F.transform(names, canonical_field), values
        ),
    )


def parse_raw_field_names(line: Column) -> Column:
    """Return the same field names as `parse_object_fields`, but with their original case and whitespace."""
    return _parse_object(line, lambda names, _: names)


def _build_flat_object_pattern(names: Sequence[str]) -> str:
    """Build a regex for a flat object without escapes: any subset of `names` in order, then a few extra fields.

    Each expected field has one capture group for a string and one for a number. The `brace` group signals a match.
    """
    # The integer -0 falls back to the JSON parser, which normalises it to 0.
    number = r"(?!-0[,}])" + NUMBER
    field_end = r'(?:, ?(?=")|(?=\}))'
    expected_fields = "".join(
        rf'(?:" *+(?i:{re.escape(name)}) *+": ?(?:("{_UNESCAPED_TEXT})"|({number})|null){field_end})?+'
        for name in names
    )
    extra_name = rf'"(?!(?i:{"|".join(map(re.escape, names))})")(?<other>\w{{1,{MAX_NAME_LENGTH}}}+)"'
    unique_name = rf'{extra_name}(?!(?is:.*"\k<other>"))'
    extra_field = (
        rf'{unique_name}: ?(?:"{_UNESCAPED_TEXT}"|{NUMBER}|true|false|null){field_end}'
    )
    return rf"\{{{expected_fields}(?:{extra_field}){{0,8}}+(?<brace>\}})\r?\z"


def parse_expected_fields(line: Column, names: Sequence[str]) -> Column:
    """Parse a line like `parse_object_fields`, for callers that need only the given canonical names.

    Other fields may be omitted, but never in a way that hides a name collision.
    """
    replacement = (
        "".join(f"${2 * i + 1}${2 * i + 2}\n" for i in range(len(names))) + "${brace}"
    )
    delimited = F.regexp_replace(
        line, rf"\A(?:{_build_flat_object_pattern(names)}|(?s:.*))", replacement
    )

    def build_fields(values: Column) -> Column:
        fast_path_fields = _fields_struct(
            F.lit(list(names)), F.slice(values, 1, len(names))
        )
        return F.when(F.get(values, len(names)) == "}", fast_path_fields).otherwise(
            parse_object_fields(line)
        )

    return _let(
        F.split(F.replace(delimited, F.lit('"'), F.lit(STRING_MARKER)), "\n"),
        build_fields,
    )


def to_line_shape(line: Column) -> Column:
    """Replace simple values with fixed placeholders, preserving the line's validity, field names and types."""
    placeholders = {
        f'"{_UNESCAPED_TEXT}"': '""',
        r"-?[1-9][0-9]{0,17}+": "0",
        INTEGER + r"\.[0-9]++": "0.5",
    }
    for pattern, placeholder in placeholders.items():
        # In valid JSON, a quote that follows a letter or digit always closes a string.
        line = F.regexp_replace(
            line, rf'":(?<=\w":|\w ":) ?{pattern}(?=[,}}])', f'":{placeholder}'
        )
    return line


def is_single_json_value(line: Column) -> Column:
    """Check whether a line is exactly one JSON value of any type."""
    parsed = _parse_as_array(line, '"end"', "string")
    return _is_valid_pair(parsed) & F.get(parsed["items"], 1).eqNullSafe("end")


def _is_number(value: Column) -> Column:
    return F.ascii(value).between(ord("-"), ord("9"))


def _is_integer(value: Column) -> Column:
    return value.rlike(rf"\A{INTEGER}\z")


def _extract_quoted_number(value: Column, pattern: str) -> Column:
    return F.when(
        value.rlike(rf"\A{STRING_MARKER} *+{pattern} *+\z"),
        F.trim(_strip_marker(value)),
    )


def _as_string(value: Column) -> Column:
    return F.when(value.startswith(STRING_MARKER), _strip_marker(value)).when(
        _is_integer(value), value
    )


def _as_bigint(value: Column) -> Column:
    return (
        F.when(_is_integer(value), value)
        .otherwise(_extract_quoted_number(value, INTEGER))
        .try_cast("bigint")
    )


def _as_double(value: Column) -> Column:
    number = (
        F.when(_is_number(value), value)
        .otherwise(_extract_quoted_number(value, NUMBER))
        .try_cast("double")
    )
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def cast_value(value: Column, data_type: DataType) -> Column:
    """Cast a marked value to string, bigint or double, returning null if it can't be cast losslessly.

    Integers are accepted as strings. Numbers may be quoted, with optional surrounding spaces.
    """
    return {"string": _as_string, "bigint": _as_bigint, "double": _as_double}[
        data_type.simpleString()
    ](value)


def cast_to_inferred_type(value: Column, type_name: str) -> Column:
    """Cast a marked value to the common `value_type` of its field. Non-scalar types are returned as JSON text."""
    if type_name in ("bigint", "double", "boolean"):
        return value.try_cast(type_name)
    json_text = F.regexp_replace(
        value, STRING.replace('"', f'"{STRING_MARKER}', 1), '"$1'
    )
    return F.when(value.startswith(STRING_MARKER), _strip_marker(value)).otherwise(
        json_text
    )


def value_type(value: Column) -> Column:
    """Infer a marked value's type: 'string', 'struct', 'array', 'boolean', 'bigint' or 'double'. Nulls stay null."""
    return (
        F.when(value.startswith(STRING_MARKER), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(
            F.when(_is_integer(value), value).try_cast("bigint").isNotNull(), "bigint"
        )
        .when(value.isNotNull(), "double")
    )
