"""Build SQL that parses a feed into typed records and can be stored as a persistent catalog view.

This mirrors the rules in `stridelake.functions.json_values`, whose Column expressions cannot be stored in a
catalog. Both implementations are tested against the same cases.
"""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType

from stridelake.functions.json_values import (
    INTEGER,
    STRING_MARKER,
    NUMBER,
    OVERLONG_NAME,
    STRICT_OPTIONS,
    STRING,
)
from stridelake.functions.text import WHITE_SPACE
from stridelake.operators.columns import sql_string_literal, quoted


def _typed_field_sql(field: StructField) -> str:
    value = f"get(marked_values, int(array_position(names, {sql_string_literal(field.name)})) - 1)"

    def extract_number_sql(pattern: str) -> str:
        number_regex = sql_string_literal(
            rf"\A(?:{pattern}|{STRING_MARKER} *+{pattern} *+)\z"
        )
        return f"CASE WHEN {value} RLIKE {number_regex} THEN btrim({value}, {sql_string_literal(STRING_MARKER + ' ')}) END"

    integer_regex = sql_string_literal(rf"\A{INTEGER}\z")
    expression = {
        "string": f"CASE WHEN startswith({value}, {sql_string_literal(STRING_MARKER)}) THEN substr({value}, 2) "
        f"WHEN {value} RLIKE {integer_regex} THEN {value} END",
        "bigint": f"try_cast({extract_number_sql(INTEGER)} AS bigint)",
        "double": f"nullif(nullif(try_cast({extract_number_sql(NUMBER)} AS double), double('inf')), double('-inf'))",
    }[field.dataType.simpleString()]
    return f"{expression} AS {quoted(field.name)}"


def build_records_query(path: str, schema: StructType) -> str:
    """Build a query for the valid records under `path`. Files are listed again each time the query runs."""
    marked_json = f"regexp_replace(value, {sql_string_literal(STRING)}, {sql_string_literal(chr(34) + STRING_MARKER + '$1')})"
    document = f"""concat('{{"items":[', regexp_replace({marked_json}, {sql_string_literal(OVERLONG_NAME)}, '$1'), ',{{"end":0}}]}}')"""
    options = ", ".join(
        sql_string_literal(text) for option in STRICT_OPTIONS.items() for text in option
    )
    # Wrap each step in a single-row generator; the optimizer would otherwise inline the expression at every use.
    return f"""
        SELECT {", ".join(map(_typed_field_sql, schema))}
        FROM text.{quoted(path)} WITH ('recursiveFileLookup' = 'true', 'lineSep' = '\\n')
        LATERAL VIEW explode(array(
            from_json({document}, 'items array<map<string,string>>, broken string', map({options})))) AS parsed
        LATERAL VIEW inline(array(struct(
            transform(map_keys(get(parsed.items, 0)), name -> lower(btrim(substr(name, 2), {sql_string_literal(WHITE_SPACE)}))),
            map_values(get(parsed.items, 0))))) AS names, marked_values
        WHERE parsed.broken IS NULL AND array_size(parsed.items) = 2 AND get(parsed.items, 1)['end'] IS NOT NULL
            AND array_size(array_distinct(names)) = array_size(names)
    """
