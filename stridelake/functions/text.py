"""Normalisation of keys and column names for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that `str.strip` removes; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def normalised(key: Column | str) -> Column:
    """Trim and lowercase an email or serial number. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(key))


def is_non_empty(column: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def canonical_name(name: str) -> str:
    """Lowercase a column name and strip all leading and trailing whitespace."""
    return name.strip().lower()


def canonical_field(name: Column) -> Column:
    """Apply the `canonical_name` normalisation to a column of names, such as JSON field names."""
    return F.lower(F.btrim(name, F.lit(WHITE_SPACE)))
