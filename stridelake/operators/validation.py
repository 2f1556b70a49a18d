"""Row-level validation with named checks. A check that evaluates to null counts as a failure."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_valid_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return the rows that pass all checks. Checks are applied as plain filters to allow predicate pushdown."""
    return df.filter(reduce(and_, checks.values()))


def filter_invalid_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return the rows that fail any check, with the name of the first failed check in `reason`."""
    reason = F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())
