"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.columns import quoted


def prefer_greatest(column: str) -> Column:
    """Return a descending sort key for an integer column, with nulls last."""
    return F.struct(F.isnull(column), F.bitwise_not(column))


def smallest(column: str, nulls_first: bool = False) -> Column:
    """Return an ascending sort key for a column. Strings compare by code point."""
    return F.col(column) if nulls_first else F.struct(F.isnull(column), F.col(column))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key, ranked by `order_by`. Null is treated like any other key value.

    Ties are broken by the smallest values in column order, so neither row order nor task retries change
    the result. Partial aggregation shuffles only one row per key and task, regardless of skew.
    The aggregation sorts by the keys, which is fastest when the first key has high cardinality.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    rank_cols = [sort_key.alias(f"_rank_{i}") for i, sort_key in enumerate(order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        F.min(F.struct(*rank_cols, *value_cols)).alias("_best")
    )
    return deduplicated_df.select(
        [name if name in keys else f"_best.{quoted(name)}" for name in df.columns]
    )
