"""Helpers for quoting, renaming and adding columns, and for building and unioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stridelake.functions.text import canonical_name


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case all column names. Raise ValueError if the normalised names collide."""
    names = [canonical_name(name) for name in df.columns]
    collisions = [raw for raw, name in zip(df.columns, names) if names.count(name) > 1]
    if collisions:
        raise ValueError(f"Column names differ only in case or padding: {collisions}")
    return df if names == df.columns else df.toDF(*names)


def prefix_columns(df: DataFrame, prefix: str, keep: Collection[str] = ()) -> DataFrame:
    """Prefix all column names except those in `keep`, to avoid collisions in a subsequent join."""
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))


def union_labelled(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a `label_col` column that identifies each row's source."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small single-partition DataFrame. Unlike `createDataFrame`, this needs no Python on the executors."""
    struct_type = StructType.fromDDL(schema)
    records = F.from_json(
        F.lit(json.dumps([dict(zip(struct_type.names, row)) for row in rows])),
        ArrayType(struct_type),
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that predicate pushdown doesn't re-evaluate them in downstream filters.

    Catalyst inlines an ordinary column's expression into every filter that it pushes below the projection.
    It doesn't do that for generator output, so the columns come from a generator that yields exactly one row.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
