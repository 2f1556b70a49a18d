"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.session import configured
from stridelake.sources.scratch import (
    scratch_path,
    temporary_scratch,
    write_and_read_back,
)


def _materialise_at(path: str, df: DataFrame) -> DataFrame:
    with configured(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return write_and_read_back(path, df)


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to scratch storage and read it back, cleaning up the shuffle files, which are no longer needed."""
    return _materialise_at(scratch_path(df.sparkSession, purpose), df)


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Eagerly materialise an operator's small result so that its large intermediate tables can be deleted."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_path(df.sparkSession, "result")
        with temporary_scratch():
            return _materialise_at(path, operator(df, *args, **kwargs))

    return wrapper


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the largest `n`. Tied rows are either all included or all excluded.

    Sorting would send `limit` rows from every partition to a single node; a histogram of `n` is far smaller.
    """
    histogram = (
        counts.groupBy("n").count().orderBy(F.desc("n")).limit(limit + 1).collect()
    )
    cumulative_rows = 0
    for n, n_rows in histogram:
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return counts.filter(F.col("n") > n)
    return counts


def identity_columns() -> tuple[Column, Column]:
    """Return `doc_id` and `text_hash`, which together identify a document even if ids are null or duplicated."""
    return F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(
        F.col("text").cast("string")
    ).alias("text_hash")


def document_key(doc_id: Column, text_hash: Column) -> Column:
    """Combine the `identity_columns` into a struct join key that sorts by id, nulls last."""
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return the `document` key and the input columns, nested in `row` to avoid collisions with operator columns."""
    return docs.select(
        document_key(*identity_columns()).alias("document"), F.struct("*").alias("row")
    )
