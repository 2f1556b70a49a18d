"""Model persistence. Models are stored as small lake tables, so they are versioned and read like any other table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stridelake.operators.columns import literal_rows
from stridelake.sources.lake import Lake
from stridelake.sources.tables import Table


def model_table(lake: Lake, name: str) -> Table:
    return lake.table(f"models/{name}")


def store_model(
    lake: Lake, name: str, rows: Sequence[tuple], schema: str, **metadata
) -> DataFrame:
    """Write a model's small parameter table as a single file and return the stored rows."""
    return model_table(lake, name).replace(
        literal_rows(lake.spark, rows, schema), **metadata
    )
