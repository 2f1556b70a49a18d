"""Helpers for running NumPy code in Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.arrays import byte_lengths, iter_batch_slices
from stridelake.sources.scratch import shared_folder

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, so that a chunk's row count is bounded too.
ROW_BYTES = 128

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed there."""
    context = spark.sparkContext
    # If the package is not a directory, it was imported from an archive that Spark already distributes.
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(
        archive, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            zip_file.write(module, module.relative_to(_PACKAGE_DIR.parent))
    folder = shared_folder(spark)
    name = folder.new_name("library-") + ".zip"
    folder.create_file(name, archive.getvalue())
    context.addPyFile(f"{folder.full_path()}/{name}")
    _contexts_with_package.add(context)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller must choose `keys` that keep group sizes bounded."""
    distribute_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `keys`. Either group may be empty."""
    distribute_package(left.sparkSession)
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(lambda a, b: func(a, b), schema)
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that operates on Arrow arrays. Columns not passed to it stay in the JVM."""
    distribute_package(spark)
    # Marked nondeterministic only to stop the optimizer from evaluating it twice, in a filter and in a projection.
    return F.arrow_udf(
        lambda *columns: func(*columns), return_type
    ).asNondeterministic()


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `max_bytes` in the `text` column. Individual texts are never split."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            byte_lengths(batch["text"]) + ROW_BYTES, max_bytes
        ):
            yield batch[row_slice]


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    text: str = "text",
) -> Column:
    """Compute a column from the `text` column using `func`, which maps a list of texts to one array value per text."""

    def apply_in_chunks(texts):
        return pa.concat_arrays(
            [
                func(decode_texts(chunk["text"]))
                for chunk in rechunk_batches([pa.record_batch({"text": texts})])
            ]
        )

    return make_arrow_udf(docs.sparkSession, apply_in_chunks, return_type)(
        F.col(text).cast("string")
    )


def preaggregate_counts(
    counts: Iterable[pa.Table], max_rows: int = 1_000_000
) -> Iterator[pa.RecordBatch]:
    """Sum column `n`, grouped by all other columns, as a map-side aggregation before the shuffle."""

    def sum_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        keys = [name for name in tables[0].column_names if name != "n"]
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()

    buffer, n_rows = [], 0
    for table in counts:
        buffer.append(table)
        n_rows += len(table)
        if n_rows >= max_rows:
            yield from sum_counts(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield from sum_counts(buffer)
