"""Store token IDs as Parquet list columns, laid out so that a loader reads only what it needs.

A token directory contains two tables. `documents` has one file per shard, sorted by ascending `doc_id`
within and across files. Small row groups and pages, with page indexes, enable data skipping for filters
on `doc_id` or token position, and lengths can be read without scanning the IDs.
`shards` stores each shard's global token offset, which is not known to the tasks at write time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.llm.arrays import to_lists
from stridelake.llm.tasks import rechunk_batches, decode_texts, map_batches
from stridelake.llm.tokenizing import ENCODING_CHUNK_BYTES, broadcast_encoder
from stridelake.operators.sizes import estimated_bytes, shuffle_partitions

# Limits the size of the shards table, which is prefix-summed in a single task and broadcast.
MAX_SHARDS = 1_000_000
INPUT_BYTES_PER_SHARD = 256 * 2**20

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet sizing and encoding options. `id_encoding` is 'dictionary' or 'delta'; other columns are delta-encoded."""

    id_encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.id_encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"id_encoding must be 'dictionary' or 'delta', not {self.id_encoding!r}"
            )
        return {
            "compression": self.compression,
            # Version 2 pages delta-encode integers wherever dictionary encoding is not used.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary by orders of magnitude, so the writer must check its buffer sizes often.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def _estimate_shard_count(docs: DataFrame) -> int:
    size_based_count = math.ceil(estimated_bytes(docs) / INPUT_BYTES_PER_SHARD)
    # Spark vastly overestimates the size of DataFrames that are not backed by files.
    return max(
        size_based_count if size_based_count <= MAX_SHARDS else 0,
        shuffle_partitions(docs),
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize the full `text` of every row, append `end_id`, and write a new token directory at `path`.

    Null or empty text yields only `end_id`. Null document IDs sort first. Rows with a duplicate `doc_id` are all
    written, ordered by text hash. Empty input produces an empty dataset. Other columns are ignored.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        token_offset = 0
        for chunk in rechunk_batches(batches, ENCODING_CHUNK_BYTES):
            ids, bounds = encoder.value.encode(decode_texts(chunk["text"]), end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), shard, np.int32),
                    "shard_offset": token_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_lists(ids.view(np.int32), bounds),
                }
            )
            token_offset += len(ids)

    # Sort before tokenizing, so that the extra sampling pass for range partitioning is only a scan.
    # The input partition ID is the last sort key, so that even identical rows can be spread across shards.
    texts_df = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    keyed_df = texts_df.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = ["doc_id", "content", "origin"]
    partitioned_df = keyed_df.repartitionByRange(
        min(shards or _estimate_shard_count(docs), MAX_SHARDS), *sort_keys
    )
    encoded_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys).select("doc_id", "text"),
        encode_shard,
        _DOCUMENTS_SCHEMA,
    )
    encoded_df.write.options(**options).parquet(f"{path}/documents")

    shard_sizes_df = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_sizes_df.select(
        "shard", shard_start.alias("shard_start"), "shard_tokens"
    ).write.parquet(f"{path}/shards")


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    start = F.col("shard_start") + F.col("shard_offset")
    return documents.join(F.broadcast(shards), "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`."""
    return _with_global_offsets(_read_documents(spark, path), _read_shards(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Like `read_token_files`, but for global token offsets in [`start`, `stop`), with documents trimmed to the range."""
    shards = _read_shards(spark, path)
    shards = shards.filter(
        (F.col("shard_start") < stop)
        & (F.col("shard_start") + F.col("shard_tokens") > start)
    )
    first_shard, last_shard, last_shard_start = shards.agg(
        F.min("shard"), F.max("shard"), F.max("shard_start")
    ).first()
    if first_shard is None or stop <= start:
        return read_token_files(spark, path).limit(0)
    # Filter on the stored columns so that predicate pushdown can use row group statistics and page indexes.
    before_stop = (F.col("shard") < last_shard) | (
        F.col("shard_offset") < stop - last_shard_start
    )
    candidates_df = _with_global_offsets(
        _read_documents(spark, path).filter(
            F.col("shard").between(first_shard, last_shard) & before_stop
        ),
        shards,
    )
    slice_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
    ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    return candidates_df.filter(length > 0).select(
        "doc_id", slice_start.alias("start"), length.alias("n_tokens"), ids.alias("ids")
    )
