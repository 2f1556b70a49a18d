"""Pack tokenized documents into as few training sequences as possible, without splitting documents that fit.

`split_into_pieces` tokenizes, `place_pieces` assigns each piece a sequence and an offset, and
`assemble_sequences` concatenates the token ids. The planner only receives a histogram of lengths. Pieces of each
length are then ranked across the cluster, and a piece's rank determines its slot in the plan.
Token ids are stored as binary: little-endian unsigned 32-bit integers, readable with `numpy.frombuffer(ids, "<u4")`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    sizes_to_bounds,
    sizes_to_segment_ids,
    concat_ranges,
    to_blobs,
)
from stridelake.llm.frames import materialise
from stridelake.llm.packing_plan import Pattern, plan_packing
from stridelake.llm.tasks import (
    make_arrow_udf,
    rechunk_batches,
    decode_texts,
    map_batches,
)
from stridelake.llm.tokenizing import ENCODING_CHUNK_BYTES, broadcast_encoder
from stridelake.operators.sizes import shuffle_partitions


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row's `text`, append `end_id` and split the result into pieces.

    Returns `doc_id`, `piece`, `start` (the offset in the document), `length` and `ids`.
    Only documents longer than `capacity` tokens are split, and all their pieces except the first are full. Null or
    empty text yields one piece containing only `end_id`. Every row is treated as a document, even with a null or
    duplicate `doc_id`. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, ENCODING_CHUNK_BYTES):
            ids, bounds = encoder.value.encode(decode_texts(chunk["text"]), end_id)
            n_tokens = np.diff(bounds)
            n_pieces = -(-n_tokens // capacity)
            doc_index = sizes_to_segment_ids(n_pieces)
            piece_index = concat_ranges(0, n_pieces)
            end = (
                n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_blobs(ids, sizes_to_bounds(end - start)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class _Slots:
    """Run-length encoded slots of a plan. Each run is one offset in consecutive sequences with the same pattern."""

    def __init__(self, patterns: list[Pattern]):
        runs, first_sequence = [], 0
        for lengths, n_sequences in patterns:
            runs += [
                (length, first_sequence, offset, n_sequences)
                for length, offset in zip(lengths, sizes_to_bounds(lengths))
            ]
            first_sequence += n_sequences
        self._lengths, self._sequences, self._offsets, sizes = (
            np.array(sorted(runs), np.int64).reshape(-1, 4).T
        )
        self._bounds = sizes_to_bounds(sizes)

    def find(self, lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        """Look up each piece's sequence id and offset from its rank among pieces of the same length."""
        slots = (
            self._bounds[np.searchsorted(self._lengths, lengths.to_numpy())]
            + ranks.to_numpy()
        )
        runs = np.searchsorted(self._bounds, slots, "right") - 1
        sequences = self._sequences[runs] + slots - self._bounds[runs]
        return pa.StructArray.from_arrays(
            [sequences, self._offsets[runs]], ["sequence_id", "offset"]
        )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, n_pieces in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{n_pieces} pieces have no length from 1 to {capacity}")
        counts[length] = n_pieces
    return counts


def _with_rank(pieces: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length, salting the window because lengths can be heavily skewed."""
    salted = pieces.withColumn(
        "share", F.pmod(F.xxhash64("row"), F.lit(shuffle_partitions(pieces)))
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", n_preceding.alias("earlier"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "share").orderBy("row")) - 1
    )
    ranked = salted.withColumn("in_share", rank_in_bucket).join(
        bucket_offsets, ["length", "share"]
    )
    return ranked.withColumn("rank", F.col("earlier") + F.col("in_share"))


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`, overwriting those columns if present.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most `capacity` tokens.
    Pieces of equal length are interchangeable, and duplicate rows each get their own slot.
    Empty input returns an empty DataFrame.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("bigint")
    row_id = F.monotonically_increasing_id().alias("row")
    materialised = materialise(
        unassigned.select(F.struct("*").alias("piece"), length, row_id), "pieces"
    )
    slots = _Slots(plan_packing(_compute_length_histogram(materialised, capacity)))
    find_slot_udf = make_arrow_udf(
        pieces.sparkSession, slots.find, "sequence_id bigint, offset bigint"
    )
    return (
        _with_rank(materialised)
        .select("piece", find_slot_udf("length", "rank").alias("slot"))
        .select("piece.*", "slot.*")
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `ids`, and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
