"""Compute TF-IDF weights for word shingles, using corpus-wide document frequencies.

A corpus has about as many distinct shingles as words, far too many for one row each, so they are shuffled as blobs:

1. Each task splits its documents into blocks. Each block pre-aggregates its shingle counts and hash-partitions
   them into buckets, so even a shingle that occurs in every document is shuffled only once per block.
2. Each bucket sums the counts and reports to each block which of its shingles occur in multiple documents.
3. Each block joins the responses with its inverted index (`layout`), which maps shingles to documents.

Shingles unique to one document can never match, so only their total weight is kept.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    sizes_to_bounds,
    from_blobs,
    sizes_to_segment_ids,
    segment_sums,
    concat_ranges,
    run_bounds,
    mix_bits,
    to_blobs,
)
from stridelake.llm.frames import identity_columns
from stridelake.llm.tasks import (
    ROW_BYTES,
    rechunk_batches,
    decode_texts,
    map_batches,
    map_groups,
)
from stridelake.llm.words import TokenizedTexts
from stridelake.operators.sizes import shuffle_partitions

SHINGLE_TYPE = np.dtype("<u8")
WEIGHT_TYPE = np.dtype("<f4")
# Small enough that a document's index within a block fits in 16 bits.
BLOCK_BYTES = 2**16 * ROW_BYTES
TEXT_BYTES_PER_BUCKET = 12 * 2**20

# The bucket ID stands in for the upper bits of a hash, so only the lower six bytes are shuffled.
_KEY_BYTES = 6
_COUNT_DTYPE = np.dtype("<u4")
_MESSAGE_SCHEMA = "block bigint, bucket bigint, keys binary, counts binary, shared binary, layout binary"


@dataclass(frozen=True)
class _BlockIndex:
    """A block's documents and inverted index: postings and term frequencies per distinct shingle, in hash order."""

    documents: pa.RecordBatch
    fingerprints: np.ndarray
    n_shingles: np.ndarray
    n_owners: np.ndarray
    owners: np.ndarray
    repeats: np.ndarray


def _hash_shingles(
    chunk: pa.RecordBatch, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text. A short or wordless text counts as one shingle."""
    words = TokenizedTexts.of_letters_and_digits(decode_texts(chunk["text"]))
    lengths = np.diff(words.bounds)
    sizes = np.maximum(lengths - n_words + 1, 1)
    hashes = np.append(words.word_grams(n_words), np.uint64(0))[
        concat_ranges(words.bounds[:-1], sizes)
    ]
    short_rows = np.flatnonzero(lengths < n_words)
    positional_hashes = words.hashes[
        concat_ranges(words.bounds[short_rows], lengths[short_rows])
    ] + concat_ranges(0, lengths[short_rows]).view(np.uint64)
    combined_hashes = segment_sums(
        mix_bits(positional_hashes), sizes_to_bounds(lengths[short_rows]), np.uint64
    )
    text_hashes = chunk["text_hash"].to_numpy().view(np.uint64)[short_rows]
    hashes[sizes_to_bounds(sizes)[short_rows]] = np.where(
        lengths[short_rows] > 0, combined_hashes, text_hashes
    )
    return hashes, sizes


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _encode_keys(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_blobs(
        hashes.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel(),
        bounds * _KEY_BYTES,
    )


def _decode_keys(keys: pa.ChunkedArray) -> np.ndarray:
    key_bytes, _ = from_blobs(keys, np.uint8)
    return (
        np.pad(key_bytes.reshape(-1, _KEY_BYTES), ((0, 0), (0, 8 - _KEY_BYTES)))
        .view(SHINGLE_TYPE)
        .ravel()
    )


def _build_messages(
    block_ids: Iterable[int], bucket_ids: Iterable[int], **payloads: pa.Array
) -> pa.Table:
    columns = {
        "block": pa.array(block_ids, pa.int64()),
        "bucket": pa.array(bucket_ids, pa.int64()),
    }
    nulls = pa.nulls(len(columns["block"]), pa.binary())
    return pa.table(
        columns
        | {
            name: payloads.get(name, nulls)
            for name in ("keys", "counts", "shared", "layout")
        }
    )


def _index_block(block: pa.RecordBatch, n_words: int) -> tuple[np.ndarray, _BlockIndex]:
    hashes, sizes = map(
        np.concatenate,
        zip(*(_hash_shingles(chunk, n_words) for chunk in rechunk_batches([block]))),
    )
    fingerprints = segment_sums(hashes, sizes_to_bounds(sizes), np.uint64).view(
        np.int64
    )
    order = np.argsort(hashes)
    hash_bounds = run_bounds(hashes[order])
    postings = np.sort(
        sizes_to_segment_ids(np.diff(hash_bounds)) << 16
        | sizes_to_segment_ids(sizes).astype(np.uint16)[order]
    )
    posting_bounds = run_bounds(postings)
    postings = postings[posting_bounds[:-1]]
    index = _BlockIndex(
        documents=pa.concat_batches([block.select(["doc_id", "text_hash"])]),
        fingerprints=fingerprints,
        n_shingles=sizes,
        n_owners=_downcast_counts(np.diff(run_bounds(postings >> 16))),
        owners=postings.astype(np.uint16),
        repeats=_downcast_counts(np.diff(posting_bounds)),
    )
    return hashes[order[hash_bounds[:-1]]], index


def _emit_frequency_requests(
    batches: Iterable[pa.RecordBatch], n_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for block_id, block in enumerate(
        rechunk_batches(batches, BLOCK_BYTES),
        start=TaskContext.get().partitionId() << 32,
    ):
        distinct_hashes, index = _index_block(block, n_words)
        bucket_ids = ((distinct_hashes >> 32) * np.uint64(n_buckets) >> 32).view(
            np.int64
        )
        bounds = run_bounds(bucket_ids)
        keys = _encode_keys(distinct_hashes, bounds)
        counts = to_blobs(index.n_owners.astype(_COUNT_DTYPE), bounds)
        yield from _build_messages(
            [block_id] * len(keys), bucket_ids[bounds[:-1]], keys=keys, counts=counts
        ).to_batches()
        # Pass the index through the shuffle in its own bucket to avoid reading and sorting the texts again.
        yield from _build_messages(
            [block_id], [-1 - block_id], layout=pa.array([pickle.dumps(index)])
        ).to_batches()


def _aggregate_bucket_frequencies(bucket: pa.Table) -> pa.Table:
    if not bucket["layout"].null_count:
        return bucket
    keys, (counts, bounds) = _decode_keys(bucket["keys"]), from_blobs(
        bucket["counts"], _COUNT_DTYPE
    )
    key_codes, _ = pd.factorize(keys)
    doc_freqs = (
        np.bincount(key_codes, counts)
        .clip(max=np.iinfo(_COUNT_DTYPE).max)
        .astype(_COUNT_DTYPE)[key_codes]
    )
    is_shared = doc_freqs > 1
    shared_bounds = sizes_to_bounds(segment_sums(is_shared, bounds, np.int64))
    return _build_messages(
        bucket["block"].to_numpy(),
        bucket["bucket"].to_numpy(),
        keys=_encode_keys(keys[is_shared], shared_bounds),
        counts=to_blobs(doc_freqs[is_shared], shared_bounds),
        shared=to_blobs(is_shared, bounds),
    )


def _compute_block_weights(block: pa.Table, n_docs: int, min_shared: float) -> pa.Table:
    block = block.sort_by("bucket")
    index = pickle.loads(block["layout"][0].as_py())
    responses = block[1:]
    shared_indices = np.flatnonzero(from_blobs(responses["shared"], bool)[0])
    posting_counts = index.n_owners[shared_indices].astype(np.int64)
    postings = concat_ranges(
        sizes_to_bounds(index.n_owners)[shared_indices], posting_counts
    )
    order = np.argsort(index.owners[postings], kind="stable")
    postings = postings[order]
    shingle_indices = sizes_to_segment_ids(posting_counts)[order]
    doc_indices = index.owners[postings]
    term_freqs = index.repeats[postings]
    sizes = np.bincount(doc_indices, minlength=len(index.documents))

    weights = (
        term_freqs
        * inverse_document_frequency(
            from_blobs(responses["counts"], _COUNT_DTYPE)[0], n_docs
        )[shingle_indices]
    )
    shared_weight = segment_sums(weights, sizes_to_bounds(sizes))
    total_weight = shared_weight + (
        index.n_shingles - segment_sums(term_freqs, sizes_to_bounds(sizes))
    ) * inverse_document_frequency(1, n_docs)
    is_candidate = shared_weight >= min_shared * total_weight
    bounds = sizes_to_bounds(sizes * is_candidate)
    return pa.table(
        {
            "doc_id": index.documents["doc_id"],
            "text_hash": index.documents["text_hash"],
            "fingerprint": index.fingerprints,
            "n_shingles": index.n_shingles,
            "weight": total_weight,
            "shared_weight": shared_weight,
            "shingles": to_blobs(
                _decode_keys(responses["keys"])[
                    shingle_indices[is_candidate[doc_indices]]
                ],
                bounds,
            ),
            "weights": to_blobs(
                weights[is_candidate[doc_indices]].astype(WEIGHT_TYPE), bounds
            ),
        }
    )


def inverse_document_frequency(doc_freq: np.ndarray | int, n_docs: int) -> np.ndarray:
    """Return the smoothed inverse document frequency, using the corpus size as the logarithm base.

    The result ranges from 1 to 2 for any corpus size. An unbounded IDF would give heavily duplicated text so little
    weight relative to a few edited words that the largest near-duplicate clusters would be the hardest to detect.
    """
    return 1 + np.log((n_docs + 1) / (doc_freq + 1.0)) / np.log(n_docs + 1)


def compute_shingle_weights(
    docs: DataFrame, n_words: int, min_shared: float
) -> DataFrame:
    """Return one row per document with `doc_id`, `text_hash`, shingle `fingerprint`, `n_shingles` and total `weight`.

    `shared_weight` is the weight of shingles that also occur in other rows. If its fraction of the total is at least
    `min_shared`, those shingles are packed into the `shingles` and `weights` blobs; otherwise the blobs are empty.
    """
    texts_df = docs.select(*identity_columns(), F.col("text").cast("string"))
    n_docs, n_bytes = texts_df.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_buckets = max(
        math.ceil((n_docs + (n_bytes or 0)) / TEXT_BYTES_PER_BUCKET),
        4 * shuffle_partitions(docs),
    )
    # Sort so that a retried task builds the same blocks and stays consistent with shuffle output already read.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text_hash")
    requests_df = map_batches(
        sorted_df,
        partial(_emit_frequency_requests, n_words=n_words, n_buckets=n_buckets),
        _MESSAGE_SCHEMA,
    )
    return map_groups(
        map_groups(
            requests_df, ["bucket"], _aggregate_bucket_frequencies, _MESSAGE_SCHEMA
        ),
        ["block"],
        partial(_compute_block_weights, n_docs=n_docs, min_shared=min_shared),
        "doc_id bigint, text_hash bigint, fingerprint bigint, n_shingles bigint, "
        "weight double, shared_weight double, shingles binary, weights binary",
    )
