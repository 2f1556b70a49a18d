"""Detection of documents that contain all or part of a benchmark item, as an exact or near match.

Items are indexed (see `edit_search`) in blocks of bounded size. Each block's index is broadcast and matched in
one pass over the documents, so the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.edit_search import ItemIndex, SearchSettings
from stridelake.llm.frames import materialise
from stridelake.llm.tasks import ROW_BYTES, decode_texts, apply_text_udf

BLOCK_BYTES = 2**20

_MATCHES_SCHEMA = "array<struct<item_id bigint, whole boolean, edits bigint, start bigint, end bigint>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "whole": pa.bool_(),
        "edits": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def _iter_item_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    ).filter("text IS NOT NULL")
    unique_items = materialise(
        items.groupBy("text").agg(F.min("item_id").alias("item_id")), "items"
    )
    n_blocks = math.ceil(
        (unique_items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0)
        / BLOCK_BYTES
    )
    for block_id in range(n_blocks):
        yield unique_items.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block_id
        ).toArrow().sort_by("text")


def _find_matches(docs: DataFrame, items: pa.Table, settings: SearchSettings) -> Column:
    index = ItemIndex(decode_texts(items["text"]), settings)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (items["item_id"].to_pylist(), index)
    )

    def search(texts: list[str]) -> pa.Array:
        item_ids, index = broadcast_index.value
        matches = [[] for _ in texts]
        for match in index.search(texts):
            matches[match.text].append(
                (item_ids[match.item], match.whole, match.edits, match.start, match.end)
            )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    return apply_text_udf(docs, search, _MATCHES_SCHEMA, text="row.text")


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings
) -> DataFrame:
    df = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for block_id, items in enumerate(_iter_item_blocks(benchmark)):
        # Materialise between blocks so that no task holds more than one index.
        df = materialise(df, "searched") if block_id else df
        df = df.withColumn(
            "matches", F.concat("matches", _find_matches(df, items, settings))
        )
    return df


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Add `contaminated` and `matches` columns to `docs`, replacing any existing columns with those names.

    `matches` lists each `benchmark` item (item_id, text) found anywhere in the document's `text`, sorted by `item_id`.
    Each entry has `whole` (full item or excerpt), `edits` (word-level edit distance), and `start` and `end`
    (zero-based code point offsets).

    Null or empty documents have no matches, and items that are null or contain no words never match. Items are
    deduplicated by text, keeping the smallest id; see `SearchSettings` for how short items are handled. Each row is
    evaluated on its own text, regardless of its id. An empty benchmark flags no documents.
    """
    row = (
        F.col("row")
        .withField("contaminated", F.size("matches") > 0)
        .withField("matches", F.sort_array("matches"))
    )
    return (
        _search_documents(docs, benchmark, settings)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving the rest unchanged."""
    return (
        _search_documents(docs, benchmark, settings)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )
