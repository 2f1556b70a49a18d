"""Queries that run each text operator with its production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id, text),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label). Tokenizer files are loaded from
`tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.decontamination import find_contamination
from stridelake.llm.embedding_dedup import near_duplicate_vectors
from stridelake.llm.html_extraction import extract_main_text
from stridelake.llm.language_id import identify_languages, train_language_id
from stridelake.llm.language_model import score_texts, train_language_model
from stridelake.llm.line_dedup import drop_recurring_lines
from stridelake.llm.minhash_dedup import near_duplicate_classes
from stridelake.llm.packing import split_into_pieces, place_pieces
from stridelake.llm.tasks import make_arrow_udf
from stridelake.llm.token_files import read_token_files, write_token_files
from stridelake.llm.tokenizing import ID_TYPE
from stridelake.llm.toxicity import score_toxicity, train_toxicity
from stridelake.sources.scratch import scratch_path

SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row is in the held-out fold. Rows with a null `doc_id` belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding a fifth of them out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a hidden Markov language model, holding a seventh of them out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(7, 2)
    scores = score_texts(docs, train_language_model(docs.filter(~held_out)))
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    articles = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is the group representative."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing lines whose template recurs across documents."""
    cleaned = drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the class representative."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, holding a third of them out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    predictions = identify_languages(docs, train_language_id(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def _compute_checksums(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.values.to_numpy().view(ID_TYPE)
    return pa.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(id_lists.offsets.to_pylist())
        ],
        pa.int64(),
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, length and checksum."""
    path = scratch_path(spark, "tokens")
    tokenizer_file = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_file, end_id=1
    )
    checksum_udf = make_arrow_udf(spark, _compute_checksums, "bigint")
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum_udf("ids").alias("ids_crc32")
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each piece of `docs`, with a checksum in place of its token ids."""
    pieces = split_into_pieces(
        docs,
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"),
        end_id=2,
        capacity=SEQUENCE_TOKENS,
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing manifest for all documents."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
