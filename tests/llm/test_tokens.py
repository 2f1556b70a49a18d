"""Tests that token IDs match the reference tokenizer and round-trip through token files and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from string import punctuation
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from stridelake.llm import queries, tokenizing
from stridelake.llm.packing import assemble_sequences, split_into_pieces, place_pieces
from stridelake.llm.packing_plan import pack_best_fit, count_sequences, plan_packing
from stridelake.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from stridelake.llm.tokenizing import TextEncoder
from tests.compare import assert_rows, physical_plan, collect_rows
from tests.llm.corpus import (
    ZipfTextGenerator,
    documents,
    edge_case_rows,
    tokenizer_file,
    with_clashing_columns,
)
from tests.tables import create_df

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t.,'!1éÉİΣ中😀  　́\x00\x1c\x85",
    "  ",
    "the",
    "It",
    "'s",
    "<|endoftext|>",
    "<",
    "...",
]


def build_reference_encoder(filename, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(texts, end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.fixture(scope="module", params=[BYTES, WORDS])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=6)
)
def test_fragment_encoding_matches_reference_tokenizer(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_cache_overflow_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_FRAGMENTS", 10)
    for seed in range(3):
        assert_same_ids(*encoders, [ZipfTextGenerator(seed).text(200).title()])


def test_cached_words_are_not_retokenized_next_to_punctuation_or_at_line_start(
    encoders,
):
    tokenizer = encoders[1]
    words = [
        word + suffix
        for word in sorted(set(ZipfTextGenerator().words(2_000)))
        for suffix in ("", "é")
    ]
    encoder = TextEncoder(tokenizer.to_str())
    assert_same_ids(encoder, tokenizer, [f"{word} {word}" for word in words])
    encoder._model = Mock(wraps=tokenizer.model)
    encoder._tokenizer = Mock(wraps=tokenizer)
    assert_same_ids(
        encoder,
        tokenizer,
        [f"{word}! {word}; {word}.\n{word}\n{word}?" for word in words],
    )
    assert (
        encoder._tokenizer.encode.call_count + encoder._model.tokenize.call_count < 10
    )


def test_punctuation_and_newlines_match_reference_despite_hash_collisions(
    encoders, monkeypatch
):
    rng = random.Random(0)
    fragments = [*FRAGMENTS, *punctuation, *"\n\n\n\r×÷ÿßaZ", "<|startoftext|>"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(5_000)]
    assert_same_ids(*encoders, texts)
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 1)
    encoder = TextEncoder(encoders[1].to_str())
    for _ in range(2):
        assert_same_ids(encoder, encoders[1], texts)


def test_texts_are_not_split_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    assert_same_ids(TextEncoder(tokenizer.to_str()), tokenizer, ["one, two. three", ""])


@pytest.mark.parametrize(
    "id_encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_with_configured_layout(
    spark, tmp_path, id_encoding, stored_as
):
    generator = ZipfTextGenerator()
    encode = build_reference_encoder(WORDS, 1)
    path = str(tmp_path / "tokens")
    rows = [
        *((n, generator.text(150)) for n in range(300)),
        (-5, generator.text(50_000)),
        *edge_case_rows(400),
    ]
    layout = TokenFileLayout(
        id_encoding, row_group_bytes=20_000, page_bytes=4_000, page_rows=10
    )
    docs_df = documents(spark, random.Random(0).sample(rows, len(rows)))
    write_token_files(
        docs_df, path, tokenizer_file(WORDS), end_id=1, layout=layout, shards=3
    )

    stored_rows = collect_rows(read_token_files(spark, path).orderBy("start"))
    assert Counter((row[0], *row[3]) for row in stored_rows) == Counter(
        (doc_id, *encode(text)) for doc_id, text in rows
    )
    assert [row[1] for row in stored_rows] == [
        0,
        *accumulate(row[2] for row in stored_rows),
    ][:-1]
    files = [
        pq.ParquetFile(file)
        for file in sorted(Path(path, "documents").glob("*.parquet"))
    ]
    file_doc_ids = [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ]
    assert (
        file_doc_ids
        == [row[0] for row in stored_rows]
        == [None, None, *sorted(n for n, _ in rows if n is not None)]
    )
    ids_metadata = files[1].metadata.row_group(0).column(4)
    assert (
        files[1].num_row_groups > 1
        and stored_as in ids_metadata.encodings
        and ids_metadata.has_column_index
        and ids_metadata.has_offset_index
    )

    corpus = [token for row in stored_rows for token in row[3]]
    for start, stop in [
        (3, 9),
        (len(corpus) - 90_000, len(corpus) - 40),
        (len(corpus), len(corpus) + 5),
    ]:
        actual = collect_rows(
            read_token_range(spark, path, start, stop).orderBy("start")
        )
        assert [token for row in actual for token in row[3]] == corpus[start:stop]
    pruned_plan = physical_plan(
        read_token_files(spark, path).filter("doc_id = 7").drop("ids")
    )
    assert "EqualTo(doc_id,7)" in pruned_plan and "ids:array" not in pruned_plan


def test_empty_input_produces_empty_token_files_and_manifest(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), tokenizer_file(WORDS), end_id=1
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
    assert queries.build_packing_manifest(documents(spark, [])).isEmpty()


def test_sample_document_digests_match_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    encode = build_reference_encoder(WORDS, 1)
    ids = [np.array(encode(text), "<u4") for text in table["text"].to_pylist()]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(
        table["doc_id"].to_pylist(), starts, map(len, ids), map(zlib.crc32, ids)
    )
    assert_rows(queries.token_file_digests(spark, sample_dir), expected)


def count_best_fit_bins(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_packing_plan_uses_each_piece_once_within_capacity(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=25)
    plan = plan_packing(counts)
    assert sorted(
        length for pattern, copies in plan for length in pattern * copies
    ) == sorted(lengths)
    assert all(sum(pattern) <= 24 and copies > 0 for pattern, copies in plan)
    assert (
        count_sequences(plan)
        <= count_sequences(pack_best_fit(counts))
        == count_best_fit_bins(lengths, 24)
    )


@pytest.mark.parametrize("capacity, pattern", [(10, (4, 3, 3)), (19, (7, 4, 4, 4))])
def test_exact_fit_patterns_outperform_best_fit_at_scale(capacity, pattern):
    counts = np.bincount(pattern, minlength=capacity + 1) * 10**12
    assert plan_packing(counts) == [(pattern, 10**12)]
    assert count_sequences(pack_best_fit(counts)) > 10**12


def test_documents_round_trip_through_packed_sequences(spark):
    generator = ZipfTextGenerator()
    encode = build_reference_encoder(BYTES, 2)
    boundary_rows = [(900 + count, " the" * count) for count in (62, 63, 64, 127)]
    rows = [
        *((n, generator.text(n % 40)) for n in range(150)),
        (800, generator.text(20_000)),
        *boundary_rows,
        *edge_case_rows(200),
    ]
    placed_df = place_pieces(
        split_into_pieces(
            documents(spark, rows), tokenizer_file(BYTES), end_id=2, capacity=64
        ),
        64,
    )
    sequences = {
        row[0]: np.frombuffer(row[2], "<u4").tolist()
        for row in collect_rows(assemble_sequences(placed_df))
    }
    actual = Counter(
        (doc_id, piece, start, *sequences[sequence_id][offset : offset + length])
        for doc_id, piece, start, length, sequence_id, offset in collect_rows(
            placed_df.drop("ids")
        )
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = encode(text)
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected.update(
            (doc_id, piece, boundaries[piece], *ids[boundaries[piece] : end])
            for piece, end in enumerate(boundaries[1:])
        )
    assert actual == expected
    n_tokens = sum(map(len, sequences.values()))
    assert (
        n_tokens == sum(len(encode(text)) for _, text in rows)
        and max(map(len, sequences.values())) == 64
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= n_tokens / 64 + 3
    )


def test_duplicate_pieces_get_unique_positions_and_preserve_columns(spark):
    pieces_df = with_clashing_columns(
        spark.range(9_000).select(F.lit(1).alias("offset"))
    ).withColumn("length", F.lit(3))
    placed_df = place_pieces(pieces_df, 10)
    offsets_by_sequence = defaultdict(list)
    for sequence_id, offset in collect_rows(placed_df.select("sequence_id", "offset")):
        offsets_by_sequence[sequence_id].append(offset)
    assert [sorted(offsets) for offsets in offsets_by_sequence.values()] == [
        [0, 3, 6]
    ] * 3_000
    assert set(placed_df.columns) == {*pieces_df.columns, "sequence_id"}


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        place_pieces(create_df(spark, "length int", [(0,), (None,), (9,), (8,)]), 8)
