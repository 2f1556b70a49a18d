"""Tests for word tokenization, word hashing and shared operator helpers."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm import groups
from stridelake.llm.arrays import from_blobs, iter_batch_slices, to_blobs
from stridelake.llm.frames import select_most_frequent
from stridelake.llm.tasks import decode_texts, preaggregate_counts
from stridelake.llm.words import TokenizedTexts
from tests.compare import assert_rows, collect_rows
from tests.tables import create_df

TEXTS_STRATEGY = st.lists(st.text("aAbBéÉ1 .\t\n\x0b\x00 ́😀", max_size=12), max_size=5)


def group_words_by_text(tokenized):
    words = tokenized.spelled(np.arange(len(tokenized.hashes)))
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )
    return [
        words[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_and_hashes_consistently(texts):
    ascii_lower = [
        re.sub("[A-Z]", lambda match: match[0].lower(), text) for text in texts
    ]
    assert group_words_by_text(TokenizedTexts.between_spaces(texts)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in ascii_lower
    ]
    assert group_words_by_text(TokenizedTexts.of_letters(texts)) == [
        regex.findall(r"[\p{L}\p{M}]+", text.lower()) for text in texts
    ]


def test_each_ideograph_is_a_word():
    tokenized = TokenizedTexts.of_letters_and_digits(["字", "中文abc1字", "z"])
    assert group_words_by_text(tokenized) == [["字"], ["中", "文", "abc1", "字"], ["z"]]
    assert (tokenized.span(1, 2, 3), tokenized.span(2, 5, 5)) == ([1, 6], [0, 1])


def test_character_ngrams_include_word_boundaries():
    ngrams, ngram_counts = TokenizedTexts.of_letters(["abc, xabc a"]).character_grams(
        np.arange(3), 4
    )
    assert ngram_counts.tolist() == [2, 3, 0]
    assert ngrams[1] == ngrams[4] and len(set(ngrams)) == 4


def test_invalid_utf8_bytes_are_replaced():
    assert decode_texts(pa.array([b"a\xff", None]).view(pa.string())) == ["a�", ""]


def test_sliced_blobs_round_trip():
    values, offsets = from_blobs(
        to_blobs(np.arange(6, dtype="<u2"), np.array([0, 1, 1, 4, 6]))[1:3], "<u2"
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_oversized_item_gets_its_own_batch():
    assert list(iter_batch_slices([2, 2, 9, 1, 3, 1], 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_preaggregation_preserves_totals_when_flushed_early():
    batches = list(
        preaggregate_counts(
            [pa.table({"key": ["a", "b", "a"], "n": [1, 2, 3]})] * 3, max_rows=5
        )
    )
    assert [dict(zip(*batch.to_pydict().values())) for batch in batches] == [
        {"a": 8, "b": 4},
        {"a": 4, "b": 2},
    ]


def test_select_most_frequent_never_exceeds_limit(spark):
    counts_df = create_df(spark, "n bigint", [(9,), (5,), (5,), (1,)])
    assert_rows(select_most_frequent(counts_df, 2), [(9,)])
    assert_rows(select_most_frequent(counts_df, 3), [(9,), (5,), (5,)])


@pytest.mark.parametrize("links_per_task", [1_000, 0])
def test_connected_components_match_in_single_task_and_distributed_modes(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(groups, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(0).sample(range(12), 12)
    edges_df = create_df(
        spark, "left bigint, right bigint", [*zip(chain, chain[1:]), (20, 21), (21, 20)]
    )
    nodes_by_component = {}
    for node, component in collect_rows(groups.find_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(12)),
        [20, 21],
    ]
