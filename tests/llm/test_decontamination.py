"""Tests that benchmark items match within the edit distance limit, with no false positives. Items are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm import decontamination
from stridelake.llm.decontamination import drop_contaminated, find_contamination
from stridelake.llm.edit_search import (
    ItemIndex,
    SearchSettings,
    find_closest_passage_end,
)
from tests.compare import assert_rows, physical_plan, collect_rows
from tests.llm.corpus import (
    ZipfTextGenerator,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.tables import create_df

BENCHMARK_ITEM = "Which river flows through the old town of Examplia in spring?"


def reference_edit_distances(item, words):
    """Return the minimum edit distance between `item` and a passage of `words`, for each end position."""
    positions = np.arange(len(words) + 1)
    words = np.array(words)
    distances = np.zeros(len(positions), int)
    for prefix_length, word in enumerate(item, start=1):
        distances = np.concatenate(
            [
                [prefix_length],
                np.minimum(distances[1:] + 1, distances[:-1] + (words != word)),
            ]
        )
        distances = np.minimum.accumulate(distances - positions) + positions
    return distances


def benchmark(spark, rows):
    return with_clashing_columns(create_df(spark, "item_id bigint, text string", rows))


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_edit_distance_matches_reference(item, words):
    distances = reference_edit_distances(item, words)
    assert find_closest_passage_end(item, words) == (
        distances.min(),
        distances.argmin(),
    )


def test_search_meets_recall_target_and_reports_exact_distances():
    generator = ZipfTextGenerator()
    items = [
        generator.text(length)
        for length in (8, 10, 13, 15, 19, 24, 30, 41, 55, 70, 150)
    ]
    edit_rates = (0, 0.1, 0.2, 0.2, 0.3) * 6
    edited_items = [
        generator.edited(item, round(rate * len(item.split())))
        for item in items
        for rate in edit_rates
    ]
    texts = [
        f"{generator.text(n % 30)} {passage} {generator.text(n % 7)}"
        for n, passage in enumerate(edited_items)
    ]
    expected = {}
    for text_index, text in enumerate(texts):
        for item_index, item in enumerate(map(str.split, items)):
            if (edits := reference_edit_distances(item, text.split()).min()) <= len(
                item
            ) // 5:
                expected[text_index, item_index] = edits
    matches = [
        match
        for match in ItemIndex(items, SearchSettings()).search(texts)
        if match.whole
    ]
    actual = {(match.text, match.item): match.edits for match in matches}
    assert (
        actual.items() <= expected.items() and len(actual) >= 0.99 * len(expected) > 200
    )
    assert all(pair in actual for pair, edits in expected.items() if not edits)
    for match in matches:
        passage = texts[match.text][match.start : match.end].split()
        assert (
            reference_edit_distances(items[match.item].split(), passage)[-1]
            == match.edits
        )


def test_partial_match_detects_13_word_overlap_but_not_10():
    generator = ZipfTextGenerator()
    item = generator.words(50)
    index = ItemIndex([" ".join(item)], SearchSettings())
    for length, expected_count in [(13, 38), (10, 0)]:
        texts = [
            " ".join(["some other words", *item[n : n + length], "and more"])
            for n in range(51 - length)
        ]
        assert [match.whole for match in index.search(texts)] == [
            False
        ] * expected_count


def test_matches_do_not_span_documents():
    assert not list(
        ItemIndex([BENCHMARK_ITEM], SearchSettings()).search(
            [BENCHMARK_ITEM[:28], BENCHMARK_ITEM[28:]]
        )
    )


def test_matches_single_word_when_min_words_is_one():
    (match,) = ItemIndex(["needle"], SearchSettings(min_words=1)).search(
        ["hay", "hay Needle hay"]
    )
    assert (match.text, match.start, match.end) == (1, 4, 10)


def test_short_items_require_exact_standalone_match():
    question = "Who first mapped the Examplian coast"
    expected = {
        f"Quiz: {question}? Nobody knows.": question,
        f"We asked {question} then.\n{question.lower()}\nMore": question.lower(),
        f'She wrote. "{question}?" Then she left.': question,
        "BLUE whale!": "BLUE whale",
        " yes ": "yes",
    }
    clean_texts = [
        f"I wonder {question}.",
        f"{question} of late?",
        "Who last mapped the Examplian coast?",
        "Yes. Fine.",
    ]
    texts = [*expected, *clean_texts, "A blue whale", "blue", "whale", ""]
    matches = ItemIndex(
        [f"{question}?", "Blue whale", "Yes", "?!"], SearchSettings()
    ).search(texts)
    assert {
        texts[match.text]: texts[match.text][match.start : match.end]
        for match in matches
    } == expected


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_handles_edge_cases_with_single_or_multiple_benchmark_blocks(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    other_item = ZipfTextGenerator(1).text(20)
    long_text = ZipfTextGenerator(2).text(200_000)
    items_df = benchmark(
        spark,
        [
            (5, BENCHMARK_ITEM),
            (3, BENCHMARK_ITEM),
            (None, other_item),
            (6, None),
            (7, ""),
            (8, "said twice"),
        ],
    )
    contaminated_cases = [
        ((100, f"😀 {BENCHMARK_ITEM.upper()}"), [(3, 0, 2, len(BENCHMARK_ITEM) + 1)]),
        (
            (100, f"{BENCHMARK_ITEM.replace('old', 'new')} {other_item}"),
            [(None, 0, 62, 62 + len(other_item)), (3, 1, 0, len(BENCHMARK_ITEM) - 1)],
        ),
        (
            (None, f"{long_text}\n{BENCHMARK_ITEM} {BENCHMARK_ITEM}"),
            [(3, 0, len(long_text) + 1, len(long_text) + len(BENCHMARK_ITEM))],
        ),
        *((row, [(8, 0, 0, 10)]) for row in edge_case_rows(0)[:2]),
    ]
    clean_rows = [
        (101, long_text),
        (102, BENCHMARK_ITEM[:30]),
        (103, "It was said twice."),
        *edge_case_rows(0)[2:],
    ]
    docs_df = documents(spark, [row for row, _ in contaminated_cases] + clean_rows)
    flagged_df = find_contamination(docs_df, items_df)
    actual = collect_rows(
        flagged_df.select("doc_id", "text", "contaminated", "matches")
    )
    expected = [
        (*row, True, [(item_id, True, *rest) for item_id, *rest in matches])
        for row, matches in contaminated_cases
    ]
    expected += [(*row, False, []) for row in clean_rows]
    assert sorted(
        repr((*row[:3], [tuple(m.values()) for m in row[3]])) for row in actual
    ) == sorted(map(repr, expected))
    assert "Exchange" not in physical_plan(flagged_df)
    assert_rows(
        drop_contaminated(docs_df, items_df), collect_rows(documents(spark, clean_rows))
    )


def test_handles_empty_tables(spark):
    assert_rows(
        find_contamination(
            documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
        ).select("contaminated"),
        [(False,)],
    )
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
