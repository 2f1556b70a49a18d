"""Tests that line deduplication drops recurring and templated lines but keeps prose. All test data is synthetic."""

from stridelake.llm import line_dedup
from stridelake.llm.frames import materialise
from stridelake.llm.line_dedup import (
    TemplateSettings,
    drop_boilerplate,
    drop_recurring_lines,
)
from stridelake.session import configured
from tests.cluster import NO_BROADCAST_CONF, shuffle_write_bytes
from tests.compare import assert_rows, physical_plan, collect_rows
from tests.llm.corpus import ZipfTextGenerator, documents, edge_case_rows


def test_drops_templated_lines_and_keeps_other_lines_in_same_leaf(spark):
    prose = ZipfTextGenerator()
    notice = prose.text(70).split()
    texts, expected = [], []
    for n in range(60):
        name = f"user{chr(97 + n % 20)}"
        town = f"town{chr(97 + n // 3)}"
        boilerplate = [
            "All rights reserved.",
            f"Page {n} of {n + 7}",
            f"Posted by {name} from {town} in the main forum",
            f"  Last\tupdated 2024-03-{n:02} by the editors\r",
            " ".join([*notice[:40], name + town, *notice[41:]]),
        ]
        content = [
            prose.text(30),
            "",
            f"Posted by {prose.text(7)}",
            f"{n} {n * 3} {n * 7} total",
        ]
        if n < 9:
            content.append("A line that too few documents have")
        lines = prose.random.sample(boilerplate + content, len(boilerplate + content))
        texts.append("\n".join(lines))
        expected.append(
            (n, "\n".join(line for line in lines if line in content), len(boilerplate))
        )
    cleaned_df = drop_recurring_lines(documents(spark, texts))
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_lines_dropped"),
        [(0, texts[0], 0), *expected[1:]],
    )
    assert not any(
        keyword in physical_plan(cleaned_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_cases_and_skewed_line_without_broadcast(spark, as_on_a_cluster):
    long_line = ZipfTextGenerator().text(100_000)
    repeated_lines = "\n".join(["only here"] * 50)
    unchanged = [
        (1, "Buy now"),
        (2, repeated_lines),
        *[(3, "one document\nthree rows")] * 3,
        *edge_case_rows(10),
    ]
    changed = [
        ((None, "Buy now\nwithout an id"), (None, "without an id")),
        ((4, "Buy now\n" * 20_000 + long_line), (4, long_line)),
    ]
    boilerplate_only = [(100 + n, "Buy  now\n \n") for n in range(200)]
    docs_df = documents(
        spark, [*unchanged, *(row for row, _ in changed), *boilerplate_only]
    )
    expected_df = documents(spark, [*unchanged, *(row for _, row in changed)])
    assert_rows(
        drop_boilerplate(docs_df, TemplateSettings(min_docs=3)),
        collect_rows(expected_df),
    )


def test_drops_first_occurrence_when_keep_first_is_false(spark):
    settings = TemplateSettings(min_docs=2, keep_first=False)
    cleaned_df = drop_recurring_lines(documents(spark, ["a\nMenu", "Menu"]), settings)
    assert_rows(cleaned_df.select("text", "n_lines_dropped"), [("a", 1), ("", 1)])


def test_deduplicates_passages_shared_by_at_least_two_distinct_texts(spark):
    prose, rows = ZipfTextGenerator(), []
    for n_docs in (2, 3, 9):
        passage = prose.text(51)
        short_line = prose.text(50)
        for n in range(n_docs):
            content = f"{prose.text(80)}\n{short_line}"
            rows.append(
                (f"{passage}\n{content}", content if n else f"{passage}\n{content}")
            )
    rows += [("\n".join([prose.text(60)] * 2),) * 2] * 3
    cleaned_df = drop_recurring_lines(documents(spark, [text for text, _ in rows]))
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(n, expected) for n, (_, expected) in enumerate(rows)],
    )


def test_similarity_counts_scattered_differences_per_token(spark):
    prose, rows = ZipfTextGenerator(), []

    def make_variant(words, positions):
        prefix = "".join(prose.words(3))
        return " ".join(
            prefix + word if pos in positions else word
            for pos, word in enumerate(words)
        )

    notice = prose.words(44)
    paragraph = prose.words(200)
    passage = prose.words(100)
    rows += [(make_variant(notice, range(3, 44, 6)), int(n > 0)) for n in range(10)]
    rows += [
        (make_variant(paragraph, prose.random.sample(range(2, 200), 20)), int(n > 0))
        for n in range(12)
    ]
    # A line with 35 of 100 words changed just meets the similarity threshold; one with 36 does not.
    rows += [
        (make_variant(passage, []), 0),
        (make_variant(passage, range(2, 72, 2)), 1),
        (make_variant(passage, range(3, 75, 2)), 0),
    ]
    rows += [(" ".join(passage[:2] + prose.words(98)), 0) for _ in range(100)]
    cleaned_df = drop_recurring_lines(documents(spark, [text for text, _ in rows]))
    assert_rows(
        cleaned_df.select("doc_id", "n_lines_dropped"),
        [(n, dropped) for n, (_, dropped) in enumerate(rows)],
    )


def test_unchanged_texts_are_not_shuffled(spark):
    prose = ZipfTextGenerator()
    footer = "\nAll rights reserved."
    prefixes = [prose.text(2) for _ in range(100)] * 3
    bodies = [
        f"{prefix} {prose.text(40)}\n{prose.text(3_000 + n)}"
        for n, prefix in enumerate(prefixes)
    ]
    docs_df = materialise(
        documents(spark, [text + footer * (n < 10) for n, text in enumerate(bodies)]),
        "documents",
    )
    bytes_before = shuffle_write_bytes(spark)
    with configured(spark, NO_BROADCAST_CONF):
        cleaned_df = drop_recurring_lines(docs_df).select("doc_id", "text")
        assert_rows(
            cleaned_df, [(n, text + footer * (n == 0)) for n, text in enumerate(bodies)]
        )
    assert 0 < shuffle_write_bytes(spark) - bytes_before < sum(map(len, bodies)) / 5


def test_small_and_oversized_leaves_produce_same_matches(spark, monkeypatch):
    prose, texts = ZipfTextGenerator(), []
    for n_words in range(52, 92):
        variants = [prose.words(n_words)]
        for _ in range(7):
            edit_positions = prose.random.sample(
                range(2, n_words), prose.random.randint(10, 35)
            )
            parent = prose.random.choice(variants)
            variants.append(
                [
                    prose.text(1) if pos in edit_positions else word
                    for pos, word in enumerate(parent)
                ]
            )
        texts += map(" ".join, variants + prose.random.choices(variants, k=3))
    docs_df = documents(spark, texts)
    settings = TemplateSettings()
    lines_df = materialise(line_dedup._parse_lines(docs_df, settings), "lines")
    small_leaf_matches = collect_rows(
        line_dedup._match_by_token(docs_df, lines_df, settings)
    )
    assert len(small_leaf_matches) > 100
    monkeypatch.setattr(line_dedup, "VARIANTS_PER_ROW", 1)
    assert_rows(
        line_dedup._match_by_token(docs_df, lines_df, settings), small_leaf_matches
    )
