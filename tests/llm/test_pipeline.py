"""Tests that each corpus pipeline stage processes the previous stage's output. All texts are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stridelake.llm.frames import materialise
from stridelake.llm.queries import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import ZipfTextGenerator, with_clashing_columns
from tests.tables import create_arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def document(doc_id, text):
    return doc_id, text, None, None, None if text is None else len(text)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    prose = ZipfTextGenerator()
    footer = "\nSubscribe to our letter"
    benchmark_text = prose.text(30)
    clean = [(n, prose.text(150)) for n in range(100)]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, prose.text(50_000)),
        (203, "one id"),
        (203, "two texts"),
    ]
    toxic = [
        (
            300 + n,
            f"{prose.text(n)} grumblefax {prose.text(9)} snorkwhiff {prose.text(60)}",
        )
        for n in range(40)
    ]
    footer_only = [(400, footer)]
    duplicates = [(500, clean[20][1]), (501, prose.edited(clean[21][1], 1)), clean[22]]
    contaminated = [
        (600, f"{prose.text(50)} {prose.edited(benchmark_text, 2)} {prose.text(50)}")
    ]
    with_footers = [(n, text + footer * (n < 15)) for n, text in clean]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            document(*row)
            for row in with_footers
            + edge_cases
            + toxic
            + footer_only
            + duplicates
            + contaminated
        ],
        labels=[(n, None, 0) for n, _ in clean[:80]]
        + [(n, None, 1) for n, _ in toxic[:30]]
        + [(None, None, None)],
        benchmark=[(1, benchmark_text), (None, None)],
    )
    retained = with_footers[:1] + clean[1:] + edge_cases
    expected_by_stage = [
        with_footers + edge_cases + footer_only + duplicates + contaminated,
        retained + duplicates + contaminated,
        retained + contaminated,
        retained,
    ]

    docs_df = with_clashing_columns(read_table(spark, data_dir, "documents"))
    input_dtypes = docs_df.dtypes
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialise(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_dtypes
        assert_rows(
            docs_df,
            [
                (*document(*row), *["extra"] * (len(input_dtypes) - 5))
                for row in expected
            ],
        )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"), [row[:1] for row in retained]
    )
    assert (
        max(
            offset + length
            for offset, length in collect_rows(packed_df.select("offset", "length"))
        )
        == 1024
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert packed_df.isEmpty()
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]


def test_deduplicates_passages_and_drops_near_duplicates_entirely(spark, tmp_path):
    prose, rows = ZipfTextGenerator(), []
    for n_docs in (2, 3, 9):
        passage = prose.text(60)
        for n in range(n_docs):
            text = f"{(unique_text := prose.text(150))}\n{passage}"
            rows.append((text, unique_text, unique_text) if n else (text, text, text))
    passage = prose.text(300)
    original = "\n".join([passage, prose.text(20), prose.text(30)])
    near_duplicate = f"{original} {prose.text(2)}"
    unique_text = prose.text(60)
    similar = f"{passage}\n{unique_text}"
    rows += [
        (original,) * 3,
        (original, original, None),
        (near_duplicate, near_duplicate, None),
        (similar, similar, unique_text),
    ]
    data_dir = write_corpus(
        tmp_path, documents=[document(n, texts[0]) for n, texts in enumerate(rows)]
    )

    docs_df = read_table(spark, data_dir, "documents")
    for step, (name, stage) in enumerate(corpus_pipeline.STAGES[1:3], start=1):
        docs_df = materialise(stage(spark, docs_df, data_dir), name)
        assert_rows(
            docs_df,
            [document(n, texts[step]) for n, texts in enumerate(rows) if texts[step]],
        )
