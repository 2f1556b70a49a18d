"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory described in
`stridelake.llm.queries`. Every stage except the last preserves its input columns.
See each stage's operator for how it handles null or empty texts, null or duplicate ids, and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.decontamination import drop_contaminated
from stridelake.llm.frames import materialise
from stridelake.llm.line_dedup import TemplateSettings, drop_boilerplate
from stridelake.llm.minhash_dedup import drop_near_duplicates
from stridelake.llm.queries import build_packing_manifest, read_table
from stridelake.llm.toxicity import drop_toxic, train_toxicity


def _remove_boilerplate(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    cleaned = drop_boilerplate(docs, settings)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop any document it flags. Texts with no words are kept."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, drop boilerplate-only documents, and recompute `n_chars`.

    Passages shared by near duplicates are preserved so that the next stage can still detect those duplicates.
    """
    return _remove_boilerplate(docs, TemplateSettings(spare_near_copies=True))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one copy of duplicate rows.

    Then remove the boilerplate that the previous stage preserved in similar documents that were both kept.
    """
    return _remove_boilerplate(
        materialise(drop_near_duplicates(docs), "distinct-documents")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences. An empty text yields one end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_recurring_lines),
    ("minhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table `documents`, storing each result below `spark.checkpoint.dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
