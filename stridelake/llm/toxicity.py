"""Score documents for toxicity with a small recurrent network trained on labelled data.

Training uses a bounded sample of the labelled documents. Scoring covers every window of every text, needs no
shuffle, and is independent of row order and partitioning.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.frames import materialise
from stridelake.llm.tasks import decode_texts, apply_text_udf
from stridelake.llm.toxicity_model import NetworkSettings, ToxicityModel, train_model
from stridelake.sources.scratch import temporary_scratch

THRESHOLD = 0.5


def _limit_per_class(df: DataFrame, limit: int) -> DataFrame:
    clean_df, toxic_df = (
        df.filter(F.col("toxic") == label).orderBy("rank").limit(limit)
        for label in (0, 1)
    )
    return clean_df.union(toxic_df)


@temporary_scratch()
def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> tuple[list[str], list[int]]:
    """Sample distinct full texts and their labels by hash, up to `max_texts` and `max_bytes` per class."""
    max_label = F.max(F.col("toxic").cast("int")).alias("toxic")
    doc_labels_df = (
        labels.groupBy("doc_id").agg(max_label).withColumn("rank", F.xxhash64("doc_id"))
    )
    texts_df = docs.select("doc_id", F.col("text").cast("string"))
    labelled_df = (
        texts_df.join(F.broadcast(_limit_per_class(doc_labels_df, max_texts)), "doc_id")
        .groupBy("text")
        .agg(max_label)
    )
    ranked_df = labelled_df.withColumns(
        {"rank": F.xxhash64("text"), "n_bytes": F.octet_length("text")}
    )
    candidates_df = materialise(
        ranked_df.filter(F.col("n_bytes").between(1, max_bytes)), "labelled"
    )

    sizes = sorted(
        _limit_per_class(
            candidates_df.select("rank", "toxic", "n_bytes"), max_texts
        ).collect()
    )
    within_budget = F.lit(False)
    for label in (0, 1):
        rows = [row for row in sizes if row.toxic == label]
        if n_selected := sum(
            total <= max_bytes for total in accumulate(row.n_bytes for row in rows)
        ):
            within_budget |= (F.col("toxic") == label) & (
                F.col("rank") <= rows[n_selected - 1].rank
            )
    sample = candidates_df.filter(within_budget).toArrow().sort_by("rank")
    return decode_texts(sample["text"]), sample["toxic"].to_pylist()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 2_500,
    max_bytes: int = 16 * 2**20,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train on the `text` of the `docs` labelled 0 or 1 in `labels` (doc_id, toxic); see `sample_labelled`.

    Null IDs, null labels and null or empty texts are ignored. Duplicates count once and are toxic if any of their
    labels is. Without toxic examples, the model predicts nothing as toxic.
    """
    return train_model(*sample_labelled(docs, labels, max_texts, max_bytes), settings)


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        docs, lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (0 or 1) columns, replacing any existing columns with those names.

    The score depends only on `text`, which is never truncated. Null texts and texts without words score 0.
    """
    scored_df = docs.withColumn("score", _toxicity_score(docs, model))
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts as toxic, leaving the rest unchanged."""
    return docs.filter(_toxicity_score(docs, model) < THRESHOLD)
