"""Step classifier for fused readings, trained on manually labelled data."""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.analytics.fusion import fuse_by_owner
from stridelake.functions.sensors import FUSED_AXES, magnitude
from stridelake.functions.text import normalised
from stridelake.functions.times import DAY_MS, time_bucket
from stridelake.models.storage import model_table, store_model
from stridelake.operators.sizes import with_no_broadcast_hint
from stridelake.plans.derived import DerivedZones
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialise

log = logging.getLogger(__name__)

HOLD_OUT_EVERY_DAYS = 5
# A trainer at rest measures about 260 mm. Much larger distances are spurious echoes, so they are capped.
AT_REST_MM = 300
_SCORE_BINS = 10_000


def _features() -> dict[str, Column]:
    """Return per-row feature expressions, so a stream can be scored without waiting for adjacent readings."""
    lift = magnitude(FUSED_AXES) - 1
    closeness = 1 - F.least(F.col("distancefromobject") / AT_REST_MM, F.lit(1.0))
    return {"lift": lift, "closeness": closeness, "lift_by_closeness": lift * closeness}


def step_score(weights: dict[str, float]) -> Column:
    """Return the predicted probability that a fused reading is a step."""
    log_odds = sum(
        (weights[name] * expr for name, expr in _features().items()),
        F.lit(weights["intercept"]),
    )
    return 1 / (1 + F.exp(-log_odds))


def with_labels(fused_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add the majority-vote `label` (null on a tie) and a `held_out` flag that is true on every fifth day."""
    vote_margin = F.count_if(F.col("is_step") == 1) - F.count_if(F.col("is_step") == 0)
    majority_df = labels_df.groupBy(
        normalised("serialnumber").alias("serialnumber"), "reading_ms"
    ).agg(F.when(vote_margin > 0, 1).when(vote_margin < 0, 0).alias("label"))
    labelled_df = fused_df.join(
        with_no_broadcast_hint(majority_df), ["serialnumber", "reading_ms"], "left"
    )
    return labelled_df.withColumn(
        "held_out", time_bucket("reading_ms", DAY_MS) % HOLD_OUT_EVERY_DAYS == 0
    )


def fit_step_model(labelled_df: DataFrame) -> dict[str, float]:
    """Fit logistic regression on the labelled training rows, or an intercept-only model if either class is missing."""
    features = _features()
    train_df = labelled_df.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    positives, negatives = train_df.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not positives or not negatives:
        return dict.fromkeys(features, 0.0) | {
            "intercept": math.log((positives + 1) / (negatives + 1))
        }
    features_df = train_df.select(
        "label", array_to_vector(F.array(*features.values())).alias("features")
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(features_df)
    return dict(zip(features, model.coefficients.toArray().tolist())) | {
        "intercept": model.intercept
    }


def evaluate_holdout(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the row count, accuracy and ROC AUC of the labelled holdout set."""
    bins_df = (
        scored_df.filter(F.col("label").isNotNull() & F.col("held_out"))
        .groupBy(F.floor(F.col("score") * _SCORE_BINS))
        .agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0))
    )
    positives = negatives = correct = concordant_pairs = 0
    for score_bin, bin_positives, bin_negatives in sorted(bins_df.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        correct += bin_positives if score_bin >= _SCORE_BINS / 2 else bin_negatives
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return {
        "rows": positives + negatives,
        "accuracy": (
            correct / (positives + negatives) if positives or negatives else None
        ),
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }


def train_step_model(
    fused_df: DataFrame, labels_df: DataFrame, lake: Lake
) -> DataFrame:
    """Train the model, store it with its holdout metrics, and return all fused readings with `label` and `score`."""
    labelled_df = materialise(
        with_labels(fused_df, labels_df).drop("serialnumber"), "labelled"
    )
    weights = fit_step_model(labelled_df)
    scored_df = labelled_df.select(
        "join_email",
        "reading_ms",
        "label",
        "held_out",
        step_score(weights).alias("score"),
    )
    metrics = evaluate_holdout(scored_df)
    store_model(
        lake,
        "step_classifier",
        list(weights.items()),
        "term string, weight double",
        held_out=metrics,
    )
    log.info("step model on held-out days: %s", metrics)
    return scored_df


def load_step_model(lake: Lake) -> dict[str, float]:
    return dict(model_table(lake, "step_classifier").read().collect())


def step_classifier(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train the step classifier on manual labels and score all fused readings."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    fused_df = fuse_by_owner(derived.step_trainer_by_owner, derived.accelerometer_clean)
    return train_step_model(
        fused_df, derived.landing.table("step_labels"), derived.lake
    )
