"""Unsupervised segmentation of readings into exercise phases."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.analytics.fusion import fusion_by_owner
from stridelake.functions.sensors import FUSED_AXES, magnitude
from stridelake.models.steps import AT_REST_MM
from stridelake.models.storage import store_model
from stridelake.operators.kmeans import fit_kmeans, nearest_centre
from stridelake.operators.neighbours import with_previous
from stridelake.operators.runs import find_value_runs
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialise

# Readings arrive every 400 ms. Tolerate a few missing readings, but end the phase after a longer gap.
MAX_GAP_MS = 2_000
_FEATURES = ("magnitude", "magnitude_change", "distance_change")


def _compute_movement_features(fused_df: DataFrame) -> DataFrame:
    """Compute each reading's magnitude and the change in magnitude and distance since the previous reading."""
    distance = F.least("distancefromobject", F.lit(float(AT_REST_MM))).alias("distance")
    measures_df = fused_df.select(
        "join_email", "reading_ms", magnitude(FUSED_AXES).alias("magnitude"), distance
    )
    measures = ["magnitude", "distance"]
    changes = (
        F.zeroifnull(F.col(name) - F.col("previous")[name]).alias(f"{name}_change")
        for name in measures
    )
    lagged_df = with_previous(
        measures_df, "join_email", "reading_ms", measures, MAX_GAP_MS
    )
    return lagged_df.select("join_email", "reading_ms", "magnitude", *changes)


def _label_phase_clusters(centroids: np.ndarray, stddevs: np.ndarray) -> list[str]:
    """Label clusters by phase: least change is standing; rising acceleration and falling distance is stepping up."""
    ascent_scores = centroids[:, 1] / stddevs[1] - centroids[:, 2] / stddevs[2]
    labels = [
        "stepping_up" if score > 0 else "stepping_down" for score in ascent_scores
    ]
    if labels:
        labels[np.abs(ascent_scores).argmin()] = "standing"
    return labels


def segment_phases(fused_df: DataFrame, lake: Lake) -> DataFrame:
    """Cluster readings into three phases, store the centroids, and return each user's contiguous phase segments."""
    features_df = materialise(_compute_movement_features(fused_df), "movement")
    stddevs = np.array(
        [
            stddev or 1.0
            for stddev in features_df.agg(*map(F.stddev_pop, _FEATURES)).first()
        ]
    )
    scaled_df = features_df.withColumns(
        {name: F.col(name) / float(stddev) for name, stddev in zip(_FEATURES, stddevs)}
    )
    scaled_centroids = fit_kmeans(scaled_df, _FEATURES, k=3)
    centroids = scaled_centroids * stddevs
    labels = _label_phase_clusters(centroids, stddevs)
    schema = ", ".join(["phase string", *(f"{name} double" for name in _FEATURES)])
    rows = [(label, *centroid) for label, centroid in zip(labels, centroids.tolist())]
    store_model(
        lake,
        "exercise_phases",
        rows,
        schema,
        spreads=dict(zip(_FEATURES, stddevs.tolist())),
    )
    phase = F.get(
        F.lit(labels).cast("array<string>"), nearest_centre(_FEATURES, scaled_centroids)
    )
    runs_df = find_value_runs(
        scaled_df.withColumn("phase", phase),
        "join_email",
        "reading_ms",
        "phase",
        max_gap_ms=MAX_GAP_MS,
    )
    return runs_df.drop("next_start_ms")


def exercise_phase_segments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Segment each user's fused readings into 'standing', 'stepping_up' and 'stepping_down' phases."""
    return segment_phases(
        fusion_by_owner(spark, data_dir, lake_dir), Lake.at(spark, lake_dir)
    )
