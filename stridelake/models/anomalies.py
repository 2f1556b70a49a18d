"""Anomaly detection for fused readings in which the two sensors disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.analytics.fusion import fusion_by_owner
from stridelake.functions.sensors import FUSED_AXES, magnitude
from stridelake.sources.scratch import materialise

ANOMALOUS_SCORE = 16
_MAX_SQUARED_CORRELATION = 0.999999


def find_anomalies(
    fused_df: DataFrame, threshold: float = ANOMALOUS_SCORE
) -> DataFrame:
    """Return readings whose magnitude and distance have a squared Mahalanobis distance (`score`) above `threshold`.

    If either feature is constant or the two are collinear, the score is undefined and no anomalies are returned.
    """
    features = ("magnitude", "distancefromobject")
    magnitude_df = fused_df.withColumn("magnitude", magnitude(FUSED_AXES))
    features_df = materialise(
        magnitude_df.select("join_email", "reading_ms", "serialnumber", *features),
        "points",
    )
    stats = features_df.agg(
        F.array(*map(F.avg, features)).alias("means"),
        F.array(*map(F.stddev_pop, features)).alias("deviations"),
        F.array(*(F.min(name) < F.max(name) for name in features)).alias("varies"),
        F.covar_pop(*features).alias("covariance"),
    ).first()
    correlation = (
        stats.covariance / stats.deviations[0] / stats.deviations[1]
        if all(stats.varies)
        else 1.0
    )
    score = F.lit(None).cast("double")
    if correlation**2 <= _MAX_SQUARED_CORRELATION:
        u, v = (
            (F.col(name) - mean) / stddev
            for name, mean, stddev in zip(features, stats.means, stats.deviations)
        )
        score = (u * u - 2 * correlation * u * v + v * v) / (1 - correlation**2)
    return features_df.withColumn("score", score).filter(F.col("score") > threshold)


def fused_reading_anomalies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fit the joint distribution of acceleration and distance, and return the outlier readings."""
    return find_anomalies(fusion_by_owner(spark, data_dir, lake_dir))
