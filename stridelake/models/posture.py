"""Clustering of phone postures (how a phone is held or carried) by the direction of gravity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.sensors import AXES
from stridelake.functions.times import round_down
from stridelake.models.storage import store_model
from stridelake.operators.kmeans import fit_kmeans, nearest_centre
from stridelake.plans.derived import DerivedZones
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialise

POSTURES = 4
WINDOW_MS = 10_000


def cluster_postures(motion_df: DataFrame, lake: Lake) -> DataFrame:
    """Cluster each user's ten-second windows by mean acceleration, and store the centroids."""
    window_start = round_down(F.col("timestamp"), WINDOW_MS).alias("window_start_ms")
    means_df = motion_df.groupBy("user", window_start).agg(
        F.count("*").alias("readings"), *(F.avg(a).alias(a) for a in AXES)
    )
    windows_df = materialise(means_df, "posture-windows")
    centroids = fit_kmeans(windows_df, AXES, POSTURES)
    rows = [
        (cluster_id, *centroid)
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    store_model(
        lake, "posture_centres", rows, "cluster_id int, x double, y double, z double"
    )
    return windows_df.withColumn("cluster_id", nearest_centre(AXES, centroids)).drop(
        *AXES
    )


def posture_clusters(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fit four phone posture clusters and assign each ten-second window of readings to the nearest one."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    return cluster_postures(derived.accelerometer_clean, derived.lake)
