"""Audits of the timestamp-only join between trusted step trainer and accelerometer readings.

The joined table can be far larger than its inputs, so these reports use row counts per timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import STEP_TRAINER
from stridelake.functions.times import parse_exact_ms
from stridelake.operators.joins import lookup_join, many_to_many_join, sample_for_skew
from stridelake.plans.derived import DerivedZones
from stridelake.plans.zones import motion_by_instant, steps_by_instant
from stridelake.sources.scratch import materialise


def count_rows_by_timestamp(steps_df: DataFrame, accel_df: DataFrame) -> DataFrame:
    """Count `step_rows` and `accel_rows` per timestamp, keyed by `instant`, or `other_text` if not a plain number."""
    step_times = steps_df.select(
        parse_exact_ms("sensorreadingtime").alias("instant"), "sensorreadingtime"
    ).select(
        "instant",
        F.when(F.col("instant").isNull(), F.trim("sensorreadingtime")).alias(
            "other_text"
        ),
        F.lit(True).alias("is_step"),
    )
    accel_times = motion_by_instant(accel_df).select(
        "instant", F.lit(False).alias("is_step")
    )
    return (
        step_times.unionByName(accel_times, allowMissingColumns=True)
        .groupBy("instant", "other_text")
        .agg(
            F.count_if(~F.col("is_step")).alias("accel_rows"),
            F.count_if("is_step").alias("step_rows"),
        )
    )


def compute_join_fanout(steps_df: DataFrame, accel_df: DataFrame) -> DataFrame:
    """Count the timestamps and join output rows for each combination of per-side row counts."""
    timestamp_counts = count_rows_by_timestamp(steps_df, accel_df).dropna(
        how="all", subset=["instant", "other_text"]
    )
    histogram = timestamp_counts.groupBy("accel_rows", "step_rows").agg(
        F.count("*").alias("instants")
    )
    return histogram.withColumn(
        "output_rows", F.col("accel_rows") * F.col("step_rows") * F.col("instants")
    )


def fusion_fanout(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report the row fan-out of the timestamp join."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    return compute_join_fanout(
        derived.step_trainer_trusted, derived.accelerometer_trusted
    )


def compute_join_coverage(
    steps_df: DataFrame, accel_df: DataFrame, steps_sample: DataFrame | None = None
) -> DataFrame:
    """Count each device's readings by join outcome: `matched`, `no_partner` or `bad_time`."""
    accel_times = (
        motion_by_instant(accel_df)
        .select("instant")
        .distinct()
        .withColumn("partner", F.lit(True))
    )
    step_times = steps_by_instant(steps_df).select("serialnumber", "instant")
    sample = None if steps_sample is None else steps_by_instant(steps_sample)
    readings = lookup_join(step_times, accel_times, "instant", "left", sample)
    is_matched = F.col("partner").isNotNull()
    has_valid_time = F.col("instant").between(1, 10**18 - 1).eqNullSafe(True)
    return readings.groupBy("serialnumber").agg(
        F.count("*").alias("readings"),
        F.count_if(is_matched).alias("matched"),
        F.count_if(~is_matched & has_valid_time).alias("no_partner"),
        F.count_if(~is_matched & ~has_valid_time).alias("bad_time"),
    )


def fusion_coverage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report how many readings per trusted device reach the machine learning table, and why the rest are dropped."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    return compute_join_coverage(
        derived.step_trainer_trusted,
        derived.accelerometer_trusted,
        derived.landing.sample(STEP_TRAINER),
    )


def find_cross_person_pairs(
    steps_df: DataFrame, accel_df: DataFrame, owners_df: DataFrame
) -> DataFrame:
    """Count the joined rows and timestamps for each user paired with a device they don't own.

    Both sides are pre-aggregated, so the join yields one row per user, device and shared timestamp.
    """
    device_counts = (
        steps_by_instant(steps_df)
        .groupBy("instant", "serialnumber")
        .agg(F.count("*").alias("step_rows"))
    )
    user_counts = (
        motion_by_instant(accel_df)
        .groupBy("instant", "join_email")
        .agg(F.count("*").alias("accel_rows"))
    )
    device_counts = materialise(device_counts, "device-instants")
    user_counts = materialise(user_counts, "user-instants")
    pairs = (
        many_to_many_join(device_counts, user_counts, "instant")
        .groupBy("join_email", "serialnumber")
        .agg(
            F.sum(F.col("step_rows") * F.col("accel_rows")).alias("row_count"),
            F.count("*").alias("instants"),
        )
    )
    owned_devices = owners_df.withColumnRenamed("serialnumber", "own_serialnumber")
    return (
        lookup_join(
            pairs, owned_devices, "join_email", sample=sample_for_skew(user_counts)
        )
        .filter(~F.col("serialnumber").eqNullSafe(F.col("own_serialnumber")))
        .select(
            "join_email", "serialnumber", "own_serialnumber", "row_count", "instants"
        )
    )


def fusion_cross_person(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find joined rows that pair one user's accelerometer readings with another user's step trainer."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    return find_cross_person_pairs(
        derived.step_trainer_trusted, derived.accelerometer_trusted, derived.owners
    )
