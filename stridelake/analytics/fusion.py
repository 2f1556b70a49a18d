"""Sensor fusion: join step trainer and accelerometer readings by user and timestamp.

`motion` is always the cleaned accelerometer readings, and `steps` the cleaned step trainer readings keyed by
owner; see `stridelake.plans.cleaning`. Both have at most one row per user and millisecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.sensors import FUSED_AXES
from stridelake.operators.joins import lookup_join
from stridelake.operators.neighbours import count_time_differences, nearest_join
from stridelake.operators.sizes import with_no_broadcast_hint
from stridelake.plans.derived import DerivedZones
from stridelake.plans.zones import motion_by_instant
from stridelake.sources.scratch import materialise

# Half the usual sampling interval. Beyond this, the adjacent reading would be a closer match.
CLOCK_TOLERANCE_MS = 200
# Fewer pairs than this can agree on an offset by chance.
MIN_SUPPORTING_PAIRS = 5


def _prepare_motion_for_join(motion: DataFrame) -> DataFrame:
    return motion_by_instant(motion).withColumnRenamed("instant", "reading_ms")


def fuse_by_owner(steps: DataFrame, motion: DataFrame) -> DataFrame:
    """Join step trainer and accelerometer readings on owner and exact timestamp."""
    return steps.join(
        with_no_broadcast_hint(_prepare_motion_for_join(motion)),
        ["join_email", "reading_ms"],
    )


def fusion_by_owner(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fuse the sensors with the owner in the join key, so readings from different users never match."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    return fuse_by_owner(derived.step_trainer_by_owner, derived.accelerometer_clean)


def fuse_nearest(
    steps: DataFrame, motion: DataFrame, tolerance_ms: int = CLOCK_TOLERANCE_MS
) -> DataFrame:
    """Left join each trainer reading to its owner's nearest accelerometer reading within `tolerance_ms`."""
    joined = nearest_join(
        steps,
        _prepare_motion_for_join(motion),
        "join_email",
        "reading_ms",
        tolerance_ms,
    )
    axes = (f"nearest.{axis}" for axis in FUSED_AXES)
    return joined.select(
        *steps.columns, F.col("nearest.reading_ms").alias("accel_ms"), *axes
    )


def fusion_nearest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fuse each user's sensors by nearest timestamp, tolerating a clock offset of up to 200 ms."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    return fuse_nearest(derived.step_trainer_by_owner, derived.accelerometer_clean)


def estimate_clock_offsets(
    steps: DataFrame,
    motion: DataFrame,
    owners: DataFrame,
    tolerance_ms: int = CLOCK_TOLERANCE_MS,
) -> DataFrame:
    """Estimate each owner's clock offset as the most frequent time difference (trainer minus phone).

    Ties resolve to the smallest absolute offset, then to the negative one.
    """
    differences = count_time_differences(
        steps,
        _prepare_motion_for_join(motion),
        "join_email",
        "reading_ms",
        tolerance_ms,
    )
    most_frequent = F.min(
        F.struct(-F.col("pairs"), F.abs("difference_ms"), "difference_ms", "pairs")
    )
    offsets = differences.groupBy("join_email").agg(
        most_frequent.alias("best"), F.sum("pairs").alias("all_pairs")
    )
    return offsets.join(owners, "join_email").select(
        F.col("join_email").alias("email"),
        "serialnumber",
        F.col("best.difference_ms").alias("offset_ms"),
        F.col("best.pairs").alias("supporting_pairs"),
        "all_pairs",
    )


def device_clock_offsets(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the clock offset between each trainer and its owner's phone, to explain unmatched readings."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    return estimate_clock_offsets(
        derived.step_trainer_by_owner, derived.accelerometer_clean, derived.owners
    )


def fuse_corrected(
    steps: DataFrame, motion: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Apply `fuse_by_owner` after subtracting `offset_ms` from trainer timestamps (0 if there is no reliable offset).

    The output `reading_ms` keeps the original trainer timestamp, because the manual labels are keyed on it.
    """
    reliable_offsets = offsets.filter(F.col("supporting_pairs") >= MIN_SUPPORTING_PAIRS)
    offset_lookup = reliable_offsets.select(
        F.col("email").alias("join_email"), "offset_ms"
    )
    steps_with_offset = lookup_join(steps, offset_lookup, "join_email", "left").fillna(
        0, ["offset_ms"]
    )
    reading_ms = F.col("reading_ms")
    offset_ms = F.col("offset_ms")
    fused = fuse_by_owner(
        steps_with_offset.withColumn("reading_ms", reading_ms - offset_ms), motion
    )
    return fused.withColumn("reading_ms", reading_ms + offset_ms)


def fusion_clock_corrected(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Correct each trainer's estimated clock offset before the exact join, recovering otherwise unmatched trainers."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    steps = materialise(derived.step_trainer_by_owner, "clean-steps")
    motion = materialise(derived.accelerometer_clean, "clean-motion")
    return fuse_corrected(
        steps, motion, estimate_clock_offsets(steps, motion, derived.owners)
    )
