"""Activity metrics: sessions, motion, step counts and retention. `motion` is the cleaned accelerometer readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER
from stridelake.functions.sensors import AXES, magnitude, squared_magnitude
from stridelake.functions.times import MINUTE_MS, time_bucket, utc_day
from stridelake.operators.neighbours import sliding_aggregate, with_previous
from stridelake.operators.runs import sessionise
from stridelake.operators.sizes import with_no_broadcast_hint
from stridelake.plans.cleaning import valid_motion
from stridelake.plans.derived import DerivedZones
from stridelake.plans.zones import filter_trusted_summaries, with_normalised

SESSION_GAP_MS = MINUTE_MS
WINDOW_MS = 10_000
WINDOW_SLIDE_MS = 5_000
# A step is counted when the squared acceleration (in g^2) rises above this threshold within STEP_RISE_MS.
STEP_THRESHOLD_G = 1.35
STEP_RISE_MS = 1_000


def summarise_sessions(motion: DataFrame, steps_by_owner: DataFrame) -> DataFrame:
    """Sessionise each user's accelerometer readings and aggregate their step trainer readings per session."""
    magnitudes = motion.select(
        "user",
        "timestamp",
        F.lit(1).alias("readings"),
        magnitude().alias("peak_magnitude"),
    )
    sessions = sessionise(
        magnitudes,
        "user",
        "timestamp",
        SESSION_GAP_MS,
        {"readings": F.sum, "peak_magnitude": F.max},
    )
    # A gap-sized time bucket overlaps at most one session per user, which turns the range join into an equi-join.
    session_buckets = F.sequence(
        time_bucket("start_ms", SESSION_GAP_MS), time_bucket("end_ms", SESSION_GAP_MS)
    )
    join_condition = (
        (F.col("join_email") == F.col("user"))
        & (time_bucket("reading_ms", SESSION_GAP_MS) == F.col("slice"))
        & F.col("reading_ms").between(F.col("start_ms"), F.col("end_ms"))
    )
    return (
        sessions.withColumn("slice", F.explode(session_buckets))
        .join(with_no_broadcast_hint(steps_by_owner), join_condition, "left")
        .groupBy(*sessions.columns)
        .agg(
            F.count("reading_ms").alias("trainer_readings"),
            F.min("distancefromobject").alias("min_distance"),
        )
    )


def activity_sessions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Split each user's readings into sessions at gaps of over a minute, and summarise both sensors."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    return summarise_sessions(
        derived.accelerometer_clean, derived.step_trainer_by_owner
    )


def summarise_motion(motion: DataFrame) -> DataFrame:
    """Compute statistics per user and sliding window. At one reading per millisecond, a window has at most 10,000."""
    aggregations = [
        F.count("*").alias("readings"),
        F.avg(magnitude()).alias("mean_magnitude"),
        F.sort_array(F.collect_list(magnitude())).alias("ordered"),
        *(
            F.sqrt(F.avg(F.col(axis) * F.col(axis))).alias(f"rms_{axis}")
            for axis in AXES
        ),
    ]
    windows = sliding_aggregate(
        motion, "user", "timestamp", WINDOW_MS, WINDOW_SLIDE_MS, aggregations
    )

    def get_magnitude_at(index: Column) -> Column:
        return F.get("ordered", index.cast("int"))

    count = F.col("readings")
    return windows.select(
        "user",
        "window_start_ms",
        "readings",
        "mean_magnitude",
        get_magnitude_at(F.lit(0)).alias("min_magnitude"),
        get_magnitude_at(count - 1).alias("max_magnitude"),
        ((get_magnitude_at((count - 1) / 2) + get_magnitude_at(count / 2)) / 2).alias(
            "median_magnitude"
        ),
        *(f"rms_{axis}" for axis in AXES),
    )


def motion_windows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Summarise each user's motion over ten-second windows that slide every five seconds."""
    return summarise_motion(DerivedZones(spark, data_dir, lake_dir).accelerometer_clean)


def count_steps(motion: DataFrame) -> DataFrame:
    """Count readings and steps per user and day, with a trailing seven-day step total."""
    flagged = motion.select(
        "user", "timestamp", (squared_magnitude() > STEP_THRESHOLD_G).alias("high")
    )
    daily_counts = (
        with_previous(flagged, "user", "timestamp", ["high"], STEP_RISE_MS)
        .groupBy("user", utc_day("timestamp").alias("reading_date"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("high") & ~F.col("previous.high")).alias("steps"),
        )
    )
    window_7d = (
        Window.partitionBy("user")
        .orderBy(F.unix_date("reading_date"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumn("steps_7d", F.sum("steps").over(window_7d))


def daily_step_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count each user's daily steps from their accelerometer readings, with a rolling seven-day total."""
    return count_steps(DerivedZones(spark, data_dir, lake_dir).accelerometer_clean)


def get_active_weeks(motion: DataFrame) -> DataFrame:
    """Return the distinct (`user`, `week`) pairs, where `week` is the Monday. Duplicate readings have no effect."""
    return motion.select(
        "user", F.trunc(utc_day("timestamp"), "week").alias("week")
    ).distinct()


def compute_weekly_retention(active_weeks: DataFrame) -> DataFrame:
    """Compute retention by cohort (first active week) and weeks elapsed, from the output of `get_active_weeks`."""
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def participant_retention(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute weekly cohort retention, counting participants as active in weeks when they send valid readings."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    active_weeks = get_active_weeks(
        valid_motion(with_normalised(derived.landing.records(ACCELEROMETER), "user"))
    )
    return compute_weekly_retention(
        filter_trusted_summaries(active_weeks, derived.customer_trusted)
    )
