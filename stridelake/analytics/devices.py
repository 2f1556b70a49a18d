"""Step trainer health metrics and owner inference for unregistered devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.functions.text import is_non_empty
from stridelake.functions.times import parse_exact_ms, utc_day
from stridelake.operators.clipping import sigma_clip
from stridelake.operators.joins import semi_join, lookup_join, many_to_many_join
from stridelake.operators.neighbours import with_previous
from stridelake.operators.runs import find_value_runs
from stridelake.plans.derived import DerivedZones
from stridelake.plans.zones import devices_of, trust_accelerometer, with_normalised
from stridelake.sources.scratch import materialise

MIN_STUCK_READINGS = 10
MIN_SHARED_TIMESTAMPS = 5
# Reporting interval of an active trainer. Gaps longer than MAX_DROPOUT_MS are exercise breaks, not dropouts.
EXPECTED_INTERVAL_MS = 400
MAX_DROPOUT_MS = 10_000


def find_stuck_runs(
    clean_steps: DataFrame, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find runs of at least `min_readings` consecutive readings with the same distance. Time gaps don't end a run."""
    return find_value_runs(
        clean_steps, "serialnumber", "reading_ms", "distancefromobject", min_readings
    ).drop("next_start_ms")


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find runs where a trainer reported the same distance ten or more times, a sign of a stuck sensor."""
    return find_stuck_runs(DerivedZones(spark, data_dir, lake_dir).step_trainer_clean)


def count_dropouts(clean_steps: DataFrame) -> DataFrame:
    """Count dropouts (gaps of one or more missed readings) and compute the loss rate per device and day."""
    lagged = with_previous(
        clean_steps, "serialnumber", "reading_ms", ["reading_ms"], MAX_DROPOUT_MS
    )
    intervals = F.round(
        (F.col("reading_ms") - F.col("previous.reading_ms")) / EXPECTED_INTERVAL_MS
    ).cast("bigint")
    missed_readings = F.greatest(intervals - 1, F.lit(0))
    total_lost = F.col("lost_readings")
    return (
        lagged.groupBy("serialnumber", utc_day("reading_ms").alias("reading_date"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(missed_readings > 0).alias("dropouts"),
            F.sum(missed_readings).alias("lost_readings"),
        )
        .withColumn("loss_rate", total_lost / (F.col("readings") + total_lost))
    )


def device_dropouts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate each trainer's number of missing or invalid readings during exercise, a sign of a failing device."""
    return count_dropouts(DerivedZones(spark, data_dir, lake_dir).step_trainer_clean)


def compute_distance_baselines(clean_steps: DataFrame) -> DataFrame:
    """Compute each device's mean distance and range after iterative three-sigma clipping."""
    clipped = sigma_clip(
        clean_steps, "serialnumber", "distancefromobject", sigmas=3, slack=0.001
    )
    renamed = clipped.withColumnsRenamed({"passes": "rounds", "mean": "baseline"})
    return renamed.select(
        "serialnumber", "readings", "kept", "rounds", "baseline", "lowest", "highest"
    )


def device_distance_baselines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each trainer's baseline distance and range, removing outliers until none remain."""
    return compute_distance_baselines(
        DerivedZones(spark, data_dir, lake_dir).step_trainer_clean
    )


def _count_shared_timestamps(
    device_times: DataFrame, user_times: DataFrame, min_shared: int
) -> DataFrame:
    """Count shared timestamps per (`serialnumber`, `user`) pair, keeping pairs with at least `min_shared`.

    Joining on a hot timestamp, such as one from a clock reset, would be quadratic. Prefix filtering avoids this:
    a qualifying pair still shares a timestamp after any `min_shared - 1` are excluded. Each device's most frequent
    timestamps are therefore skipped during candidate generation and only checked against the resulting candidates.
    """
    frequencies = user_times.groupBy("instant").agg(F.count("*").alias("crowd"))
    rank = F.row_number().over(
        Window.partitionBy("serialnumber").orderBy(F.desc("crowd"), "instant")
    )
    ranked = lookup_join(device_times, frequencies, "instant").withColumn("rank", rank)
    hot_keys = materialise(
        ranked.filter(F.col("rank") < min_shared).select("serialnumber", "instant"),
        "crowded",
    )
    cold_keys = device_times.join(hot_keys, ["serialnumber", "instant"], "left_anti")
    candidates = materialise(
        many_to_many_join(cold_keys, user_times, "instant")
        .groupBy("serialnumber", "user")
        .count(),
        "pairs",
    )
    hot_matches = lookup_join(candidates, hot_keys, "serialnumber").join(
        user_times, ["user", "instant"], "left_semi"
    )
    match_counts = candidates.unionByName(
        hot_matches.select("serialnumber", "user", F.lit(1).alias("count"))
    )
    pairs = match_counts.groupBy("serialnumber", "user").agg(
        F.sum("count").alias("shared")
    )
    return pairs.filter(F.col("shared") >= min_shared)


def infer_owners(
    steps: DataFrame,
    motion: DataFrame,
    customers: DataFrame,
    trusted: DataFrame,
    min_shared: int = MIN_SHARED_TIMESTAMPS,
) -> DataFrame:
    """Match each unregistered device to the trusted user who shares the most timestamps with it.

    `steps` and `motion` are the raw feeds. The trust filter runs only on the few readings with matching timestamps.
    """
    steps_with_serial = with_normalised(steps, "serialnumber").filter(
        is_non_empty("serialnumber")
    )
    unregistered = lookup_join(
        steps_with_serial, devices_of(customers), "serialnumber", "left_anti"
    )
    reading_times = unregistered.select(
        "serialnumber", F.trim("sensorreadingtime").alias("time")
    ).distinct()
    reading_times = materialise(
        reading_times.withColumn("instant", parse_exact_ms("time")), "device-times"
    )
    device_times = reading_times.select("serialnumber", "instant").dropna()
    motion_times = (
        with_normalised(motion, "user")
        .select("user", F.col("timestamp").alias("instant"))
        .filter(is_non_empty("user"))
    )
    user_times = trust_accelerometer(
        materialise(
            semi_join(motion_times, device_times, "instant").distinct(), "present"
        ),
        trusted,
    )
    best_match = F.min(F.struct(-F.col("shared"), "user", "shared"))
    likely_owners = (
        _count_shared_timestamps(
            device_times, materialise(user_times, "user-times"), min_shared
        )
        .groupBy("serialnumber")
        .agg(
            F.count("*").alias("candidates"),
            best_match["user"].alias("likely_user"),
            best_match["shared"].alias("shared_instants"),
        )
    )
    timestamp_counts = reading_times.groupBy("serialnumber").agg(
        F.count("time").alias("instants")
    )
    return timestamp_counts.join(likely_owners, "serialnumber", "left").fillna(
        0, ["candidates"]
    )


def device_owner_inference(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Suggest an owner for each unregistered trainer by matching its timestamps to users' phone readings."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    steps, motion, customers = map(
        derived.landing.records, (STEP_TRAINER, ACCELEROMETER, CUSTOMER)
    )
    return infer_owners(steps, motion, customers, derived.customer_trusted)
