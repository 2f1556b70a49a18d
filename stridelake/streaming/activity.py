"""Streaming aggregations that handle arbitrarily late readings.

With unbounded lateness, no watermark could evict state, so the target table holds the state instead. Each
micro-batch is pre-aggregated and merged into the affected day partitions; other partitions are left untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.analytics.activity import SESSION_GAP_MS
from stridelake.feeds import ACCELEROMETER, STEP_TRAINER
from stridelake.functions.sensors import magnitude
from stridelake.functions.text import is_non_empty, normalised
from stridelake.functions.times import (
    MINUTE_MS,
    parse_digits_ms,
    is_plausible_time,
    round_down,
    utc_day,
)
from stridelake.operators.runs import (
    is_clear_of_day_boundary,
    merge_sessions,
    preaggregate_spans,
)
from stridelake.plans.cleaning import valid_motion
from stridelake.plans.derived import DerivedZones
from stridelake.plans.zones import filter_trusted_summaries, with_normalised
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from stridelake.sources.scratch import materialise
from stridelake.streaming.replay import replay
from stridelake.streaming.runner import OutputReader, StreamRunner, merge_batch
from stridelake.streaming.sources import FeedStream

# Partition for sessions that cross or are close to midnight, which readings from either day can extend.
_OVERNIGHT = "overnight"


def track_minutes(
    runner: StreamRunner, motion: FeedStream, trusted: DataFrame
) -> OutputReader:
    """Maintain the count, mean magnitude and peak magnitude of valid readings per trusted user and minute."""
    name = "live/activity_minutes"
    table = runner.lake.table(name, partition_by="day")

    def aggregate_minutes(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "user", "minute_start_ms").agg(
            F.sum("readings").alias("readings"),
            (
                F.sum(F.col("mean_magnitude") * F.col("readings")) / F.sum("readings")
            ).alias("mean_magnitude"),
            F.max("peak_magnitude").alias("peak_magnitude"),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_df = valid_motion(with_normalised(batch_df, "user")).select(
            utc_day("timestamp").alias("day"),
            "user",
            round_down(F.col("timestamp"), MINUTE_MS).alias("minute_start_ms"),
            F.lit(1).alias("readings"),
            magnitude().alias("mean_magnitude"),
            magnitude().alias("peak_magnitude"),
        )
        merge_batch(
            table,
            filter_trusted_summaries(aggregate_minutes(readings_df), trusted),
            aggregate_minutes,
            batch_id,
        )

    runner.for_each_batch(motion.rows, name, upsert_batch)
    return lambda: table.read().drop("day")


def stream_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full accelerometer feed and return each trusted user's activity per event-time minute."""
    zones = DerivedZones(spark, data_dir)
    trusted_df = materialise(zones.customer_trusted, "trusted")
    return replay(
        Lake.at(spark, None),
        track_minutes,
        [zones.landing.arrivals(ACCELEROMETER)],
        trusted_df,
    )


def track_device_sessions(runner: StreamRunner, steps: FeedStream) -> OutputReader:
    """Maintain usage sessions per step trainer, including open ones. A late reading may merge two sessions."""
    name = "live/device_sessions"
    aggregations = {"readings": F.sum}
    table = runner.lake.table(name, partition_by="day")
    day_partition = F.when(
        is_clear_of_day_boundary(SESSION_GAP_MS), utc_day("start_ms").cast("string")
    ).otherwise(_OVERNIGHT)

    def merge_spans(spans_df: DataFrame) -> DataFrame:
        return merge_sessions(
            spans_df, "serialnumber", SESSION_GAP_MS, aggregations
        ).withColumn("day", day_partition)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = preaggregate_spans(
            batch_df, "serialnumber", "reading_ms", SESSION_GAP_MS, aggregations
        )
        merge_batch(
            table,
            spans_df.withColumn("day", utc_day("start_ms").cast("string")),
            merge_spans,
            batch_id,
            [_OVERNIGHT],
        )

    readings_df = steps.rows.select(
        normalised("serialnumber").alias("serialnumber"),
        parse_digits_ms("sensorreadingtime").alias("reading_ms"),
        F.lit(1).alias("readings"),
    )
    runner.for_each_batch(
        readings_df.filter(
            is_non_empty("serialnumber") & is_plausible_time(F.col("reading_ms"))
        ),
        name,
        upsert_batch,
    )
    return lambda: table.read().drop("day")


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full step trainer feed and return the usage sessions of all devices."""
    return replay(
        Lake.at(spark, None),
        track_device_sessions,
        [LandingTables(spark, data_dir).arrivals(STEP_TRAINER)],
    )
