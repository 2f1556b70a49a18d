"""Streaming step detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.analytics.fusion import fuse_by_owner
from stridelake.feeds import ACCELEROMETER, STEP_TRAINER
from stridelake.functions.sensors import AXES, FUSED_AXES
from stridelake.functions.times import MINUTE_MS, time_bucket, utc_day
from stridelake.models.steps import load_step_model, step_score, train_step_model
from stridelake.operators.columns import union_labelled
from stridelake.operators.dedup import deduplicate_by_key, prefer_greatest
from stridelake.operators.joins import semi_join, lookup_join
from stridelake.plans.cleaning import valid_motion, valid_steps
from stridelake.plans.derived import DerivedZones
from stridelake.plans.zones import (
    get_device_owners,
    trust_accelerometer,
    with_normalised,
)
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialise
from stridelake.sources.tables import Table
from stridelake.streaming.replay import replay
from stridelake.streaming.runner import (
    OutputReader,
    StreamRunner,
    append_batch,
    is_batch_committed,
)
from stridelake.streaming.sources import FeedStream

_INSTANT_KEYS = ["join_email", "reading_ms"]


def _union_sensor_readings(
    steps: DataFrame, motion: DataFrame, curated: DataFrame
) -> DataFrame:
    """Union both sensors' valid readings, keyed by user, timestamp and day. Each row sets `trainer` or `phone`."""
    trainer = F.struct("serialnumber", "distancefromobject").alias("trainer")
    phone = F.struct(*(F.col(axis).alias(name) for axis, name in zip(AXES, FUSED_AXES)))
    trainer_df = valid_steps(
        lookup_join(
            with_normalised(steps, "serialnumber"),
            get_device_owners(curated),
            "serialnumber",
        )
    )
    phone_df = valid_motion(trust_accelerometer(motion, curated)).select(
        "user", "timestamp", phone
    )
    readings_df = trainer_df.select(*_INSTANT_KEYS, trainer).unionByName(
        phone_df.toDF(*_INSTANT_KEYS, "phone"), True
    )
    return readings_df.withColumn("day", utc_day("reading_ms"))


def _with_time_bucket(df: DataFrame) -> DataFrame:
    """Add `stretch`, a hash of the user and minute. Partitioning by it greatly reduces the shuffle size."""
    return df.withColumn(
        "stretch", F.xxhash64("join_email", time_bucket("reading_ms", MINUTE_MS))
    )


def _deduplicate_sensor_readings(halves: DataFrame, *others: Column) -> DataFrame:
    """Keep one reading per sensor, user and timestamp, as batch cleaning does. `others` are extra aggregates."""
    grouped = (
        _with_time_bucket(halves)
        .repartition("stretch")
        .groupBy("reading_ms", "stretch", "join_email", "day")
    )
    deduplicated_df = grouped.agg(
        F.min("trainer").alias("trainer"), F.min("phone").alias("phone"), *others
    )
    return deduplicated_df.select(halves.columns)


def _merge_pending_readings(new_df: DataFrame, pending_table: Table) -> DataFrame:
    """Deduplicate new and pending readings together, returning only the keys present in `new_df`."""
    combined_df = new_df.withColumn("is_new", F.lit(True))
    if pending_table.exists():
        days = [day for (day,) in new_df.select("day").distinct().collect()]
        pending_df = _with_time_bucket(
            pending_table.read().filter(F.col("day").isin(days))
        )
        candidates_df = semi_join(
            pending_df, _with_time_bucket(new_df), "stretch"
        ).drop("stretch")
        combined_df = combined_df.unionByName(
            candidates_df.withColumn("is_new", F.lit(False))
        )
    return (
        _deduplicate_sensor_readings(combined_df, F.max("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _get_latest_detections(detections: DataFrame) -> DataFrame:
    partitioned_df = _with_time_bucket(detections).repartition("stretch")
    return deduplicate_by_key(
        partitioned_df,
        ["reading_ms", "stretch", "join_email"],
        [prefer_greatest("revision")],
    ).drop("stretch")


def detect_steps(
    runner: StreamRunner, steps: FeedStream, motion: FeedStream, curated: DataFrame
) -> OutputReader:
    """Score each user and timestamp with the lake's step model as soon as both sensor readings have arrived.

    Readings are retained indefinitely in a table partitioned by day, and each batch reads only the days it affects.
    If a higher-ranked reading arrives later, a new revision is appended. The output returns the latest revision.
    """
    name = "live/step_detections"
    detections = runner.lake.table(name)
    pending_table = runner.lake.table("live/sensor_readings", partition_by="day")
    score = step_score(load_step_model(runner.lake))
    streams = {STEP_TRAINER.name: steps.rows, ACCELEROMETER.name: motion.rows}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(detections, batch_id):
            return
        feed_dfs = (
            batch_df.filter(batch_df.feed == feed).select(df.columns)
            for feed, df in streams.items()
        )
        new_df = materialise(_union_sensor_readings(*feed_dfs, curated), "halves")
        updated_df = _merge_pending_readings(new_df, pending_table)
        append_batch(
            pending_table,
            new_df.hint("rebalance", "day"),
            batch_id,
            combine=_deduplicate_sensor_readings,
        )
        fused_df = updated_df.dropna(subset=["trainer", "phone"]).select(
            *_INSTANT_KEYS, "trainer.*", "phone.*"
        )
        revision = F.lit(batch_id).cast("bigint")
        scored_df = fused_df.withColumns(
            {"score": score, "is_step": score >= 0.5, "revision": revision}
        )
        append_batch(detections, scored_df, batch_id, combine=_get_latest_detections)

    runner.for_each_batch(union_labelled("feed", streams), name, write_batch)
    return lambda: _get_latest_detections(detections.read()).drop("revision")


def stream_step_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the step model, then replay both sensor feeds and return every fused reading with its score."""
    derived = DerivedZones(spark, data_dir)
    lake = Lake.at(spark, None)
    fused_df = fuse_by_owner(derived.step_trainer_by_owner, derived.accelerometer_clean)
    train_step_model(fused_df, derived.landing.table("step_labels"), lake)
    feeds = [
        derived.landing.arrivals(STEP_TRAINER),
        derived.landing.arrivals(ACCELEROMETER),
    ]
    return replay(lake, detect_steps, feeds, derived.customer_curated)
