"""Streaming jobs that maintain the five zones. Output is stored under `live/`, separate from the batch zones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, STEP_TRAINER
from stridelake.functions.consent import RESEARCH_CONSENT_COLUMN, has_consent
from stridelake.functions.text import normalised
from stridelake.functions.times import DAY_MS, parse_digits_ms, epoch_ms
from stridelake.operators.columns import union_labelled
from stridelake.operators.joins import find_hot_join_keys
from stridelake.plans import zones
from stridelake.plans.derived import DerivedZones
from stridelake.sources.files import Journal
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from stridelake.sources.scratch import materialise, temporary_scratch
from stridelake.streaming.packs import estimate_bucket_count, packed_join
from stridelake.streaming.replay import replay
from stridelake.streaming.runner import OutputReader, StreamRunner, append_batch
from stridelake.streaming.sources import FeedStream


def live_trusted_customers(lake: Lake) -> DataFrame:
    """Read the output of `keep_customers_trusted`, deduplicated by serial number."""
    return zones.one_per_serial(lake.stored("live/customer_trusted").read())


def keep_customers_trusted(runner: StreamRunner, customers: FeedStream) -> OutputReader:
    """Upsert consenting customers by serial number. A lower-ranked record is ignored even if it arrives later.

    Each batch only appends its top-ranked record per serial number. Superseded records are filtered out on read
    and permanently removed during compaction.
    """
    name = "live/customer_trusted"
    zone = runner.lake.zone(name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            zone,
            zones.trust_customers(batch_df),
            batch_id,
            combine=zones.one_per_serial,
        )

    runner.for_each_batch(customers.rows.drop("landed_at"), name, write_batch)
    return partial(live_trusted_customers, runner.lake)


def stream_customer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all customer records and updates, and return the trusted customers."""
    history_df = LandingTables(spark, data_dir).customer_history("landed_at")
    return replay(Lake.at(spark, None), keep_customers_trusted, [history_df])


def pass_trusted_motion(
    runner: StreamRunner, motion: FeedStream, trusted: DataFrame
) -> OutputReader:
    """Append the readings of trusted customers as they arrive, including all late data."""
    name = "live/accelerometer_trusted"
    zone = runner.lake.zone(name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(zone, zones.trust_accelerometer(batch_df, trusted), batch_id)

    runner.for_each_batch(motion.rows.drop("landed_at"), name, write_batch)
    return zone.read


def stream_accelerometer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the accelerometer feed and return its trusted zone."""
    derived = DerivedZones(spark, data_dir)
    trusted = materialise(derived.customer_trusted, "trusted")
    return replay(
        Lake.at(spark, None),
        pass_trusted_motion,
        [derived.landing.arrivals(ACCELEROMETER)],
        trusted,
    )


def _aggregate_activity(rows: DataFrame) -> DataFrame:
    """Aggregate reading counts and first and last arrival times, grouping by all other columns."""
    aggs = {"readings": F.sum, "first_landed_at": F.min, "last_landed_at": F.max}
    return rows.groupBy(rows.drop(*aggs).columns).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )


def live_curated_customers(lake: Lake) -> DataFrame:
    """Read the output of `admit_curated_customers`, aggregated per customer."""
    return _aggregate_activity(lake.table("live/customer_curated").read())


def admit_curated_customers(
    runner: StreamRunner, motion: FeedStream, trusted: DataFrame
) -> OutputReader:
    """Promote trusted customers to curated on their first reading, and track reading counts and arrival times.

    Each batch appends partial aggregates, which are combined on read and during compaction.
    """
    name = "live/customer_curated"
    table = runner.lake.table(name)
    candidates_df = zones.one_per_email(
        zones.with_normalised(trusted, "email").filter(has_consent())
    )
    customers_df = materialise(
        candidates_df.select("email", "serialnumber", RESEARCH_CONSENT_COLUMN), "people"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        curated_df = (
            _aggregate_activity(batch_df)
            .join(customers_df, "email")
            .select(*customers_df.columns, *batch_df.drop("email").columns)
        )
        append_batch(table, curated_df, batch_id, combine=_aggregate_activity)

    activity_df = motion.rows.select(
        normalised("user").alias("email"),
        F.lit(1).alias("readings"),
        F.col("landed_at").alias("first_landed_at"),
        F.col("landed_at").alias("last_landed_at"),
    )
    runner.for_each_batch(activity_df, name, write_batch)
    return partial(live_curated_customers, runner.lake)


def stream_customer_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the accelerometer feed and return the curated customers with their reading counts and arrival times."""
    derived = DerivedZones(spark, data_dir)
    readings_df = derived.landing.arrivals(ACCELEROMETER).select("user", "landed_at")
    return replay(
        Lake.at(spark, None),
        admit_curated_customers,
        [readings_df],
        derived.customer_trusted,
    )


def pass_new_steps(
    runner: StreamRunner, steps: FeedStream, curated: DataFrame
) -> OutputReader:
    """Deduplicate and append the readings of curated devices.

    Duplicates can arrive arbitrarily late, so every reading is kept in state, keyed by the whole row.
    `dropDuplicates` would send all copies of one reading to a single task; an aggregate combines them
    before the shuffle. A reading is new if it has appeared in only one batch, identified by its start time.
    """
    name = "live/step_trainer_trusted"
    zone = runner.lake.zone(name)
    readings_df = steps.of_devices(curated).drop("landed_at")
    new_readings_df = (
        readings_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*readings_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    runner.for_each_batch(
        new_readings_df, name, partial(append_batch, zone), mode="update"
    )
    return zone.read


def stream_step_trainer_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the step trainer feed and return the deduplicated trusted readings."""
    derived = DerivedZones(spark, data_dir)
    readings_df = derived.landing.arrivals(STEP_TRAINER)
    return replay(
        Lake.at(spark, None), pass_new_steps, [readings_df], derived.customer_curated
    )


def landed_within(reading_ms: Column, min_delay_ms: int, max_delay_ms: int) -> Column:
    """Return whether a row's arrival delay is within the inclusive bounds, or false if its reading time is null."""
    landed_ms = epoch_ms(F.col("landed_at"))
    return (
        F.try_subtract(landed_ms, reading_ms)
        .between(min_delay_ms, max_delay_ms)
        .eqNullSafe(True)
    )


def pair_streams(
    runner: StreamRunner,
    steps: FeedStream,
    motion: FeedStream,
    curated: DataFrame,
    patience_ms: int = DAY_MS,
) -> OutputReader:
    """Join trusted readings on event time and append the pairs where both landed within `patience_ms` after it.

    Other trusted readings go to `live/not_on_time` and never advance the watermark. As long as each feed
    is read in arrival order, the watermark therefore drops no on-time reading, and evicts
    state for readings that can no longer match.

    On first start, the backlog is sampled to find hot keys to salt and to choose the bucket count for `packed_join`.
    Both are persisted, because new readings must map to the same join keys as those already in state.
    """
    name = "live/machine_learning_curated"
    trusted_steps_df = steps.of_devices(curated)
    trusted_motion_df = motion.of_users(curated)
    step_on_time = landed_within(parse_digits_ms("sensorreadingtime"), 0, patience_ms)
    motion_on_time = landed_within(F.col("timestamp"), 0, patience_ms)
    out_of_window_dfs = {
        STEP_TRAINER.name: trusted_steps_df.filter(~step_on_time),
        ACCELEROMETER.name: trusted_motion_df.filter(~motion_on_time),
    }
    runner.append(union_labelled("feed", out_of_window_dfs), "live/not_on_time")

    def prepare_join_inputs(
        steps_df: DataFrame, motion_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return (
            zones.steps_by_instant(steps_df.filter(step_on_time).drop("landed_at")),
            zones.motion_by_instant(motion_df.filter(motion_on_time).drop("landed_at")),
        )

    layout_journal = Journal(runner.lake.spark, runner.lake.path(f"{name}/_layout"))
    if not layout_journal.latest()[0]:
        with temporary_scratch():
            samples = [
                materialise(rows.select("instant"), "instants")
                for rows in prepare_join_inputs(steps.sample, motion.sample)
            ]
            layout_journal.add(
                1,
                {
                    "crowded": find_hot_join_keys(*samples, "instant"),
                    "lanes": estimate_bucket_count(*samples),
                },
            )
    _, join_layout = layout_journal.latest()
    if "lanes" not in join_layout:
        raise ValueError(
            f"The checkpoint of {name} holds unpacked readings; stream the feeds into a new lake"
        )
    left, right = prepare_join_inputs(trusted_steps_df, trusted_motion_df)
    joined_df = packed_join(
        left, right, join_layout["crowded"], join_layout["lanes"], patience_ms
    )
    return runner.append(
        zones.select_fused_columns(joined_df, left, right),
        name,
        runner.lake.zone_format,
    )


def stream_machine_learning_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both sensor feeds and return the joined readings, allowing up to one day of lateness."""
    derived = DerivedZones(spark, data_dir)
    feeds = [
        derived.landing.arrivals(STEP_TRAINER),
        derived.landing.arrivals(ACCELEROMETER),
    ]
    return replay(Lake.at(spark, None), pair_streams, feeds, derived.customer_curated)
