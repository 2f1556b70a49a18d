"""Tests for streaming restarts, batch retries, late data and state size."""

import pytest

from stridelake.definitions import build_definition_sql
from stridelake.feeds import ACCELEROMETER, FEEDS, STEP_TRAINER
from stridelake.models import steps as step_model
from stridelake.models.storage import store_model
from stridelake.operators.sizes import estimated_bytes, shuffle_partitions
from stridelake.plans.derived import DerivedZones
from stridelake.session import configured
from stridelake.sources import tables
from stridelake.sources.files import Journal
from stridelake.sources.lake import Lake
from stridelake.streaming import activity, detection, ingest, sources, zones
from stridelake.streaming.replay import replay
from stridelake.streaming.runner import StreamRunner
from stridelake.streaming.sources import FeedStream
from tests import plain_json
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.tables import (
    CUSTOMER_SCHEMA,
    DAY_MS,
    LANDED_AT_FIELD,
    RAW_LINES_SCHEMA,
    MIDNIGHT_MS,
    ACCELEROMETER_SCHEMA,
    NAN,
    STEP_TRAINER_SCHEMA,
    customer,
    create_df,
    add_landed_at,
)


class CrashingRunner(StreamRunner):
    """Runner that writes each batch, then fails before Spark commits it to the checkpoint."""

    def for_each_batch(self, df, name, write_batch, mode="append"):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        super().for_each_batch(df, name, write_and_fail, mode)


class RestartingJob:
    """Streaming job that restarts for every input batch, recovering state only from storage."""

    def __init__(self, lake, job, schemas, *static_dfs):
        self.lake = lake
        self.job = job
        self.schemas = schemas
        self.known = static_dfs
        self.progress = {}

    def deliver(self, landed_ms, *feeds, runner_type=StreamRunner):
        spark, streams = self.lake.spark, []
        for index, (schema, rows) in enumerate(zip(self.schemas, feeds, strict=True)):
            input_df = create_df(
                spark, schema + LANDED_AT_FIELD, add_landed_at(rows, landed_ms)
            )
            input_dir = self.lake.path(f"inbox{index}")
            if rows or not self.progress:
                input_df.coalesce(1).write.parquet(input_dir, mode="append")
            streams.append(
                FeedStream(
                    spark.readStream.schema(input_df.schema).parquet(input_dir),
                    input_df,
                )
            )
        runner = runner_type(Lake(spark, self.lake.root), state_partitions=2)
        read_output = self.job(runner, *streams, *self.known)
        self.progress = runner.run()
        return read_output()

    def deliver_with_a_crash(self, landed_ms, *feeds):
        with pytest.raises(Exception, match="power cut"):
            self.deliver(landed_ms, *feeds, runner_type=CrashingRunner)
        return self.deliver(landed_ms, *([] for _ in feeds))


@pytest.fixture
def owner(spark):
    return create_df(spark, CUSTOMER_SCHEMA, [customer("U", "S", 1)])


def phone(ms, z=1.0):
    return "u", MIDNIGHT_MS + ms, 0.0, 0.0, z


def trainer(ms, distance=250.0):
    return str(MIDNIGHT_MS + ms), "s", distance


def test_minute_aggregates_are_idempotent_on_retry_and_include_late_rows(lake, owner):
    job = RestartingJob(lake, activity.track_minutes, [ACCELEROMETER_SCHEMA], owner)
    job.deliver(MIDNIGHT_MS, [phone(0, 1.0), phone(-1, 5.0)])
    minutes_df = job.deliver_with_a_crash(
        MIDNIGHT_MS + 400 * DAY_MS, [phone(59_999, 2.0), phone(59_999, 6.0)]
    )
    assert_rows(
        minutes_df,
        [("u", MIDNIGHT_MS - 60_000, 1, 5.0, 5.0), ("u", MIDNIGHT_MS, 3, 3.0, 6.0)],
    )


def test_deduplicates_after_crash_regardless_of_lateness(lake, owner):
    job = RestartingJob(lake, zones.pass_new_steps, [STEP_TRAINER_SCHEMA], owner)
    first_batch = [trainer(0, 0.0), trainer(0, NAN), (None, "s", None)]
    second_batch = [trainer(1), trainer(1)]
    job.deliver(MIDNIGHT_MS, first_batch)
    job.deliver_with_a_crash(MIDNIGHT_MS + DAY_MS, first_batch + second_batch)
    stored_df = job.deliver(
        MIDNIGHT_MS + 400 * DAY_MS,
        [*second_batch, trainer(0, -0.0), (None, " S", None), trainer(2)],
    )
    assert_rows(stored_df, [*first_batch, trainer(1), trainer(2)])


def test_late_reading_merges_sessions_across_midnight(lake):
    job = RestartingJob(lake, activity.track_device_sessions, [STEP_TRAINER_SCHEMA])
    assert (
        job.deliver(
            MIDNIGHT_MS, [trainer(-110_000), trainer(-50_000), trainer(70_000)]
        ).count()
        == 2
    )
    assert_rows(
        job.deliver(MIDNIGHT_MS + 30 * DAY_MS, [trainer(10_000)]),
        [("s", MIDNIGHT_MS - 110_000, MIDNIGHT_MS + 70_000, 4)],
    )


def test_customer_upsert_ignores_lower_ranked_records(lake):
    job = RestartingJob(lake, zones.keep_customers_trusted, [CUSTOMER_SCHEMA])
    job.deliver(MIDNIGHT_MS, [customer("a", "s", 5), customer("b", None, 5)])
    updates = [
        customer("c", "s", 4, updated=900),
        customer("a", "s", 0, updated=900),
        customer("d", None, 6),
    ]
    assert_rows(
        job.deliver_with_a_crash(MIDNIGHT_MS + DAY_MS, updates),
        [customer("a", "s", 5), customer("d", None, 6)],
    )


def test_customer_upsert_preserves_base_files_and_compacts_small_loads(
    lake, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOADS", 2)
    job = RestartingJob(lake, zones.keep_customers_trusted, [CUSTOMER_SCHEMA])
    zone = lake.zone("live/customer_trusted")
    customers = [customer(f"e{n}", f"s{n}", 1) for n in range(100)]
    job.deliver(MIDNIGHT_MS, customers)
    base_files = set(zone.read().inputFiles())
    for consent in (2, 4, 3):
        current_df = job.deliver(MIDNIGHT_MS, [customer("e0", "s0", consent)])
    assert_rows(current_df, [customer("e0", "s0", 4), *customers[1:]])
    assert base_files < set(zone.read().inputFiles())
    assert (len(zone.manifest()["folders"]), zone.read().count()) == (2, 101)


def test_replay_emits_small_ordered_batches_and_respects_shuffle_partitions(
    spark, sample_dir, lake, monkeypatch
):
    readings_df = DerivedZones(spark, sample_dir).landing.arrivals(STEP_TRAINER)
    batches = []
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sources, "BYTES_PER_CORE", estimated_bytes(readings_df) // (6 * cores)
    )

    def record_batch_stats(batch_df, batch_id):
        stats = batch_df.selectExpr(
            "count(*)", "min(landed_at)", "max(landed_at)"
        ).first()
        batches.append((*stats, shuffle_partitions(batch_df)))

    def job(runner, steps_stream):
        runner.for_each_batch(steps_stream.rows, "probe", record_batch_stats)
        return lambda: readings_df

    with configured(spark, {"spark.sql.shuffle.partitions": "12"}):
        replay(lake, job, [readings_df])
    sizes, start_times, end_times, partition_counts = zip(*batches)
    assert (
        sum(sizes) == readings_df.count()
        and max(sizes) < sum(sizes) / 5
        and set(partition_counts) == {12}
    )
    assert all(end < next_start for end, next_start in zip(end_times, start_times[1:]))


def test_stream_join_buffers_unmatched_rows_quarantines_late_rows_and_evicts_state(
    spark, lake, owner
):
    job = RestartingJob(
        lake, zones.pair_streams, [STEP_TRAINER_SCHEMA, ACCELEROMETER_SCHEMA], owner
    )
    job.deliver(MIDNIGHT_MS + 5, [trainer(0), trainer(1)], [phone(2)])
    job.deliver(MIDNIGHT_MS + DAY_MS + 1, [trainer(2)], [phone(0), phone(1)])
    job.deliver(MIDNIGHT_MS + 5 * DAY_MS, [trainer(5 * DAY_MS)], [phone(5 * DAY_MS)])
    joined_df = job.deliver(MIDNIGHT_MS + 5 * DAY_MS, [], [phone(5 * DAY_MS)])
    assert_rows(
        joined_df.select("timestamp"),
        [(str(MIDNIGHT_MS + ms),) for ms in (1, 2, 5 * DAY_MS, 5 * DAY_MS)],
    )
    late_df = spark.read.parquet(lake.path("live/not_on_time"))
    assert_rows(late_df.select("feed", "timestamp"), [("accelerometer", MIDNIGHT_MS)])
    assert (
        job.progress["live/machine_learning_curated"].stateOperators[0].numRowsRemoved
        == 5
    )


def test_skewed_timestamp_salting_is_stable_across_restarts(
    spark, lake, owner, as_on_a_cluster
):
    job = RestartingJob(
        lake, zones.pair_streams, [STEP_TRAINER_SCHEMA, ACCELEROMETER_SCHEMA], owner
    )
    job.deliver(
        MIDNIGHT_MS,
        [trainer(0, float(n)) for n in range(6)],
        [phone(0, float(n)) for n in range(8)],
    )
    joined_df = job.deliver(MIDNIGHT_MS + 1, [trainer(0, 6.0)], [phone(0, 8.0)])
    assert Journal(spark, lake.path("live/machine_learning_curated/_layout")).latest()[
        1
    ]["crowded"]
    expected = [(float(distance), float(z)) for distance in range(7) for z in range(9)]
    assert_rows(joined_df.select("distancefromobject", "accel_z"), expected)


@pytest.mark.parametrize("deliveries", [1, 7])
def test_stream_join_is_independent_of_batch_boundaries(
    spark, awkward_dir, lake, deliveries
):
    derived = DerivedZones(spark, awkward_dir)
    feed_dfs = [
        derived.landing.arrivals(STEP_TRAINER),
        derived.landing.arrivals(ACCELEROMETER),
    ]
    joined_df = replay(
        lake,
        zones.pair_streams,
        feed_dfs,
        derived.customer_curated,
        deliveries=deliveries,
    )
    assert_matches_sql(
        joined_df, build_definition_sql("stream_machine_learning_curated"), awkward_dir
    )


def test_ingestion_stores_each_line_exactly_once(spark, data_dir):
    counts = {}
    for feed in FEEDS:
        for name, _, line in plain_json.read_archived_lines(data_dir, feed):
            counts.setdefault((feed.name, name), [0, 0])[
                plain_json.record(line, feed) is None
            ] += 1
    assert_rows(
        ingest.stream_json_ingest(spark, data_dir),
        [(*file_key, *line_counts) for file_key, line_counts in counts.items()],
    )


def test_ingestion_recovers_from_crash(lake):
    def ingest_accelerometer(runner, lines_stream):
        return ingest.ingest_lines(runner, lines_stream.rows, ACCELEROMETER)

    job = RestartingJob(
        lake, ingest_accelerometer, [RAW_LINES_SCHEMA.removesuffix(LANDED_AT_FIELD)]
    )
    job.deliver(MIDNIGHT_MS, [("a", 1, '{"X":"1.5"}')])
    # The second line is intentionally truncated.
    counts_df = job.deliver_with_a_crash(
        MIDNIGHT_MS, [("b", 1, '{"x":2}'), ("b", 2, '{"x":')]
    )
    assert_rows(counts_df, [("a", 1, 0), ("b", 1, 1)])
    assert_rows(
        lake.table("live/accelerometer_records").read().select("x"), [(1.5,), (2.0,)]
    )


def test_streaming_scores_match_batch_classifier(spark, sample_dir):
    columns = "join_email", "reading_ms", "score"
    batch_rows = sorted(
        collect_rows(step_model.step_classifier(spark, sample_dir).select(*columns))
    )
    stream_rows = sorted(
        collect_rows(
            detection.stream_step_detection(spark, sample_dir).select(*columns)
        )
    )
    assert [row[:2] for row in stream_rows] == [row[:2] for row in batch_rows]
    assert [row[2] for row in stream_rows] == pytest.approx(
        [row[2] for row in batch_rows]
    )


def test_detections_are_updated_regardless_of_lateness_or_clock_skew(
    spark, lake, owner
):
    weights = [
        ("intercept", -1.0),
        ("lift", 0.0),
        ("closeness", 4.0),
        ("lift_by_closeness", 0.0),
    ]
    store_model(lake, "step_classifier", weights, "term string, weight double")
    job = RestartingJob(
        lake, detection.detect_steps, [STEP_TRAINER_SCHEMA, ACCELEROMETER_SCHEMA], owner
    )
    columns = ("distancefromobject", "is_step")
    assert_rows(
        job.deliver(MIDNIGHT_MS, [trainer(0), trainer(1)], [phone(0)]).select(*columns),
        [(250.0, False)],
    )
    job.deliver_with_a_crash(MIDNIGHT_MS + DAY_MS, [trainer(0, 150.0)], [])
    updated_df = job.deliver(
        MIDNIGHT_MS + 400 * DAY_MS,
        [trainer(402 * DAY_MS, 100.0)],
        [phone(1), phone(402 * DAY_MS)],
    )
    assert_rows(
        updated_df.select(*columns), [(150.0, True), (250.0, False), (100.0, True)]
    )


def test_detection_colocates_each_minute_and_updates_only_timestamps_with_new_readings(
    lake, owner
):
    weights = [
        ("intercept", -1.0),
        ("lift", 0.0),
        ("closeness", 4.0),
        ("lift_by_closeness", 0.0),
    ]
    store_model(lake, "step_classifier", weights, "term string, weight double")
    job = RestartingJob(
        lake, detection.detect_steps, [STEP_TRAINER_SCHEMA, ACCELEROMETER_SCHEMA], owner
    )
    times = range(0, 20_000, 400)
    with configured(
        lake.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        job.deliver(MIDNIGHT_MS, [*map(trainer, times)], [*map(phone, times)])
    table = lake.table("live/step_detections")
    assert table.read().selectExpr("input_file_name()").distinct().count() == 1
    latest_df = job.deliver(MIDNIGHT_MS + DAY_MS, [trainer(400, 150.0)], [])
    assert_rows(table.read().groupBy("revision").count(), [(0, 50), (1, 1)])
    assert_rows(
        latest_df.select("reading_ms", "is_step"),
        [(MIDNIGHT_MS + ms, ms == 400) for ms in times],
    )
