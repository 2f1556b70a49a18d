"""Test that stream-stream joins pack multiple readings into each state row. All readings are synthetic."""

from pyspark.sql import functions as F

from stridelake.session import configured
from stridelake.streaming.packs import estimate_bucket_count
from stridelake.streaming.zones import pair_streams
from tests.compare import assert_rows
from tests.tables import (
    CUSTOMER_SCHEMA,
    DAY_MS,
    MIDNIGHT_MS,
    ACCELEROMETER_SCHEMA,
    STEP_TRAINER_SCHEMA,
    customer,
    create_df,
)
from tests.test_streaming import RestartingJob, phone, trainer


def test_stream_join_packs_state_without_losing_matches(spark, lake, monkeypatch):
    # This job passes its entire input as the sample.
    monkeypatch.setattr("stridelake.operators.joins.SAMPLE_FRACTION", 1.0)
    job = RestartingJob(
        lake,
        pair_streams,
        [STEP_TRAINER_SCHEMA, ACCELEROMETER_SCHEMA],
        create_df(spark, CUSTOMER_SCHEMA, [customer("U", "S", 1)]),
    )
    step_rows = [trainer(400 * (n % 250), float(n)) for n in range(300)] + [
        trainer(119_999)
    ]
    accel_rows = [phone(200 * (n % 450), float(n)) for n in range(500)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        job.deliver(MIDNIGHT_MS + 120_000, step_rows, accel_rows)
    assert (
        job.progress["live/machine_learning_curated"].stateOperators[0].numRowsUpdated
        < 30
    )
    # The remaining deliveries arrive in the last millisecond of allowed lateness for the end of the second minute.
    deadline_ms = DAY_MS + 119_999
    job.deliver(
        MIDNIGHT_MS + deadline_ms, [trainer(deadline_ms)], [phone(deadline_ms - 1)]
    )
    job.deliver(MIDNIGHT_MS + deadline_ms, [trainer(deadline_ms)], [])
    joined_df = job.deliver(MIDNIGHT_MS + deadline_ms, [], [phone(119_999)])
    expected = [
        (s[0], s[2], a[4])
        for s in step_rows
        for a in [*accel_rows, phone(119_999)]
        if s[0] == str(a[1])
    ]
    assert_rows(
        joined_df.select("timestamp", "distancefromobject", "accel_z"), expected
    )


def test_bucket_count_increases_with_feed_density(spark):
    samples = [
        spark.range(size).select(F.col("id").alias("instant")) for size in (0, 10, 100)
    ]
    assert [estimate_bucket_count(sample) for sample in samples] == [3, 3, 27]
