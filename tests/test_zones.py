"""Tests for the five zone jobs and the refresh pipeline."""

import pytest

from stridelake.feeds import FEEDS
from stridelake.plans import zones
from stridelake.plans.refresh import ZONES, ZoneRejected, refresh, zone_status
from stridelake.session import configured
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from tests import small_study
from tests.cluster import NO_BROADCAST_CONF
from tests.compare import assert_rows
from tests.tables import (
    MIDNIGHT_MS,
    ACCELEROMETER_SCHEMA,
    STEP_TRAINER_SCHEMA,
    customer,
    create_df,
    add_landed_at,
    write_tables,
)


def assert_zones(lake):
    for name, rows in small_study.EXPECTED_ZONES.items():
        assert_rows(lake.zone(name).read(), rows)


def make_failing_check(rejected_zone):
    def check_zone(zone, report):
        if zone == rejected_zone:
            raise ZoneRejected(zone)

    return check_zone


@pytest.mark.parametrize("zone_format", ["json", "parquet"])
def test_refresh_builds_expected_zones(spark, study_dir, tmp_path, zone_format):
    lake = Lake(spark, str(tmp_path), zone_format)
    reports = refresh(LandingTables(spark, study_dir), lake)
    assert_zones(lake)
    assert reports["customer_trusted"] == {
        "landing_rows": 11,
        "consenting_rows": 9,
        "zone_rows": 7,
    }
    assert reports["accelerometer_trusted"] == {
        "trusted_emails": 6,
        "landing_rows": 10,
        "zone_rows": 6,
    }
    assert list(tmp_path.glob(f"machine_learning_curated/*/part-*.{zone_format}"))


def test_refresh_fully_overwrites_zones(spark, study_dir, empty_dir, lake):
    refresh(LandingTables(spark, study_dir), lake)
    dtypes_by_zone = {name: lake.zone(name).read().dtypes for name in ZONES}
    refresh(LandingTables(spark, empty_dir), lake)
    for name in ZONES:
        assert lake.zone(name).read().isEmpty()
        assert lake.zone(name).read().dtypes == dtypes_by_zone[name]


def test_zone_jobs_can_run_individually(spark, study_dir, lake):
    landing = LandingTables(spark, study_dir)
    with pytest.raises(FileNotFoundError, match="customer_trusted"):
        refresh(landing, lake, only=["accelerometer_trusted"])
    with pytest.raises(ValueError, match="No such zones"):
        refresh(landing, lake, only=["customer"])
    for name in ZONES:
        assert list(refresh(landing, Lake(spark, lake.root), only=[name])) == [name]
    assert_zones(lake)


def test_failed_refresh_preserves_previous_data_and_resumes_from_failed_zone(
    spark, study_dir, empty_dir, lake
):
    refresh(LandingTables(spark, empty_dir), lake)
    landing = LandingTables(spark, study_dir)
    with pytest.raises(ZoneRejected):
        refresh(landing, lake, gate=make_failing_check("customer_curated"))
    assert lake.zone("customer_curated").read().isEmpty()
    assert len(lake.zone("customer_curated").unused_folders()) == 1
    with pytest.raises(ZoneRejected):
        refresh(
            landing,
            Lake(spark, lake.root),
            resume=True,
            gate=make_failing_check("machine_learning_curated"),
        )
    assert list(refresh(landing, Lake(spark, lake.root), resume=True)) == [
        "machine_learning_curated"
    ]
    assert_zones(lake)
    runs = zip(ZONES, [2, 2, 3, 3, 4])
    assert_rows(
        zone_status(lake),
        [(name, run, len(small_study.EXPECTED_ZONES[name])) for name, run in runs],
    )


def test_transforms_ignore_column_name_case_and_whitespace(spark, study_dir):
    def uppercase_and_pad_columns(df):
        return df.toDF(*(f" {name.upper()}\t" for name in df.columns))

    customers_df, accel_df, steps_df = (
        uppercase_and_pad_columns(LandingTables(spark, study_dir).records(feed))
        for feed in FEEDS
    )
    trusted_df = uppercase_and_pad_columns(zones.trust_customers(customers_df))
    accel_df = uppercase_and_pad_columns(
        zones.trust_accelerometer(accel_df, trusted_df)
    )
    curated_df = uppercase_and_pad_columns(zones.curate_customers(trusted_df, accel_df))
    joined_df = zones.fuse_readings(
        curated_df,
        uppercase_and_pad_columns(zones.trust_step_trainer(steps_df, curated_df)),
        accel_df,
    )
    assert_rows(joined_df, small_study.EXPECTED_ZONES["machine_learning_curated"])


def test_rejects_column_names_that_collide_after_normalisation(spark):
    with pytest.raises(ValueError, match="differ only in case or padding"):
        zones.trust_customers(
            spark.range(1).selectExpr("id AS email", "id AS ` Email`")
        )


def test_timestamps_are_compared_as_strings(spark):
    time_strings = [
        "1000",
        " 1000  ",
        "01000",
        "+1000",
        "1000.0",
        "1.0E3",
        "\t1000",
        "-5",
        "-0",
        None,
    ]
    steps_df = create_df(
        spark, STEP_TRAINER_SCHEMA, [(text, "s", 1.0) for text in time_strings]
    )
    accel_df = create_df(
        spark,
        ACCELEROMETER_SCHEMA,
        [small_study.motion("u", time, 0.0) for time in (1000, -5, 0, None)],
    )
    assert_rows(
        zones.pair_by_time(steps_df, accel_df).select("timestamp"),
        [("1000",), ("1000",), ("-5",)],
    )


def test_timestamp_join_preserves_extra_columns(spark):
    steps_df = create_df(spark, "sensorreadingtime string, battery int", [("7", 80)])
    accel_df = create_df(
        spark, "user string, timestamp string, battery int", [("u", " 7", 15)]
    )
    joined_df = zones.pair_by_time(steps_df, accel_df)
    assert joined_df.columns == [
        "sensorreadingtime",
        "battery",
        "join_email",
        "timestamp",
        "accel_battery",
    ]
    assert_rows(joined_df, [("7", 80, "u", "7", 15)])


def test_timestamp_join_processes_each_time_bucket_in_one_task(spark, tmp_path, lake):
    times = range(MIDNIGHT_MS, MIDNIGHT_MS + 200_000, 400)
    data_dir = write_tables(
        tmp_path,
        customer_landing=add_landed_at([customer("u", "s", 1)]),
        accelerometer_landing=add_landed_at([("u", ms, 0.0, 0.0, 1.0) for ms in times]),
        step_trainer_landing=add_landed_at([(str(ms), "s", 250.0) for ms in times]),
    )
    with configured(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        refresh(LandingTables(spark, data_dir), lake)
    joined_df = lake.zone("machine_learning_curated").read()
    assert_rows(joined_df.select("timestamp"), [(str(ms),) for ms in times])
    bucket_files = (
        joined_df.selectExpr("bigint(timestamp) div 20000", "input_file_name()")
        .distinct()
        .collect()
    )
    assert len(bucket_files) == 10 and len({file for _, file in bucket_files}) > 1
