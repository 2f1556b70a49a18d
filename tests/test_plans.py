"""Tests for the physical plan properties that are needed to scale to large datasets."""

import re

import pytest

from stridelake.analytics import activity, consent, fusion
from stridelake.audits import json_feeds
from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.plans import zones
from stridelake.plans.derived import DerivedZones
from stridelake.plans.ingest import JsonLanding, unpack_archive
from stridelake.plans.publishing import zone_catalog_scan
from stridelake.plans.refresh import ZONES, refresh
from stridelake.session import configured, shuffle_partition_conf
from stridelake.sources.files import Folder
from stridelake.sources.json_lines import parse_lines, typed_records
from stridelake.sources.landing import LandingTables, landed_between
from stridelake.sources.scratch import materialise
from tests.cluster import NO_BROADCAST_CONF
from tests.compare import assert_rows, physical_plan
from tests.tables import (
    DAY_MS,
    LANDED_AT_FIELD,
    MIDNIGHT_MS,
    STEP_TRAINER_SCHEMA,
    at,
    create_df,
)


@pytest.fixture(scope="module")
def derived(spark, sample_dir):
    return DerivedZones(spark, sample_dir)


def get_shuffle_keys(df) -> list[set[str]]:
    exchanges = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)", physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", keys)) for keys in exchanges]


def test_consent_and_validity_filters_are_pushed_down(derived):
    assert "GreaterThan(sharewithresearchasofdate,0)" in physical_plan(
        derived.customer_trusted
    )
    assert "GreaterThanOrEqual(timestamp_ms,946684800000)" in physical_plan(
        derived.accelerometer_clean
    )


@pytest.fixture
def scans(spark, monkeypatch) -> list[str]:
    """Record the location of every file scan in DataFrames that are written or collected."""
    locations, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    collect = df_class.collect

    def record_scans(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            locations.extend(re.findall("Location: .*", physical_plan(df)))
        return df

    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_scans(df))))
    monkeypatch.setattr(df_class, "collect", lambda df: collect(record_scans(df)))
    return locations


@pytest.mark.parametrize("source", ["tables", "json"])
def test_jobs_scan_input_at_most_once_before_write_without_broadcast(
    spark, sample_dir, lake, scans, source
):
    landing = LandingTables(spark, sample_dir)
    if source == "json":
        landing = JsonLanding(spark, unpack_archive(landing))
    accel_dir = "/accelerometer"
    steps_dir = "/step_trainer"
    inputs = [
        ["/customer"],
        [accel_dir],
        [accel_dir],
        [steps_dir],
        [accel_dir, steps_dir],
    ]
    scan_counts = []
    with configured(spark, NO_BROADCAST_CONF):
        for name, folders in zip(ZONES, inputs):
            scans.clear()
            refresh(landing, lake, only=[name])
            scan_counts += [sum(folder in scan for scan in scans) for folder in folders]
    assert scan_counts == [1, 2, 1, 2, 2, 2]
    assert set(Folder(spark, lake.root).names()) == {"_runs", *ZONES}


def test_curation_prunes_readings_to_user_column_and_shuffles_each_side_once(
    spark, derived
):
    trusted_df = materialise(
        zones.trust_customers(derived.landing.records(CUSTOMER)), "trusted"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        curated_df = zones.curate_customers(
            trusted_df, derived.landing.records(ACCELEROMETER)
        )
        assert "ReadSchema: struct<user_email:string>" in physical_plan(curated_df)
        assert get_shuffle_keys(curated_df) == [{"email"}, {"email"}]


def test_fuse_by_owner_reuses_upstream_partitioning_and_sort_order(derived):
    input_dfs = derived.step_trainer_by_owner, derived.accelerometer_clean
    plan = physical_plan(fusion.fuse_by_owner(*input_dfs))
    for node in (") Exchange\n", ") BroadcastExchange\n", ") Sort\n"):
        assert (
            plan.count(node)
            == sum(physical_plan(df).count(node) for df in input_dfs)
            > 0
        )


def test_reading_windows_are_partitioned_by_user_and_time_bucket(derived):
    accel_df = materialise(derived.accelerometer_clean, "motion")
    steps_df = materialise(derived.step_trainer_by_owner, "steps")
    assert get_shuffle_keys(activity.summarise_motion(accel_df)) == [{"user", "_slice"}]
    assert get_shuffle_keys(fusion.fuse_nearest(steps_df, accel_df)) == [
        {"join_email", "_slice"}
    ]
    assert get_shuffle_keys(activity.count_steps(accel_df))[0] == {"user", "_slice"}


def test_consent_audit_prunes_measurement_columns(spark, sample_dir):
    assert "x:double" not in physical_plan(
        consent.readings_outside_consent(spark, sample_dir)
    )


def test_json_lines_are_parsed_once_without_python_udfs(derived):
    parsed_df = parse_lines(derived.landing.lines(ACCELEROMETER), ACCELEROMETER.schema)
    plan = physical_plan(typed_records(parsed_df, ACCELEROMETER.schema))
    assert (
        plan.count("split(")
        == plan.count("from_json(StructField(items,ArrayType(MapType")
        == 1
    )
    assert "Python" not in plan + physical_plan(
        json_feeds.infer_schemas(derived.landing.all_lines())
    )


def test_incremental_load_prunes_earlier_partitions(spark, tmp_path):
    rows = [("1", "s", 1.0, at(MIDNIGHT_MS + day * DAY_MS)) for day in range(2)]
    table_path = tmp_path / "step_trainer_landing.parquet"
    create_df(spark, STEP_TRAINER_SCHEMA + LANDED_AT_FIELD, rows).write.parquet(
        str(table_path), partitionBy="landed_at"
    )
    with configured(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        new_df = landed_between(
            LandingTables(spark, str(tmp_path)).arrivals(STEP_TRAINER),
            at(MIDNIGHT_MS + 1),
            None,
        )
        assert re.search(r"PartitionFilters: .*landed_at#\d+ >=", physical_plan(new_df))
        assert_rows(new_df, rows[1:])


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    key = "spark.sql.shuffle.partitions"
    assert shuffle_partition_conf(spark, 2**40) == {}
    with configured(spark, {key: spark.conf.get(key)}):
        spark.conf.unset(key)
        assert [
            shuffle_partition_conf(spark, size)[key] for size in (0, 2**40, 2**50)
        ] == ["4", "16384", "200000"]


def test_distinct_count_shuffles_readings_once_by_time_bucket(spark, study_dir):
    reading_keys = [
        keys
        for keys in get_shuffle_keys(zone_catalog_scan(spark, study_dir))
        if "email" not in keys
    ]
    assert reading_keys == [{"_together"}] * 3
