"""Tests for zone maintenance: merges, backfills, purges and incremental loads, including reruns."""

import gzip
import logging
from pathlib import Path

import pytest

from stridelake.analytics.fusion import fusion_by_owner
from stridelake.audits.stored_zones import (
    count_rule_violations,
    personal_data_inventory,
    zone_integrity,
)
from stridelake.definitions import build_definition_sql
from stridelake.feeds import ACCELEROMETER, CUSTOMER
from stridelake.plans import customer_updates, derived
from stridelake.plans.publishing import scratch_database
from stridelake.plans.refresh import ZONES, refresh
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from tests import small_study
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.tables import (
    MIDNIGHT_MS,
    at,
    customer,
    create_df,
    add_landed_at,
    write_tables,
)


@pytest.fixture
def landing(spark, study_dir):
    return LandingTables(spark, study_dir)


def get_withdrawn_emails(landing):
    return customer_updates.withdrawn_emails(
        landing.records(CUSTOMER), landing.customer_updates()
    )


def test_upsert_is_idempotent(landing, lake):
    refresh(landing, lake, only=["customer_trusted"])
    zone = lake.zone("customer_trusted")
    customer_updates.upsert_customers(zone, landing.customer_updates())
    assert zone.notes()["report"] == {"inserted": 1, "updated": 1, "deleted": 1}
    merged_rows = collect_rows(zone.read())
    customer_updates.upsert_customers(zone, landing.customer_updates())
    assert zone.notes()["report"] == {"inserted": 0, "updated": 0, "deleted": 0}
    assert_rows(zone.read(), merged_rows)


def test_backfill_is_idempotent_and_preserves_existing_files(landing, lake):
    refresh(landing, lake, only=ZONES[:2])
    zone = lake.zone("accelerometer_trusted")
    readings_df = landing.records(ACCELEROMETER)
    trusted_df = customer_updates.upsert_customers(
        lake.zone("customer_trusted"), landing.customer_updates()
    )
    existing_files = set(zone.read().inputFiles())
    new_rows = [small_study.motion("bob@example.com", 1000, 4.0)]
    assert_rows(
        customer_updates.backfill_readings(zone, readings_df, trusted_df), new_rows
    )
    assert_rows(customer_updates.backfill_readings(zone, readings_df, trusted_df), [])
    assert_rows(
        zone.read(), small_study.EXPECTED_ZONES["accelerometer_trusted"] + new_rows
    )
    assert existing_files < set(zone.read().inputFiles())


def test_purge_removes_data_from_all_files_and_is_idempotent(landing, lake):
    refresh(landing, lake)
    report_df = customer_updates.purge(lake, get_withdrawn_emails(landing))
    assert_rows(
        report_df.select("zone_name", "rows_deleted"), zip(ZONES, [1, 1, 1, 1, 4])
    )
    stored_bytes = b"".join(
        path.read_bytes() for path in Path(lake.root).rglob("*") if path.is_file()
    )
    assert (
        b"ann@" in stored_bytes
        and b"hal@" not in stored_bytes
        and b"sn-1" not in stored_bytes
    )
    assert count_rule_violations(lake).filter("broken_rows > 0").isEmpty()
    assert (
        customer_updates.purge(lake, get_withdrawn_emails(landing))
        .filter("rows_deleted > 0")
        .isEmpty()
    )


def test_purge_warns_about_stale_directories(spark, landing, tmp_path, caplog):
    refresh(landing, Lake(spark, str(tmp_path), "parquet"))
    lake = Lake(spark, str(tmp_path))
    with caplog.at_level(logging.WARNING):
        customer_updates.purge(lake, get_withdrawn_emails(landing))
    for name in ZONES:
        (stale_dir,) = lake.zone(name).unused_folders()
        assert stale_dir in caplog.text
        assert lake.zone(name).manifest()["format"] == "parquet"


def test_directories_and_catalog_tables_stay_current_after_each_operation(
    spark, landing, empty_dir, tmp_path
):
    database = scratch_database(spark)
    refresh(
        LandingTables(spark, empty_dir), Lake(spark, str(tmp_path)), database=database
    )
    readings_df = landing.records(ACCELEROMETER)
    operations = [
        lambda lake: refresh(landing, lake),
        lambda lake: customer_updates.upsert_customers(
            lake.zone(ZONES[0]), landing.customer_updates()
        ),
        lambda lake: customer_updates.backfill_readings(
            lake.zone(ZONES[1]), readings_df, lake.zone(ZONES[0]).read()
        ),
        lambda lake: lake.zone(ZONES[1]).compact(),
        lambda lake: customer_updates.purge(lake, get_withdrawn_emails(landing)),
    ]
    for operation in operations:
        operation(lake := Lake(spark, str(tmp_path)))
        for name in ZONES:
            current_df = lake.zone(name).read()
            json_df = spark.read.json(lake.path(name), current_df.schema).select(
                current_df.columns
            )
            assert_rows(
                json_df.union(database.scan(name)), collect_rows(current_df) * 2
            )
    assert not any(
        b"hal@" in path.read_bytes()
        for name in ZONES
        for path in (tmp_path / name).rglob("*.json")
    )


def test_audits_are_read_only_and_match_purge_counts(spark, study_dir, landing, lake):
    refresh(landing, lake)
    inventory = (
        personal_data_inventory(spark, study_dir, lake.root)
        .filter("email = 'hal@example.com'")
        .first()
    )
    deleted_counts_df = customer_updates.purge(
        lake, get_withdrawn_emails(landing)
    ).select("zone_name", "rows_deleted")
    assert_rows(deleted_counts_df, [(name, inventory[name]) for name in ZONES])
    versions = [lake.zone(name).version() for name in ZONES]
    assert (
        personal_data_inventory(spark, study_dir, lake.root)
        .filter("email = 'hal@example.com'")
        .isEmpty()
    )
    assert (
        zone_integrity(spark, study_dir, lake.root).filter("broken_rows > 0").isEmpty()
    )
    assert [lake.zone(name).version() for name in ZONES] == versions


def test_each_integrity_rule_detects_violations(spark, landing, lake):
    refresh(landing, lake)
    unknown_customer = customer("stranger", "x", 1)
    invalid_rows_by_zone = {
        "customer_trusted": [customer("dan@example.com", None, 0)],
        "accelerometer_trusted": [small_study.motion(None, 1, 0.0)] * 3,
        "customer_curated": [unknown_customer, unknown_customer],
        "step_trainer_trusted": [("1", "unknown", 1.0)] * 4,
        "machine_learning_curated": [small_study.fused("1", "unknown", 1.0, "cat", 0.0)]
        * 5,
    }
    for name, rows in invalid_rows_by_zone.items():
        schema = ", ".join(map(" ".join, lake.zone(name).read().dtypes))
        lake.zone(name).append(create_df(spark, schema, rows))
    assert [count for _, _, count in collect_rows(count_rule_violations(lake))] == [
        1,
        1,
        3,
        1,
        2,
        2,
        4,
        5,
        5,
    ]


def test_reports_reuse_stored_clean_readings_until_source_zone_changes(
    spark, awkward_dir, lake
):
    def reads_stored_table() -> bool:
        files = derived.DerivedZones(
            spark, awkward_dir, lake.root
        ).accelerometer_clean.inputFiles()
        return all("accelerometer_clean" in path for path in files)

    refresh(LandingTables(spark, awkward_dir), lake)
    derived.accelerometer_clean(spark, awkward_dir, lake.root)
    derived.step_trainer_clean(spark, awkward_dir, lake.root)
    assert reads_stored_table()
    before_df = fusion_by_owner(spark, awkward_dir, lake.root)
    assert_matches_sql(before_df, build_definition_sql("fusion_by_owner"), awkward_dir)
    fused_rows = collect_rows(before_df)
    withdrawn_email = fused_rows[0][0]
    customer_updates.purge(lake, create_df(spark, "email string", [(withdrawn_email,)]))
    assert not reads_stored_table()
    remaining_rows = collect_rows(fusion_by_owner(spark, awkward_dir, lake.root))
    assert remaining_rows and set(remaining_rows) <= {
        row for row in fused_rows if row[0] != withdrawn_email
    }


def test_cleaning_quarantines_invalid_readings_with_first_failure_reason(
    spark, tmp_path, lake
):
    accel_rows = [
        ("u", MIDNIGHT_MS, 16.0),
        ("", None, 99.0),
        ("u", -1, 99.0),
        ("u", MIDNIGHT_MS, None),
    ]
    step_rows = [
        (str(MIDNIGHT_MS), "s", 0.0),
        ("n/a", "", -1.0),
        ("n/a", "s", -1.0),
        (str(MIDNIGHT_MS), "s", 8190.0),
    ]
    data_dir = write_tables(
        tmp_path,
        customer_landing=add_landed_at([customer("u", "s", 1), customer("", "", 1)]),
        accelerometer_landing=add_landed_at(
            [small_study.motion(*reading) for reading in accel_rows]
        ),
        step_trainer_landing=add_landed_at(step_rows),
    )
    assert derived.accelerometer_clean(spark, data_dir, lake.root).count() == 1
    assert derived.step_trainer_clean(spark, data_dir, lake.root).count() == 1
    failures = zip(accel_rows[1:], ["no_user", "bad_time", "bad_acceleration"])
    assert_rows(
        lake.table("accelerometer_invalid").read().drop("y", "z"),
        [(*row, reason) for row, reason in failures],
    )
    failures = zip(step_rows[1:], ["no_serial", "bad_time", "bad_distance"])
    assert_rows(
        lake.table("step_trainer_invalid").read(),
        [(*row, reason) for row, reason in failures],
    )


def test_purge_removes_data_from_large_zones_and_preserves_gzip(
    landing, lake, monkeypatch
):
    monkeypatch.setattr("stridelake.sources.tables.PLAIN_JSON_INPUT_BYTES", 0)
    refresh(landing, lake)
    report_df = customer_updates.purge(lake, get_withdrawn_emails(landing))
    row_counts = [len(small_study.EXPECTED_ZONES[name]) for name in ZONES]
    assert_rows(
        report_df,
        [
            (name, n, deleted, n - deleted)
            for name, n, deleted in zip(ZONES, row_counts, [1, 1, 1, 1, 4])
        ],
    )
    stored_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(lake.root).rglob("part-*")
    )
    assert (
        b"ann@" in stored_bytes
        and b"hal@" not in stored_bytes
        and b"sn-1" not in stored_bytes
    )
