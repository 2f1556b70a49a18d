"""Tests for undeclared fields and incremental refreshes in zones built from JSON feeds. All records are synthetic."""

import json
from collections import Counter
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from stridelake.definitions import build_definition_sql
from stridelake.feeds import FEEDS
from stridelake.plans import zone_deltas
from stridelake.plans.refresh import ZONES, refresh
from stridelake.plans.undeclared import zone_undeclared_fields
from stridelake.session import configured
from stridelake.sources.lake import Lake
from stridelake.sources.landing import Deliveries, LandingTables, landed_between
from tests import plain_json
from tests.compare import assert_rows, run_sql
from tests.tables import DAY_MS, MIDNIGHT_MS, at, add_landed_at, write_tables


def build_archive_rows(*records, day=0):
    return add_landed_at(
        [(f"day{day}", n, json.dumps(record)) for n, record in enumerate(records, 1)],
        MIDNIGHT_MS + day * DAY_MS,
    )


def customer(email, consent=1, **extra_fields):
    return {
        "email": email,
        "serialNumber": "s",
        "shareWithResearchAsOfDate": consent,
        **extra_fields,
    }


def compute_expected_zones_before(data_dir, cutoff, output_dir):
    """Compute each zone's expected rows by running its SQL over the lines that landed before `cutoff`."""
    typed_rows = {}
    for feed in FEEDS:
        lines = pq.read_table(f"{data_dir}/{feed.name}_json.parquet").to_pylist()
        records = (
            plain_json.record(line["raw_line"], feed)
            for line in lines
            if line["landed_at"] < cutoff
        )
        typed_rows[feed.landing_table] = add_landed_at(list(filter(None, records)))
    tables_dir = write_tables(output_dir, **typed_rows)
    return {
        name: Counter(run_sql(build_definition_sql(name), tables_dir)[1])
        for name in ZONES
    }


def test_undeclared_fields_propagate_to_all_zones(spark, tmp_path, lake):
    data_dir = write_tables(
        tmp_path,
        customer_json=build_archive_rows(
            customer("u", Goals=["z", {"k": '"'}], never=None),
            customer("u", goals=["a"], tied=1),
        ),
        accelerometer_json=build_archive_rows(
            *(
                {"user": "u", "timestamp": 1, " Battery": level}
                for level in (0, -0.0, 2.5)
            )
        ),
        step_trainer_json=build_archive_rows(
            {"serialNumber": "s", "sensorReadingTime": 1, "a.b`": 7, "ok": True},
            {"serialNumber": "s", "sensorReadingTime": 2, "a.b`": "7", "reason": 3},
            {"serialNumber": "s", "sensorReadingTime": 3, "a.b`": {"x": "y"}},
        ),
    )
    expected = [
        ("customer_trusted", "goals", "array", 1, None),
        ("accelerometer_trusted", "battery", "double", 3, 2),
        ("customer_curated", "goals", "array", 1, None),
        ("step_trainer_trusted", "a.b`", "string", 3, 2),
        ("step_trainer_trusted", "ok", "boolean", 1, 1),
        ("step_trainer_trusted", "reason", "bigint", 1, 1),
        ("machine_learning_curated", "a.b`", "string", 3, 1),
        ("machine_learning_curated", "ok", "boolean", 3, 1),
        ("machine_learning_curated", "accel_battery", "double", 3, 2),
    ]
    assert_rows(zone_undeclared_fields(spark, data_dir, lake.root), expected)
    assert json.loads(lake.zone("customer_curated").read().first().goals) == [
        "z",
        {"k": '"'},
    ]


def test_incremental_refresh_matches_full_refresh_after_each_delivery(
    spark, sample_dir, tmp_path, lake
):
    expected = []
    before = dict.fromkeys(ZONES, Counter())
    for delivery, cutoff in enumerate(
        [*zone_deltas.DELIVERY_CUTOFFS, datetime.max], start=1
    ):
        after = compute_expected_zones_before(sample_dir, cutoff, tmp_path / "typed")
        for name, rows in after.items():
            inserted = rows - before[name]
            deleted = before[name] - rows
            expected.append(
                (delivery, name, inserted.total(), deleted.total(), rows.total())
            )
        before = after
    assert_rows(
        zone_deltas.incremental_zone_refresh(spark, sample_dir, lake.root), expected
    )
    for name in ZONES:
        assert_rows(lake.zone(name).read(), after[name].elements())


def test_readings_are_reassigned_to_new_device_owner_after_interrupted_run(
    spark, tmp_path, lake, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        customer_json=build_archive_rows(customer("old"))
        + build_archive_rows(customer("new", consent=2), day=1),
        accelerometer_json=build_archive_rows(
            {"user": "old", "timestamp": 1}, {"user": "new", "timestamp": 1}
        ),
        step_trainer_json=build_archive_rows(
            {"serialNumber": "s", "sensorReadingTime": 1}
        ),
    )
    landing = LandingTables(spark, data_dir)
    final_cutoff = at(MIDNIGHT_MS + 2 * DAY_MS)
    line_readers = {
        feed: partial(landed_between, landing.lines(feed)) for feed in FEEDS
    }
    zone_deltas.apply_delivery(lake, line_readers, at(MIDNIGHT_MS + DAY_MS))
    monkeypatch.setattr(
        lake.zone("customer_curated"), "publish", lambda *_, **kwargs: 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        zone_deltas.apply_delivery(lake, line_readers, final_cutoff)
    assert (
        zone_deltas.apply_delivery(
            reopened_lake := Lake(spark, lake.root), line_readers, final_cutoff
        )
        == {}
    )
    for name, rows in compute_expected_zones_before(
        data_dir, final_cutoff, tmp_path / "typed"
    ).items():
        assert_rows(reopened_lake.zone(name).read(), rows.elements())
    refresh(landing, reopened_lake, only=["customer_trusted"])
    with pytest.raises(ValueError, match="rebuilt by another job"):
        zone_deltas.apply_delivery(reopened_lake, line_readers, final_cutoff)


def test_single_partition_delivery_is_read_in_parallel(spark):
    columns = (
        "sha2(string(id), 256) AS raw_line",
        "timestamp_ntz'2024-03-09 00:00:00' AS landed_at",
    )
    deliveries = Deliveries(
        spark.range(80_000, numPartitions=1).selectExpr(*columns), [at(MIDNIGHT_MS)]
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        partition_ids_df = deliveries.between(None, at(MIDNIGHT_MS)).selectExpr(
            "spark_partition_id() AS task"
        )
        sizes = [size for _, size in partition_ids_df.groupBy("task").count().collect()]
    assert sum(sizes) == 80_000 and max(sizes) < 40_000
