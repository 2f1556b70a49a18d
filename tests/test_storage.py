"""Tests for lake tables, scratch space and the catalog."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stridelake.feeds import STEP_TRAINER
from stridelake.operators import joins
from stridelake.plans.publishing import define_landing_table, define_raw_feed
from stridelake.sources import tables
from stridelake.sources.catalog import Database
from stridelake.sources.files import Folder, Journal
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialise, temporary_scratch
from tests.compare import assert_rows, collect_rows
from tests.tables import (
    GREATEST,
    INFINITY,
    NAN,
    SMALLEST,
    STEP_TRAINER_SCHEMA,
    create_df,
)


def numbers(spark, *values):
    return create_df(
        spark, "n bigint, parity bigint", [(value, value % 2) for value in values]
    )


def collect_sorted_numbers(df):
    return sorted(n for (n,) in collect_rows(df.select("n")))


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "database"))


def test_json_zone_round_trips_edge_case_values(spark, lake):
    rows = [
        (None, None, None, None),
        ("", SMALLEST, NAN, None),
        (' "a"\\\r\n\t\x00 😀', GREATEST, -INFINITY, None),
        ("null", 0, 5e-324, None),
        ("17", -1, 0.1 + 0.2, None),
    ]
    input_df = create_df(
        spark, "text string, whole bigint, real double, never int", rows
    )
    lake.zone("zone").replace(input_df)
    stored_df = Lake(spark, lake.root).zone("zone").read()
    assert stored_df.dtypes == input_df.dtypes
    assert sorted(map(repr, collect_rows(stored_df))) == sorted(map(repr, rows))


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("t")
    table.replace(numbers(spark, 1, 2))
    with pytest.raises(Exception, match="executor gave up"):
        table.replace(
            table.read().withColumn(
                "n", F.raise_error("executor gave up").cast("bigint")
            )
        )
    assert collect_sorted_numbers(table.read()) == [1, 2]


def test_self_overwrite_preserves_earlier_snapshot(spark, lake):
    table = lake.table("t")
    snapshot_df = table.replace(numbers(spark, 1, 2))
    table.replace(table.read().filter("n > 1"))
    assert (
        collect_sorted_numbers(snapshot_df),
        collect_sorted_numbers(table.read()),
    ) == ([1, 2], [2])


def test_replace_partitions_overwrites_only_selected_partitions(spark, lake):
    table = lake.table("t", partition_by="parity")
    table.append(numbers(spark, 1, 2), step=1)
    table.append(numbers(spark, 3, 4))
    even_files = {path for path in table.read().inputFiles() if "parity=0" in path}
    table.replace_partitions(numbers(spark, 5), [1])
    table.discard_own_unused()
    assert collect_sorted_numbers(table.read()) == [2, 4, 5]
    assert even_files < set(table.read().inputFiles())
    assert (table.notes(), table.unused_folders()) == ({"step": 1}, [])


@pytest.mark.parametrize("partition_by", [None, "parity"])
def test_compaction_preserves_rows_and_metadata(spark, lake, partition_by):
    for n in (1, 3, 5):
        lake.zone("t", partition_by).append(numbers(spark, n), batch=n)
    table = Lake(spark, lake.root).stored("t")
    table.compact()
    assert (collect_sorted_numbers(table.read()), table.notes()) == (
        [1, 3, 5],
        {"batch": 5},
    )
    assert [Path(path).suffix for path in table.read().inputFiles()] == [".json"]


def test_incremental_compaction_merges_small_loads_and_skips_large_ones(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOADS", 3)
    table = lake.zone("t", partition_by="parity")
    (large_folder,) = table.append(numbers(spark, *range(0, 2_000, 2))).folders
    for n in range(2_000, 2_016, 2):
        table.append(numbers(spark, n, n + 1), step=n)
        table.merge_small_loads()
        assert len(table.manifest()["folders"]) <= 6
    assert large_folder in table.manifest()["folders"] and table.notes() == {
        "step": 2_014
    }
    assert collect_sorted_numbers(table.read()) == [
        *range(0, 2_000, 2),
        *range(2_000, 2_016),
    ]


def test_append_rejects_schema_or_format_mismatch(spark, lake):
    lake.table("t").append(numbers(spark, 1))
    with pytest.raises(ValueError, match="is stored as"):
        lake.table("t").append(numbers(spark, 2).drop("parity"))
    with pytest.raises(ValueError, match="is stored as"):
        lake.zone("t").append(numbers(spark, 2))


def test_json_sample_is_parsed_like_full_table(spark, lake, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    rows = [("1", "a", NAN), (None, None, None)]
    lake.zone("t").replace(create_df(spark, STEP_TRAINER_SCHEMA, rows))
    assert_rows(lake.zone("t").read_sample(), rows)


def test_cleanup_deletes_only_folders_from_current_run(spark, lake):
    lake.table("t").replace(numbers(spark, 1))
    reopened_table = Lake(spark, lake.root).table("t")
    reopened_table.replace(numbers(spark, 2))
    (first_run_folder,) = reopened_table.unused_folders()
    reopened_table.replace(numbers(spark, 3))
    reopened_table.discard_own_unused()
    assert reopened_table.unused_folders() == [first_run_folder]
    assert not Folder(spark, lake.root).remove_own("t")
    reopened_table.clear_out()
    (archived_folder,) = reopened_table.unused_folders()
    assert [
        collect_sorted_numbers(spark.read.parquet(path))
        for path in (archived_folder, reopened_table.path)
    ] == [[1], [3]]


def test_journal_returns_latest_entry_and_rejects_overwrites(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    assert writer.latest() == (0, {})
    for version in range(1, 21):
        writer.add(version, {"n": version})
        assert (
            writer.latest()
            == Journal(spark, str(tmp_path)).latest()
            == (version, {"n": version})
        )
    with pytest.raises(FileExistsError):
        writer.add(20, {})


def test_scratch_space_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialise(numbers(spark, 1), "numbers").inputFiles()
    )


def test_temporary_scratch_deletes_only_its_own_folders(spark):
    existing_df = materialise(numbers(spark, 1), "earlier")
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "stridelake")
    initial_paths = set(scratch_dir.iterdir())
    with temporary_scratch():
        outer_df = materialise(existing_df, "outer")
        with temporary_scratch():
            materialise(outer_df, "inner")
        assert [
            path.name.split("-")[0]
            for path in set(scratch_dir.iterdir()) - initial_paths
        ] == ["outer"]
    assert set(scratch_dir.iterdir()) == initial_paths


def test_external_tables(spark, database, tmp_path):
    folder = tmp_path / "it's landed"
    long_row = ("1", "s" * 500, 2.0)
    create_df(spark, STEP_TRAINER_SCHEMA, [long_row]).write.json(str(folder))
    define_landing_table(database, STEP_TRAINER, str(folder))
    define_landing_table(database, STEP_TRAINER, str(tmp_path / "elsewhere"))
    assert_rows(database.sql("SELECT * FROM step_trainer_landing;"), [long_row])
    assert_rows(
        database.sql("SHOW TBLPROPERTIES step_trainer_landing"),
        [("has_encrypted_data", "false")],
    )
    (folder / "late.json").write_text('{"serialnumber":"late"}\n')
    database.refresh("step_trainer_landing")
    assert_rows(database.scan("step_trainer_landing"), [long_row, (None, "late", None)])
    database.drop("step_trainer_landing")
    assert (folder / "late.json").exists()
    assert spark.catalog.currentDatabase() == "default"


def test_temp_view_does_not_shadow_catalog_table(spark, database, lake):
    lake.zone("shadowed").replace(numbers(spark, 1))
    database.point_at("shadowed", lake.zone("shadowed"))
    numbers(spark, 2).createTempView("shadowed")
    assert collect_sorted_numbers(database.scan_by_plain_name("shadowed")) == [1]
    spark.catalog.dropTempView("shadowed")


def test_catalog_table_reflects_zone_changes_from_other_writers(spark, database, lake):
    lake.zone("t").replace(numbers(spark, 1))
    database.point_at("t", lake.zone("t"))
    zone = Lake(spark, lake.root).zone("t")
    statement = f'SELECT * FROM "spark_catalog"."{database.name}"."t";'
    assert collect_sorted_numbers(database.sql(statement)) == [1]
    for write, value, expected in [(zone.replace, 2, [2]), (zone.append, 3, [2, 3])]:
        write(numbers(spark, value))
        assert collect_sorted_numbers(database.sql(statement)) == expected
    database.drop("t")
    zone.append(numbers(spark, 4))


def test_raw_feed_persists_across_sessions_and_includes_late_files(
    spark, database, tmp_path
):
    folder = tmp_path / "it's landed"
    (folder / "late").mkdir(parents=True)
    # The second line is intentionally truncated.
    (folder / "a.json").write_text(
        '{"serialNumber":"S"," SensorReadingTime":17}\n{"serialNumber":'
    )
    define_raw_feed(database, STEP_TRAINER, str(folder))
    define_raw_feed(database, STEP_TRAINER, str(folder / "late"))
    other_session = spark.newSession()
    name = f"{database.name}.step_trainer_landing"
    assert_rows(other_session.table(name), [("17", "S", None)])
    (folder / "late" / "b.json").write_text('{"distanceFromObject":"2.5"}')
    assert_rows(other_session.table(name), [("17", "S", None), (None, None, 2.5)])
    assert ("has_encrypted_data", "false") in collect_rows(
        spark.sql(f"SHOW TBLPROPERTIES {name}")
    )
    database.drop("step_trainer_landing")
    assert (folder / "a.json").exists() and not spark.catalog.tableExists(name)


def test_zone_with_relative_lake_path_can_be_registered(spark, database, tmp_path):
    zone = Lake(spark, os.path.relpath(tmp_path / "lake")).zone("t")
    zone.replace(numbers(spark, 1))
    database.point_at("t", zone)
    assert collect_sorted_numbers(database.scan("t")) == [1]


def test_layout_mismatch_raises_and_leaves_catalog_table_unchanged(
    spark, database, lake
):
    lake.zone("t").replace(numbers(spark, 1))
    database.point_at("t", lake.zone("t"))
    lake.table("t").replace(numbers(spark, 2))
    with pytest.raises(ValueError, match="not laid out like"):
        database.point_at("t", lake.table("t"))
    assert collect_sorted_numbers(database.scan("t")) == [1]


def test_large_json_loads_are_gzipped_and_support_append_compact_and_replace(
    spark, lake
):
    large_df = spark.range(300_000, numPartitions=1).select(
        F.col("id").alias("n"), (F.col("id") % 2).alias("parity")
    )
    zone = lake.zone("zone")
    zone.replace(large_df)
    assert [Path(path).suffixes[-2:] for path in zone.read().inputFiles()] == [
        [".json", ".gz"]
    ] * 2
    assert sum(zone.file_sizes()[None]) < 5 * 300_000
    zone.append(numbers(spark, -1))
    assert (
        zone.count() == 300_001 and 2_000 < zone.read_sample().dropna().count() < 4_000
    )
    zone.compact()
    assert len(zone.read().inputFiles()) == 1
    assert collect_sorted_numbers(spark.read.json(zone.path, large_df.schema)) == list(
        range(-1, 300_000)
    )
    reopened_zone = Lake(spark, lake.root).zone("zone")
    reopened_zone.replace(large_df.filter("parity > 1"))
    reopened_zone.clear_out()
    assert (
        reopened_zone.count()
        == spark.read.json(zone.path, large_df.schema).count()
        == 0
    )
