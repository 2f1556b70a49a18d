"""End-to-end CLI tests, from JSON ingestion to SQL queries."""

import json

import pytest

from stridelake.cli import main
from stridelake.feeds import FEEDS
from stridelake.queries import all_queries
from tests import small_study
from tests.compare import assert_rows


@pytest.fixture
def json_dir(tmp_path):
    for feed in FEEDS:
        field_names = [name.title() for name in feed.schema.names]
        lines = [
            json.dumps(dict(zip(field_names, row)))
            for row in small_study.TABLES[feed.landing_table]
        ]
        (tmp_path / "landing" / feed.name).mkdir(parents=True)
        # The last line is intentionally truncated.
        (tmp_path / "landing" / feed.name / "first.json").write_text(
            "\n".join([*lines, '{"cut":'])
        )
    return str(tmp_path / "landing")


def test_preview_supports_custom_feed_path_template(spark, json_dir, capsys):
    main(["preview", "--json", json_dir + "/{feed}/first.json"])
    output = capsys.readouterr().out
    assert output.count("only showing top 5 rows") == output.count("inferred_type") == 3


def test_refresh_check_and_sql_commands(spark, json_dir, lake, tmp_path, capsys):
    main(["refresh", "--json", json_dir, "--lake", lake.root, "--database", "study"])
    main(["check", "--lake", lake.root])
    statement = 'SELECT * FROM "spark_catalog"."study"."machine_learning_curated";'
    output_path = str(tmp_path / "out")
    main(
        [
            "sql",
            statement,
            "--lake",
            lake.root,
            "--database",
            "study",
            "--out",
            output_path,
        ]
    )
    assert_rows(
        spark.read.parquet(output_path),
        small_study.EXPECTED_ZONES["machine_learning_curated"],
    )
    main(
        [
            "sql",
            "SELECT * FROM customer_landing",
            "--lake",
            lake.root,
            "--database",
            "study",
            "--json",
            json_dir,
        ]
    )
    assert "gus@example.com" in capsys.readouterr().out


def test_zones_are_consistent_after_merge_backfill_and_purge(spark, study_dir, lake):
    path_args = ["--tables", study_dir, "--lake", lake.root]
    main(["refresh", *path_args, "--format", "parquet"])
    main(["update", "merge", *path_args])
    with pytest.raises(
        SystemExit, match="accelerometer_trusted: 1 rows break person_is_trusted"
    ):
        main(["check", "--lake", lake.root])
    main(["update", "backfill", *path_args])
    with pytest.raises(
        SystemExit, match="(?s)erasure is incomplete.*_replaced/accelerometer_trusted"
    ):
        main(["update", "purge", *path_args])
    main(["check", "--lake", lake.root])
    users_df = lake.zone("accelerometer_trusted").read().select("user").distinct()
    assert_rows(
        users_df, [("ann@example.com",), ("bob@example.com",), ("fay@example.com",)]
    )


def test_streams_ingest_new_files_after_compaction(
    spark, json_dir, lake, tmp_path, capsys
):
    path_args = ["--json", json_dir, "--lake", lake.root]
    records_table = "live/accelerometer_records"
    main(["refresh", *path_args, "--only", "customer_trusted"])
    main(["stream", "records", "accelerometer_trusted", *path_args])
    for file_name in ("second.json", "third.json"):
        main(["compact", records_table, "--lake", lake.root])
        (tmp_path / "landing" / "accelerometer" / file_name).write_text(
            '{"user":"DAN@example.com","timestamp":1}'
        )
        main(["stream", "records", "accelerometer_trusted", *path_args])
    assert lake.table(records_table).read().count() == 12
    assert spark.read.json(lake.path("live/accelerometer_trusted")).count() == 8
    main(["unused", records_table, "--lake", lake.root])
    assert (
        capsys.readouterr().out.split()
        == lake.table(records_table).unused_folders()
        != []
    )


def test_queries_run_on_tabulated_json_feeds(spark, json_dir, tmp_path):
    tables_dir = str(tmp_path / "tables")
    main(["tabulate", "--json", json_dir, "--tables", tables_dir])
    queries = all_queries()
    assert_rows(
        queries["time_equi_join"](spark, tables_dir),
        small_study.EXPECTED_ZONES["machine_learning_curated"],
    )
    rejected_df = queries["landing_quarantine"](spark, tables_dir).select(
        "feed", "line_no"
    )
    assert_rows(
        rejected_df, [("customer", 12), ("accelerometer", 11), ("step_trainer", 7)]
    )
    assert queries["customer_curated_changes"](spark, tables_dir).isEmpty()


def test_named_queries_are_listed_and_run(spark, study_dir, capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    main(["query", "customer_disposition", "--tables", study_dir])
    assert "lost_serial" in capsys.readouterr().out
