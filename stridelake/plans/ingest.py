"""Ingest raw JSON lines into typed tables and quarantine malformed lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER, Feed
from stridelake.operators.columns import union_labelled
from stridelake.operators.counts import CountMetrics
from stridelake.operators.joins import sample_for_skew
from stridelake.sources.json_lines import (
    parse_lines,
    read_lines,
    read_numbered_lines,
    parse_records,
    rejected_lines,
    typed_records,
)
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from stridelake.sources.scratch import scratch_path, temporary_scratch

log = logging.getLogger(__name__)


def provenance_columns(lines: DataFrame) -> list[str]:
    """Return the provenance columns present in `lines`. Lines read from file splits have no line number."""
    return [name for name in ("file_name", "line_no") if name in lines.columns]


def ingest(lines: DataFrame, feed: Feed, lake: Lake) -> DataFrame:
    """Parse a feed's lines, write the records to `<feed>_records`, and report how many lines were skipped."""
    counts = CountMetrics()
    parsed_df = counts.matching(
        parse_lines(lines, feed.schema),
        lines=F.lit(True),
        skipped=F.col("reason").isNotNull(),
    )
    table = lake.table(f"{feed.name}_records")
    load = table.write_load(
        typed_records(parsed_df, feed.schema, *provenance_columns(lines))
    )
    report = counts.result()
    table.publish(load, report=report)
    log.info("%s feed: %s", feed.name, report)
    return table.read_load(load)


class JsonLanding:
    """A landing area of JSON Lines files, using the directory layout defined by `Feed.folder_in`.

    Lines are parsed on read; no intermediate copy is stored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _lines(self, feed: Feed) -> DataFrame:
        return read_lines(self._spark.read, feed.folder_in(self._folder))

    def records(self, feed: Feed, counts: CountMetrics | None = None) -> DataFrame:
        parsed_df = parse_lines(self._lines(feed).select("raw_line"), feed.schema)
        if counts:
            parsed_df = counts.matching(
                parsed_df, skipped_lines=F.col("reason").isNotNull()
            )
        return typed_records(parsed_df, feed.schema)

    def sample(self, feed: Feed) -> DataFrame:
        return parse_records(sample_for_skew(self._lines(feed)), feed.schema)


@temporary_scratch()
def tabulate(
    json_folder: str, landing: LandingTables, updates_folder: str | None = None
) -> None:
    """Convert a landing area of JSON files into new landing tables for the reports to read.

    `updates_folder` optionally points to a later batch of customer records.
    """
    spark = landing.spark
    for feed in FEEDS:
        landing.create(
            f"{feed.name}_json", read_numbered_lines(spark, feed.folder_in(json_folder))
        )
        records = parse_records(landing.lines(feed), feed.schema)
        landing.create(feed.landing_table, records.withColumnsRenamed(feed.stored_as))
    updates = (
        read_lines(spark.read, updates_folder)
        if updates_folder
        else landing.lines(CUSTOMER).limit(0)
    )
    landing.create("customer_updates", parse_records(updates, CUSTOMER.schema))


def unpack_archive(landing: LandingTables) -> str:
    """Restore archived lines as a landing area of JSON files in scratch space, and return its path."""
    folder = scratch_path(landing.spark, "landing")
    # Replace embedded newlines, which would split a record, with tabs. JSON treats both as whitespace between tokens
    # and invalid in strings. Prefix a leading BOM with a space so it isn't stripped from a file's first line.
    line = F.replace("raw_line", F.lit("\n"), F.lit("\t"))
    line = F.when(
        F.col("raw_line").startswith("\ufeff"), F.concat(F.lit(" "), line)
    ).otherwise(line)
    for feed in FEEDS:
        landing.lines(feed).select(line).write.text(feed.folder_in(folder))
    return folder


def customer_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest typed customer records, accepting field name variants and both quoted and unquoted numbers."""
    return ingest(
        LandingTables(spark, data_dir).lines(CUSTOMER),
        CUSTOMER,
        Lake.at(spark, lake_dir),
    )


def accelerometer_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest typed accelerometer records with their source file name and line number."""
    return ingest(
        LandingTables(spark, data_dir).lines(ACCELEROMETER),
        ACCELEROMETER,
        Lake.at(spark, lake_dir),
    )


def step_trainer_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest typed step trainer records. The reading time is kept as a string even if the JSON value is numeric."""
    return ingest(
        LandingTables(spark, data_dir).lines(STEP_TRAINER),
        STEP_TRAINER,
        Lake.at(spark, lake_dir),
    )


def landing_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine the rejected lines from all feeds, with their source location and rejection reason."""
    landing = LandingTables(spark, data_dir)
    parsed_df = union_labelled(
        "feed",
        {feed.name: parse_lines(landing.lines(feed), feed.schema) for feed in FEEDS},
    )
    quarantine = Lake.at(spark, lake_dir).table("landing_quarantine")
    return quarantine.replace(rejected_lines(parsed_df, "feed", "file_name", "line_no"))
