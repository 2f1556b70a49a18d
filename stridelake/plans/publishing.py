"""Expose the landing feeds and the zones as JSON directories and SQL tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import FEEDS, Feed
from stridelake.operators.columns import quoted, union_labelled
from stridelake.operators.counts import count_total_and_distinct
from stridelake.plans.ingest import unpack_archive
from stridelake.plans.refresh import ZONES, refresh
from stridelake.plans.zones import time_bucket_key
from stridelake.sources.catalog import Database
from stridelake.sources.files import Folder
from stridelake.sources.json_views import build_records_query
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from stridelake.sources.scratch import scratch_path


def scratch_database(spark: SparkSession) -> Database:
    """Return a uniquely named database to avoid collisions with existing tables."""
    return Database(
        spark, f"stridelake_{uuid.uuid4().hex}", scratch_path(spark, "database")
    )


def export_json(landing: LandingTables, feed: Feed) -> str:
    """Write a feed's records as JSON to a new scratch directory and return its path."""
    path = scratch_path(landing.spark, feed.landing_table)
    landing.records(feed).write.json(path, ignoreNullFields=False)
    return path


def define_landing_table(database: Database, feed: Feed, path: str) -> None:
    """Create the external table `<feed>_landing` over a directory of JSON records with canonical field names.

    String columns are declared without their length limits, which would make Spark reject long values.
    """
    database.define(
        feed.landing_table, feed.schema, path, properties=feed.table_properties
    )


def define_raw_feed(database: Database, feed: Feed, path: str) -> None:
    """Create `<feed>_landing` as a persistent, typed view over raw JSON lines, accepting any field name variant."""
    query = build_records_query(Folder(database.spark, path).full_path(), feed.schema)
    database.define_view(feed.landing_table, query, feed.table_properties)


def scan_catalog_three_part(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and register `customer_trusted`, then query it in SQL as "catalog"."database"."table"."""
    database = scratch_database(spark)
    refresh(
        LandingTables(spark, data_dir),
        Lake.at(spark, lake_dir),
        only=["customer_trusted"],
        database=database,
    )
    return database.scan("customer_trusted")


def _count_non_null_values(df: DataFrame, distinct: bool = False) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(quoted(name)).alias("filled_count"),
            *(
                [F.count_distinct(quoted(name)).alias("distinct_count")]
                if distinct
                else []
            ),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def raw_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view over each feed's raw JSON files, query it by unqualified name, and profile its columns."""
    raw_dir = unpack_archive(LandingTables(spark, data_dir))
    database = scratch_database(spark)
    for feed in FEEDS:
        define_raw_feed(database, feed, feed.folder_in(raw_dir))
    tables = {
        feed.landing_table: database.scan_by_plain_name(feed.landing_table)
        for feed in FEEDS
    }
    counts = {
        name: _count_non_null_values(df, distinct=True) for name, df in tables.items()
    }
    return union_labelled("table_name", counts).drop("data_type")


def landing_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external JSON table per feed, query it by unqualified name, and count non-null values per column."""
    landing = LandingTables(spark, data_dir)
    database = scratch_database(spark)
    for feed in FEEDS:
        define_landing_table(database, feed, export_json(landing, feed))
    tables = {
        feed.landing_table: database.scan_by_plain_name(feed.landing_table)
        for feed in FEEDS
    }
    return union_labelled(
        "table_name", {name: _count_non_null_values(df) for name, df in tables.items()}
    )


def _summarise_table(df: DataFrame) -> DataFrame:
    totals = count_total_and_distinct(df, together=time_bucket_key(df))
    return totals.select(F.lit(",".join(df.columns)).alias("column_names"), "*")


def zone_catalog_scan(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and register the five zones, query each by its three-part name, and report its columns and row counts."""
    database = scratch_database(spark)
    refresh(LandingTables(spark, data_dir), Lake.at(spark, lake_dir), database=database)
    return union_labelled(
        "table_name", {name: _summarise_table(database.scan(name)) for name in ZONES}
    )
