"""Data quality checks for the typed landing tables: value ranges, lengths, duplicates and arrival delays."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, FEEDS, STEP_TRAINER
from stridelake.functions.sensors import AXES
from stridelake.functions.text import is_non_empty, normalised
from stridelake.functions.times import (
    DAY_MS,
    MINUTE_MS,
    parse_digits_ms,
    epoch_ms,
    is_plausible_time,
)
from stridelake.operators.columns import quoted, union_labelled
from stridelake.plans.zones import with_normalised
from stridelake.sources.landing import LandingTables

ON_TIME_THRESHOLD_MS = 10 * MINUTE_MS
_PROFILED_TYPES = ("string", "bigint", "double")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every string, bigint and double column in a single scan.

    Values are pre-aggregated before the shuffle and keep their original type, because casting to
    double would make distinct large integers compare equal.
    """
    columns = [(name, dtype) for name, dtype in df.dtypes if dtype in _PROFILED_TYPES]

    def build_value_struct(index: int, name: str, dtype: str) -> Column:
        typed_fields = (
            (F.col(quoted(name)) if t == dtype else F.lit(None).cast(t)).alias(t)
            for t in _PROFILED_TYPES
        )
        return F.struct(F.lit(index).alias("place"), *typed_fields)

    unpivoted = df.select(
        F.inline(
            F.array(
                *(
                    build_value_struct(index, *column)
                    for index, column in enumerate(columns)
                )
            )
        )
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("rows"))
    # Add a zero-count placeholder per column so that an empty table's columns still appear in the result.
    placeholders = df.sparkSession.range(0, len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("rows")
    )
    string_value = F.col("string")
    numeric_value = F.coalesce(F.col("bigint").cast("double"), "double")
    is_null = string_value.isNull() & numeric_value.isNull()
    finite_value = F.when(F.abs(numeric_value) <= sys.float_info.max, numeric_value)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    profile = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_rows_where(F.trim(string_value) == "").alias("blank_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.length(string_value)).alias("max_length"),
            F.min(finite_value).alias("min_number"),
            F.max(finite_value).alias("max_number"),
        )
    )
    return profile.select(
        F.get(F.lit([name for name, _ in columns]), "place").alias("column_name"), "*"
    ).drop("place")


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and range of every landing table column."""
    landing = LandingTables(spark, data_dir)
    tables = {
        feed.landing_table: landing.table(feed.landing_table).drop("landed_at")
        for feed in FEEDS
    }
    return union_labelled(
        "table_name", {name: profile_columns(df) for name, df in tables.items()}
    )


def find_length_violations(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return the distinct values that exceed their column's character limit, with a row count for each."""
    value_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            F.lit(limit).alias("max_length"),
        )
        for name, limit in max_lengths.items()
    ]
    return (
        df.select(F.inline(F.array(*value_structs)))
        .withColumn("actual_length", F.length("raw_value"))
        .filter(F.col("actual_length") > F.col("max_length"))
        .groupBy("column_name", "raw_value", "max_length", "actual_length")
        .agg(F.count("*").alias("row_count"))
    )


def landing_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing values that are longer than the table definitions allow."""
    landing = LandingTables(spark, data_dir)
    violations = {}
    for feed in FEEDS:
        max_lengths = {
            feed.stored_as.get(name, name): limit
            for name, limit in feed.max_lengths.items()
        }
        violations[feed.landing_table] = find_length_violations(
            landing.table(feed.landing_table), max_lengths
        )
    return union_labelled("table_name", violations)


def count_deliveries(arrivals: DataFrame) -> DataFrame:
    """Return each distinct record with its number of `copies` and earliest arrival time."""
    fields = [quoted(name) for name in arrivals.columns if name != "landed_at"]
    return arrivals.groupBy(*fields).agg(
        F.count("*").alias("copies"), F.min("landed_at").alias("first_landed_at")
    )


def accelerometer_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove full-row duplicates from the accelerometer feed and count the deliveries of each reading."""
    return count_deliveries(
        with_normalised(LandingTables(spark, data_dir).arrivals(ACCELEROMETER), "user")
    )


def count_conflicts_by_key(
    readings: DataFrame, key_column: str, event_time: Column, measures: Sequence[str]
) -> DataFrame:
    """Find normalised keys with conflicting measurements at the same timestamp, and count the affected timestamps."""
    keyed_readings = readings.select(
        normalised(key_column).alias("key_value"), event_time.alias("time"), *measures
    )
    row_count = F.count("*")
    conflict_conditions = (
        (F.min(name) < F.max(name)) | F.count(name).between(1, row_count - 1)
        for name in measures
    )
    return (
        keyed_readings.filter(is_non_empty("key_value") & F.col("time").isNotNull())
        .groupBy("key_value", "time")
        .agg(
            (row_count > 1).alias("repeated"),
            reduce(or_, conflict_conditions).alias("conflicting"),
        )
        .groupBy("key_value")
        .agg(
            F.count("*").alias("instants"),
            F.count_if("repeated").alias("repeated_instants"),
            F.count_if("conflicting").alias("conflicting_instants"),
        )
        .filter(F.col("conflicting_instants") > 0)
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and devices with conflicting readings, where deduplication must choose between measurements."""
    landing = LandingTables(spark, data_dir)
    columns_by_feed = {
        ACCELEROMETER: ("user", F.col("timestamp"), AXES),
        STEP_TRAINER: (
            "serialnumber",
            F.trim("sensorreadingtime"),
            ["distancefromobject"],
        ),
    }
    return union_labelled(
        "feed",
        {
            f.name: count_conflicts_by_key(landing.records(f), *columns)
            for f, columns in columns_by_feed.items()
        },
    )


def summarise_daily_arrival_delays(
    arrivals: DataFrame, event_time_ms: Column
) -> DataFrame:
    """Count rows per arrival date, bucketed by the delay between event time and arrival time."""
    delay = F.col("delay")
    arrival_delays = arrivals.select(
        "landed_at", event_time_ms.alias("reading_ms")
    ).select(
        F.col("landed_at").cast("date").alias("landed_date"),
        F.when(
            is_plausible_time(F.col("reading_ms")),
            epoch_ms(F.col("landed_at")) - F.col("reading_ms"),
        ).alias("delay"),
    )
    return arrival_delays.groupBy("landed_date").agg(
        F.count_if(delay.isNull()).alias("undated"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay.between(0, ON_TIME_THRESHOLD_MS)).alias("prompt"),
        F.count_if(delay.between(ON_TIME_THRESHOLD_MS + 1, DAY_MS)).alias("late"),
        F.count_if(delay > DAY_MS).alias("very_late"),
        F.max(delay).alias("max_delay_ms"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late sensor readings arrive: within ten minutes, within a day, or later."""
    landing = LandingTables(spark, data_dir)
    event_times = {
        ACCELEROMETER: F.col("timestamp"),
        STEP_TRAINER: parse_digits_ms("sensorreadingtime"),
    }
    return union_labelled(
        "feed",
        {
            f.name: summarise_daily_arrival_delays(landing.arrivals(f), ms)
            for f, ms in event_times.items()
        },
    )
