"""Approximate monitoring metrics based on sketches, whose size is independent of the row count."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.functions.sensors import AXES
from stridelake.functions.text import is_non_empty, normalised
from stridelake.operators.columns import union_labelled
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables

# 2^15 registers: at most 32 KiB per sketch, with a standard error of 0.6%.
HLL_PRECISION = 15
# The relative rank error of an estimated quantile is at most 1 / accuracy, or 0.05%.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# With this many counters, the frequent-items sketch's count error is under 0.03% of all rows. Keys
# with at least 0.2% of rows are therefore always reported, and keys under 0.1% never are.
TRACKED_KEYS = 10_000
HEAVY_KEY_MIN_SHARE = 0.0015


def _landed_date() -> Column:
    return F.col("landed_at").cast("date").alias("landed_date")


def daily_key_sketches(arrivals: DataFrame, key_column: str) -> DataFrame:
    """Build one HyperLogLog `sketch` of the non-empty normalised keys per arrival date."""
    keys = arrivals.select(_landed_date(), normalised(key_column).alias("key")).filter(
        is_non_empty("key")
    )
    return keys.groupBy("landed_date").agg(
        F.hll_sketch_agg("key", HLL_PRECISION).alias("sketch")
    )


def active_keys(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate each feed's distinct keys per day, per month and overall ('all')."""
    day = F.col("landed_date").cast("string")
    periods = sketches.withColumn(
        "period_name", F.explode(F.array(day, F.left(day, F.lit(7)), F.lit("all")))
    )
    return periods.groupBy("feed", "period_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_keys")
    )


def approx_active_keys(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store daily sketches, and estimate active users and devices per day, per month and overall."""
    landing = LandingTables(spark, data_dir)
    key_columns = {ACCELEROMETER: "user", STEP_TRAINER: "serialnumber"}
    sketches = union_labelled(
        "feed",
        {
            f.name: daily_key_sketches(landing.arrivals(f), key)
            for f, key in key_columns.items()
        },
    )
    return active_keys(
        Lake.at(spark, lake_dir).table("daily_key_sketches").replace(sketches)
    )


def compute_daily_quantiles(arrivals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the count and approximate quantiles of each measure's finite values per arrival date."""

    def summarise_measure(measure: str) -> Column:
        finite_value = F.when(F.abs(measure) <= sys.float_info.max, F.col(measure))
        quantiles = F.percentile_approx(
            finite_value, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_value).alias("value_count"),
            quantiles.alias("found"),
        )

    daily_stats = arrivals.groupBy(_landed_date()).agg(
        F.array(*map(summarise_measure, measures)).alias("measures")
    )
    measure_stats = daily_stats.select("landed_date", F.inline("measures")).filter(
        F.col("value_count") > 0
    )
    quantiles = (
        F.col("found")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return measure_stats.select("measure", "landed_date", "value_count", *quantiles)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of every measurement to monitor sensor drift."""
    landing = LandingTables(spark, data_dir)
    distance_quantiles = compute_daily_quantiles(
        landing.arrivals(STEP_TRAINER), ["distancefromobject"]
    )
    return compute_daily_quantiles(landing.arrivals(ACCELEROMETER), AXES).unionByName(
        distance_quantiles
    )


def find_heavy_keys(df: DataFrame, key_column: str) -> DataFrame:
    """Find normalised keys in roughly `HEAVY_KEY_MIN_SHARE` or more of the keyed rows, without shuffling by key."""
    max_keys = round(1 / HEAVY_KEY_MIN_SHARE) * 2
    top_k = F.call_function(
        "approx_top_k", F.col("key"), F.lit(max_keys), F.lit(TRACKED_KEYS)
    )
    summary = (
        df.select(normalised(key_column).alias("key"))
        .dropna()
        .agg(F.count("*").alias("total"), top_k.alias("top"))
    )
    heavy_keys = summary.select("total", F.inline("top")).filter(
        F.col("count") >= HEAVY_KEY_MIN_SHARE * F.col("total")
    )
    return heavy_keys.select(
        F.col("item").alias("key_value"), F.col("count").alias("estimated_rows")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and serial numbers that dominate a feed, such as shared logins and factory defaults."""
    landing = LandingTables(spark, data_dir)
    key_columns = {
        CUSTOMER: "serialnumber",
        ACCELEROMETER: "user",
        STEP_TRAINER: "serialnumber",
    }
    return union_labelled(
        "table_name",
        {
            f.landing_table: find_heavy_keys(landing.records(f), key)
            for f, key in key_columns.items()
        },
    )
