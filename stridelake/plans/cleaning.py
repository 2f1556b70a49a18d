"""Validation and deduplication rules that prepare trusted readings for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.sensors import axes_in_range, distance_in_range
from stridelake.functions.text import is_non_empty
from stridelake.functions.times import (
    parse_datetime_ms,
    parse_digits_ms,
    is_plausible_time,
)
from stridelake.operators.columns import with_pushdown_barrier
from stridelake.operators.dedup import deduplicate_by_key
from stridelake.operators.joins import lookup_join, sample_for_skew
from stridelake.operators.validation import filter_invalid_rows, filter_valid_rows
from stridelake.plans.zones import with_normalised


def _motion_checks() -> dict[str, Column]:
    return {
        "no_user": is_non_empty("user"),
        "bad_time": is_plausible_time(F.col("timestamp")),
        "bad_acceleration": axes_in_range(),
    }


def _step_checks() -> dict[str, Column]:
    return {
        "no_serial": is_non_empty("serialnumber"),
        "bad_time": is_plausible_time(F.col("reading_ms")),
        "bad_distance": distance_in_range(),
    }


def _with_reading_ms(steps: DataFrame) -> DataFrame:
    raw_time = F.col("sensorreadingtime")
    return with_pushdown_barrier(
        steps,
        reading_ms=F.coalesce(parse_digits_ms(raw_time), parse_datetime_ms(raw_time)),
    )


def valid_motion(motion: DataFrame) -> DataFrame:
    return filter_valid_rows(motion, _motion_checks())


def invalid_motion(motion: DataFrame) -> DataFrame:
    return filter_invalid_rows(motion, _motion_checks())


def valid_steps(steps: DataFrame) -> DataFrame:
    """Return valid step trainer readings, with `reading_ms` parsed from an epoch or datetime string."""
    return filter_valid_rows(_with_reading_ms(steps), _step_checks()).drop(
        "sensorreadingtime"
    )


def invalid_steps(steps: DataFrame) -> DataFrame:
    return filter_invalid_rows(_with_reading_ms(steps), _step_checks()).drop(
        "reading_ms"
    )


def clean_motion(motion: DataFrame) -> DataFrame:
    """Deduplicate valid readings by user and timestamp, keeping the smallest x, then y, then z."""
    return deduplicate_by_key(
        valid_motion(motion).select("user", "timestamp", "x", "y", "z"),
        ["timestamp", "user"],
    )


def clean_steps(steps: DataFrame) -> DataFrame:
    """Deduplicate valid readings by device and `reading_ms`, keeping the minimum distance."""
    min_distance = F.min("distancefromobject").alias("distancefromobject")
    return valid_steps(steps).groupBy("serialnumber", "reading_ms").agg(min_distance)


def join_device_owners(
    steps: DataFrame, owners: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Inner join valid step trainer readings to device owners, one row per reading and owner (`join_email`)."""
    joined_df = lookup_join(steps, owners, "serialnumber", sample=sample)
    return joined_df.select(
        "join_email", "reading_ms", "serialnumber", "distancefromobject"
    )


def clean_steps_by_owner(steps: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the same rows as `clean_steps` followed by `join_device_owners`.

    Joining to owners first drops untrusted readings, so `steps` may be the raw feed. It also leaves the
    result partitioned by user and time, matching the clean motion readings it is later joined with.
    """
    readings = with_normalised(steps, "serialnumber")
    return deduplicate_by_key(
        join_device_owners(valid_steps(readings), owners, sample_for_skew(readings)),
        ["reading_ms", "join_email"],
    )
