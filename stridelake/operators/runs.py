"""Per-key sessionisation and run detection (gaps and islands).

A window partitioned by key alone would send a hot key's entire history to one task. These operators
first work within time slices, then merge per key only the spans that touch a slice boundary. The data
per task is therefore bounded by the time range rather than the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.times import DAY_MS, MINUTE_MS, time_bucket

SLICE_MS = 10 * MINUTE_MS

Aggregators = Mapping[str, Callable[[str], Column]]


def _assign_island_ids(
    spans: DataFrame, partition_cols: list[str], is_continuation: Column
) -> DataFrame:
    """Add an island ID, `_piece`, that increments in start order whenever `is_continuation` is false or null."""
    window = Window.partitionBy(*partition_cols).orderBy("start_ms")
    flagged_df = spans.withColumn("_begins", ~is_continuation.eqNullSafe(True))
    return flagged_df.withColumn("_piece", F.count_if("_begins").over(window))


def _span_bounds(start_col: str = "start_ms", end_col: str = "end_ms") -> list[Column]:
    return [F.min(start_col).alias("start_ms"), F.max(end_col).alias("end_ms")]


def _merge_adjacent_spans(
    spans: DataFrame, partition_cols: list[str], gap_ms: int, aggregators: Aggregators
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("start_ms")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    islands_df = _assign_island_ids(
        spans,
        partition_cols,
        F.col("start_ms") - F.max("end_ms").over(preceding_window) <= gap_ms,
    )
    return islands_df.groupBy(*partition_cols, "_piece").agg(
        *_span_bounds(),
        *(agg_fn(name).alias(name) for name, agg_fn in aggregators.items()),
    )


def preaggregate_spans(
    df: DataFrame, key: str, time_col: str, gap_ms: int, aggregators: Aggregators
) -> DataFrame:
    """Pre-aggregate rows map-side into spans (`start_ms`, `end_ms`) too short to contain a session gap."""
    agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in aggregators.items())
    return (
        df.groupBy(key, time_bucket(time_col, gap_ms).alias("_slice"))
        .agg(*_span_bounds(time_col, time_col), *agg_exprs)
        .drop("_slice")
    )


def merge_sessions(
    spans: DataFrame, key: str, gap_ms: int, aggregators: Aggregators
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap_ms` apart. Timestamps must be non-negative.

    `aggregators` maps the remaining columns to functions that can re-aggregate their own output, such as
    sum and max. Sessions are also spans, so stored sessions can be merged incrementally with new ones.
    """
    first_day = time_bucket("start_ms", DAY_MS)
    day_start_ms = F.col("_day") * DAY_MS
    exploded_df = spans.withColumn(
        "_day", F.explode(F.sequence(first_day, time_bucket("end_ms", DAY_MS)))
    )
    daily_spans = exploded_df.select(
        key,
        "_day",
        F.greatest("start_ms", day_start_ms).alias("start_ms"),
        F.least("end_ms", day_start_ms + DAY_MS).alias("end_ms"),
        *(
            F.when(F.col("_day") == first_day, F.col(name)).alias(name)
            for name in aggregators
        ),
    )
    daily_sessions = _merge_adjacent_spans(
        daily_spans, [key, "_day"], gap_ms, aggregators
    )
    # A session that can't extend into another day gets its own window partition in the second pass.
    tagged_df = daily_sessions.withColumn(
        "_alone", F.when(is_clear_of_day_boundary(gap_ms), F.col("start_ms"))
    )
    return _merge_adjacent_spans(
        tagged_df, [key, "_alone"], gap_ms, aggregators
    ).select(key, "start_ms", "end_ms", *aggregators)


def is_clear_of_day_boundary(gap_ms: int) -> Column:
    """Check whether a span is too far from both day boundaries to merge with readings from another day."""
    return time_bucket(F.col("start_ms") - gap_ms, DAY_MS) == time_bucket(
        F.col("end_ms") + gap_ms, DAY_MS
    )


def sessionise(
    df: DataFrame, key: str, time_col: str, gap_ms: int, aggregators: Aggregators
) -> DataFrame:
    """Group each key's rows into sessions, starting a new session after any gap longer than `gap_ms`."""
    return merge_sessions(
        preaggregate_spans(df, key, time_col, gap_ms, aggregators),
        key,
        gap_ms,
        aggregators,
    )


def find_value_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    min_readings: int = 1,
    max_gap_ms: int | None = None,
) -> DataFrame:
    """Find each key's maximal runs of consecutive equal values. Rows must be unique per key and timestamp.

    Each run has `start_ms`, `end_ms`, `readings`, the value, and `next_start_ms` (the timestamp of the
    key's next row after the run). If `max_gap_ms` is set, a longer gap also ends a run.
    """

    def merge_runs(spans: DataFrame, partition_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("start_ms")
        linked_df = spans.withColumn(
            "next_start_ms",
            F.coalesce("next_start_ms", F.lead("start_ms").over(window)),
        )
        is_adjacent = F.lag("next_start_ms").over(window) == F.col("start_ms")
        is_continuation = is_adjacent & F.lag(value_col).over(window).eqNullSafe(
            F.col(value_col)
        )
        if max_gap_ms is not None:
            is_continuation &= (
                F.col("start_ms") - F.lag("end_ms").over(window) <= max_gap_ms
            )
        return (
            _assign_island_ids(linked_df, partition_cols, is_continuation)
            .groupBy(*partition_cols, "_piece", value_col)
            .agg(
                *_span_bounds(),
                F.sum("readings").alias("readings"),
                F.max_by("next_start_ms", "start_ms").alias("next_start_ms"),
            )
        )

    single_row_spans = df.select(
        key,
        value_col,
        time_bucket(time_col, SLICE_MS).alias("_slice"),
        F.col(time_col).alias("start_ms"),
        F.col(time_col).alias("end_ms"),
        F.lit(1).alias("readings"),
        F.lit(None).cast("bigint").alias("next_start_ms"),
    )
    is_inside_slice = (F.col("_piece") > 1) & F.col("next_start_ms").isNotNull()
    has_min_readings = F.col("readings") >= min_readings
    slice_runs = merge_runs(single_row_spans, ["_slice", key]).filter(
        has_min_readings | ~is_inside_slice
    )
    runs = merge_runs(
        slice_runs.withColumn("_alone", F.when(is_inside_slice, F.col("start_ms"))),
        [key, "_alone"],
    )
    return runs.filter(has_min_readings).select(
        key, "start_ms", "end_ms", "readings", value_col, "next_start_ms"
    )
