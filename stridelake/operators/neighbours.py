"""Per-key time series operators: lag, sliding windows and nearest-timestamp joins.

Data is partitioned by key and time slice, and rows near a boundary are replicated to the adjacent slice.
Given at most one row per key and millisecond, the slice width bounds the rows per key that a task holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.times import MINUTE_MS, round_down, time_bucket
from stridelake.operators.sizes import with_no_broadcast_hint

SLICE_MS = 2 * MINUTE_MS


def _explode_time_slices(start: Column, end: Column, width_ms: int) -> Column:
    return F.explode(
        F.sequence(time_bucket(start, width_ms), time_bucket(end, width_ms))
    )


def with_previous(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str], within_ms: int
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's preceding row, if it is at most `within_ms` earlier."""
    ts = F.col(time_col)
    window = Window.partitionBy("_slice", key).orderBy(time_col)
    previous = F.when(
        ts - F.lag(time_col).over(window) <= within_ms,
        F.lag(F.struct(*columns)).over(window),
    )
    replicated_df = df.withColumn(
        "_slice", _explode_time_slices(ts, ts + within_ms, SLICE_MS)
    )
    return (
        replicated_df.withColumn("previous", previous)
        .filter(F.col("_slice") == time_bucket(ts, SLICE_MS))
        .drop("_slice")
    )


def sliding_aggregate(
    df: DataFrame,
    key: str,
    time_col: str,
    length_ms: int,
    slide_ms: int,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Compute `agg_exprs` per key and `window_start_ms`. The window length must be a multiple of the slide.

    Rows are exploded into windows after the shuffle, so overlapping windows don't multiply shuffle volume.
    """
    last_window_start = round_down(F.col(time_col), slide_ms)
    first_window_start = last_window_start - (length_ms - slide_ms)
    return (
        df.withColumn(
            "_slice",
            _explode_time_slices(first_window_start, last_window_start, SLICE_MS),
        )
        .repartition("_slice", key)
        .withColumn(
            "window_start_ms",
            F.explode(
                F.sequence(first_window_start, last_window_start, F.lit(slide_ms))
            ),
        )
        .filter(time_bucket("window_start_ms", SLICE_MS) == F.col("_slice"))
        .groupBy("window_start_ms", "_slice", key)
        .agg(F.struct(*agg_exprs).alias("_measures"))
        .select(key, "window_start_ms", "_measures.*")
    )


def nearest_join(
    left: DataFrame, right: DataFrame, key: str, time_col: str, tolerance_ms: int
) -> DataFrame:
    """Add a `nearest` struct to each left row, holding the right row with the same key and closest timestamp.

    The struct is null if there is no match within the tolerance; ties resolve to the earlier row. Both
    sides are unioned and sorted by time, so the cost doesn't grow with the number of candidate matches.
    """
    ts = F.col(time_col)
    payload = F.struct(*(name for name in right.columns if name != key)).alias("_right")
    candidates_df = right.select(key, time_col, payload).withColumn(
        "_slice", _explode_time_slices(ts - tolerance_ms, ts + tolerance_ms, SLICE_MS)
    )
    union_df = left.withColumn("_slice", time_bucket(ts, SLICE_MS)).unionByName(
        candidates_df, allowMissingColumns=True
    )
    is_left = F.col("_right").isNull()
    window = Window.partitionBy("_slice", key).orderBy(time_col, is_left)
    neighbours_df = union_df.withColumns(
        {
            "_before": F.expr("lag(_right) IGNORE NULLS").over(window),
            "_after": F.expr("lead(_right) IGNORE NULLS").over(window),
        }
    ).filter(is_left)
    prev_gap_ms = ts - F.col("_before")[time_col]
    next_gap_ms = F.col("_after")[time_col] - ts
    nearest = F.when(
        prev_gap_ms <= F.least(next_gap_ms, F.lit(tolerance_ms)), F.col("_before")
    ).when(next_gap_ms <= tolerance_ms, F.col("_after"))
    return neighbours_df.select(*left.columns, nearest.alias("nearest"))


def count_time_differences(
    left: DataFrame, right: DataFrame, key: str, time_col: str, tolerance_ms: int
) -> DataFrame:
    """Count the row `pairs` within the tolerance, grouped by key and `difference_ms` (left minus right).

    Each left row probes at most two narrow time buckets, and pairs are counted without being shuffled.
    """
    width_ms = 2 * tolerance_ms + 1
    ts = F.col(time_col)
    left_bucketed = left.select(
        key,
        time_col,
        _explode_time_slices(ts - tolerance_ms, ts + tolerance_ms, width_ms).alias(
            "_bucket"
        ),
    )
    right_bucketed = right.select(
        key, ts.alias("_other"), time_bucket(ts, width_ms).alias("_bucket")
    )
    diff_ms = ts - F.col("_other")
    pairs_df = left_bucketed.join(
        with_no_broadcast_hint(right_bucketed), [key, "_bucket"]
    ).filter(F.abs(diff_ms) <= tolerance_ms)
    return pairs_df.groupBy(key, diff_ms.alias("difference_ms")).agg(
        F.count("*").alias("pairs")
    )
