"""Sigma clipping: iteratively remove each key's outliers until convergence.

Values are first aggregated into a histogram, so the cost per key depends on its number of distinct
values. Keys with few distinct values are clipped to convergence in a single array. Keys with many
are never collected into one row: each iteration runs as a distributed aggregation.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import lookup_join
from stridelake.sources.scratch import materialise

MAX_VALUES_IN_ONE_ROW = 50_000


def _clip_in_arrays(
    histogram_df: DataFrame, key: str, sigmas: float, slack: float
) -> DataFrame:
    def weighted_mean(bins: Column, value_fn, finish_fn) -> Column:
        """Apply `finish_fn` to the weighted mean of `value_fn` over the bins. A lambda variable avoids recomputation."""
        return F.aggregate(
            bins,
            F.array(F.lit(0.0), F.lit(0.0)),
            lambda acc, x: F.array(
                acc[0] + x["weight"] * value_fn(x["value"]), acc[1] + x["weight"]
            ),
            lambda acc: finish_fn(acc[0] / acc[1]),
        )

    def build_state(bins: Column, passes: Column, size_before: Column) -> Column:
        return F.struct(
            bins.alias("bins"), passes.alias("passes"), size_before.alias("size_before")
        )

    def clip_once(state: Column, _: Column) -> Column:
        bins = state["bins"]

        def clip_around_mean(mean: Column) -> Column:
            def drop_outliers(variance: Column) -> Column:
                return F.filter(
                    bins,
                    lambda x: F.abs(x["value"] - mean)
                    <= sigmas * F.sqrt(variance) + slack,
                )

            return weighted_mean(
                bins, lambda value: (value - mean) * (value - mean), drop_outliers
            )

        next_state = build_state(
            weighted_mean(bins, lambda value: value, clip_around_mean),
            state["passes"] + 1,
            F.size(bins),
        )
        return F.when(F.size(bins) == state["size_before"], state).otherwise(next_state)

    bins_df = histogram_df.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("value", "weight"))).alias("bins")
    )
    # Every pass but the last removes a value, so one pass per value guarantees convergence.
    final_state = F.aggregate(
        "bins", build_state(F.col("bins"), F.lit(-1), F.lit(-1)), clip_once
    )
    inliers_df = bins_df.select(key, final_state.alias("end")).select(
        key, "end.passes", F.inline("end.bins")
    )
    return inliers_df.groupBy(key, "passes").agg(*_summary_aggregates())


def _summary_aggregates() -> list[Column]:
    return [
        F.sum("weight").alias("kept"),
        (F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("mean"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    ]


def _clip_distributed(
    histogram_df: DataFrame,
    key_stats_df: DataFrame,
    key: str,
    sigmas: float,
    slack: float,
) -> DataFrame:
    """Run distributed sigma clipping for the keys in `key_stats_df`, which provides each key's initial `mean`.

    A key's inliers always form an interval, so its state is a single row and the histogram is never rewritten.
    """
    active_df = key_stats_df.select(
        key, F.col("mean").alias("centre"), F.lit(-float("inf")).alias("low")
    )
    active_df = active_df.withColumn("high", F.lit(float("inf")))
    value = F.col("value")
    mean = F.col("mean")
    centre = F.col("centre")
    # Centre the squares on the previous mean, which is close to the new one and keeps the sums small.
    mean_square = F.sum(F.col("weight") * (value - centre) * (value - centre)) / F.sum(
        "weight"
    )
    max_deviation = (
        sigmas
        * F.sqrt(F.greatest(F.col("mean_square") - (mean - centre) ** 2, F.lit(0.0)))
        + slack
    )
    has_converged = (F.col("lowest") >= mean - max_deviation) & (
        F.col("highest") <= mean + max_deviation
    )
    converged_dfs = []
    for passes in count():
        inliers_df = lookup_join(histogram_df, active_df, key).filter(
            value.between(F.col("low"), F.col("high"))
        )
        moments_df = inliers_df.groupBy(key, "centre").agg(
            *_summary_aggregates(), mean_square.alias("mean_square")
        )
        moments_df = materialise(moments_df, "clipping")
        converged_dfs.append(
            moments_df.filter(has_converged)
            .drop("centre", "mean_square")
            .withColumn("passes", F.lit(passes))
        )
        active_df = moments_df.filter(~has_converged).select(
            key,
            mean.alias("centre"),
            F.greatest("lowest", mean - max_deviation).alias("low"),
            F.least("highest", mean + max_deviation).alias("high"),
        )
        if active_df.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)


def sigma_clip(
    df: DataFrame,
    key: str,
    value_col: str,
    sigmas: float,
    slack: float,
    max_values: int = MAX_VALUES_IN_ONE_ROW,
) -> DataFrame:
    """Per key, remove values more than `sigmas` standard deviations plus `slack` from the mean, until convergence.

    Returns the key, its number of `readings`, the number of `passes` that removed values, and the count (`kept`),
    `mean`, `lowest` and `highest` of the inliers. `sigmas` must be at least 1, and values must be finite.
    """
    histogram_df = materialise(
        df.groupBy(key, F.col(value_col).alias("value")).agg(
            F.count("*").alias("weight")
        ),
        "values",
    )
    key_stats_df = histogram_df.groupBy(key).agg(
        F.count("*").alias("values"), *_summary_aggregates()
    )
    large_keys_df = key_stats_df.filter(F.col("values") > max_values)
    if large_keys_df.isEmpty():
        clipped_df = _clip_in_arrays(histogram_df, key, sigmas, slack)
    else:
        large_keys_df = materialise(large_keys_df, "large-keys")
        small_hist_df, large_hist_df = (
            lookup_join(histogram_df, large_keys_df, key, how)
            for how in ("left_anti", "left_semi")
        )
        large_clipped_df = _clip_distributed(
            materialise(large_hist_df, "values"), large_keys_df, key, sigmas, slack
        )
        clipped_df = _clip_in_arrays(small_hist_df, key, sigmas, slack).unionByName(
            large_clipped_df
        )
    return key_stats_df.select(key, F.col("kept").alias("readings")).join(
        clipped_df, key
    )
