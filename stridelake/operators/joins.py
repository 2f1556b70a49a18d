"""Skew-resistant equi-joins for data in which one account, device or instant has a large share of the rows.

A lookup join broadcasts its lookup table if it is small enough, which avoids both the shuffle and any
skew. Otherwise both sides are shuffled, and hot keys are salted to spread their rows over many tasks.
A many-to-many join salts hot keys at any input size, since small inputs can produce a huge output.
Sampling only determines which keys are salted: all rows are joined either way.
Null keys never match.

Sampling requires an extra scan. Where that is expensive or, for a stream, impossible, pass the
`sample_for_skew` of a similar DataFrame that is cheaper to read, such as the upstream feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.columns import (
    hashable_columns,
    literal_rows,
    quoted,
    union_labelled,
)
from stridelake.operators.sizes import (
    fits_broadcast,
    is_plain_scan,
    with_no_broadcast_hint,
    shuffle_partitions,
)
from stridelake.sources.scratch import materialise

SAMPLE_FRACTION = 0.01
# Caps the broadcast list of hot keys. Any key beyond the cap accounts for under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
LOOKUP_ROWS_PER_SHARE = 20_000
PAIRED_ROWS_PER_SHARE = 500
# Salted joins with enough salt pairs get this many tasks even when shuffles are sized for a small input.
MIN_SALTED_JOIN_TASKS = 32
# Lets a join use inputs that are co-partitioned on a subset of the join keys. Without it, `span` has no effect.
SPAN_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# One entry per hot key: its hash, followed by its salt count for each side.
HotKeys = Sequence[Sequence[int]]


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Return the sample used to detect hot join keys."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def keys_and_sample(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return all values of `key` and a sample like `sample_for_skew`, computed in a single pass."""
    sampled_row = F.when(
        F.rand(0) < SAMPLE_FRACTION,
        F.struct(F.struct("*").alias("row"), F.monotonically_increasing_id()),
    )
    summary_df = materialise(
        rows.select(key, sampled_row.alias("_drawn")).distinct(), "keys-and-sample"
    )
    return summary_df.select(key), summary_df.dropna(subset="_drawn").select(
        "_drawn.row.*"
    )


def _find_hot_keys(key: str, rows_per_salt: int, **samples: DataFrame) -> HotKeys:
    keys = union_labelled(
        "_side", {name: rows.select(key) for name, rows in samples.items()}
    )
    n_partitions = shuffle_partitions(keys)

    def estimate_salt_count(side: str) -> Column:
        n_salts = F.ceil(
            F.count_if(F.col("_side") == side) / (SAMPLE_FRACTION * rows_per_salt)
        )
        return F.greatest(F.least(n_salts, F.lit(4 * n_partitions)), F.lit(1)).alias(
            side
        )

    hot_keys_df = (
        keys.groupBy(F.xxhash64(key).alias("_hash"))
        .agg(F.count("*").alias("sampled"), *map(estimate_salt_count, samples))
        .filter(F.greatest(F.lit(1), *samples) > 1)
        .orderBy(F.desc("sampled"))
        .limit(MAX_HOT_KEYS)
    )
    return [tuple(row) for row in hot_keys_df.drop("sampled").collect()]


def _with_salt_counts(
    rows: DataFrame, key: str, hot_keys: HotKeys, *salt_cols: str
) -> DataFrame:
    """Add the salt counts for each row's key as `salt_cols`, defaulting to 1 for keys that aren't hot."""
    if not hot_keys:
        return rows.withColumns(dict.fromkeys(salt_cols, F.lit(1).cast("bigint")))
    hot_keys_df = literal_rows(
        rows.sparkSession,
        hot_keys,
        ", ".join(f"{name} bigint" for name in ("_hash", *salt_cols)),
    )
    joined_df = rows.withColumn("_hash", F.xxhash64(key)).join(
        F.broadcast(hot_keys_df), "_hash", "left"
    )
    return joined_df.drop("_hash").fillna(1, salt_cols)


def _hashable_value_columns(rows: DataFrame, key: str) -> list[str]:
    return hashable_columns(rows.drop(key))


def _assign_salt(rows: DataFrame, salt_col: str, hash_cols: Sequence[str]) -> DataFrame:
    """Replace the salt count in `salt_col` with a deterministic salt for each row.

    Hashing `hash_cols` spreads the rows of one input partition, and the partition ID spreads even identical
    rows. Unlike a random number or a row position, both are stable across task retries.
    """
    row_hash = F.hash(*map(quoted, hash_cols)).cast("bigint") if hash_cols else 0
    return rows.withColumn(
        salt_col, F.pmod(F.spark_partition_id() + row_hash, F.col(salt_col))
    )


def _replicate_per_salt(rows: DataFrame, salt_col: str) -> DataFrame:
    """Explode the salt count in `salt_col` into one copy of the row per salt."""
    return rows.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
    )


def _drop_null_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.filter(F.col(key).isNotNull())


def _require_same_key_type(left: DataFrame, right: DataFrame, key: str) -> None:
    types = [rows.schema[key].dataType.simpleString() for rows in (left, right)]
    if types[0] != types[1]:
        raise TypeError(
            f"The key {key} is {types[0]} on one side and {types[1]} on the other"
        )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key. `how` is 'inner', 'left', 'left_semi' or 'left_anti'."""
    _require_same_key_type(rows, lookup_df, key)
    is_semi_or_anti = how in ("left_semi", "left_anti")
    may_shrink = is_semi_or_anti or not is_plain_scan(lookup_df)
    lookup_df = _drop_null_keys(
        lookup_df.select(key) if is_semi_or_anti else lookup_df, key
    )
    if how in ("inner", "left_semi"):
        rows = _drop_null_keys(rows, key)
    if may_shrink and not fits_broadcast(lookup_df):
        # Size estimates ignore filters. Materialise the lookup to get its actual size before shuffling the large side.
        lookup_df = materialise(
            lookup_df.distinct() if is_semi_or_anti else lookup_df, "lookup"
        )
    if fits_broadcast(lookup_df):
        joined_df = rows.join(F.broadcast(lookup_df), key, how)
    elif hot_keys := _find_hot_keys(
        key,
        LOOKUP_ROWS_PER_SHARE,
        rows=sample_for_skew(rows) if sample is None else sample,
    ):
        # Salt on a single column (the timestamp, for readings) so that Spark can still prune the others.
        salted_df = _assign_salt(
            _with_salt_counts(rows, key, hot_keys, "_share"),
            "_share",
            _hashable_value_columns(rows, key)[:1],
        )
        joined_df = salted_df.join(
            _replicate_per_salt(
                _with_salt_counts(lookup_df, key, hot_keys, "_share"), "_share"
            ),
            [key, "_share"],
            how,
        )
    else:
        joined_df = rows.join(lookup_df, key, how)
    return joined_df.select(
        [quoted(name) for name in rows.columns + lookup_df.drop(key).columns]
    )


def semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in `keys`. Duplicate rows are preserved, and duplicate keys don't multiply them."""
    return lookup_join(rows, keys, key, "left_semi")


def drop_unknown_keys(
    rows: DataFrame,
    keys: DataFrame,
    key: str,
    summary: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Filter like `semi_join`, optimised for the case where nearly every row matches.

    Even if there are too many known keys to broadcast, there are few unknown ones, and finding them
    takes a single-column aggregation instead of a full shuffle. Pass the result of `keys_and_sample`
    as `summary` to avoid scanning `rows` for that step.
    """
    known_keys_df = keys.select(key)
    if fits_broadcast(known_keys_df):
        return semi_join(rows, known_keys_df, key)
    input_keys_df, sample = summary or (rows.select(key), None)
    unknown_keys_df = materialise(
        input_keys_df.distinct().join(known_keys_df.distinct(), key, "left_anti"),
        "strangers",
    )
    return lookup_join(
        _drop_null_keys(rows, key), unknown_keys_df, key, "left_anti", sample
    )


def find_hot_join_keys(
    left_sample: DataFrame, right_sample: DataFrame, key: str
) -> HotKeys:
    """Find the keys with enough rows on either side to need salting in `salted_join`."""
    return _find_hot_keys(
        key,
        PAIRED_ROWS_PER_SHARE,
        left=_drop_null_keys(left_sample, key),
        right=_drop_null_keys(right_sample, key),
    )


def salt_both_sides(
    left: DataFrame, right: DataFrame, key: str, crowded: HotKeys, span: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Add the salts `_left` and `_right` to both sides, so each pair of matching rows shares exactly one salt pair.

    A `span` over 1 adds `_span`, which buckets that many consecutive keys, except for the hot keys in `crowded`.
    """
    sides = [
        _with_salt_counts(_drop_null_keys(rows, key), key, crowded, "_left", "_right")
        for rows in (left, right)
    ]
    if span > 1:
        bucket_width = F.when(F.greatest("_left", "_right") > 1, 1).otherwise(span)
        sides = [
            rows.withColumn("_span", F.call_function("div", F.col(key), bucket_width))
            for rows in sides
        ]
    return (
        _replicate_per_salt(
            _assign_salt(sides[0], "_left", _hashable_value_columns(left, key)),
            "_right",
        ),
        _replicate_per_salt(
            _assign_salt(sides[1], "_right", _hashable_value_columns(right, key)),
            "_left",
        ),
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, crowded: HotKeys, span: int = 1
) -> DataFrame:
    """Inner join with the hot keys in `crowded` salted on both sides and partitioned by salt pair.

    No task has to hold an entire side of a hot key or write its full Cartesian product.

    For other integer keys, each `span` of consecutive keys goes to one task; see `SPAN_JOIN_CONF`.
    This keeps adjacent rows together, which greatly improves compression of both the shuffle and the output.
    """
    _require_same_key_type(left, right, key)
    if not crowded and span == 1:
        return left.join(right, key)
    left_salted, right_salted = salt_both_sides(left, right, key, crowded, span)
    partition_cols = ["_span" if span > 1 else key, "_left", "_right"]
    if not crowded:
        left_salted = left_salted.repartition(*partition_cols)
        right_salted = right_salted.repartition(*partition_cols)
    elif not left.isStreaming:
        # AQE coalesces partitions by input size, which would undo the salting. An explicit count prevents that.
        n_salt_pairs = sum(n_left * n_right for _, n_left, n_right in crowded)
        n_partitions = max(
            shuffle_partitions(left), min(4 * n_salt_pairs, MIN_SALTED_JOIN_TASKS)
        )
        left_salted = left_salted.repartition(n_partitions, *partition_cols)
        right_salted = right_salted.repartition(n_partitions, *partition_cols)
    if span > 1:
        return left_salted.join(
            with_no_broadcast_hint(right_salted), [key, *partition_cols]
        ).drop(*partition_cols)
    return left_salted.join(right_salted, partition_cols).drop("_left", "_right")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    samples: tuple[DataFrame, DataFrame] | None = None,
    span: int = 1,
) -> DataFrame:
    """Inner join with automatic salting of hot keys. A key with m left rows and n right rows yields m * n rows."""
    left_sample, right_sample = samples or (
        sample_for_skew(left),
        sample_for_skew(right),
    )
    return salted_join(
        left, right, key, find_hot_join_keys(left_sample, right_sample, key), span
    )
