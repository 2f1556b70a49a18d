"""Stream-stream join on timestamp that packs many readings into each state row.

Spark's stream-stream join reads and writes the state store several times per row. To reduce that cost, readings are
packed into one array per bucket (`_cell`), Spark joins and buffers the packs, and matching readings are paired
afterwards. A bucket covers every n-th millisecond of a minute, so the bucket count n controls the pack size.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from stridelake.functions.times import MINUTE_MS, round_down, time_bucket
from stridelake.operators import joins
from stridelake.operators.columns import quoted

ROWS_PER_PACK = 400
# Minutes of data per Python UDF call, to amortise the fixed per-call overhead.
_MINUTES_PER_CALL = 120
_SALTED_KEY_COLUMNS = ["_cell", "_left", "_right"]


def estimate_bucket_count(*samples: DataFrame) -> int:
    """Estimate the buckets needed for a typical reading's minute, from a `sample_for_skew` of each `instant` column."""
    num_buckets, n = 3, F.col("count")
    for sample_df in samples:
        minute_counts_df = (
            sample_df.dropna(subset="instant")
            .groupBy(time_bucket("instant", MINUTE_MS))
            .count()
        )
        sampled_rows_per_minute = (
            minute_counts_df.agg(F.sum(n * (n - 1)) / F.sum(n)).first()[0] or 0
        )
        # A power of three also avoids skew when timestamps are multiples of 10 or 1,000 milliseconds.
        while (
            sampled_rows_per_minute / joins.SAMPLE_FRACTION
            > num_buckets * ROWS_PER_PACK
            and num_buckets < MINUTE_MS
        ):
            num_buckets *= 3
    return num_buckets


def _pack_rows(
    salted_df: DataFrame, num_buckets: int, watermark_delay_ms: int
) -> DataFrame:
    """Pack each salted bucket into `_rows` arrays sorted by `instant`. No pack is larger than an Arrow batch."""
    import pyarrow as pa

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(
                np.lexsort(
                    (
                        batch["_row"].field("instant").to_numpy(),
                        batch["_cell"].to_numpy(),
                    )
                )
            )
            _, offsets = np.unique(batch["_cell"].to_numpy(), return_index=True)
            packed_rows = pa.ListArray.from_arrays(
                np.append(offsets, len(batch)).astype(np.int32), batch["_row"]
            )
            yield batch.select(_SALTED_KEY_COLUMNS).take(offsets).append_column(
                "_rows", packed_rows
            )

    event_time_ms = F.col("instant")
    bucket_index = F.pmod(event_time_ms, F.lit(MINUTE_MS)) % num_buckets
    bucketed_df = salted_df.select(
        time_bucket(event_time_ms, _MINUTES_PER_CALL * MINUTE_MS).alias("_period"),
        bucket_index.alias("_lane"),
        (round_down(event_time_ms, MINUTE_MS) + bucket_index).alias("_cell"),
        "_left",
        "_right",
        F.struct(*map(quoted, salted_df.drop(*_SALTED_KEY_COLUMNS).columns)).alias(
            "_row"
        ),
    )
    fields = bucketed_df.schema
    schema = StructType(
        [
            *(fields[name] for name in _SALTED_KEY_COLUMNS),
            StructField("_rows", ArrayType(fields["_row"].dataType)),
        ]
    )
    packed_df = bucketed_df.groupBy("_period", "_lane", "_left", "_right").applyInArrow(
        pack_batches, schema
    )
    # A bucket is keyed by its earliest timestamp, so extend the watermark delay to cover its latest one.
    timestamped_df = packed_df.withColumn("_cell", F.timestamp_millis("_cell"))
    return timestamped_df.withWatermark(
        "_cell", f"{watermark_delay_ms + MINUTE_MS} milliseconds"
    )


def packed_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: joins.HotKeys,
    num_buckets: int,
    watermark_delay_ms: int,
) -> DataFrame:
    """Inner join two streams on `instant` (epoch milliseconds), keeping rows in state for `watermark_delay_ms`.

    Hot keys are salted as in `salted_join`. `hot_keys` and `num_buckets` must stay the same across restarts.
    """
    salted_dfs = joins.salt_both_sides(left, right, "instant", hot_keys)
    left_packed_df, right_packed_df = (
        _pack_rows(df, num_buckets, watermark_delay_ms) for df in salted_dfs
    )
    joined_df = left_packed_df.join(
        right_packed_df.withColumnRenamed("_rows", "_partners"), _SALTED_KEY_COLUMNS
    )
    right_keys = F.col("_partners.instant")
    indexed_df = joined_df.select(
        "_rows",
        "_partners",
        right_keys.alias("_rising"),
        F.reverse(right_keys).alias("_falling"),
    )
    unpacked_df = indexed_df.select(
        F.inline("_rows"), "_partners", "_rising", "_falling"
    )
    first_pos, reverse_pos = (
        F.array_position(array_col, F.col("instant")).cast("int")
        for array_col in ("_rising", "_falling")
    )
    matches = F.when(
        first_pos > 0,
        F.slice(
            "_partners", first_pos, F.size("_partners") + 2 - first_pos - reverse_pos
        ),
    )
    left_cols = [*map(quoted, left.columns)]
    right_cols = [f"_partner.{quoted(name)}" for name in right.drop("instant").columns]
    return unpacked_df.select(*left_cols, F.explode(matches).alias("_partner")).select(
        *left_cols, *right_cols
    )
