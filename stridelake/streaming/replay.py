"""Replay of stored feeds through a streaming job, to evaluate it on historical data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import sample_for_skew
from stridelake.operators.sizes import estimated_bytes
from stridelake.session import configured, shuffle_partition_conf
from stridelake.sources.lake import Lake
from stridelake.sources.landing import Deliveries
from stridelake.sources.scratch import scratch_path, temporary_scratch
from stridelake.streaming.runner import OutputReader, StreamRunner
from stridelake.streaming.sources import FeedStream, max_bytes_per_trigger

DELIVERIES = 3


def _compute_delivery_cutoffs(
    feeds: Sequence[DataFrame], deliveries: int
) -> list[datetime]:
    """Return `landed_at` cutoffs that split the rows evenly. Rows with the same arrival time stay together."""
    arrivals_df = reduce(
        DataFrame.union, (feed_df.select("landed_at") for feed_df in feeds)
    )
    fractions = [i / deliveries for i in range(deliveries)]
    quantiles = (
        arrivals_df.agg(F.percentile_approx("landed_at", fractions, 100 * deliveries))
        .toArrow()[0][0]
        .as_py()
    )
    return sorted(set(quantiles or []))[1:]


@temporary_scratch()
def replay(
    lake: Lake,
    job: Callable[..., OutputReader],
    feeds: Sequence[DataFrame],
    *known,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Run `job(runner, *streams, *known)` over stored feeds in order of `landed_at`, and return its output.

    The feeds are split into `deliveries` batches, or more if needed to stay within `max_bytes_per_trigger`. For each
    delivery, the streams resume from their checkpoints, process it as one micro-batch, and stop. The number of state
    partitions is `spark.sql.shuffle.partitions` if set, and otherwise scales with the input size.
    """
    spark = lake.spark
    total_bytes = sum(map(estimated_bytes, feeds))
    cutoffs = _compute_delivery_cutoffs(
        feeds, max(deliveries, math.ceil(total_bytes / max_bytes_per_trigger(spark)))
    )
    deliveries_by_dir, streams = {}, []
    for feed_df in feeds:
        deliveries_by_dir[input_dir := scratch_path(spark, "inbox")] = Deliveries(
            feed_df, cutoffs
        )
        # Write an empty file first so that even an empty feed triggers a batch and creates its tables.
        feed_df.limit(0).write.parquet(input_dir)
        stream_df = (
            spark.readStream.schema(feed_df.schema)
            .option("recursiveFileLookup", "true")
            .parquet(input_dir)
        )
        streams.append(FeedStream(stream_df, sample_for_skew(feed_df)))
    with configured(spark, shuffle_partition_conf(spark, total_bytes)):
        runner = StreamRunner(lake)
        read_output = job(runner, *streams, *known)
        for delivery_index in range(len(cutoffs) + 1):
            for input_dir, feed_deliveries in deliveries_by_dir.items():
                feed_deliveries.hand_over(delivery_index, input_dir)
            runner.run()
    return read_output()
