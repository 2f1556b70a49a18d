"""Streaming sources for the feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stridelake.feeds import Feed
from stridelake.operators.joins import lookup_join, sample_for_skew
from stridelake.plans.zones import devices_of, users_of, with_normalised
from stridelake.sources.json_lines import read_lines, parse_records

# Maximum bytes per core in each micro-batch when processing a backlog.
BYTES_PER_CORE = 512 * 2**20


@dataclass(frozen=True)
class FeedStream:
    """A feed's streaming DataFrame (`rows`) and a static `sample` for hot key detection, both with `landed_at`.

    The sample is only refreshed when the stream starts. Only joins upstream of Spark's stateful operators rely on it;
    other jobs join each micro-batch separately, so they detect new hot keys immediately.
    """

    rows: DataFrame
    sample: DataFrame

    def joined(self, lookup_df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Normalise the join key and join the stream to a static lookup table."""
        sample_df = with_normalised(self.sample, key)
        return lookup_join(
            with_normalised(self.rows, key), lookup_df, key, how, sample_df
        )

    def of_users(self, customers_df: DataFrame) -> DataFrame:
        """Filter accelerometer readings to the given customers."""
        return self.joined(users_of(customers_df), "user", "left_semi")

    def of_devices(self, customers_df: DataFrame) -> DataFrame:
        """Filter step trainer readings to the given customers' devices."""
        return self.joined(devices_of(customers_df), "serialnumber", "left_semi")


def max_bytes_per_trigger(spark: SparkSession) -> int:
    return BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxBytesPerTrigger", max_bytes_per_trigger(spark))


def read_json_stream(spark: SparkSession, folder: str, feed: Feed) -> FeedStream:
    """Stream records from existing and newly arriving JSON files in `folder`."""
    stream_df = read_lines(rate_limited_reader(spark), folder)
    static_df = read_lines(spark.read, folder)
    return FeedStream(
        parse_records(stream_df, feed.schema),
        parse_records(sample_for_skew(static_df), feed.schema),
    )
