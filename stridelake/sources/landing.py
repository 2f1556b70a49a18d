"""Read and write the landing zone as Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import CUSTOMER, FEEDS, Feed
from stridelake.operators.columns import normalise_column_names, union_labelled
from stridelake.operators.counts import CountMetrics
from stridelake.operators.joins import sample_for_skew
from stridelake.sources.files import Folder
from stridelake.sources.scratch import scratch_path

# Feeds are stored in arrival order, so few tasks write each delivery. Small row groups allow parallel reads.
DELIVERY_ROW_GROUP_BYTES = 2**20


class Landing(Protocol):
    """A source of raw records for the zone jobs."""

    def records(self, feed: Feed, metrics: CountMetrics | None = None) -> DataFrame:
        """Return all records of a feed in its declared schema. Skipped lines are counted in `metrics`."""

    def sample(self, feed: Feed) -> DataFrame:
        """Sample the records with `sample_for_skew`, as cheaply as the storage format allows."""


class LandingTables:
    """A directory of Parquet tables named `<table>.parquet`.

    `<feed>_landing` holds a feed's typed records and `<feed>_json` an archive of unparsed lines
    (file_name, line_no, raw_line). `customer_updates` is a later batch of customer records and
    `step_labels` holds manual labels. All except the labels include `landed_at`, the arrival time in UTC.

    Partition large tables by `landed_at`, one partition per delivery, and set `spark.sql.timestampType` to
    TIMESTAMP_NTZ. Incremental loads then prune old partitions; Spark cannot skip those files using statistics.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = path.rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def create(self, name: str, df: DataFrame) -> None:
        """Write a new table, failing if it already exists."""
        df.write.parquet(self._path(name))

    def table(self, name: str) -> DataFrame:
        """Read a table and normalise its stored column names. Its files are listed only once."""
        if name not in self._tables:
            self._tables[name] = normalise_column_names(
                self.spark.read.parquet(self._path(name))
            )
        return self._tables[name]

    def _declared(self, table: str, feed: Feed, *extra_cols: str) -> DataFrame:
        df = self.table(table)
        typed_cols = [
            df[feed.stored_as.get(f.name, f.name)].cast(f.dataType).alias(f.name)
            for f in feed.schema
        ]
        return df.select(*typed_cols, *extra_cols)

    def records(self, feed: Feed, metrics: CountMetrics | None = None) -> DataFrame:
        return self._declared(feed.landing_table, feed)

    def sample(self, feed: Feed) -> DataFrame:
        return sample_for_skew(self.records(feed))

    def arrivals(self, feed: Feed) -> DataFrame:
        """Return the feed's records with their `landed_at` timestamp."""
        return self._declared(feed.landing_table, feed, "landed_at")

    def customer_updates(self, *extra_cols: str) -> DataFrame:
        return self._declared("customer_updates", CUSTOMER, *extra_cols)

    def customer_history(self, *extra_cols: str) -> DataFrame:
        """Return all versions of each customer record: the union of the landing table and the updates."""
        return self._declared(
            CUSTOMER.landing_table, CUSTOMER, *extra_cols
        ).unionByName(self.customer_updates(*extra_cols))

    def lines(self, feed: Feed) -> DataFrame:
        return self.table(f"{feed.name}_json")

    def all_lines(self) -> DataFrame:
        """Union the archived lines of all feeds, with a `feed` column identifying the source."""
        return union_labelled("feed", {feed.name: self.lines(feed) for feed in FEEDS})


def landed_between(
    arrivals: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows with `start <= landed_at < end`, in UTC. Pass None to omit either bound."""
    if start:
        arrivals = arrivals.filter(
            F.col("landed_at") >= F.lit(str(start)).cast("timestamp_ntz")
        )
    if end:
        arrivals = arrivals.filter(
            F.col("landed_at") < F.lit(str(end)).cast("timestamp_ntz")
        )
    return arrivals


class Deliveries:
    """Arrivals written in one pass to one scratch partition per delivery, split at the times in `cutoffs`."""

    def __init__(self, arrivals: DataFrame, cutoffs: Sequence[datetime]):
        self._spark = arrivals.sparkSession
        self._schema = arrivals.schema
        self._ends = list(cutoffs)
        self._folder = Folder(self._spark, scratch_path(self._spark, "deliveries"))
        cutoff_array = F.array(*(F.lit(str(end)) for end in cutoffs)).cast(
            "array<timestamp_ntz>"
        )
        delivery_index = F.size(
            F.filter(cutoff_array, lambda end: end <= F.col("landed_at"))
        )
        writer = arrivals.withColumn("part", delivery_index).write.option(
            "parquet.block.size", DELIVERY_ROW_GROUP_BYTES
        )
        writer.parquet(self._folder.path, partitionBy="part")

    def between(self, start: datetime | None, end: datetime) -> DataFrame:
        """Apply `landed_between`, reading only the partitions that overlap the time range."""
        first = sum(start >= cutoff for cutoff in self._ends if start)
        last = sum(end > cutoff for cutoff in self._ends)
        partition_names = [f"part={index}" for index in range(first, last + 1)]
        paths = [
            f"{self._folder.path}/{name}"
            for name in partition_names
            if self._folder.has(name)
        ]
        return landed_between(
            self._spark.read.schema(self._schema).parquet(*paths), start, end
        )

    def hand_over(self, index: int, input_dir: str) -> None:
        """Move the delivery at the zero-based `index` into a stream's input directory."""
        if self._folder.has(f"part={index}"):
            self._folder.move(f"part={index}", f"{input_dir}/{index}")
