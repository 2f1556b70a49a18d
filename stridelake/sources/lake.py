"""Access data lake tables by name under a common root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stridelake.sources.scratch import scratch_path
from stridelake.sources.tables import Table


class Lake:
    """The tables under `root`. Zones are stored in `zone_format`, all other tables as Parquet."""

    def __init__(self, spark: SparkSession, root: str, zone_format: str = "json"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.zone_format = zone_format
        self._tables: dict[tuple, Table] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        """Open the lake at `root`, or an empty lake in the session's scratch space if no root is given."""
        return cls(spark, root or scratch_path(spark, "lake"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def zone(self, name: str, partition_by: str | None = None) -> Table:
        return self._open(name, self.zone_format, partition_by)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return self._open(name, "parquet", partition_by)

    def stored(self, name: str) -> Table:
        """Open an existing zone or table with the format and partitioning recorded in its manifest."""
        manifest = self.table(name).manifest()
        return self._open(name, manifest["format"], manifest["partition_by"])

    def _open(self, name: str, file_format: str, partition_by: str | None) -> Table:
        # A Table tracks the loads it wrote, so all steps of a run must share the same instance.
        cache_key = self.path(name), file_format, partition_by
        if cache_key not in self._tables:
            self._tables[cache_key] = Table(self.spark, *cache_key)
        return self._tables[cache_key]
