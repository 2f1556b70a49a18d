"""Exactly-once sinks and a runner for the streaming queries that write to them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from stridelake.session import configured
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import temporary_scratch
from stridelake.sources.tables import Table

OutputReader = Callable[[], DataFrame]

# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, as Spark may retry it after a restart."""
    return batch_id <= table.notes().get("batch", -1)


def append_batch(
    table: Table,
    rows: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Append a batch idempotently and compact the table's small loads, applying `combine` to the compacted rows."""
    if is_batch_committed(table, batch_id):
        # Stateful operators upstream only save a batch's state if its rows are computed.
        rows.write.format("noop").mode("append").save()
    else:
        table.append(rows, batch=batch_id)
        table.merge_small_loads(combine)


def merge_batch(
    table: Table,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
    extra_partitions: Sequence = (),
) -> None:
    """Merge `changes_df` with the existing rows of the affected partitions and of `extra_partitions`.

    Other partitions are neither read nor written.
    """
    if is_batch_committed(table, batch_id):
        return
    # Files replaced by the previous batch were retained until now for in-flight readers.
    table.discard_own_unused()
    partition_col = F.col(table.partition_by)
    changes_df.persist()
    try:
        partitions = [
            *extra_partitions,
            *(
                value
                for (value,) in changes_df.select(partition_col).distinct().collect()
            ),
        ]
        rows = (
            table.read().filter(partition_col.isin(partitions)).unionByName(changes_df)
            if table.exists()
            else changes_df
        )
        table.replace_partitions(
            merge_fn(rows).hint("rebalance", table.partition_by),
            partitions,
            batch=batch_id,
        )
    finally:
        changes_df.unpersist()


class StreamRunner:
    """Runs streaming queries whose tables and checkpoints are stored in one lake.

    `state_partitions` sets the number of state store partitions when a query first starts. It defaults to
    `spark.sql.shuffle.partitions` and can't be changed afterwards.
    """

    def __init__(self, lake: Lake, state_partitions: int | None = None):
        self.lake = lake
        self._settings = dict(_STATE_STORE_CONF)
        if state_partitions:
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        self._writers: dict[str, DataStreamWriter] = {}

    def _add(self, writer: DataStreamWriter, name: str) -> None:
        self._writers[name] = writer.option(
            "checkpointLocation", self.lake.path(f"{name}/_checkpoint")
        )

    def append(
        self, rows: DataFrame, name: str, file_format: str = "parquet"
    ) -> OutputReader:
        """Register a file sink for the stream and return a function that reads its output."""
        path = self.lake.path(name)
        self._add(
            rows.writeStream.format(file_format).options(
                path=path, ignoreNullFields="false"
            ),
            name,
        )
        return (
            lambda: self.lake.spark.read.format(file_format)
            .schema(rows.schema)
            .load(path)
        )

    def for_each_batch(
        self,
        rows: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Register a `foreachBatch` sink. `write_batch` must be idempotent, as the last batch may be retried."""
        self._add(
            rows.writeStream.outputMode(mode).foreachBatch(
                temporary_scratch()(write_batch)
            ),
            name,
        )

    def run(
        self, trigger_interval: str | None = None
    ) -> dict[str, StreamingQueryProgress | None]:
        """Resume all queries from their checkpoints, and return the metrics of each one's last batch.

        By default, the queries stop after processing the available data. With a `trigger_interval` such as
        '1 minute', they run until one fails.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        queries = {}
        try:
            with configured(self.lake.spark, self._settings):
                for name, writer in self._writers.items():
                    queries[name] = writer.trigger(**trigger).start()
            active_queries = list(queries.values())
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
            return {name: query.lastProgress for name, query in queries.items()}
        finally:
            for query in queries.values():
                query.stop()
