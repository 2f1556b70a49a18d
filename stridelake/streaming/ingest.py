"""Streaming ingestion of the JSON feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import FEEDS, Feed
from stridelake.operators.columns import union_labelled
from stridelake.plans.ingest import provenance_columns
from stridelake.sources.json_lines import parse_lines, rejected_lines, typed_records
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from stridelake.streaming.replay import replay
from stridelake.streaming.runner import OutputReader, StreamRunner, append_batch
from stridelake.streaming.sources import FeedStream


def ingest_lines(runner: StreamRunner, lines_df: DataFrame, feed: Feed) -> OutputReader:
    """Parse each line once, appending valid records to the feed's typed table and the rest to its quarantine table.

    The returned reader gives the `records` and `rejected` counts per file.
    """
    name = f"live/{feed.name}_records"
    provenance_cols = provenance_columns(lines_df)
    records = runner.lake.table(name)
    quarantine = runner.lake.table(f"live/{feed.name}_quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(batch_df, feed.schema).persist()
        try:
            append_batch(
                records,
                typed_records(parsed_df, feed.schema, *provenance_cols),
                batch_id,
            )
            append_batch(
                quarantine, rejected_lines(parsed_df, *provenance_cols), batch_id
            )
        finally:
            parsed_df.unpersist()

    def count_rows_per_file() -> DataFrame:
        outputs = {
            "records": records.read().select("file_name"),
            "rejected": quarantine.read().select("file_name"),
        }
        count_exprs = (
            F.count_if(F.col("kind") == kind).alias(kind) for kind in outputs
        )
        return union_labelled("kind", outputs).groupBy("file_name").agg(*count_exprs)

    runner.for_each_batch(lines_df, name, write_batch)
    return count_rows_per_file


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three JSON feeds into typed and quarantine tables, and return the row counts per file."""

    def ingest_all(runner: StreamRunner, *streams: FeedStream) -> OutputReader:
        readers = {
            feed.name: ingest_lines(runner, stream.rows, feed)
            for feed, stream in zip(FEEDS, streams)
        }
        return lambda: union_labelled(
            "feed", {name: read_output() for name, read_output in readers.items()}
        )

    landing = LandingTables(spark, data_dir)
    return replay(
        Lake.at(spark, None), ingest_all, [landing.lines(feed) for feed in FEEDS]
    )
