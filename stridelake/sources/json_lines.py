"""Parse raw JSON lines into typed records, in both batch and streaming queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from stridelake.functions.json_values import (
    parse_expected_fields,
    is_single_json_value,
    parse_object_fields,
    cast_value,
)
from stridelake.functions.times import utc_time
from stridelake.operators.columns import normalise_column_names, with_pushdown_barrier
from stridelake.operators.joins import lookup_join
from stridelake.sources.scratch import materialise


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all lines under `path` as file_name, raw_line and landed_at; pass `spark.read` or `spark.readStream`.

    `file_name` holds the full path, since base names may repeat across subdirectories.
    """
    text_df = reader.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("raw_line"),
        utc_time(F.unix_millis("_metadata.file_modification_time")).alias("landed_at"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but add a 1-based `line_no` that is correct even when a file is split across tasks."""
    file_split = F.struct(
        "file_name", F.col("_metadata.file_block_start").alias("start")
    ).alias("split")
    indexed_df = read_lines(spark.read, path).select(
        "*", file_split, F.monotonically_increasing_id().alias("position")
    )
    lines_df = materialise(indexed_df, "lines")
    splits_df = lines_df.groupBy("split").agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("split.file_name").orderBy("split.start")
    )
    joined_df = lookup_join(
        lines_df,
        splits_df.select("split", (last_line_no - F.col("last")).alias("shift")),
        "split",
    )
    return joined_df.select(
        "file_name",
        (F.col("position") + F.col("shift")).alias("line_no"),
        "raw_line",
        "landed_at",
    )


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON whose field names match `schema` exactly, failing on malformed records."""
    return spark.read.json(path, schema, mode="FAILFAST")


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read uniformly structured JSON using schema inference. All-null fields are inferred as strings."""
    return normalise_column_names(spark.read.json(path))


def parse_lines(lines_df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Add each line's top-level fields and a rejection `reason`, which is null for valid records.

    The fields are the parallel arrays `names` (canonical) and `values`, both null unless the line is
    a single JSON object. The reasons are 'blank', 'malformed', 'not_object', and 'name_clash' when two
    field names have the same canonical form. Passing the `schema` that will be used with
    `typed_records` makes parsing several times faster, but may omit fields outside that schema.
    """
    line = F.col("raw_line")
    names = F.col("fields.names")
    fields = (
        parse_expected_fields(line, schema.names)
        if schema
        else parse_object_fields(line)
    )
    parsed_df = with_pushdown_barrier(lines_df, fields=fields)
    reason = (
        F.when(
            names.isNotNull(),
            F.when(F.size(F.array_distinct(names)) < F.size(names), "name_clash"),
        )
        .when(line.rlike(r"\A[ \t\r\n]*+\z"), "blank")
        .when(is_single_json_value(line), "not_object")
        .otherwise("malformed")
    )
    return parsed_df.select(*lines_df.columns, "fields.*", reason.alias("reason"))


def field_value(name: str) -> Column:
    """Look up a parsed field by its canonical name. String values retain their marker prefix."""
    return F.get("values", F.array_position("names", name).cast("int") - 1).alias(name)


def typed_records(
    parsed_df: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Return the valid records as `passthrough_cols` followed by the fields cast to `schema`.

    Unknown fields are ignored. A field that is missing or has the wrong type becomes null without
    affecting the rest of the record.
    """
    values_df = parsed_df.filter(F.col("reason").isNull()).select(
        *passthrough_cols, *map(field_value, schema.names)
    )
    return values_df.select(
        *passthrough_cols,
        *(cast_value(F.col(f.name), f.dataType).alias(f.name) for f in schema),
    )


def rejected_lines(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the lines that `typed_records` filters out, with their rejection reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *passthrough_cols, "reason", "raw_line"
    )


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse raw lines into typed records with `landed_at`, normalising field names and dropping invalid lines."""
    return typed_records(parse_lines(lines_df, schema), schema, "landed_at").select(
        *schema.names, "landed_at"
    )
