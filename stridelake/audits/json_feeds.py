"""Audits of the raw JSON feeds: record previews, schema inference and duplicate file detection.

`lines` always has the columns feed, file_name, line_no, raw_line and landed_at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.feeds import FEEDS
from stridelake.functions.json_values import (
    to_line_shape,
    parse_raw_field_names,
    value_type,
)
from stridelake.operators.columns import quoted
from stridelake.operators.joins import lookup_join
from stridelake.sources.json_lines import parse_lines
from stridelake.sources.landing import LandingTables
from stridelake.sources.scratch import materialise

PREVIEW_RECORDS = 5
_HEAD_LINES = 200
_LINES_PER_BLOCK = 100_000


def _parse_line_shapes(lines: DataFrame) -> DataFrame:
    """Parse each feed's distinct line shapes, with a `count` for each. There are far fewer shapes than lines."""
    return parse_lines(
        lines.groupBy(
            "feed", to_line_shape(F.col("raw_line")).alias("raw_line")
        ).count()
    )


def _count_fields(shapes: DataFrame) -> DataFrame:
    """Count `records` by feed, field name, raw spelling and value `type`."""
    fields = shapes.select(
        "feed",
        "count",
        F.inline(
            F.arrays_zip("names", parse_raw_field_names(F.col("raw_line")), "values")
        ),
    )
    return (
        fields.toDF("feed", "count", "field_name", "spelling", "value")
        .groupBy(
            "feed", "field_name", "spelling", value_type(F.col("value")).alias("type")
        )
        .agg(F.sum("count").alias("records"))
    )


def _common_type() -> Column:
    """Return an aggregate expression for the common type of all values in a group."""
    all_numeric = F.every(F.col("type").isin("bigint", "double"))
    return (
        F.when(F.min("type") == F.max("type"), F.min("type"))
        .when(all_numeric, "double")
        .otherwise("string")
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Summarise each top-level field's spellings and types, and whether it is in the declared schema."""

    def count_records_of_type(*types: str) -> Column:
        return F.sum(F.when(F.col("type").isin(*types), F.col("records")).otherwise(0))

    declared_fields = [
        f"{feed.name}/{name}" for feed in FEEDS for name in feed.schema.names
    ]
    return (
        _count_fields(_parse_line_shapes(lines).filter(F.col("reason").isNull()))
        .groupBy("feed", "field_name")
        .agg(
            F.count_distinct("spelling").alias("spellings"),
            F.sum("records").alias("present_count"),
            count_records_of_type("bigint", "double").alias("number_count"),
            count_records_of_type("string").alias("string_count"),
            _common_type().alias("inferred_type"),
        )
        .withColumn(
            "declared", F.concat_ws("/", "feed", "field_name").isin(declared_fields)
        )
    )


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from all its records and report drift from the declared schema."""
    return infer_schemas(LandingTables(spark, data_dir).all_lines())


def _render_record(line: Column, fields: list[str]) -> Column:
    """Parse a line with `fields` and serialise it to JSON, falling back to the raw line if its values don't fit."""
    corrupt_record_column = f"unreadable_{uuid.uuid4().hex}"
    schema = f"struct<{', '.join(fields)}, {corrupt_record_column}: string>"
    parsed = F.from_json(
        line, schema, {"columnNameOfCorruptRecord": corrupt_record_column}
    )
    record = F.to_json(parsed, {"ignoreNullFields": "true"})
    exceeds_decimal_precision = line.rlike("[0-9]{39}")
    return F.when(
        record.contains(corrupt_record_column) | exceeds_decimal_precision, line
    ).otherwise(record)


def _take_first_lines(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` lines of each feed. Spark applies the limit in every task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("feed").orderBy("file_name", "line_no")
    )
    ranked = lines.select(
        "feed", "file_name", "line_no", "raw_line", rank.alias("rank")
    )
    return ranked.filter(F.col("rank") <= limit)


def _take_first_objects(lines: DataFrame, limit: int) -> DataFrame:
    """Return each feed's first `limit` JSON objects, searching all lines only if the leading ones contain too few."""
    is_object = parse_raw_field_names(F.col("raw_line")).isNotNull()
    head_lines = materialise(_take_first_lines(lines, _HEAD_LINES), "opening-lines")
    needs_full_scan = (F.count("*") == _HEAD_LINES) & (F.count_if(is_object) < limit)
    if (
        head_lines.groupBy("feed")
        .agg(needs_full_scan.alias("falls_short"))
        .filter("falls_short")
        .isEmpty()
    ):
        return _take_first_lines(head_lines.filter(is_object), limit)
    return materialise(
        _take_first_lines(lines.filter(is_object), limit), "first-objects"
    )


def preview(lines: DataFrame, limit: int = PREVIEW_RECORDS) -> DataFrame:
    """Return each feed's first `limit` JSON objects, parsed with field types inferred from the whole feed.

    Fields with fractional, nested or mixed-type values are read as variants, preserving each record's value.
    """
    first_objects = _take_first_objects(lines, limit)
    field_types = (
        _count_fields(_parse_line_shapes(lines))
        .groupBy("feed", "spelling")
        .agg(_common_type().alias("type"))
    )
    spellings = first_objects.select(
        "feed", F.explode(parse_raw_field_names(F.col("raw_line"))).alias("spelling")
    )
    preview_fields = field_types.join(spellings, ["feed", "spelling"], "left_semi")
    schemas: dict[str, list[str]] = {}
    for feed, name, dtype in sorted(preview_fields.collect()):
        schemas.setdefault(feed, []).append(
            f"{quoted(name)}: {dtype if dtype in ('bigint', 'boolean') else 'variant'}"
        )
    record = F.lit("{}")
    for feed, fields in schemas.items():
        record = F.when(
            F.col("feed") == feed, _render_record(F.col("raw_line"), fields)
        ).otherwise(record)
    return first_objects.select("feed", "file_name", "line_no", record.alias("record"))


def landing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each feed, read without a declared schema."""
    return preview(LandingTables(spark, data_dir).all_lines())


def _summarise_files(lines: DataFrame) -> DataFrame:
    """Compute each file's size and `fingerprint`, and whether its line numbers are contiguous from 1.

    The fingerprint sums the SHA-256 digests of all numbered lines. It is sensitive to line order but
    supports partial aggregation in each task, so no lines are shuffled.
    """
    digests = lines.withColumn(
        "digest", F.sha2(F.concat_ws(":", "line_no", "raw_line"), 256)
    )
    digest_sums = [
        F.sum(F.conv(F.substring("digest", start, 16), 16, 10).cast("decimal(28)"))
        for start in (1, 17, 33, 49)
    ]
    return digests.groupBy("feed", "file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("raw_line")).alias("byte_count"),
        F.concat_ws(":", "feed", F.count("*"), *digest_sums).alias("fingerprint"),
        ((F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))).alias("gapless"),
    )


def _renumber_lines(lines: DataFrame) -> DataFrame:
    """Renumber each file's lines from 1, block by block to avoid sorting a large file in a single task."""
    block_keys = ["feed", "file_name", "block"]
    lines_with_block = lines.withColumn(
        "block", F.call_function("div", "line_no", F.lit(_LINES_PER_BLOCK))
    )
    running_total = F.sum("count").over(
        Window.partitionBy("feed", "file_name").orderBy("block")
    )
    offsets = (
        lines_with_block.groupBy(*block_keys)
        .count()
        .select(*block_keys, (running_total - F.col("count")).alias("offset"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    return lines_with_block.join(offsets, block_keys).withColumn(
        "line_no", F.col("offset") + block_row_number
    )


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """List every file with its size. For duplicates, `copy_of` names the feed's earliest file with the same lines."""
    files = materialise(_summarise_files(lines), "files")
    path = F.concat_ws("/", "feed", "file_name").alias("path")
    paths_with_gaps = files.filter(~F.col("gapless")).select(path)
    if not paths_with_gaps.isEmpty():
        renumbered = _renumber_lines(
            lookup_join(lines.select("*", path), paths_with_gaps, "path", "left_semi")
        )
        files = materialise(
            files.filter("gapless").unionByName(_summarise_files(renumbered)), "files"
        )
    originals = files.groupBy("fingerprint").agg(
        F.min(F.struct("landed_at", "file_name"))["file_name"].alias("first")
    )
    return lookup_join(files, originals, "fingerprint").select(
        "feed",
        "file_name",
        "landed_at",
        "line_count",
        "byte_count",
        F.nullif("first", "file_name").alias("copy_of"),
    )


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its size, and flag duplicates delivered under different names."""
    return build_file_manifest(LandingTables(spark, data_dir).all_lines())
