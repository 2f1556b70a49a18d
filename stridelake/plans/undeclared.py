"""Handle schema drift by propagating undeclared fields from the raw feeds through the zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.audits.json_feeds import infer_schemas
from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER, Feed
from stridelake.functions.json_values import cast_value, cast_to_inferred_type
from stridelake.operators.columns import quoted, union_labelled
from stridelake.operators.counts import CountMetrics
from stridelake.operators.dedup import deduplicate_by_key
from stridelake.operators.joins import sample_for_skew
from stridelake.plans.derived import MEMBERSHIP_COLUMNS
from stridelake.plans.refresh import ZONES, refresh
from stridelake.sources.json_lines import field_value, parse_lines, parse_records
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables

MAX_UNDECLARED_COLUMNS = 1_000
# Cannot collide with a field, since canonical names have no leading or trailing spaces.
_POSITION_COLUMN = " place"


class WideLanding:
    """The archived JSON feeds, with an extra column for every undeclared field found in any record.

    `fields` holds their inferred types, by feed. Arrays and objects are kept as JSON strings, not flattened.
    """

    def __init__(self, tables: LandingTables):
        self._tables = tables
        undeclared_df = infer_schemas(tables.all_lines()).filter("NOT declared")
        rows = sorted(
            undeclared_df.select("feed", "field_name", "inferred_type").take(
                MAX_UNDECLARED_COLUMNS + 1
            )
        )
        if len(rows) > MAX_UNDECLARED_COLUMNS:
            raise ValueError(
                f"The feeds have over {MAX_UNDECLARED_COLUMNS} undeclared fields, too many to be columns"
            )
        self.fields = {
            feed: {name: dtype for source, name, dtype in rows if source == feed.name}
            for feed in FEEDS
        }

    def records(self, feed: Feed, counts: CountMetrics | None = None) -> DataFrame:
        parsed_df = parse_lines(self._tables.lines(feed))
        if counts:
            parsed_df = counts.matching(
                parsed_df, skipped_lines=F.col("reason").isNotNull()
            )
        records = parsed_df.filter(F.col("reason").isNull()).select(
            *(
                cast_value(field_value(f.name), f.dataType).alias(f.name)
                for f in feed.schema
            ),
            *(
                cast_to_inferred_type(field_value(name), dtype).alias(name)
                for name, dtype in self.fields[feed].items()
            ),
            F.struct("file_name", "line_no").alias(_POSITION_COLUMN),
        )
        if feed is CUSTOMER:
            # When records tie under the zone rules, keep the first by file name and line number.
            records = deduplicate_by_key(
                records, MEMBERSHIP_COLUMNS, [F.col(_POSITION_COLUMN)]
            )
        return records.drop(_POSITION_COLUMN)

    def sample(self, feed: Feed) -> DataFrame:
        return parse_records(sample_for_skew(self._tables.lines(feed)), feed.schema)


def _profile_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    def build_entry(name: str, dtype: str) -> Column:
        value = F.col(quoted(name))
        # Adding zero normalises -0.0 to 0.0. Nested values get a non-null count but no distinct count.
        comparable = {
            "double": value + 0.0,
            "array": F.lit(None),
            "struct": F.lit(None),
        }.get(dtype, value)
        return F.when(
            value.isNotNull(),
            F.struct(F.lit(name), F.lit(dtype), comparable.cast("string")),
        )

    entries = F.array(*(build_entry(*field) for field in column_types.items()))
    non_null = F.array_compact(
        entries.cast(
            "array<struct<column_name string, data_type string, value string>>"
        )
    )
    return (
        df.select(F.inline(non_null))
        .groupBy("column_name", "data_type")
        .agg(
            F.count("*").alias("filled_count"),
            F.nullifzero(F.count_distinct("value")).alias("distinct_count"),
        )
    )


def zone_undeclared_fields(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the zones from the JSON feeds with all undeclared fields, and profile those fields in each zone."""
    landing = WideLanding(LandingTables(spark, data_dir))
    lake = Lake.at(spark, lake_dir)
    refresh(landing, lake)
    customer_types, accel_types, step_types = (
        landing.fields[feed] for feed in (CUSTOMER, ACCELEROMETER, STEP_TRAINER)
    )
    ml_types = step_types | {
        f"accel_{name}": dtype for name, dtype in accel_types.items()
    }
    dtypes = dict(
        zip(ZONES, (customer_types, accel_types, customer_types, step_types, ml_types))
    )
    return union_labelled(
        "zone_name",
        {
            name: _profile_columns(lake.zone(name).read(), dtypes[name])
            for name in ZONES
        },
    )
