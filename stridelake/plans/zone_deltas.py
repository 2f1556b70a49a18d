"""Incrementally update all five zones as deliveries arrive from the three raw feeds.

Each run parses only the lines that landed since the previous run and retains all records, since a customer may
qualify later. It then computes each zone's inserts and deletes. Insert-only changes are appended, while deletes
rewrite the zone (copy-on-write). No reading is parsed, inserted or paired a second time.

All files are staged first, then committed in a journal entry, and only then published to the zones. If a run fails
after the commit, the next run finishes publishing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER, Feed
from stridelake.functions.consent import has_consent
from stridelake.operators.columns import literal_rows, quoted
from stridelake.operators.counts import CountMetrics
from stridelake.operators.joins import (
    SPAN_JOIN_CONF,
    semi_join,
    lookup_join,
    sample_for_skew,
)
from stridelake.plans import zones
from stridelake.plans.incremental import Arrivals, load_new_arrivals, run_ends
from stridelake.plans.refresh import ZONES
from stridelake.session import configured
from stridelake.sources.files import Journal
from stridelake.sources.json_lines import parse_lines, typed_records
from stridelake.sources.lake import Lake
from stridelake.sources.landing import Deliveries, LandingTables
from stridelake.sources.scratch import materialise, temporary_scratch
from stridelake.sources.tables import StagedLoad, Table

# The JSON feeds are delivered every three days; a final delivery covers everything after the last cutoff.
DELIVERY_CUTOFFS = (datetime(2024, 4, 11), datetime(2024, 4, 14))


@dataclass(frozen=True)
class _StagedChange:
    """A zone's unpublished next version: its staged `content`, all its `rows`, and the insert and delete counts."""

    content: StagedLoad
    rows: DataFrame
    n_added: int
    n_removed: int


def _read_or_empty(zone: Table, template_df: DataFrame) -> DataFrame:
    return zone.read() if zone.exists() else template_df.limit(0)


def _stage_customer_overwrite(zone: Table, customers: DataFrame) -> _StagedChange:
    load = zone.write_load(customers)
    old_df = _read_or_empty(zone, customers)
    new_df = zone.read_load(load)
    signed_df = new_df.withColumn("_gain", F.lit(1)).unionByName(
        old_df.withColumn("_gain", F.lit(-1))
    )
    net_changes = signed_df.groupBy(*map(quoted, new_df.columns)).agg(
        F.sum("_gain").alias("_gain")
    )
    count_exprs = (
        F.zeroifnull(F.sum(F.greatest(sign * F.col("_gain"), F.lit(0))))
        for sign in (1, -1)
    )
    return _StagedChange(load, new_df, *net_changes.agg(*count_exprs).first())


def _stage_reading_changes(
    zone: Table, inserts: DataFrame, *removed_keys: DataFrame
) -> tuple[_StagedChange, DataFrame, DataFrame]:
    """Stage `inserts` and deletes by the single-column `removed_keys`; return the change, retained and added rows."""
    retained_load = StagedLoad(
        zone.manifest()["folders"] if zone.exists() else [], inserts.schema
    )
    n_removed = 0
    if removed_keys := [keys for keys in removed_keys if not keys.isEmpty()]:
        counts = CountMetrics()
        retained_df = counts.rows(zone.read(), "before")
        for keys in removed_keys:
            retained_df = lookup_join(
                retained_df, keys, keys.columns[0], "left_anti", zone.read_sample()
            )
        retained_load = zone.write_load(counts.rows(retained_df, "after"))
        row_counts = counts.result()
        n_removed = row_counts["before"] - row_counts["after"]
    counts = CountMetrics()
    added_load = zone.write_load(counts.rows(inserts, "added"))
    combined_load = StagedLoad(
        retained_load.folders + added_load.folders, added_load.schema
    )
    change = _StagedChange(
        combined_load,
        zone.read_load(combined_load),
        counts.result()["added"],
        n_removed,
    )
    return change, zone.read_load(retained_load), zone.read_load(added_load)


def _find_inserts_and_removed_keys(
    new_df: DataFrame, history_df: DataFrame, previous_keys: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the inserts (new readings for all `keys`, plus a backfill for newly added keys) and the removed keys."""
    (join_key,) = keys.columns
    new_df = zones.with_normalised(new_df, join_key)
    history_df = zones.with_normalised(history_df, join_key)
    inserts = semi_join(new_df, keys, join_key).union(
        semi_join(history_df, keys.subtract(previous_keys), join_key)
    )
    return inserts, materialise(previous_keys.subtract(keys), "leavers")


def _stage_zone_changes(
    lake: Lake, records: Mapping[Feed, tuple[DataFrame, DataFrame]]
) -> dict[str, _StagedChange]:
    """Stage the changes to every zone. `records` maps each feed to its (new, previously processed) records."""
    trusted_zone, motion_zone, curated_zone, steps_zone, ml_zone = map(lake.zone, ZONES)
    new_customers = records[CUSTOMER][0].filter(has_consent())
    old_trusted = _read_or_empty(trusted_zone, new_customers)
    old_curated = _read_or_empty(curated_zone, new_customers)
    # The first column breaks any remaining ties, so an existing customer takes precedence over a tied new record.
    candidates = old_trusted.select(F.lit(False).alias("is_new"), "*").union(
        new_customers.select(F.lit(True), "*")
    )
    trusted = _stage_customer_overwrite(
        trusted_zone, zones.one_per_serial(candidates).drop("is_new")
    )

    inserts, removed_users = _find_inserts_and_removed_keys(
        *records[ACCELEROMETER], *map(zones.users_of, (old_trusted, trusted.rows))
    )
    motion, _, added_motion = _stage_reading_changes(
        motion_zone, inserts, removed_users
    )
    # All readings of a trusted customer are trusted, so check the typed records for readings to avoid parsing the zone.
    all_motion = records[ACCELEROMETER][0].union(records[ACCELEROMETER][1])
    curated = _stage_customer_overwrite(
        curated_zone, zones.curate_customers(trusted.rows, all_motion)
    )
    device_keys = map(zones.devices_of, (old_curated, curated.rows))
    inserts, removed_devices = _find_inserts_and_removed_keys(
        *records[STEP_TRAINER], *device_keys
    )
    steps, retained_steps, added_steps = _stage_reading_changes(
        steps_zone, inserts, removed_devices
    )

    samples = sample_for_skew(
        records[STEP_TRAINER][0].union(records[STEP_TRAINER][1])
    ), sample_for_skew(all_motion)
    join_on_time = partial(
        zones.pair_by_time, samples=samples, span_ms=zones.PAIRING_SPAN_MS
    )
    ml_inserts = join_on_time(added_steps, motion.rows).union(
        join_on_time(retained_steps, added_motion)
    )
    ml_curated, _, _ = _stage_reading_changes(
        ml_zone, ml_inserts, removed_users.toDF("join_email"), removed_devices
    )
    return dict(zip(ZONES, (trusted, motion, curated, steps, ml_curated)))


def _publish_changes(lake: Lake, delivery_id: int, entry: dict) -> None:
    for name, (folders, schema) in entry.get("contents", {}).items():
        zone = lake.zone(name)
        if zone.version() == entry["versions"][name]:
            zone.publish(
                StagedLoad(folders, StructType.fromJson(schema)), delivery=delivery_id
            )
        elif zone.notes().get("delivery") != delivery_id:
            raise ValueError(
                f"{zone.path} was rebuilt by another job; deliveries need a lake of their own"
            )
        zone.clear_out()


def _parse_records(feed: Feed, lines: DataFrame) -> DataFrame:
    return typed_records(parse_lines(lines, feed.schema), feed.schema)


@temporary_scratch()
def apply_delivery(
    lake: Lake, lines: Mapping[Feed, Arrivals], landed_before: datetime
) -> dict[str, tuple[int, int]]:
    """Update the zones up to the `landed_before` cutoff and return each zone's (added, removed) row counts.

    Idempotent: if the zones have already reached the cutoff, nothing changes and the result is empty.
    """
    journal = Journal(lake.spark, lake.path("_deliveries"))
    last_delivery_id, last_entry = journal.latest()
    _publish_changes(lake, last_delivery_id, last_entry)
    if last_entry and landed_before <= datetime.fromisoformat(
        last_entry["landed_before"]
    ):
        return {}
    if not last_entry and any(lake.zone(name).exists() for name in ZONES):
        raise ValueError(
            f"{lake.root} holds zones of another job; deliveries need a lake of their own"
        )
    records, high_watermarks = {}, {}
    for feed in FEEDS:
        table = lake.table(f"{feed.name}_deliveries")
        load_new_arrivals(
            table, lines[feed], landed_before, partial(_parse_records, feed)
        )
        high_watermarks[feed.name] = table.notes()["delivery"]
        is_new = F.col("delivery") > last_entry.get("loaded", {}).get(feed.name, 0)
        records[feed] = tuple(
            table.read().filter(predicate).drop("delivery")
            for predicate in (is_new, ~is_new)
        )
    with configured(lake.spark, SPAN_JOIN_CONF):
        changes = _stage_zone_changes(lake, records)
    entry = {
        "landed_before": str(landed_before),
        "loaded": high_watermarks,
        "versions": {name: lake.zone(name).version() for name in ZONES},
        "contents": {
            name: (c.content.folders, c.content.schema.jsonValue())
            for name, c in changes.items()
        },
    }
    journal.add(last_delivery_id + 1, entry)
    _publish_changes(lake, last_delivery_id + 1, entry)
    return {
        name: (change.n_added, change.n_removed) for name, change in changes.items()
    }


def incremental_zone_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    delivery_ends: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Apply each JSON feed delivery in order and report the added, removed and total rows per zone and delivery."""
    landing = LandingTables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    rows = []
    with temporary_scratch():
        lines = {
            feed: Deliveries(landing.lines(feed), delivery_ends).between
            for feed in FEEDS
        }
        for cutoff in run_ends(delivery_ends, *map(landing.lines, FEEDS)):
            for name, change_counts in apply_delivery(lake, lines, cutoff).items():
                zone = lake.zone(name)
                rows.append(
                    (zone.notes()["delivery"], name, *change_counts, zone.count())
                )
    schema = "delivery int, zone_name string, rows_added bigint, rows_removed bigint, row_count bigint"
    return literal_rows(spark, rows, schema)
