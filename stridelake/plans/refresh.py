"""The five zone jobs and the refresh that runs them in dependency order.

Each job reads its feed and its upstream zones, then overwrites its own zone. Its count metrics
are collected during that write.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER, Feed
from stridelake.functions.consent import has_consent
from stridelake.operators.columns import literal_rows, union_labelled
from stridelake.operators.counts import CountMetrics, count_total_and_distinct
from stridelake.operators.joins import SPAN_JOIN_CONF
from stridelake.plans import zones
from stridelake.plans.ingest import JsonLanding, unpack_archive
from stridelake.session import configured
from stridelake.sources.catalog import Database
from stridelake.sources.files import Journal
from stridelake.sources.lake import Lake
from stridelake.sources.landing import Landing, LandingTables
from stridelake.sources.scratch import materialise, temporary_scratch

log = logging.getLogger(__name__)


class ZoneRejected(Exception):
    """Raised by a quality gate to abort a refresh before a staged zone is published."""


def _build_customer_trusted(
    landing: Landing, lake: Lake, counts: CountMetrics
) -> DataFrame:
    customers = landing.records(CUSTOMER, counts)
    return zones.trust_customers(
        counts.matching(
            customers, landing_rows=F.lit(True), consenting_rows=has_consent()
        )
    )


def _build_accelerometer_trusted(
    landing: Landing, lake: Lake, counts: CountMetrics
) -> DataFrame:
    emails = (
        zones.with_normalised(lake.zone("customer_trusted").read(), "email")
        .select("email")
        .distinct()
    )
    readings = counts.rows(landing.records(ACCELEROMETER, counts), "landing_rows")
    return zones.trust_accelerometer(
        readings, counts.rows(emails, "trusted_emails"), landing.sample(ACCELEROMETER)
    )


def _build_customer_curated(
    landing: Landing, lake: Lake, counts: CountMetrics
) -> DataFrame:
    return zones.curate_customers(
        lake.zone("customer_trusted").read(), lake.zone("accelerometer_trusted").read()
    )


def _build_step_trainer_trusted(
    landing: Landing, lake: Lake, counts: CountMetrics
) -> DataFrame:
    readings = landing.records(STEP_TRAINER, counts)
    curated_df = lake.zone("customer_curated").read()
    log.info(
        "step_trainer_trusted reads readings %s and customers %s",
        readings.columns,
        curated_df.columns,
    )
    return zones.trust_step_trainer(
        counts.rows(readings, "landing_rows"), curated_df, landing.sample(STEP_TRAINER)
    )


def _build_machine_learning_curated(
    landing: Landing, lake: Lake, counts: CountMetrics
) -> DataFrame:
    steps_zone = lake.zone("step_trainer_trusted")
    motion_zone = lake.zone("accelerometer_trusted")
    curated_df = lake.zone("customer_curated").read()
    samples = (steps_zone.read_sample(), motion_zone.read_sample())
    return zones.fuse_readings(
        curated_df,
        steps_zone.read(),
        motion_zone.read(),
        samples,
        zones.PAIRING_SPAN_MS,
    )


_ZONE_BUILDERS = {
    "customer_trusted": _build_customer_trusted,
    "accelerometer_trusted": _build_accelerometer_trusted,
    "customer_curated": _build_customer_curated,
    "step_trainer_trusted": _build_step_trainer_trusted,
    "machine_learning_curated": _build_machine_learning_curated,
}
ZONES = tuple(_ZONE_BUILDERS)


def _begin_run(lake: Lake, resume: bool) -> tuple[int, int]:
    """Record a new run and return its ID along with the ID of the run that started the current refresh."""
    journal = Journal(lake.spark, lake.path("_runs"))
    last_run_id, entry = journal.latest()
    run_id = last_run_id + 1
    initial_run_id = entry.get("began_in", run_id) if resume else run_id
    journal.add(run_id, {"began_in": initial_run_id})
    return run_id, initial_run_id


@temporary_scratch()
def refresh(
    landing: Landing,
    lake: Lake,
    only: Collection[str] = ZONES,
    resume: bool = False,
    gate: Callable[[str, dict[str, int]], None] | None = None,
    database: Database | None = None,
) -> dict[str, dict[str, int]]:
    """Rebuild the zones in `only` in dependency order and return the count metrics for each.

    With `resume`, zones completed by the last refresh are not rebuilt. The `gate` callback receives each zone's
    metrics after its files are written but before they are published; if it raises, the run aborts.
    Stale files are then removed from the zone's directory. The zones are registered in `database`, if one is given.
    """
    if unknown_zones := set(only) - set(ZONES):
        raise ValueError(f"No such zones: {sorted(unknown_zones)}")
    run_id, initial_run_id = _begin_run(lake, resume)
    reports = {}
    for name in (name for name in ZONES if name in only):
        zone = lake.zone(name)
        if not resume or zone.notes().get("run", 0) < initial_run_id:
            counts = CountMetrics()
            with configured(lake.spark, SPAN_JOIN_CONF):
                load = zone.write_load(
                    counts.rows(
                        _ZONE_BUILDERS[name](landing, lake, counts), "zone_rows"
                    )
                )
            reports[name] = counts.result()
            if gate:
                gate(name, reports[name])
            zone.publish(load, run=run_id, report=reports[name])
            log.info("%s: %s", name, reports[name])
        if database:
            database.point_at(name, zone)
        zone.clear_out()
    return reports


def _refresh_up_to_zone(
    zone_name: str, spark: SparkSession, data_dir: str, lake_dir: str | None
) -> DataFrame:
    lake = Lake.at(spark, lake_dir)
    refresh(
        LandingTables(spark, data_dir), lake, only=ZONES[: ZONES.index(zone_name) + 1]
    )
    return lake.zone(zone_name).read()


def customer_trusted(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh this zone and return the customers with research consent, deduplicated by serial number."""
    return _refresh_up_to_zone("customer_trusted", spark, data_dir, lake_dir)


def accelerometer_trusted(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh this zone and its upstream zones, and return the accelerometer readings of trusted customers."""
    return _refresh_up_to_zone("accelerometer_trusted", spark, data_dir, lake_dir)


def customer_curated(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh this zone and its upstream zones, and return trusted customers with readings, deduplicated by email."""
    return _refresh_up_to_zone("customer_curated", spark, data_dir, lake_dir)


def step_trainer_trusted(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh this zone and its upstream zones, and return the step trainer readings of curated customers."""
    return _refresh_up_to_zone("step_trainer_trusted", spark, data_dir, lake_dir)


def machine_learning_curated(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh all five zones and return the trusted readings of both sensors, joined on timestamp."""
    return _refresh_up_to_zone("machine_learning_curated", spark, data_dir, lake_dir)


def refresh_zones_from_json(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild all five zones from the archived JSON feeds and return `machine_learning_curated`."""
    lake = Lake.at(spark, lake_dir)
    refresh(JsonLanding(spark, unpack_archive(LandingTables(spark, data_dir))), lake)
    return lake.zone("machine_learning_curated").read()


def row_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh all five zones and return the count metrics collected during the writes."""
    reports = refresh(LandingTables(spark, data_dir), Lake.at(spark, lake_dir))
    rows = [
        (zone_name, metric, count)
        for zone_name, report in reports.items()
        for metric, count in report.items()
    ]
    return literal_rows(spark, rows, "zone_name string, metric string, amount bigint")


def zone_write_overwrite(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write `customer_trusted`, then overwrite it with a version that includes the customer updates."""
    landing = LandingTables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    refresh(landing, lake, only=["customer_trusted"])
    zone = lake.zone("customer_trusted")
    zone.replace(
        zones.trust_customers(landing.customer_history()), run=zone.notes()["run"]
    )
    zone.clear_out()
    return zone.read()


class _UpdatedLanding(LandingTables):
    """Landing tables whose customer feed also includes the customer updates."""

    def records(self, feed: Feed, counts: CountMetrics | None = None) -> DataFrame:
        return (
            self.customer_history()
            if feed is CUSTOMER
            else super().records(feed, counts)
        )


def count_zone_file_rows(lake: Lake) -> DataFrame:
    """Count total and distinct rows per zone by recursively reading every data file in its directory."""

    def count_rows(name: str) -> DataFrame:
        zone = lake.stored(name)
        reader = lake.spark.read.schema(zone.read().schema).option(
            "recursiveFileLookup", "true"
        )
        df = reader.load(zone.path, zone.file_format)
        return count_total_and_distinct(df, together=zones.time_bucket_key(df))

    return union_labelled("zone_name", {name: count_rows(name) for name in ZONES})


def rerun_zone_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a scratch lake, rerun with the customer updates, and return `count_zone_file_rows` for each run."""
    root = Lake.at(spark, None).root
    counts_by_run = {}
    for run_id, landing in enumerate(
        [LandingTables(spark, data_dir), _UpdatedLanding(spark, data_dir)], start=1
    ):
        refresh(landing, lake := Lake(spark, root))
        counts_by_run[run_id] = materialise(count_zone_file_rows(lake), "contents")
    return union_labelled("run_no", counts_by_run)


def zone_status(lake: Lake) -> DataFrame:
    """Return each zone's row count and the ID of the run that published it."""

    def get_status(name: str) -> DataFrame:
        zone = lake.zone(name)
        return zone.read().agg(
            F.lit(zone.notes()["run"]).alias("finished_in_run"),
            F.count("*").alias("row_count"),
        )

    return union_labelled("zone_name", {name: get_status(name) for name in ZONES})


def resume_zone_refresh(
    spark: SparkSession, data_dir: str, stop_during: str = "customer_curated"
) -> DataFrame:
    """Simulate failure recovery in a scratch lake: abort a refresh midway, resume it, and return `zone_status`.

    The first run leaves unpublished files behind. The second recovers from persisted state alone.
    """

    def inject_failure(zone_name: str, report: dict[str, int]) -> None:
        if zone_name == stop_during:
            raise ZoneRejected(zone_name)

    landing = LandingTables(spark, data_dir)
    lake = Lake.at(spark, None)
    with suppress(ZoneRejected):
        refresh(landing, lake, gate=inject_failure)
    reopened_lake = Lake.at(spark, lake.root)
    refresh(landing, reopened_lake, resume=True)
    return zone_status(reopened_lake)
