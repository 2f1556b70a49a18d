"""Zones and clean readings used as report inputs, either read from the lake or derived from the landing tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER, Feed
from stridelake.functions.consent import RESEARCH_CONSENT_COLUMN
from stridelake.plans import cleaning, zones
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from stridelake.sources.scratch import materialise

MEMBERSHIP_COLUMNS = (
    "email",
    "serialnumber",
    "lastupdatedate",
    RESEARCH_CONSENT_COLUMN,
)

Rule = Callable[[DataFrame], DataFrame]


class DerivedZones:
    """Lazy access to the zone DataFrames. Customer zones include only the columns that determine membership.

    Zones that exist in the lake at `lake_dir` are read from it and reflect any merges and purges. Clean readings
    are also read from the lake if their source zone is unchanged, so an analysis shuffles them only once.
    Everything else is derived with the same logic as a refresh.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lake_dir: str | None = None):
        self.landing = LandingTables(spark, data_dir)
        self.lake = Lake.at(spark, lake_dir)

    def _zone(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        table = self.lake.zone(name)
        return table.read() if table.exists() else derive()

    def _zone_version(self, feed: Feed) -> int:
        return self.lake.zone(f"{feed.name}_trusted").version()

    def _stored_clean(self, feed: Feed) -> DataFrame | None:
        table = self.lake.table(f"{feed.name}_clean")
        version = self._zone_version(feed)
        return (
            table.read()
            if version and table.notes().get("zone_version") == version
            else None
        )

    def store_clean(
        self, feed: Feed, trusted_df: DataFrame, clean_rule: Rule, quarantine_rule: Rule
    ) -> DataFrame:
        """Write and return a feed's clean readings, and quarantine invalid rows with their failure reason."""
        version = self._zone_version(feed)
        self.lake.table(f"{feed.name}_invalid").replace(quarantine_rule(trusted_df))
        return self.lake.table(f"{feed.name}_clean").replace(
            clean_rule(trusted_df), zone_version=version
        )

    @cached_property
    def customer_trusted(self) -> DataFrame:
        def derive() -> DataFrame:
            return zones.trust_customers(
                self.landing.records(CUSTOMER).select(*MEMBERSHIP_COLUMNS)
            )

        return self._zone("customer_trusted", derive).select(*MEMBERSHIP_COLUMNS)

    @cached_property
    def accelerometer_trusted(self) -> DataFrame:
        def derive() -> DataFrame:
            return zones.trust_accelerometer(
                self.landing.records(ACCELEROMETER), self.customer_trusted
            )

        return self._zone("accelerometer_trusted", derive)

    @cached_property
    def customer_curated(self) -> DataFrame:
        def derive() -> DataFrame:
            # All readings of a trusted customer are trusted, so use the raw feed and skip the trusted-zone join.
            # This still scans the largest table, so materialise the result for reuse.
            curated_df = zones.curate_customers(
                self.customer_trusted, self.landing.records(ACCELEROMETER)
            )
            return materialise(curated_df, "curated")

        return self._zone("customer_curated", derive).select(*MEMBERSHIP_COLUMNS)

    @cached_property
    def step_trainer_trusted(self) -> DataFrame:
        def derive() -> DataFrame:
            return zones.trust_step_trainer(
                self.landing.records(STEP_TRAINER), self.customer_curated
            )

        return self._zone("step_trainer_trusted", derive)

    @cached_property
    def owners(self) -> DataFrame:
        return zones.get_device_owners(self.customer_curated)

    @cached_property
    def accelerometer_clean(self) -> DataFrame:
        stored_df = self._stored_clean(ACCELEROMETER)
        return (
            cleaning.clean_motion(self.accelerometer_trusted)
            if stored_df is None
            else stored_df
        )

    @cached_property
    def step_trainer_clean(self) -> DataFrame:
        stored_df = self._stored_clean(STEP_TRAINER)
        return (
            cleaning.clean_steps(self.step_trainer_trusted)
            if stored_df is None
            else stored_df
        )

    @cached_property
    def step_trainer_by_owner(self) -> DataFrame:
        if (stored_df := self._stored_clean(STEP_TRAINER)) is not None:
            return cleaning.join_device_owners(stored_df, self.owners)
        readings = self._zone(
            "step_trainer_trusted", lambda: self.landing.records(STEP_TRAINER)
        )
        return cleaning.clean_steps_by_owner(readings, self.owners)


def accelerometer_clean(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid trusted accelerometer readings, deduplicated by user and timestamp; quarantine invalid rows."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    trusted_df = derived.accelerometer_trusted
    return derived.store_clean(
        ACCELEROMETER, trusted_df, cleaning.clean_motion, cleaning.invalid_motion
    )


def step_trainer_clean(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid trusted step trainer readings, deduplicated by device and timestamp; quarantine invalid rows."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    trusted_df = derived.step_trainer_trusted
    return derived.store_clean(
        STEP_TRAINER, trusted_df, cleaning.clean_steps, cleaning.invalid_steps
    )
