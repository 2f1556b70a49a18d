"""Apply a batch of customer updates to the stored zones incrementally, without a full refresh."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER
from stridelake.functions.consent import RESEARCH_CONSENT_COLUMN, has_consent
from stridelake.functions.text import normalised
from stridelake.operators.columns import literal_rows, quoted
from stridelake.operators.counts import CountMetrics
from stridelake.operators.dedup import deduplicate_by_key, prefer_greatest, smallest
from stridelake.operators.joins import semi_join, lookup_join
from stridelake.plans import zones
from stridelake.plans.derived import MEMBERSHIP_COLUMNS, DerivedZones
from stridelake.plans.refresh import ZONES, refresh
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from stridelake.sources.scratch import materialise, temporary_scratch
from stridelake.sources.tables import Table

log = logging.getLogger(__name__)


def _recency(updated_at: Column) -> Column:
    """Wrap an update timestamp in a struct so that null compares as the lowest value."""
    return F.struct(updated_at.alias("updated"))


def merge_customers(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the record and `merge_action` for every existing or newly consenting serial number.

    Updates are deduplicated to the latest per serial number, with ties going to a null or earlier consent.
    New serial numbers with consent are 'inserted'. An existing record with a strictly newer update is
    'updated', or 'deleted' if consent is withdrawn. All other existing records are 'kept'.
    """
    columns = [quoted(name) for name in existing.columns]
    dedup_order = [
        prefer_greatest("lastupdatedate"),
        smallest(RESEARCH_CONSENT_COLUMN, nulls_first=True),
        smallest("email"),
    ]
    latest_df = deduplicate_by_key(
        updates.select(columns), ["serialnumber"], dedup_order
    )
    joined_df = existing.select(
        F.col("serialnumber").alias("old_key"), F.struct(*columns).alias("old")
    ).join(
        latest_df.select(
            F.col("serialnumber").alias("new_key"),
            F.struct(*columns).alias("new"),
            has_consent().alias("ok"),
        ),
        F.col("old_key").eqNullSafe(F.col("new_key")),
        "full",
    )
    is_newer = _recency(F.col("new.lastupdatedate")) > _recency(
        F.col("old.lastupdatedate")
    )
    action = (
        F.when(F.col("old").isNull(), F.when(F.col("ok"), "inserted"))
        .when(is_newer, F.when(F.col("ok"), "updated").otherwise("deleted"))
        .otherwise("kept")
    )
    actions_df = joined_df.withColumn("merge_action", action).filter(
        F.col("merge_action").isNotNull()
    )
    record = F.when(
        F.col("merge_action").isin("inserted", "updated"), F.col("new")
    ).otherwise(F.col("old"))
    return actions_df.select(record.alias("record"), "merge_action").select(
        "record.*", "merge_action"
    )


def upsert_customers(zone: Table, updates: DataFrame) -> DataFrame:
    """Upsert updates into the zone in a single commit and return its records with their `merge_action`."""
    counts = CountMetrics()
    action = F.col("merge_action")
    action_conditions = {
        name: action == name for name in ("inserted", "updated", "deleted")
    }
    merged_df = counts.matching(
        merge_customers(zone.read(), updates), **action_conditions
    )
    retained_df = materialise(merged_df.filter(action != "deleted"), "merged-customers")
    report = counts.result()
    zone.replace(
        retained_df.drop("merge_action"), **(zone.notes() | {"report": report})
    )
    zone.clear_out()
    log.info("merged into %s: %s", zone.path, report)
    return retained_df


def customer_trusted_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the trusted customers, then upsert the updates, deleting customers who withdrew consent."""
    landing = LandingTables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    refresh(landing, lake, only=["customer_trusted"])
    return upsert_customers(lake.zone("customer_trusted"), landing.customer_updates())


@temporary_scratch()
def backfill_readings(
    zone: Table, readings: DataFrame, trusted: DataFrame
) -> DataFrame:
    """Append and return all historical readings for trusted customers who have none in the zone yet."""
    existing_users = zone.read().select("user").distinct()
    missing_users = materialise(
        zones.users_of(trusted).distinct().join(existing_users, "user", "left_anti"),
        "missing-users",
    )
    return zone.read_load(
        zone.append(
            semi_join(zones.with_normalised(readings, "user"), missing_users, "user")
        )
    )


def consent_backfill(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the trusted readings, then backfill and return readings for customers the updates make trusted."""
    landing = LandingTables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    refresh(landing, lake, only=["customer_trusted", "accelerometer_trusted"])
    trusted_df = zones.trust_customers(
        landing.customer_history().select(*MEMBERSHIP_COLUMNS)
    )
    return backfill_readings(
        lake.zone("accelerometer_trusted"), landing.records(ACCELEROMETER), trusted_df
    )


def withdrawn_emails(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the normalised emails whose latest record is an update without consent. Withdrawals win ties."""
    email = normalised("email").alias("email")
    recency = _recency(F.col("lastupdatedate")).alias("recency")
    versions_df = customers.select(
        email, recency, F.lit(False).alias("withdraws")
    ).unionByName(updates.select(email, recency, (~has_consent()).alias("withdraws")))
    latest_df = (
        versions_df.dropna(subset="email")
        .groupBy("email")
        .agg(F.max(F.struct("recency", "withdraws")).alias("last"))
    )
    return latest_df.filter("last.withdraws").select("email")


def _purge_zone(zone: Table, delete_keys: Mapping[str, DataFrame]) -> int:
    """Rewrite a zone, deleting rows where any normalised column value is in that column's `delete_keys`.

    Returns the row count before the purge.
    """
    flagged_df = zone.read().withColumn("_erased", F.lit(False))
    sample_df = zone.read_sample()
    for column, keys_df in delete_keys.items():
        join_key = normalised(column).alias("_key")
        lookup_df = keys_df.toDF("_key").withColumn("_listed", F.lit(True))
        joined_df = lookup_join(
            flagged_df.select("*", join_key),
            lookup_df,
            "_key",
            "left",
            sample_df.select(join_key),
        )
        flagged_df = joined_df.withColumn(
            "_erased", F.coalesce("_listed", "_erased")
        ).drop("_key", "_listed")
    counts = CountMetrics()
    is_retained = ~F.col("_erased")
    observed_df = counts.matching(
        flagged_df, rows_before=F.lit(True), zone_rows=is_retained
    )
    load = zone.write_load(observed_df.filter(is_retained).drop("_erased"))
    report = counts.result()
    zone.publish(load, **(zone.notes() | {"report": report}))
    zone.clear_out()
    if stale_folders := zone.unused_folders():
        log.warning(
            "To complete the erasure, delete these folders that earlier runs left: %s",
            stale_folders,
        )
    return report["rows_before"]


@temporary_scratch()
def purge(lake: Lake, emails: DataFrame) -> DataFrame:
    """Delete the given customers and their devices from all five zones and return row counts per zone.

    Afterwards no file in a zone's folder contains a deleted row. Superseded files written by this run are removed.
    Older files are kept outside the zones and logged in a warning; they must be deleted to complete the erasure.
    """
    emails = materialise(emails.select("email").distinct(), "withdrawn-emails")
    withdrawn_customers = semi_join(
        lake.zone("customer_curated").read(), emails, "email"
    )
    devices = materialise(
        zones.devices_of(withdrawn_customers).distinct(), "withdrawn-devices"
    )
    # Purge the curated customers last so that a rerun after an interruption can still look up the devices.
    delete_keys_by_zone = {
        "machine_learning_curated": {"join_email": emails, "serialnumber": devices},
        "step_trainer_trusted": {"serialnumber": devices},
        "accelerometer_trusted": {"user": emails},
        "customer_trusted": {"email": emails},
        "customer_curated": {"email": emails},
    }
    zone_stats = {}
    for name, delete_keys in delete_keys_by_zone.items():
        zone = lake.stored(name)
        rows_before = _purge_zone(zone, delete_keys)
        rows_after = zone.count()
        zone_stats[name] = name, rows_before, rows_before - rows_after, rows_after
    schema = (
        "zone_name string, rows_before bigint, rows_deleted bigint, rows_after bigint"
    )
    return literal_rows(lake.spark, [zone_stats[name] for name in ZONES], schema)


def consent_withdrawal_purge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh all five zones, then purge every customer who has withdrawn research consent."""
    landing = LandingTables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    refresh(landing, lake)
    return purge(
        lake, withdrawn_emails(landing.records(CUSTOMER), landing.customer_updates())
    )


def compare_curated(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two curated customer snapshots and return the emails that were 'added', 'removed' or 'changed'."""
    tracked_cols = {
        "serialnumber": "serialnumber",
        "updated": "lastupdatedate",
        "consent": RESEARCH_CONSENT_COLUMN,
    }
    state = F.struct(
        *(F.col(column).alias(name) for name, column in tracked_cols.items())
    )
    joined_df = old_df.select("email", state.alias("old")).join(
        new_df.select("email", state.alias("new")), "email", "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return joined_df.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "email",
        change_type.alias("change_type"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in tracked_cols
            for side in ("old", "new")
        ),
    )


def customer_curated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that the customer updates would make to the curated customers."""
    derived = DerivedZones(spark, data_dir)
    trusted_df = zones.trust_customers(
        derived.landing.customer_history().select(*MEMBERSHIP_COLUMNS)
    )
    updated_df = zones.curate_customers(
        trusted_df, derived.landing.records(ACCELEROMETER)
    )
    return compare_curated(derived.customer_curated, updated_df)
