"""Audits of the stored zones, which can become inconsistent after standalone job runs, merges and purges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.consent import has_consent
from stridelake.functions.text import normalised
from stridelake.operators.columns import union_labelled
from stridelake.operators.joins import lookup_join
from stridelake.plans.customer_updates import upsert_customers
from stridelake.plans.refresh import ZONES, refresh
from stridelake.plans.zones import get_device_owners
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from stridelake.sources.scratch import materialise


def _count_rows_by_key(df: DataFrame, key_column: str) -> DataFrame:
    return df.groupBy(normalised(key_column).alias("key")).count()


def _count_duplicates(df: DataFrame, key_column: str) -> DataFrame:
    return df.groupBy(key_column).agg((F.count("*") - 1).alias("count"))


def _count_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    return _count_rows_by_key(child_df, foreign_key).join(
        _count_rows_by_key(parent_df, parent_key), "key", "left_anti"
    )


def count_rule_violations(lake: Lake) -> DataFrame:
    """Count the stored rows that violate each integrity rule, per zone. All counts are zero after a full refresh."""
    trusted_df, accel_df, curated_df, steps_df, ml_df = (
        lake.zone(name).read() for name in ZONES
    )
    violations = {
        "customer_trusted": {
            "has_consent": trusted_df.filter(~has_consent()).groupBy().count(),
            "one_per_serial": _count_duplicates(trusted_df, "serialnumber"),
        },
        "accelerometer_trusted": {
            "person_is_trusted": _count_orphans(accel_df, "user", trusted_df, "email")
        },
        "customer_curated": {
            "one_per_email": _count_duplicates(curated_df, "email"),
            "person_is_trusted": _count_orphans(
                curated_df, "email", trusted_df, "email"
            ),
            "has_readings": _count_orphans(curated_df, "email", accel_df, "user"),
        },
        "step_trainer_trusted": {
            "device_is_curated": _count_orphans(
                steps_df, "serialnumber", curated_df, "serialnumber"
            )
        },
        "machine_learning_curated": {
            "person_is_trusted": _count_orphans(
                ml_df, "join_email", trusted_df, "email"
            ),
            "device_is_curated": _count_orphans(
                ml_df, "serialnumber", curated_df, "serialnumber"
            ),
        },
    }

    def sum_by_rule(rule_counts: dict[str, DataFrame]) -> DataFrame:
        total = F.zeroifnull(F.sum("count")).alias("broken_rows")
        return union_labelled(
            "rule", {rule: counts.agg(total) for rule, counts in rule_counts.items()}
        )

    return union_labelled(
        "zone_name",
        {zone: sum_by_rule(rule_counts) for zone, rule_counts in violations.items()},
    )


def zone_integrity(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the stored rows that violate each zone integrity rule.

    If `lake_dir` is given, it is only read. Otherwise, audit a scratch lake after upserting the customer updates.
    """
    landing = LandingTables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    if not lake_dir:
        refresh(landing, lake)
        upsert_customers(lake.zone("customer_trusted"), landing.customer_updates())
    return count_rule_violations(lake)


def count_rows_by_person(lake: Lake) -> DataFrame:
    """Count the stored rows per normalised email, with one column per zone.

    Step trainer rows are attributed to the curated device owner, and joined rows to both the accelerometer user and
    the device owner. This matches the rows that a purge deletes, so one row can count towards two people.
    """
    trusted_df, accel_df, curated_df, steps_df, ml_df = (
        lake.zone(name).read() for name in ZONES
    )
    device_counts = _count_rows_by_key(steps_df, "serialnumber").withColumnRenamed(
        "key", "serialnumber"
    )
    owner_counts = lookup_join(
        get_device_owners(curated_df), device_counts, "serialnumber"
    )
    pairs = materialise(
        ml_df.groupBy(F.col("join_email").alias("key"), "serialnumber").count(),
        "fused-pairs",
    )
    cross_person_pairs = lookup_join(
        pairs, get_device_owners(curated_df), "serialnumber"
    ).filter("NOT key <=> join_email")
    counts_by_zone = {
        "customer_trusted": _count_rows_by_key(trusted_df, "email"),
        "accelerometer_trusted": _count_rows_by_key(accel_df, "user"),
        "customer_curated": _count_rows_by_key(curated_df, "email"),
        "step_trainer_trusted": owner_counts.select(
            F.col("join_email").alias("key"), "count"
        ),
        "machine_learning_curated": pairs.select("key", "count").union(
            cross_person_pairs.select("join_email", "count")
        ),
    }
    person_counts = (
        union_labelled("zone_name", counts_by_zone)
        .withColumnRenamed("key", "email")
        .dropna(subset="email")
    )
    return (
        person_counts.groupBy("email")
        .pivot("zone_name", list(ZONES))
        .sum("count")
        .fillna(0)
    )


def personal_data_inventory(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report each person's row count in every stored zone, for data subject access requests.

    If `lake_dir` is given, it is only read. Otherwise, the zones are built in a scratch lake.
    """
    lake = Lake.at(spark, lake_dir)
    if not lake_dir:
        refresh(LandingTables(spark, data_dir), lake)
    return count_rows_by_person(lake)
