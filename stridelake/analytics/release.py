"""Export pseudonymised fused readings for external researchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.analytics.consent import build_consent_history
from stridelake.analytics.fusion import fuse_by_owner
from stridelake.functions.sensors import FUSED_AXES
from stridelake.functions.times import DAY_MS, time_bucket
from stridelake.operators.joins import lookup_join
from stridelake.plans.derived import DerivedZones
from stridelake.sources.scratch import materialise, temporary_scratch


def filter_by_consent_periods(fused: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep fused readings that were taken during a consent period and belong to users who currently consent."""
    consenting = periods.filter("consenting").withColumnRenamed("email", "join_email")
    spans = fused.groupBy("join_email").agg(
        F.min("reading_ms").alias("first"), F.max("reading_ms").alias("last")
    )
    eligible_users = spans.join(
        consenting.filter("valid_to IS NULL"), "join_email", "left_semi"
    )
    start = F.greatest("valid_from", "first")
    end = F.least("valid_to", F.col("last") + 1)
    # Join each reading only to periods overlapping its day, to limit fan-out for accounts with many consent changes.
    days = F.explode(
        F.sequence(time_bucket(start, DAY_MS), time_bucket(end - 1, DAY_MS))
    )
    daily_periods = (
        lookup_join(consenting, eligible_users, "join_email")
        .filter(start < end)
        .withColumn("day", days)
    )
    keyed_readings = fused.withColumn(
        "place", F.struct("join_email", time_bucket("reading_ms", DAY_MS).alias("day"))
    )
    keyed_periods = daily_periods.select(
        F.struct("join_email", "day").alias("place"), "valid_from", "valid_to"
    )
    joined = lookup_join(keyed_readings, keyed_periods, "place")
    return joined.filter(
        "reading_ms >= valid_from AND (reading_ms < valid_to OR valid_to IS NULL)"
    ).select(fused.columns)


def pseudonymise(fused: DataFrame, secret: str) -> DataFrame:
    """Return the measurements with a keyed hash as the user id and time relative to that user's first reading."""
    start_times = fused.groupBy("join_email").agg(F.min("reading_ms").alias("start_ms"))
    # Hash last so that no persisted intermediate result contains both an email and its pseudonym.
    return lookup_join(fused, start_times, "join_email").select(
        F.sha2(F.concat(F.lit(f"{secret}:"), "join_email"), 256).alias(
            "participant_id"
        ),
        (F.col("reading_ms") - F.col("start_ms")).alias("elapsed_ms"),
        "distancefromobject",
        *FUSED_AXES,
    )


@temporary_scratch()
def _store_release(derived: DerivedZones, secret: str) -> DataFrame:
    fused = materialise(
        fuse_by_owner(derived.step_trainer_by_owner, derived.accelerometer_clean),
        "fused",
    )
    periods = materialise(
        build_consent_history(derived.landing.customer_history()), "periods"
    )
    table = derived.lake.table("research_export")
    release = table.replace(
        pseudonymise(
            materialise(filter_by_consent_periods(fused, periods), "covered"), secret
        )
    )
    table.clear_out()
    return release


def research_export(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    secret: str = "example-study",
) -> DataFrame:
    """Write the fused readings covered by consent, without emails, serial numbers or absolute timestamps.

    Pseudonyms are stable for a given `secret`. The default is public: pass your own for a real release.
    """
    return _store_release(DerivedZones(spark, data_dir, lake_dir), secret)
