"""Consent rates, consent history, and consent checks on sensor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER
from stridelake.functions.consent import (
    PUBLIC_CONSENT_COLUMN,
    RESEARCH_CONSENT_COLUMN,
    has_consent,
)
from stridelake.functions.text import is_non_empty, normalised
from stridelake.functions.times import plausible_day, time_bucket
from stridelake.operators.joins import semi_join, lookup_join
from stridelake.operators.runs import SLICE_MS, find_value_runs
from stridelake.plans.derived import DerivedZones
from stridelake.plans.zones import filter_trusted_summaries, with_normalised
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from stridelake.sources.scratch import materialise


def compute_sharing_rates(customers: DataFrame) -> DataFrame:
    """Compute current consent counts and the research consent rate by first registration month and overall ('all').

    A customer counts as consenting only if all of their latest records grant consent.
    """

    def has_current_consent(consent_column: str) -> Column:
        # Ties on lastupdatedate resolve to a record that declines consent.
        return ~F.max(
            F.struct("lastupdatedate", (~has_consent(consent_column)).alias("declines"))
        )["declines"]

    customer_consent = (
        with_normalised(customers, "email")
        .filter(is_non_empty("email"))
        .groupBy("email")
        .agg(
            F.min(plausible_day(F.col("registrationdate"))).alias("registered"),
            has_current_consent(RESEARCH_CONSENT_COLUMN).alias("research"),
            has_current_consent(PUBLIC_CONSENT_COLUMN).alias("public"),
        )
    )
    month = F.coalesce(F.date_format("registered", "yyyy-MM"), F.lit("unknown"))
    return (
        customer_consent.withColumn("cohort", F.explode(F.array(month, F.lit("all"))))
        .groupBy("cohort")
        .agg(
            F.count("*").alias("people"),
            F.count_if("research").alias("research_people"),
            F.count_if("public").alias("public_people"),
            F.count_if(F.col("research") & F.col("public")).alias("both_people"),
        )
        .withColumn("research_rate", F.col("research_people") / F.col("people"))
    )


def consent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who consent to research and public sharing, by registration month and overall."""
    return compute_sharing_rates(LandingTables(spark, data_dir).records(CUSTOMER))


def build_consent_history(customer_history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's research consent. The current period has a null `valid_to`.

    When records share an update time, the customer counts as consenting only if all of them grant consent.
    """
    states = (
        with_normalised(customer_history, "email")
        .filter(is_non_empty("email") & F.col("lastupdatedate").isNotNull())
        .groupBy("email", "lastupdatedate")
        .agg(F.every(has_consent()).alias("consenting"))
    )
    runs = find_value_runs(states, "email", "lastupdatedate", "consenting")
    return runs.select(
        "email",
        runs.start_ms.alias("valid_from"),
        runs.next_start_ms.alias("valid_to"),
        "consenting",
    )


def consent_periods(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the research consent history from all customer record versions and write it to the lake."""
    history = build_consent_history(LandingTables(spark, data_dir).customer_history())
    return Lake.at(spark, lake_dir).table("consent_periods").replace(history)


def _preaggregate_readings(readings: DataFrame, period_starts: DataFrame) -> DataFrame:
    """Count each user's `readings` in groups that never span a consent change. `timestamp` is the group's earliest.

    Readings are normally grouped by time bucket. Only the rare buckets where consent changed between two
    readings are grouped by individual timestamp.
    """
    key = F.struct("user", time_bucket("timestamp", SLICE_MS).alias("slice")).alias(
        "place"
    )
    bucketed = readings.select(key, "timestamp")
    count = F.count("*").alias("readings")
    buckets = bucketed.groupBy("place").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), count
    )
    changes = period_starts.groupBy(key).agg(
        F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest")
    )
    spans_change = (F.col("first") < F.col("latest")) & (
        F.col("earliest") <= F.col("last")
    )
    joined = buckets.join(changes, "place", "left")
    flagged = materialise(
        joined.select(*buckets.columns, spans_change.eqNullSafe(True).alias("divided")),
        "slices",
    )
    per_bucket = flagged.filter(~F.col("divided")).select(
        "place", F.col("first").alias("timestamp"), "readings"
    )
    per_timestamp = (
        semi_join(bucketed, flagged.filter("divided"), "place")
        .groupBy("place", "timestamp")
        .agg(count)
    )
    return per_bucket.unionByName(per_timestamp).select(
        "place.user", "timestamp", "readings"
    )


def _count_consent_states_per_bucket(
    readings: DataFrame, periods: DataFrame
) -> DataFrame:
    """Forward-fill the consent state within each user and time bucket, and count the readings in each state.

    Readings before a bucket's first period start are counted as `pending`. `leaves` is the bucket's final state.
    """
    renamed = periods.select(
        F.col("email").alias("user"),
        F.col("valid_from").alias("timestamp"),
        "consenting",
    )
    period_starts = materialise(renamed, "period-starts")
    timeline = (
        _preaggregate_readings(readings, period_starts)
        .unionByName(period_starts, allowMissingColumns=True)
        .withColumn("slice", time_bucket("timestamp", SLICE_MS))
    )
    is_reading = F.col("readings").isNotNull()
    state = F.col("state")
    window = Window.partitionBy("user", "slice").orderBy("timestamp", is_reading)
    effective_state = F.last("consenting", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_state_aggregations(name: str, condition: Column) -> tuple[Column, Column]:
        is_match = is_reading & condition
        total = F.sum(F.when(is_match, F.col("readings")).otherwise(0))
        return total.alias(name), F.min(F.when(is_match, F.col("timestamp"))).alias(
            f"first_{name}"
        )

    return (
        timeline.withColumn("state", effective_state)
        .groupBy("user", "slice")
        .agg(
            F.max_by("state", "timestamp").alias("leaves"),
            *build_state_aggregations("with_consent", state),
            *build_state_aggregations("without_consent", ~state),
            *build_state_aggregations("pending", state.isNull()),
        )
    )


def audit_consent(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Count each user's readings taken with consent, without consent, or outside any known period.

    A range join would multiply a high-volume account's readings by its periods. Instead, readings are classified
    within time buckets, so carrying the state across buckets needs only one summary row per bucket.
    """
    preceding_window = (
        Window.partitionBy("user")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_counts = _count_consent_states_per_bucket(readings, periods).withColumn(
        "inherited", F.last("leaves", ignorenulls=True).over(preceding_window)
    )
    prior_state = F.col("inherited")

    def count_pending_if(condition: Column) -> Column:
        return F.when(condition, F.col("pending")).otherwise(0)

    first_without_consent = F.least(
        "first_without_consent", F.when(~prior_state, F.col("first_pending"))
    )
    user_counts = bucket_counts.groupBy("user").agg(
        F.sum(
            F.col("with_consent") + F.col("without_consent") + F.col("pending")
        ).alias("readings"),
        F.sum(F.col("with_consent") + count_pending_if(prior_state)).alias(
            "with_consent"
        ),
        F.sum(F.col("without_consent") + count_pending_if(~prior_state)).alias(
            "without_consent"
        ),
        F.sum(count_pending_if(prior_state.isNull())).alias("unplaced"),
        F.min(first_without_consent).alias("first_without_ms"),
    )
    return user_counts.filter(F.col("readings") > 0)


def readings_outside_consent(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Audit the trusted readings against the consent state in effect when each was taken."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    readings = with_normalised(derived.landing.records(ACCELEROMETER), "user")
    audited = audit_consent(
        readings, build_consent_history(derived.landing.customer_history())
    )
    return filter_trusted_summaries(audited, derived.customer_trusted)


def filter_after_consent(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return trusted customers' readings taken at or after `consent_from`, their earliest trusted consent time."""
    consent_starts = trusted.groupBy(normalised("email").alias("user")).agg(
        F.min(RESEARCH_CONSENT_COLUMN).alias("consent_from")
    )
    joined = lookup_join(with_normalised(readings, "user"), consent_starts, "user")
    return joined.filter(F.col("timestamp") >= F.col("consent_from"))


def accelerometer_after_consent(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a stricter trusted zone that excludes readings taken before the user consented."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    readings = filter_after_consent(
        derived.landing.records(ACCELEROMETER), derived.customer_trusted
    )
    return derived.lake.zone("accelerometer_after_consent").replace(readings)
