"""Individual stages of the zone jobs, for debugging where a row is modified or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.functions.consent import has_consent
from stridelake.functions.times import parse_exact_ms
from stridelake.operators import columns
from stridelake.operators.joins import semi_join
from stridelake.plans import zones
from stridelake.plans.derived import DerivedZones
from stridelake.sources.landing import LandingTables


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five accelerometer readings by arrival time."""
    readings = LandingTables(spark, data_dir).arrivals(ACCELEROMETER)
    return readings.orderBy("landed_at", *ACCELEROMETER.schema.names).limit(5)


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accelerometer landing table with columns renamed to the feed's `user` and `timestamp`."""
    return LandingTables(spark, data_dir).arrivals(ACCELEROMETER)


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step trainer records without `landed_at`, as the zone job reads them."""
    return LandingTables(spark, data_dir).arrivals(STEP_TRAINER).drop("landed_at")


def consent_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer records with research consent."""
    return LandingTables(spark, data_dir).records(CUSTOMER).filter(has_consent())


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consenting customers by exact serial number."""
    return zones.one_per_serial(consent_filter(spark, data_dir))


def dedup_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consenting customers by normalised email, without first deduplicating by serial number."""
    return zones.one_per_email(
        zones.with_normalised(consent_filter(spark, data_dir), "email")
    )


def dedup_full_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer records with exact duplicates removed."""
    return LandingTables(spark, data_dir).records(CUSTOMER).distinct()


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accelerometer readings with the `user` join key normalised."""
    return zones.with_normalised(
        LandingTables(spark, data_dir).records(ACCELEROMETER), "user"
    )


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all step trainer readings with the time string trimmed and parsed into `instant` (null if invalid)."""
    time_col = F.col("sensorreadingtime")
    readings = LandingTables(spark, data_dir).records(STEP_TRAINER)
    return readings.withColumns(
        {"sensorreadingtime": F.trim(time_col), "instant": parse_exact_ms(time_col)}
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct normalised users in the accelerometer feed, including null."""
    return normalize_key(spark, data_dir).select("user").distinct()


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows returned by `distinct_keys`."""
    return distinct_keys(spark, data_dir).agg(F.count("*").alias("users"))


def keep_left_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accelerometer readings of all consenting customers, including those dropped by deduplication."""
    readings = LandingTables(spark, data_dir).records(ACCELEROMETER)
    return zones.trust_accelerometer(readings, dedup_by_email(spark, data_dir))


def keep_left_semi_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step trainer readings of all trusted customers, before curation drops their additional devices."""
    derived = DerivedZones(spark, data_dir)
    return zones.trust_step_trainer(
        derived.landing.records(STEP_TRAINER), derived.customer_trusted
    )


def customers_with_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer records whose normalised email has accelerometer readings, regardless of consent."""
    customers = zones.with_normalised(
        LandingTables(spark, data_dir).records(CUSTOMER), "email"
    )
    return semi_join(customers, distinct_keys(spark, data_dir).toDF("email"), "email")


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accelerometer readings with measurement columns prefixed as in `machine_learning_curated`."""
    return columns.prefix_columns(
        normalize_key(spark, data_dir), "accel_", keep=("user", "timestamp")
    )


def join_using_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accelerometer side of the sensor join: curated customers' readings, keyed by `join_email`."""
    derived = DerivedZones(spark, data_dir)
    readings = zones.trust_accelerometer(
        derived.landing.records(ACCELEROMETER), derived.customer_curated
    )
    return readings.withColumnRenamed("user", "join_email")


def time_equi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both sensors' trusted readings on timestamp in one plan from the landing tables, without writing zones."""
    derived = DerivedZones(spark, data_dir)
    samples = derived.landing.sample(STEP_TRAINER), derived.landing.sample(
        ACCELEROMETER
    )
    return zones.pair_by_time(
        derived.step_trainer_trusted, derived.accelerometer_trusted, samples
    )


def ordered_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both sensors' trusted readings in the `machine_learning_curated` schema, leaving missing columns null."""
    derived = DerivedZones(spark, data_dir)
    steps = zones.steps_by_instant(derived.step_trainer_trusted)
    motion = zones.motion_by_instant(derived.accelerometer_trusted)
    return zones.select_fused_columns(
        motion.unionByName(steps, allowMissingColumns=True), steps, motion
    )
