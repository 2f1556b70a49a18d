"""Reconcile the rows and customers that each zone keeps or rejects.

Readings are aggregated per key before being joined to customers, so every join here is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.audits.fusion import count_rows_by_timestamp
from stridelake.feeds import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from stridelake.functions.consent import has_consent
from stridelake.functions.text import is_non_empty, normalised
from stridelake.operators.columns import union_labelled
from stridelake.operators.joins import lookup_join
from stridelake.plans.derived import DerivedZones
from stridelake.plans.zones import users_of, with_normalised
from stridelake.sources.landing import LandingTables


def _count_rows_by_key(
    df: DataFrame, key_column: str, key_alias: str, count_alias: str
) -> DataFrame:
    return df.groupBy(normalised(key_column).alias(key_alias)).agg(
        F.count("*").alias(count_alias)
    )


def _count_records_by_email(customers: DataFrame, trusted: DataFrame) -> DataFrame:
    raw_counts = (
        customers.groupBy(normalised("email").alias("email"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(has_consent()).alias("consenting_records"),
        )
        .dropna(subset="email")
    )
    return raw_counts.join(
        _count_rows_by_key(trusted, "email", "email", "trusted_records"),
        "email",
        "left",
    ).fillna(0)


def zone_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and key counts for each stage, from the raw feeds to the machine learning table.

    The fused row count is the sum of the products of per-timestamp counts, which avoids running the join.
    """
    derived = DerivedZones(spark, data_dir)
    customers = derived.landing.records(CUSTOMER)
    tables = {
        "customer_raw": customers,
        "customer_consenting": customers.filter(has_consent()),
        "customer_trusted": derived.customer_trusted,
        "customer_trusted_emails": users_of(derived.customer_trusted).distinct(),
        "customer_curated": derived.customer_curated,
        "accelerometer_raw": derived.landing.records(ACCELEROMETER),
        "step_trainer_raw": derived.landing.records(STEP_TRAINER),
    }
    table_counts = union_labelled(
        "metric",
        {name: df.agg(F.count("*").alias("amount")) for name, df in tables.items()},
    )
    reading_counts = count_rows_by_timestamp(
        derived.step_trainer_trusted, derived.accelerometer_trusted
    ).agg(
        F.sum("accel_rows").alias("accelerometer_trusted"),
        F.sum("step_rows").alias("step_trainer_trusted"),
        F.sum(
            F.when(
                F.col("instant").isNotNull(), F.col("accel_rows") * F.col("step_rows")
            )
        ).alias("machine_learning_curated"),
    )
    return table_counts.unionByName(
        reading_counts.fillna(0).unpivot([], reading_counts.columns, "metric", "amount")
    )


def classify_customer_outcomes(
    customers: DataFrame, trusted: DataFrame, curated: DataFrame
) -> DataFrame:
    """Return the record count at each stage and the `outcome` for each normalised email.

    The outcome is 'curated', 'no_readings', 'lost_serial' (every consenting record was dropped when
    deduplicating by serial number) or 'no_consent'.
    """
    record_counts = _count_records_by_email(customers, trusted).join(
        curated.select("email", F.lit(True).alias("curated")), "email", "left"
    )
    outcome = (
        F.when(F.col("curated"), "curated")
        .when(F.col("trusted_records") > 0, "no_readings")
        .when(F.col("consenting_records") > 0, "lost_serial")
        .otherwise("no_consent")
    )
    return record_counts.withColumn("outcome", outcome).drop("curated")


def customer_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which zones each customer reached and the reason for any exclusion."""
    derived = DerivedZones(spark, data_dir)
    return classify_customer_outcomes(
        derived.landing.records(CUSTOMER),
        derived.customer_trusted,
        derived.customer_curated,
    )


def count_rejected_motion(
    readings: DataFrame, customers: DataFrame, trusted: DataFrame
) -> DataFrame:
    """Return the rejection `reason` and reading count for each normalised user not in the trusted zone."""
    record_counts = _count_records_by_email(customers, trusted).withColumnRenamed(
        "email", "user"
    )
    users = _count_rows_by_key(readings, "user", "user", "row_count").join(
        record_counts, "user", "left"
    )
    reason = (
        F.when(F.col("user").isNull(), "no_user")
        .when(F.col("records").isNull(), "unknown_user")
        .when(F.col("consenting_records") == 0, "no_consent")
        .otherwise("lost_serial")
    )
    return users.filter(F.zeroifnull("trusted_records") == 0).select(
        "user", reason.alias("reason"), "row_count"
    )


def accelerometer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accelerometer readings excluded from the trusted zone, by user and reason."""
    derived = DerivedZones(spark, data_dir)
    landing = derived.landing
    return count_rejected_motion(
        landing.records(ACCELEROMETER),
        landing.records(CUSTOMER),
        derived.customer_trusted,
    )


def count_rejected_steps(
    readings: DataFrame, customers: DataFrame, trusted: DataFrame, curated: DataFrame
) -> DataFrame:
    """Return the rejection `reason` and reading count for each normalised serial number not in the curated zone."""
    curated_devices = curated.select(
        "email",
        normalised("serialnumber").alias("chosen"),
        F.lit(True).alias("curated"),
    )
    registrations = lookup_join(
        with_normalised(trusted, "email", "serialnumber"),
        curated_devices,
        "email",
        "left",
    )
    trusted_devices = registrations.groupBy("serialnumber").agg(
        F.some(F.col("chosen").eqNullSafe(F.col("serialnumber"))).alias("kept"),
        F.some(F.col("curated").isNotNull()).alias("owner_curated"),
    )
    devices = (
        _count_rows_by_key(readings, "serialnumber", "serialnumber", "row_count")
        .join(
            _count_rows_by_key(customers, "serialnumber", "serialnumber", "records"),
            "serialnumber",
            "left",
        )
        .join(trusted_devices, "serialnumber", "left")
    )
    reason = (
        F.when(F.col("serialnumber").isNull(), "no_serial")
        .when(F.col("records").isNull(), "unregistered")
        .when(F.col("kept").isNull(), "no_consent")
        .when(F.col("owner_curated"), "second_device")
        .otherwise("owner_without_readings")
    )
    return devices.filter(~F.col("kept").eqNullSafe(True)).select(
        "serialnumber", reason.alias("reason"), "row_count"
    )


def step_trainer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the step trainer readings excluded from the trusted zone, including those from secondary devices."""
    derived = DerivedZones(spark, data_dir)
    readings = derived.landing.records(STEP_TRAINER)
    customers = derived.landing.records(CUSTOMER)
    return count_rejected_steps(
        readings, customers, derived.customer_trusted, derived.customer_curated
    )


def find_shared_serials(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Find normalised serial numbers registered to two or more emails, with their reading counts."""
    registrations = with_normalised(
        customers.withColumn("spelling", F.col("serialnumber")), "email", "serialnumber"
    )
    shared_serials = (
        registrations.filter(is_non_empty("email") & is_non_empty("serialnumber"))
        .groupBy("serialnumber")
        .agg(
            F.count_distinct("email").alias("emails"),
            F.count_distinct(F.when(has_consent(), F.col("email"))).alias(
                "consenting_emails"
            ),
            F.count_distinct("spelling").alias("spellings"),
        )
        .filter(F.col("emails") > 1)
    )
    reading_counts = _count_rows_by_key(
        readings, "serialnumber", "serialnumber", "step_readings"
    )
    return shared_serials.join(reading_counts, "serialnumber", "left").fillna(0)


def shared_serial_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report serial numbers registered to multiple customers and the number of readings with ambiguous ownership."""
    landing = LandingTables(spark, data_dir)
    return find_shared_serials(landing.records(CUSTOMER), landing.records(STEP_TRAINER))
