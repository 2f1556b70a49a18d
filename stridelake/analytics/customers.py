"""Customer views: date conversion and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.feeds import CUSTOMER
from stridelake.functions.consent import PUBLIC_CONSENT_COLUMN, RESEARCH_CONSENT_COLUMN
from stridelake.functions.text import is_non_empty
from stridelake.functions.times import YEAR_2100_MS, utc_day
from stridelake.operators.components import connected_components
from stridelake.operators.joins import lookup_join
from stridelake.plans.zones import with_normalised
from stridelake.sources.landing import LandingTables

# A serial number linked to more accounts than this is treated as a factory default, not a real device.
MAX_ACCOUNTS_PER_DEVICE = 10


def with_calendar_dates(customers: DataFrame) -> DataFrame:
    """Convert the birthday and the four epoch timestamps to dates. Invalid or out-of-range values become null."""

    def epoch_to_date(column: str) -> Column:
        return F.when(
            (F.col(column) > 0) & (F.col(column) < YEAR_2100_MS), utc_day(column)
        )

    birthday = F.col("birthday")
    birth_date = F.when(
        birthday.rlike(r"\A(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"),
        birthday.try_cast("date"),
    )
    epoch_columns = (
        "registrationdate",
        "lastupdatedate",
        RESEARCH_CONSENT_COLUMN,
        PUBLIC_CONSENT_COLUMN,
    )
    return customers.withColumns(
        {"birthday": birth_date}
        | {column: epoch_to_date(column) for column in epoch_columns}
    )


def customer_declared_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer records with the date types declared in their table definition."""
    return with_calendar_dates(LandingTables(spark, data_dir).records(CUSTOMER))


def _group_accounts_by_device(accounts: DataFrame) -> DataFrame:
    """Collect each device's emails into the `nodes` array, excluding factory-default serial numbers."""
    registrations = (
        accounts.filter(is_non_empty("serialnumber"))
        .select("serialnumber", "email")
        .distinct()
    )
    # One account over the limit is enough to detect a factory default. Spark applies this rank limit before the
    # shuffle, so a skewed serial number never sends all of its accounts to one task.
    rank = F.row_number().over(Window.partitionBy("serialnumber").orderBy("email"))
    capped = registrations.withColumn("rank", rank).filter(
        F.col("rank") <= MAX_ACCOUNTS_PER_DEVICE + 1
    )
    devices = capped.groupBy("serialnumber").agg(F.collect_list("email").alias("nodes"))
    return devices.filter(F.size("nodes") <= MAX_ACCOUNTS_PER_DEVICE)


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Group emails connected by shared devices, and label each with its group's smallest email and size."""
    accounts = with_normalised(customers, "email", "serialnumber").filter(
        is_non_empty("email")
    )
    members = connected_components(
        _group_accounts_by_device(accounts)
    ).withColumnRenamed("node", "email")
    groups = members.groupBy("component").agg(
        F.min("email").alias("group_email"), F.count("*").alias("group_size")
    )
    all_emails = (
        accounts.select("email")
        .distinct()
        .join(lookup_join(members, groups, "component"), "email", "left")
    )
    return all_emails.select(
        "email",
        F.coalesce("group_email", "email").alias("group_email"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively connected through shared or transferred devices."""
    return resolve_identity_groups(LandingTables(spark, data_dir).customer_history())
