"""Business rules for the five zones, as DataFrame transformations.

    customer feed       ->  customer_trusted       consenting customers, one per serial number
    accelerometer feed  ->  accelerometer_trusted  readings of trusted customers
                            customer_curated       trusted customers with readings, one per email
    step trainer feed   ->  step_trainer_trusted   readings of curated customers' devices
                            machine_learning_curated  trusted readings of both sensors, joined on timestamp

Column names may have any case or surrounding whitespace. Columns that a rule doesn't use are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.consent import RESEARCH_CONSENT_COLUMN, has_consent
from stridelake.functions.text import normalised
from stridelake.functions.times import (
    MINUTE_MS,
    parse_exact_ms,
    is_plausible_time,
    time_bucket,
)
from stridelake.operators.columns import normalise_column_names, prefix_columns, quoted
from stridelake.operators.dedup import deduplicate_by_key, prefer_greatest, smallest
from stridelake.operators.joins import (
    drop_unknown_keys,
    keys_and_sample,
    lookup_join,
    many_to_many_join,
    sample_for_skew,
)
from stridelake.operators.sizes import fits_broadcast

# Time bucket width for the sensor join: covers a few dozen readings of a session, but a tiny fraction of a zone.
PAIRING_SPAN_MS = 20_000


def with_normalised(df: DataFrame, *keys: str) -> DataFrame:
    return normalise_column_names(df).withColumns(
        {key: normalised(key) for key in keys}
    )


def users_of(customers: DataFrame) -> DataFrame:
    """Return each customer's email as `user`, normalised to match the trusted readings."""
    return normalise_column_names(customers).select(normalised("email").alias("user"))


def devices_of(customers: DataFrame) -> DataFrame:
    """Return each customer's `serialnumber`, normalised to match the trusted readings."""
    return with_normalised(customers, "serialnumber").select("serialnumber")


def get_device_owners(customers: DataFrame) -> DataFrame:
    """Map devices to owners (`join_email`). Serial numbers that normalise to the same value yield multiple owners."""
    return with_normalised(customers, "email", "serialnumber").select(
        F.col("email").alias("join_email"), "serialnumber"
    )


def time_bucket_key(df: DataFrame) -> Column | None:
    """Return a hash key that groups readings by user, device and minute, or None for a customer zone.

    Missing or implausible timestamps are skewed towards a few values, so those rows are hashed on all columns.
    """
    time_cols = [
        name for name in ("timestamp", "sensorreadingtime") if name in df.columns
    ]
    if not time_cols:
        return None
    epoch_ms = F.col(time_cols[0]).try_cast("bigint")
    id_cols = [
        name for name in ("user", "join_email", "serialnumber") if name in df.columns
    ]
    row_hash = F.hash(*map(quoted, df.columns))
    return F.when(
        is_plausible_time(epoch_ms), F.hash(*id_cols, time_bucket(epoch_ms, MINUTE_MS))
    ).otherwise(row_hash)


def one_per_serial(customers: DataFrame) -> DataFrame:
    """Deduplicate by exact serial number, preferring the latest consent, then the latest update."""
    return deduplicate_by_key(
        customers,
        ["serialnumber"],
        [
            prefer_greatest(RESEARCH_CONSENT_COLUMN),
            prefer_greatest("lastupdatedate"),
            smallest("email"),
        ],
    )


def one_per_email(customers: DataFrame) -> DataFrame:
    """Deduplicate by email, preferring the latest consent, then the latest update. Additional devices are dropped."""
    return deduplicate_by_key(
        customers,
        ["email"],
        [
            prefer_greatest(RESEARCH_CONSENT_COLUMN),
            prefer_greatest("lastupdatedate"),
            smallest("serialnumber"),
        ],
    )


def trust_customers(customers: DataFrame) -> DataFrame:
    """Return the customers with research consent, deduplicated by serial number, with values unchanged."""
    return one_per_serial(normalise_column_names(customers).filter(has_consent()))


def _filter_by_known_keys(
    readings: DataFrame, keys: DataFrame, join_key: str, sample: DataFrame | None
) -> DataFrame:
    sample = None if sample is None else with_normalised(sample, join_key)
    return lookup_join(
        with_normalised(readings, join_key), keys, join_key, "left_semi", sample
    )


def trust_accelerometer(
    readings: DataFrame, trusted_df: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Return the readings of trusted customers with `user` normalised, preserving duplicates."""
    return _filter_by_known_keys(readings, users_of(trusted_df), "user", sample)


def filter_trusted_summaries(summaries: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Apply the `trust_accelerometer` filter to summaries with a few rows per normalised `user`.

    The filter depends only on the user, so it can run after aggregation, which avoids shuffling the readings.
    """
    return summaries.join(users_of(trusted_df).distinct(), "user", "left_semi")


def curate_customers(trusted_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the consenting customers who have accelerometer readings, deduplicated by normalised email."""
    active_emails = (
        normalise_column_names(readings)
        .select(normalised("user").alias("email"))
        .distinct()
    )
    customers = one_per_email(
        with_normalised(trusted_df, "email").filter(has_consent())
    )
    # Both sides now have one row per email and are partitioned by it, so this join adds no shuffle.
    return customers.join(active_emails, "email", "left_semi").select(
        [quoted(name) for name in customers.columns]
    )


def trust_step_trainer(
    readings: DataFrame, curated_df: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Return the readings of curated customers' devices with `serialnumber` normalised, preserving duplicates."""
    return _filter_by_known_keys(
        readings, devices_of(curated_df), "serialnumber", sample
    )


def steps_by_instant(steps: DataFrame) -> DataFrame:
    """Replace the time string in step trainer readings with the numeric join key `instant`."""
    return (
        normalise_column_names(steps)
        .withColumn("instant", parse_exact_ms("sensorreadingtime"))
        .drop("sensorreadingtime")
    )


def motion_by_instant(motion: DataFrame) -> DataFrame:
    """Project trusted accelerometer readings to `join_email`, `instant` and measurements prefixed with 'accel_'."""
    prefixed_df = prefix_columns(
        normalise_column_names(motion), "accel_", keep=("user", "timestamp")
    )
    is_bigint = dict(prefixed_df.dtypes)["timestamp"] == "bigint"
    epoch_ms = (
        F.col("timestamp")
        if is_bigint
        else parse_exact_ms(F.col("timestamp").cast("string"))
    )
    return (
        prefixed_df.withColumn("instant", epoch_ms)
        .drop("timestamp")
        .withColumnRenamed("user", "join_email")
    )


def select_fused_columns(
    joined_df: DataFrame, steps: DataFrame, motion: DataFrame
) -> DataFrame:
    """Project the join of `steps_by_instant` and `motion_by_instant` to the `machine_learning_curated` schema."""
    timestamp_str = F.col("instant").cast("string")
    return joined_df.select(
        timestamp_str.alias("sensorreadingtime"),
        *(quoted(name) for name in steps.columns if name != "instant"),
        "join_email",
        timestamp_str.alias("timestamp"),
        *(
            quoted(name)
            for name in motion.columns
            if name not in ("instant", "join_email")
        ),
    )


def pair_by_time(
    steps: DataFrame,
    motion: DataFrame,
    samples: tuple[DataFrame, DataFrame] | None = None,
    span_ms: int = 1,
) -> DataFrame:
    """Join step trainer and accelerometer readings, many-to-many, where their timestamps are equal as strings.

    The timestamp is the only join key, so one user's accelerometer can also match another user's step trainer.
    Passing `samples` of both inputs avoids a separate scan to detect skewed timestamps.
    Timestamps in the same `span_ms` bucket are joined in one task; see `salted_join`.
    """
    steps = steps_by_instant(steps)
    motion = motion_by_instant(motion)
    if samples:
        samples = steps_by_instant(samples[0]), motion_by_instant(samples[1])
    return select_fused_columns(
        many_to_many_join(steps, motion, "instant", samples, span_ms), steps, motion
    )


def fuse_readings(
    curated_df: DataFrame,
    steps: DataFrame,
    motion: DataFrame,
    samples: tuple[DataFrame, DataFrame] | None = None,
    span_ms: int = 1,
) -> DataFrame:
    """Build the ML table by joining curated customers' accelerometer readings to trusted step trainer readings."""
    motion = with_normalised(motion, "user")
    users = users_of(curated_df)
    step_sample, motion_sample = samples or (
        sample_for_skew(steps),
        sample_for_skew(motion),
    )
    if fits_broadcast(users):
        return pair_by_time(
            steps,
            drop_unknown_keys(motion, users, "user"),
            (step_sample, motion_sample),
            span_ms,
        )
    # Without a broadcast, finding unmatched users requires a scan of the readings; reuse it to detect timestamp skew.
    observed_users, motion_sample = keys_and_sample(
        motion.select("user", "timestamp"), "user"
    )
    curated_motion = drop_unknown_keys(
        motion, users, "user", (observed_users, motion_sample)
    )
    return pair_by_time(steps, curated_motion, (step_sample, motion_sample), span_ms)
