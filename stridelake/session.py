"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Avoid overhead that unattended jobs don't need: the Spark UI, call site capture for every expression, and
# recompiling the same generated code for each job and micro-batch.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Performance tuning only. Results do not depend on these settings or on the session time zone.
TUNING_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.files.openCostInBytes": "512k",
}
# Shuffled rows take several times their Parquet size, so this keeps each shuffle partition at a few hundred MB.
INPUT_BYTES_PER_PARTITION = 64 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Cluster configuration and `settings` override `TUNING_CONF`."""
    builder = SparkSession.builder.appName("stridelake").config(
        map={**STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partition_conf(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return a shuffle partition setting scaled to the input size, or an empty dict if the session already has one."""
    key = "spark.sql.shuffle.partitions"
    if spark.conf.get(key, None) is not None:
        return {}
    n_partitions = min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS)
    return {key: str(max(n_partitions, spark.sparkContext.defaultParallelism))}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
