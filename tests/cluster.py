"""Making small tables take the paths that are meant for large ones."""

from unittest.mock import patch

from stridelake.operators import joins

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def lower_hot_key_thresholds():
    return patch.multiple(
        joins, SAMPLE_FRACTION=0.5, LOOKUP_ROWS_PER_SHARE=8, PAIRED_ROWS_PER_SHARE=4
    )


def shuffle_write_bytes(spark) -> int:
    """What the session's tasks have written to shuffles so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
