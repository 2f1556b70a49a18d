"""Tests for count metrics collected during a write."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from stridelake.operators.counts import CountMetrics


@pytest.mark.parametrize("tasks_run_twice", [False, True])
def test_counts_are_exact_and_recomputed_only_when_tasks_rerun(spark, tasks_run_twice):
    metrics = CountMetrics()
    input_df = spark.range(0, 100, numPartitions=5)
    observed_df = metrics.matching(
        input_df, total=F.lit(True), even=F.col("id") % 2 == 0
    )
    # A sort evaluates its input an extra time to sample range partition bounds, simulating a rerun after executor loss.
    (
        observed_df.orderBy(F.desc("id"))
        if tasks_run_twice
        else observed_df.repartition(3)
    ).write.format("noop").save(mode="append")
    with patch.object(input_df, "agg", wraps=input_df.agg) as agg_spy:
        assert metrics.result() == {"total": 100, "even": 50}
    assert agg_spy.called == tasks_run_twice
