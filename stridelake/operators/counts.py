"""Row counts, collected during a job's write where possible to avoid an extra pass."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stridelake.operators.columns import quoted

# `monotonically_increasing_id` starts each partition at a multiple of this.
_IDS_PER_PARTITION = 2**33


def count_total_and_distinct(
    rows: DataFrame, *keys: str, together: Column | None = None
) -> DataFrame:
    """Return the total (`row_count`) and distinct (`distinct_rows`) row counts, grouped by `keys`.

    `together` is an optional partitioning expression, which must depend only on the row's values. Co-locating
    similar rows that are stored next to each other compresses the shuffle far better than hashing whole rows.
    """
    if together is not None:
        rows = rows.withColumn("_together", together).repartition("_together")
    frequencies_df = rows.groupBy(*map(quoted, rows.columns)).agg(
        F.count("*").alias("_copies")
    )
    row_count = F.zeroifnull(F.sum("_copies")).alias("row_count")
    return frequencies_df.groupBy(*keys).agg(
        row_count, F.count("*").alias("distinct_rows")
    )


class CountMetrics:
    """Exact named row counts observed at several points in a query plan.

    Counts are recomputed in a separate pass only if their observation is unreliable: when tasks were retried
    after executor loss, or when adaptive query execution pruned it from the plan because of an empty relation.
    """

    def __init__(self) -> None:
        self._points: list[tuple[Observation, DataFrame, list[Column]]] = []

    def matching(self, rows: DataFrame, **conditions: Column) -> DataFrame:
        """Return `rows` with an observation that counts the rows matching each condition."""
        observation = Observation()
        count_exprs = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self._points.append((observation, rows, count_exprs))
        partition_marker = F.when(
            F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0,
            F.spark_partition_id(),
        )
        each_partition_once = (
            F.count("_opens") == F.size(F.collect_set("_opens"))
        ).alias("_each_partition_once")
        return (
            rows.withColumn("_opens", partition_marker)
            .observe(observation, *count_exprs, each_partition_once)
            .drop("_opens")
        )

    def rows(self, rows: DataFrame, name: str) -> DataFrame:
        """Return `rows` with an observation that counts all rows."""
        return self.matching(rows, **{name: F.lit(True)})

    def result(self) -> dict[str, int]:
        """Return the counts by name. This blocks until the plan has run, so call it only after an action."""
        metrics: dict[str, int] = {}
        for observation, rows, count_exprs in self._points:
            try:
                observed = observation.get
            except Py4JJavaError:
                observed = {}
            metrics |= (
                observed
                if observed.pop("_each_partition_once", False)
                else rows.agg(*count_exprs).first().asDict()
            )
        return metrics
