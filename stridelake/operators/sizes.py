"""DataFrame size estimates and size-based planning helpers. None of them triggers a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, based on the input files. Filters and aggregations don't reduce it."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the estimated sizes of the plan's leaf nodes, skipping those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in sizes if size < default_size)


def is_plain_scan(rows: DataFrame) -> bool:
    """Check whether the plan is an unfiltered projection of one stored table, so materialising it adds nothing."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        plan.child() if plan.nodeName() == "Project" else plan
    ).nodeName() == "LogicalRelation"


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def with_no_broadcast_hint(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a join between two readings tables to prevent a broadcast.

    Readings compress so well that Spark can mistake millions of rows for a small table.
    """
    return rows.hint("merge")
