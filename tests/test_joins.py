"""Test that joins and deduplication match the standard results and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from stridelake.operators import joins
from stridelake.operators.dedup import deduplicate_by_key, prefer_greatest, smallest
from stridelake.operators.sizes import fits_broadcast
from stridelake.session import configured
from stridelake.sources.scratch import materialise
from tests.cluster import NO_BROADCAST_CONF
from tests.compare import assert_rows, physical_plan, collect_rows
from tests.tables import GREATEST, SMALLEST, create_df

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


def create_skewed_df(spark, value_col, num_rows, seed):
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["hot", "hot", None, "", f"k{rng.randrange(30)}"]),
            rng.randrange(5),
        )
        for _ in range(num_rows)
    ]
    return create_df(spark, f"key string, {value_col} int", rows).repartition(
        5, value_col
    )


def create_hot_key_df(spark):
    """Create 600,000 rows in 48 partitions, with a third of the rows sharing one key."""
    return spark.range(0, 600_000, numPartitions=48).select(
        F.expr("if(id % 3 = 0, 0, id)").alias("key")
    )


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(params=["broadcast", "as_on_a_cluster"])
def either_path(request):
    if request.param != "broadcast":
        request.getfixturevalue(request.param)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_path, how):
    df = create_skewed_df(spark, "a", 300, seed=1)
    lookup_df = create_skewed_df(spark, "b", 25, seed=2)
    assert_rows(
        joins.lookup_join(df, lookup_df, "key", how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_drop_unknown_keys_matches_semi_join(spark, either_path):
    df = create_skewed_df(spark, "a", 300, seed=1)
    keys_df = create_skewed_df(spark, "b", 100, seed=2)
    assert_rows(
        joins.drop_unknown_keys(df, keys_df, "key"),
        collect_rows(df.join(keys_df, "key", "left_semi")),
    )


def test_many_to_many_join_matches_standard_join(spark, either_path):
    left = create_skewed_df(spark, "a", 200, seed=1)
    right = create_skewed_df(spark, "b", 150, seed=2)
    assert_rows(
        joins.many_to_many_join(left, right, "key"),
        collect_rows(left.join(right, "key")),
    )


def test_unrepresentative_sample_does_not_drop_rows(spark, as_on_a_cluster):
    left = create_skewed_df(spark, "a", 200, seed=1)
    right = create_skewed_df(spark, "b", 150, seed=2)
    samples = left.filter("key = ''"), right.limit(0)
    assert_rows(
        joins.many_to_many_join(left, right, "key", samples),
        collect_rows(left.join(right, "key")),
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side and int"):
        joins.lookup_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), "id"
        )


def test_semi_join_distributes_hot_key(spark):
    keys_df = spark.range(600_000).toDF("key")
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert (
            get_max_partition_share(
                create_hot_key_df(spark).join(keys_df, "key", "left_semi")
            )
            > 1 / 3
        )
        assert (
            get_max_partition_share(
                joins.semi_join(create_hot_key_df(spark), keys_df, "key")
            )
            < 1 / 6
        )


def test_semi_join_distributes_hot_key_from_single_partition(spark):
    df = spark.range(0, 600_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "map(1, 2) AS m", "id"
    )
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert (
            get_max_partition_share(
                joins.semi_join(df, spark.range(600_000).toDF("key"), "key")
            )
            < 1 / 6
        )


def test_many_to_many_join_distributes_hot_key(spark):
    small_df = spark.range(4).select(F.lit(0).cast("bigint").alias("key"), "id")
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert (
            get_max_partition_share(
                joins.many_to_many_join(
                    create_hot_key_df(spark), materialise(small_df, "few"), "key"
                )
            )
            < 1 / 5
        )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["defaults", "no broadcasts"]
)
def test_exploding_join_of_small_inputs_is_distributed_under_aqe(spark, settings):
    left = materialise(
        spark.range(0, 4_000, numPartitions=1).selectExpr("0 AS key", "id"), "left"
    )
    right = materialise(left.withColumnRenamed("id", "other"), "right")
    with configured(spark, settings):
        joined_df = joins.many_to_many_join(left, right, "key")
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 16_000_000 and max(sizes) < 4_000_000


def test_keys_and_sample_returns_all_keys_and_sample_with_duplicates(spark):
    keys_df, sample_df = joins.keys_and_sample(
        spark.range(100_000).selectExpr("id % 7 AS key"), "key"
    )
    assert keys_df.distinct().count() == 7 and 800 < sample_df.count() < 1_200


def test_broadcasts_only_below_size_threshold(spark):
    keys_df = materialise(
        spark.range(100_000).select(F.xxhash64("id").alias("key")), "keys"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        small_df = keys_df.filter("key % 100 = 0")
        assert not fits_broadcast(small_df)
        assert "BroadcastHashJoin" in physical_plan(
            joins.semi_join(keys_df, small_df, "key")
        )
        assert "Broadcast" not in physical_plan(
            joins.semi_join(keys_df, keys_df, "key")
        )


def test_lookup_join_reuses_materialised_lookup(spark, as_on_a_cluster):
    lookup_df = materialise(spark.range(10).selectExpr("id AS key", "id"), "stored")
    assert set(
        joins.lookup_join(spark.range(5).toDF("key"), lookup_df, "key").inputFiles()
    ) == set(lookup_df.inputFiles())


@pytest.mark.parametrize("seed", range(3))
def test_deduplication_is_independent_of_row_order(spark, seed):
    expected = [
        ("a", GREATEST, "z", 1),
        ("b", SMALLEST, None, 1),
        ("c", None, "￮", 9),
        (None, 1, "x", 1),
    ]
    duplicates = [
        ("a", 0, "a", 1),
        ("b", None, "a", 1),
        ("c", None, "😀", 1),
        ("c", None, None, 1),
        (None, 1, "x", 2),
    ]
    rows = random.Random(seed).sample(expected * 2 + duplicates, 13)
    shuffled_df = create_df(
        spark, "key string, time bigint, name string, other int", rows
    )
    assert_rows(
        deduplicate_by_key(
            shuffled_df, ["key"], [prefer_greatest("time"), smallest("name")]
        ),
        expected,
    )


def test_salted_join_with_span_preserves_rows_and_distributes_hot_key(spark):
    keys = [7] * 60 + [*range(-30, 30), None, SMALLEST, GREATEST]
    left, right = (
        create_df(spark, f"{name} bigint, key bigint", list(enumerate(keys)))
        for name in ("a", "b")
    )
    hot_keys = [(left.filter("key = 7").select(F.xxhash64("key")).first()[0], 4, 4)]
    with configured(spark, SHUFFLE_JOIN_CONF | joins.SPAN_JOIN_CONF):
        joined_df = joins.salted_join(left, right, "key", hot_keys, span=20)
        expected = [
            (k, a, b)
            for a, k in enumerate(keys)
            for b, right_key in enumerate(keys)
            if k == right_key is not None
        ]
        assert_rows(joined_df, expected)
        sizes = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(size for _, size in sizes) < len(expected) / 3
