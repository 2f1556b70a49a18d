"""Tests that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from stridelake.audits import sketches
from tests.compare import collect_rows, run_sql

KEYS_SUBQUERY = """(
    SELECT 'accelerometer' AS feed, lower(trim(user_email, ' ')) AS k, landed_at FROM accelerometer_landing
    UNION ALL SELECT 'step_trainer', lower(trim(serialnumber, ' ')), landed_at FROM step_trainer_landing
    UNION ALL SELECT 'customer', lower(trim(serialnumber, ' ')), landed_at FROM customer_landing)"""


def test_active_keys(spark, data_dir, lake):
    periods_sql = (
        "unnest([strftime(landed_at, '%Y-%m-%d'), strftime(landed_at, '%Y-%m'), 'all'])"
    )
    keys_sql = f"SELECT feed, {periods_sql} AS name, k FROM {KEYS_SUBQUERY} WHERE k <> '' AND feed <> 'customer'"
    _, exact = run_sql(
        f"SELECT feed, name, count(DISTINCT k) FROM ({keys_sql}) GROUP BY ALL", data_dir
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(sketches.approx_active_keys(spark, data_dir, lake.root))
    }
    assert set(estimates) == {row[:2] for row in exact}
    for feed, period, count in exact:
        assert abs(estimates[feed, period] - count) <= max(0.05 * count, 2)
    assert lake.table("daily_key_sketches").read().count() == sum(
        len(period) == 10 for _, period in estimates
    )


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    day = F.expr(
        "timestamp_ntz '2024-03-01' + make_dt_interval(CAST(id % 2 AS INT))"
    ).alias("landed_at")
    landing_df = spark.range(1_000_000).select(
        (F.col("id") % 600_001).cast("string").alias("key"), day
    )
    daily_df = sketches.daily_key_sketches(landing_df, "key").withColumn(
        "feed", F.lit("f")
    )
    assert daily_df.agg(F.max(F.length("sketch"))).first()[0] < 33 * 1024
    exact = {
        "2024-03-01": 500_000,
        "2024-03-02": 500_000,
        "2024-03": 600_001,
        "all": 600_001,
    }
    for _, period, estimate in collect_rows(sketches.active_keys(daily_df)):
        assert abs(estimate / exact.pop(period) - 1) < 0.03
    assert not exact


def test_sensor_quantiles(spark, data_dir):
    values_sql = """
        SELECT measure, CAST(landed_at AS DATE), list(v ORDER BY v)
        FROM (SELECT landed_at, unnest(['x', 'y', 'z']) AS measure, unnest([x, y, z]) AS v FROM accelerometer_landing
              UNION ALL SELECT landed_at, 'distancefromobject', distancefromobject FROM step_trainer_landing)
        WHERE isfinite(v) GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in run_sql(values_sql, data_dir)[1]}
    for measure, day, count, *estimates in collect_rows(
        sketches.approx_sensor_quantiles(spark, data_dir)
    ):
        sorted_values = exact.pop((measure, day))
        assert count == len(sorted_values) and estimates == sorted(estimates)
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), estimates, strict=True
        ):
            assert bisect_left(sorted_values, estimate) / count <= quantile + 0.005
            assert bisect_right(sorted_values, estimate) / count >= quantile - 0.005
    assert not exact


def test_heavy_hitters(spark, data_dir):
    counts_sql = f"SELECT feed || '_landing' AS t, k, count(*) AS n FROM {KEYS_SUBQUERY} WHERE k IS NOT NULL GROUP BY ALL"
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(sketches.approx_heavy_keys(spark, data_dir))
    }
    for table, key, count, total in run_sql(
        f"SELECT *, sum(n) OVER (PARTITION BY t) FROM ({counts_sql})", data_dir
    )[1]:
        if (estimate := estimates.pop((table, key), None)) is None:
            assert count < 0.002 * total
        else:
            assert count >= 0.001 * total >= abs(estimate - count)
    assert not estimates


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key = F.expr(
        "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1500 = 1 THEN 'light' ELSE string(id) END"
    )
    ((name, estimate),) = collect_rows(
        sketches.find_heavy_keys(spark.range(300_000).select(key.alias("key")), "key")
    )
    assert name == "heavy" and abs(estimate - 600) <= 300
