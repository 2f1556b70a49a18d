"""Tests that time-bucketed operators match a sequential scan of each key's full time series."""

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from stridelake.operators import neighbours, runs
from tests.compare import assert_rows
from tests.tables import DAY_MS, MIDNIGHT_MS, create_df

SCHEMA = "key string, time bigint, value int"
parametrize_seeds = pytest.mark.parametrize("seed", range(3))


def readings(seed: int) -> list[tuple]:
    """Generate sorted rows, unique by key and time, clustered around time bucket and day boundaries."""
    rng = random.Random(seed)
    boundaries = [
        MIDNIGHT_MS + offset
        for offset in (
            0,
            neighbours.SLICE_MS,
            runs.SLICE_MS,
            77_777,
            DAY_MS,
            3 * DAY_MS,
        )
    ]
    key_times = {
        (rng.choice("aab"), rng.choice(boundaries) + rng.randrange(-40, 41) * 25)
        for _ in range(400)
    }
    return [
        (key, time, rng.choice([1, 1, 1, 1, 1, 2, None]))
        for key, time in sorted(key_times)
    ]


def group_consecutive_rows(rows: list[tuple], is_same_group) -> list[list[tuple]]:
    groups = [[rows[0]]]
    for prev_row, row in pairwise(rows):
        if prev_row[0] != row[0] or not is_same_group(prev_row, row):
            groups.append([])
        groups[-1].append(row)
    return groups


@parametrize_seeds
def test_with_previous(spark, seed):
    rows = readings(seed)
    prev_times = {
        row: prev_row[1]
        for prev_row, row in pairwise(rows)
        if prev_row[0] == row[0] and row[1] - prev_row[1] <= 50
    }
    result_df = neighbours.with_previous(
        create_df(spark, SCHEMA, rows), "key", "time", ["time"], within_ms=50
    )
    assert_rows(
        result_df.select("key", "time", "value", "previous.time"),
        [(*row, prev_times.get(row)) for row in rows],
    )


@parametrize_seeds
def test_nearest_join(spark, seed):
    left, right = readings(seed), readings(seed + 10)

    def find_nearest_time(key, time):
        candidates = [
            other_time
            for other_key, other_time, _ in right
            if other_key == key and abs(other_time - time) <= 50
        ]
        return min(
            candidates,
            key=lambda other_time: (abs(other_time - time), other_time),
            default=None,
        )

    result_df = neighbours.nearest_join(
        create_df(spark, SCHEMA, left),
        create_df(spark, SCHEMA, right),
        "key",
        "time",
        50,
    )
    assert_rows(
        result_df.select("key", "time", "nearest.time"),
        [(key, time, find_nearest_time(key, time)) for key, time, _ in left],
    )


@parametrize_seeds
def test_count_time_differences(spark, seed):
    left, right = readings(seed), readings(seed + 10)
    diff_counts = Counter(
        (a[0], a[1] - b[1])
        for a in left
        for b in right
        if a[0] == b[0] and abs(a[1] - b[1]) <= 75
    )
    dfs = create_df(spark, SCHEMA, left), create_df(spark, SCHEMA, right)
    assert_rows(
        neighbours.count_time_differences(*dfs, "key", "time", 75),
        [(*k, n) for k, n in diff_counts.items()],
    )


@parametrize_seeds
def test_sliding_aggregate(spark, seed):
    rows, windows = readings(seed), defaultdict(list)
    for key, time, _ in rows:
        for offset in range(3):
            windows[key, (time // 100 - offset) * 100].append(time)
    aggregations = [F.count("*").alias("rows"), F.max("time").alias("last")]
    result_df = neighbours.sliding_aggregate(
        create_df(spark, SCHEMA, rows), "key", "time", 300, 100, aggregations
    )
    assert_rows(
        result_df,
        [(*window, len(times), max(times)) for window, times in windows.items()],
    )


@pytest.mark.parametrize("gap_ms", [50, 60_000, DAY_MS, 2 * DAY_MS])
def test_full_and_incremental_sessionisation_match(spark, gap_ms):
    rows = [(key, time, 1) for key, time, _ in readings(0)]
    expected = [
        (s[0][0], s[0][1], s[-1][1], len(s))
        for s in group_consecutive_rows(rows, lambda a, b: b[1] - a[1] <= gap_ms)
    ]

    def build_sessions(input_rows):
        return runs.sessionise(
            create_df(spark, SCHEMA, input_rows),
            "key",
            "time",
            gap_ms,
            {"value": F.sum},
        )

    assert_rows(build_sessions(rows), expected)
    partial_sessions_df = build_sessions(rows[::2]).union(build_sessions(rows[1::2]))
    assert_rows(
        runs.merge_sessions(partial_sessions_df, "key", gap_ms, {"value": F.sum}),
        expected,
    )


@pytest.mark.parametrize(
    ("min_readings", "max_gap_ms"), [(1, None), (4, None), (2, 100)]
)
def test_value_runs(spark, min_readings, max_gap_ms):
    rows, expected = readings(min_readings), []
    all_runs = group_consecutive_rows(
        rows,
        lambda a, b: a[2] == b[2] and (max_gap_ms is None or b[1] - a[1] <= max_gap_ms),
    )
    for key, key_runs in groupby(all_runs, lambda run: run[0][0]):
        for run, next_run in pairwise([*key_runs, None]):
            if len(run) >= min_readings:
                expected.append(
                    (
                        key,
                        run[0][1],
                        run[-1][1],
                        len(run),
                        run[0][2],
                        next_run and next_run[0][1],
                    )
                )
    assert_rows(
        runs.find_value_runs(
            create_df(spark, SCHEMA, rows),
            "key",
            "time",
            "value",
            min_readings,
            max_gap_ms,
        ),
        expected,
    )
