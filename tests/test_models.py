"""Validate the trained models against NumPy reference implementations and held-out labels."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.analytics.fusion import fusion_by_owner
from stridelake.definitions import build_definition_sql
from stridelake.models import anomalies, phases, posture, regression, steps
from stridelake.models.storage import model_table
from stridelake.sources.landing import LandingTables
from tests.compare import assert_rows, collect_rows, run_sql
from tests.tables import (
    DAY_MS,
    MIDNIGHT_MS,
    ACCELEROMETER_SCHEMA,
    STEP_TRAINER_SCHEMA,
    create_df,
)

FUSED_SCHEMA = (
    "join_email string, reading_ms bigint, serialnumber string, distancefromobject double, "
    "accel_x double, accel_y double, accel_z double"
)
LABELS_SCHEMA = "serialnumber string, reading_ms bigint, is_step int"


def query_reference_result(
    name: str, data_dir: str, columns: str, clauses: str = ""
) -> list[tuple]:
    return run_sql(
        f"SELECT {columns} FROM ({build_definition_sql(name)}) result {clauses}",
        data_dir,
    )[1]


def test_regression_matches_numpy_least_squares(spark, data_dir, lake):
    reference_rows = query_reference_result(
        "machine_learning_curated",
        data_dir,
        "accel_x, accel_y, accel_z, distancefromobject",
    )
    rows = np.array(reference_rows, dtype=float)
    rows = rows[
        (np.abs(rows[:, :3]) <= 16).all(axis=1)
        & (rows[:, 3] >= 0)
        & (rows[:, 3] <= 4000)
    ]
    design_matrix = np.column_stack(
        [np.ones(len(rows)), rows[:, :3], np.linalg.norm(rows[:, :3], axis=1)]
    )
    weights = np.linalg.lstsq(design_matrix, rows[:, 3], rcond=None)[0]
    rmse = np.sqrt(np.mean((design_matrix @ weights - rows[:, 3]) ** 2))
    fitted = collect_rows(regression.distance_regression(spark, data_dir, lake.root))
    assert {term: weight for term, weight, _, _ in fitted} == pytest.approx(
        dict(zip(regression.TERMS, weights))
    )
    assert all(row[2:] == (len(rows), pytest.approx(rmse)) for row in fitted)
    assert_rows(model_table(lake, "distance_regression").read(), fitted)


def test_regression_handles_collinear_features(spark):
    accel_df = create_df(
        spark, ACCELEROMETER_SCHEMA, [("u", n, 0.0, 0.0, float(n)) for n in range(1, 6)]
    )
    distances_df = create_df(
        spark, STEP_TRAINER_SCHEMA, [(str(n), "s", 7.0 + 2 * n) for n in range(1, 6)]
    )
    fitted = regression.fit_distance(distances_df, accel_df)
    weights = {term: weight for term, weight, _, _ in fitted}
    assert (
        weights["intercept"],
        weights["accel_z"] + weights["magnitude"],
    ) == pytest.approx((7, 2))
    assert fitted[0][3] == pytest.approx(0, abs=1e-6)


def test_no_anomalies_when_covariance_is_singular(spark):
    collinear_rows = [
        ("u", n, "s", 10.0 * z, 0.0, 0.0, z)
        for n, z in enumerate([1.0] * 50 + [2.0, 15.0])
    ]
    constant_distance_rows = [(*row[:3], 0.1, *row[4:]) for row in collinear_rows]
    for rows in (collinear_rows, constant_distance_rows):
        assert anomalies.find_anomalies(create_df(spark, FUSED_SCHEMA, rows)).isEmpty()


def compute_squared_distances(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_random_init_error(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        points, posture.POSTURES, replace=False
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(30):
        distances = compute_squared_distances(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def test_posture_cluster_error_is_close_to_best_random_restart(spark, data_dir, lake):
    columns = '"user", "timestamp" // 10000 * 10000, count(*), avg(x), avg(y), avg(z)'
    windows = sorted(
        query_reference_result("accelerometer_clean", data_dir, columns, "GROUP BY ALL")
    )
    actual = sorted(collect_rows(posture.posture_clusters(spark, data_dir, lake.root)))
    assert [row[:3] for row in actual] == [row[:3] for row in windows]
    points = np.array([row[3:] for row in windows])
    clusters = np.array([row[3] for row in actual])
    assert set(clusters) == {0, 1, 2, 3}
    distances = compute_squared_distances(points, clusters)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99
    error = distances[np.arange(len(points)), clusters].sum()
    assert error <= 1.05 * min(
        compute_random_init_error(points, seed) for seed in range(50)
    )
    assert model_table(lake, "posture_centres").read().count() == 4


def compute_roc_auc(scores: list[float], labels: list[int]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (
        float(np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0])) + 1)
        / 2
    )


def test_step_classifier_on_held_out_days(spark, data_dir, lake):
    labels_sql = """FROM step_labels l WHERE lower(trim(l.serialnumber, ' ')) = result.serialnumber
               AND l.reading_ms = result.reading_ms AND is_step IN (0, 1)"""
    columns = f"""join_email, reading_ms, (SELECT CAST(round(nullif(avg(is_step), 0.5)) AS INT) {labels_sql}),
                  reading_ms // {DAY_MS} % 5 = 0, sqrt(accel_x ** 2 + accel_y ** 2 + accel_z ** 2)"""
    expected = sorted(query_reference_result("fusion_by_owner", data_dir, columns))
    actual = sorted(collect_rows(steps.step_classifier(spark, data_dir, lake.root)))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert all(0 <= row[4] <= 1 for row in actual)
    held_out = [
        (row[4], ref_row[4], row[2])
        for row, ref_row in zip(actual, expected)
        if row[3] and row[2] is not None
    ]
    scores, magnitudes, labels = zip(*held_out)
    assert compute_roc_auc(scores, labels) >= compute_roc_auc(magnitudes, labels) - 0.05
    metrics = model_table(lake, "step_classifier").notes()["held_out"]
    assert (metrics["rows"], metrics["auc"]) == (
        len(held_out),
        pytest.approx(compute_roc_auc(scores, labels), 0.01),
    )


def test_held_out_labels_do_not_leak_into_step_model(spark, sample_dir):
    fused_df = fusion_by_owner(spark, sample_dir)
    labels_df = LandingTables(spark, sample_dir).table("step_labels")
    flipped_df = labels_df.withColumn(
        "is_step", F.expr(f"if(reading_ms div {DAY_MS} % 5 = 0, 1 - is_step, is_step)")
    )
    weights = steps.fit_step_model(steps.with_labels(fused_df, labels_df))
    assert steps.fit_step_model(
        steps.with_labels(fused_df, flipped_df)
    ) == pytest.approx(weights)


@pytest.mark.parametrize(
    "labels", [[], [("S ", DAY_MS, 1)]], ids=["no labels", "one kind"]
)
def test_scores_readings_with_empty_or_single_class_labels(spark, lake, labels):
    fused_df = create_df(
        spark, FUSED_SCHEMA, [("u", DAY_MS, "s", 200.0, 0.0, 0.0, 1.0)]
    )
    ((*_, score),) = collect_rows(
        steps.train_step_model(fused_df, create_df(spark, LABELS_SCHEMA, labels), lake)
    )
    assert 0 < score < 1


def test_recovers_phases_of_simulated_exercise(spark, lake):
    rng = np.random.default_rng(0)
    cycle = [("standing", 1.0, 260)] * 3 + [
        ("stepping_up", 1.5, 150),
        ("stepping_down", 0.95, 255),
    ]
    ground_truth = cycle * 40
    rows = [
        (
            "u",
            MIDNIGHT_MS + 400 * n,
            "s",
            distance + rng.normal(0, 3),
            0.0,
            0.0,
            g + rng.normal(0, 0.02),
        )
        for n, (_, g, distance) in enumerate(ground_truth, start=-100)
    ]
    segments = (
        phases.segment_phases(create_df(spark, FUSED_SCHEMA, rows), lake)
        .orderBy("start_ms")
        .collect()
    )
    assert [segment.phase for segment in segments for _ in range(segment.readings)] == [
        name for name, _, _ in ground_truth
    ]


def test_stepping_up_precision_and_recall_against_step_labels(spark, sample_dir):
    labels_df = LandingTables(spark, sample_dir).table("step_labels")
    labelled_df = steps.with_labels(
        fusion_by_owner(spark, sample_dir), labels_df
    ).dropna(subset="label")
    step_up_intervals = defaultdict(list)
    for email, start, end, _, phase in collect_rows(
        phases.exercise_phase_segments(spark, sample_dir)
    ):
        if phase == "stepping_up":
            step_up_intervals[email].append(range(start, end + 1))
    confusion_matrix = Counter(
        (any(reading_ms in interval for interval in step_up_intervals[email]), label)
        for email, reading_ms, label in collect_rows(
            labelled_df.select("join_email", "reading_ms", "label")
        )
    )
    tp = confusion_matrix[True, 1]
    fp = confusion_matrix[True, 0]
    fn = confusion_matrix[False, 1]
    assert tp / (tp + fp) > 0.85 and tp / (tp + fn) > 0.65


def test_phase_segments_cover_every_fused_reading_once(spark, data_dir, lake):
    times_by_email = defaultdict(list)
    covered_counts = Counter()
    for email, reading_ms in query_reference_result(
        "fusion_by_owner", data_dir, "join_email, reading_ms", "ORDER BY ALL"
    ):
        times_by_email[email].append(reading_ms)
    segments = sorted(
        collect_rows(phases.exercise_phase_segments(spark, data_dir, lake.root))
    )
    for email, start, end, reading_count, _ in segments:
        segment_times = times_by_email[email][
            covered_counts[email] : covered_counts[email] + reading_count
        ]
        assert (segment_times[0], segment_times[-1]) == (start, end)
        assert all(
            later - earlier <= phases.MAX_GAP_MS
            for earlier, later in pairwise(segment_times)
        )
        covered_counts[email] += reading_count
    assert covered_counts == {
        email: len(times) for email, times in times_by_email.items()
    }
    for previous, current in pairwise(segments):
        assert (previous[0], previous[4]) != (current[0], current[4]) or current[
            1
        ] - previous[2] > phases.MAX_GAP_MS
