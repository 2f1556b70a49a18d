"""Linear regression of step trainer distance on phone acceleration."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.sensors import (
    FUSED_AXES,
    axes_in_range,
    distance_in_range,
    magnitude,
)
from stridelake.models.storage import store_model
from stridelake.operators.sizes import with_no_broadcast_hint
from stridelake.plans.derived import DerivedZones
from stridelake.plans.zones import motion_by_instant, steps_by_instant

TERMS = ("intercept", *FUSED_AXES, "magnitude")


def _sum_by_instant(readings_df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return readings_df.groupBy("instant").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )


def _compute_gram_matrix(steps_df: DataFrame, motion_df: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the terms and the distance (last row and column) over all fused rows.

    Each product has one factor from each sensor, so its sum over an instant's pairs equals the product
    of two per-sensor sums. Pre-aggregating by instant therefore avoids the many-to-many join.
    """
    terms = [F.lit(1.0), *map(F.col, FUSED_AXES), magnitude(FUSED_AXES)]
    n_terms = len(TERMS)
    term_pairs = list(combinations_with_replacement(range(n_terms), 2))
    distance = F.col("distancefromobject")
    phone_sums_df = _sum_by_instant(
        motion_by_instant(motion_df.filter(axes_in_range())),
        {f"terms_{i}_{j}": terms[i] * terms[j] for i, j in term_pairs},
    )
    trainer_sums_df = _sum_by_instant(
        steps_by_instant(steps_df.filter(distance_in_range())),
        {"readings": F.lit(1.0), "distances": distance, "squares": distance * distance},
    )
    # Term 0 is the constant 1, so `terms_0_i` is the sum of term i.
    factors = {(i, j): (f"terms_{i}_{j}", "readings") for i, j in term_pairs}
    factors |= {(i, n_terms): (f"terms_0_{i}", "distances") for i in range(n_terms)}
    factors[n_terms, n_terms] = "terms_0_0", "squares"
    products = (
        F.sum(F.col(phone_col) * F.col(trainer_col))
        for phone_col, trainer_col in factors.values()
    )
    gram = np.zeros((n_terms + 1, n_terms + 1))
    for (i, j), total in zip(
        factors,
        phone_sums_df.join(with_no_broadcast_hint(trainer_sums_df), "instant")
        .agg(*products)
        .first(),
    ):
        gram[i, j] = gram[j, i] = total or 0.0
    return gram


def fit_distance(
    steps_df: DataFrame, motion_df: DataFrame
) -> list[tuple[str, float, int, float]]:
    """Fit least squares on the valid fused rows and return (term, coefficient, row count, RMSE) for each term."""
    gram = _compute_gram_matrix(steps_df, motion_df)
    n_rows = gram[0, 0]
    if not n_rows:
        return []
    means = gram[0, 1:] / n_rows
    covariance = gram[1:, 1:] / n_rows - np.outer(means, means)
    # Give no weight to eigenvectors whose variance is within floating-point rounding error.
    eigvals, eigvecs = np.linalg.eigh(covariance[:-1, :-1])
    above_cutoff = eigvals > 1e-12 * gram.diagonal()[1:-1].max() / n_rows
    weights = eigvecs[:, above_cutoff] @ (
        eigvecs[:, above_cutoff].T @ covariance[:-1, -1] / eigvals[above_cutoff]
    )
    rmse = max(covariance[-1, -1] - weights @ covariance[:-1, -1], 0.0) ** 0.5
    coefficients = [means[-1] - weights @ means[:-1], *weights]
    return [
        (term, float(value), int(n_rows), float(rmse))
        for term, value in zip(TERMS, coefficients)
    ]


def distance_regression(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fit and store a linear model of distance, using the rows that make up the machine learning table."""
    derived = DerivedZones(spark, data_dir, lake_dir)
    model_rows = fit_distance(
        derived.step_trainer_trusted, derived.accelerometer_trusted
    )
    schema = "term string, coefficient double, training_rows bigint, rmse double"
    return store_model(derived.lake, "distance_regression", model_rows, schema)
