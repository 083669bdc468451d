"""Logistic regression as an interpretable baseline for the boosted trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.numeric import sigmoid
from ledgersift.operators.features import NUMERIC_FEATURES
from ledgersift.operators.labels import LABEL_COLUMN, class_counts
from ledgersift.sources.tabular import create_local_df

L2_PENALTY = 0.005

_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so after a step this small the weights are accurate to about 12 digits.
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model with an intercept and one coefficient per standardised feature."""

    intercept: float
    coefficients: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as a column expression over standardised features."""
        return sigmoid(
            sum(
                (F.col(name) * weight for name, weight in self.coefficients.items()),
                self.intercept,
            )
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and coefficients as a DataFrame."""
        rows = [("intercept", self.intercept), *self.coefficients.items()]
        return create_local_df(spark, rows, "term string, coefficient double")


def fit_logistic(scaled_df: DataFrame, penalty: float = L2_PENALTY) -> LogisticModel:
    """Fit a logistic regression by minimising class-balanced log-loss plus ``penalty`` times the squared L2 norm.

    With so few features, Newton's method converges in under ten passes over the accounts.
    Spark ML's optimiser takes dozens, and stops before the sixth digit has converged.
    """
    counts = class_counts(scaled_df)
    if not all(counts.values()):
        raise ValueError(
            f"a logistic model needs both alerted and normal accounts, but has {counts}"
        )
    sample_weight = 0.5 / F.when(F.col(LABEL_COLUMN) == 1, counts[1]).otherwise(
        counts[0]
    )
    train_df = scaled_df.select(
        LABEL_COLUMN,
        sample_weight.alias("say"),
        F.lit(1.0).alias("intercept"),
        *NUMERIC_FEATURES,
    )

    ridge = np.diag([0.0] + [2 * penalty] * len(NUMERIC_FEATURES))
    weights = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights + step
        loss, gradient, hessian = _compute_loss_and_derivatives(train_df, trial_weights)
        loss += trial_weights @ ridge @ trial_weights / 2
        if loss > best_loss + _LOSS_TOLERANCE:
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = -np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        if np.abs(step).max() < _STEP_TOLERANCE:
            intercept, *coefficients = (weights + step).tolist()
            return LogisticModel(intercept, dict(zip(NUMERIC_FEATURES, coefficients)))
    raise RuntimeError(
        f"the logistic model did not converge in {_MAX_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    train_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute loss, gradient and Hessian in one pass over (label, sample weight, features). Tasks emit only sums."""
    dim = len(weights)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + dim + dim * dim)
        for batch in batches:
            actual, sample_weight, *feature_cols = (
                column.to_numpy() for column in batch.columns
            )
            features = np.array(feature_cols)
            margin = weights @ features
            probability = np.exp(-np.logaddexp(0.0, -margin))
            loss = sample_weight @ (np.logaddexp(0.0, margin) - actual * margin)
            gradient = features @ (sample_weight * (probability - actual))
            hessian = (
                features * (sample_weight * probability * (1 - probability))
            ) @ features.T
            sums += np.concatenate([[loss], gradient, hessian.ravel()])
        yield pa.record_batch(
            {"place": np.arange(len(sums), dtype=np.int32), "partial": sums}
        )

    sums_by_index = (
        train_df.mapInArrow(sum_partition, "place int, partial double")
        .groupBy("place")
        .sum("partial")
    )
    totals = np.array([total for _, total in sorted(sums_by_index.collect())])
    return totals[0], totals[1 : 1 + dim], totals[1 + dim :].reshape(dim, dim)
