"""Calibration of scores to observed alert rates. Training on balanced samples inflates raw probabilities."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.labels import LABEL_COLUMN
from ledgersift.sources.scratch import Staged

MAX_STEPS = 1_000_000

_STEP_SCHEMA = "low double, high double, alerts bigint, accounts bigint"


def fit_calibration(
    scores: DataFrame, max_steps: int = MAX_STEPS
) -> IsotonicRegressionModel:
    """Fit a least-squares isotonic regression from ``probability`` to ``calibrated``.

    Tied scores are aggregated first, so a very common score cannot skew a task. Spark ML gathers all
    steps in one place, so if there are more than ``max_steps``, they are first pooled within range
    partitions, which does not change the result. Raises ``ValueError`` if too many steps still remain.
    """
    counts = scores.groupBy("probability").agg(
        F.sum(LABEL_COLUMN).alias("alerts"), F.count("*").alias("accounts")
    )
    steps = Staged(
        counts.selectExpr(
            "probability AS low", "probability AS high", "alerts", "accounts"
        )
    )
    num_partitions = math.ceil(steps.count / max_steps)
    while steps.count > max_steps:
        with steps as previous:
            if not num_partitions:
                raise ValueError(
                    f"the calibration has {previous.count} steps, but at most {max_steps} are allowed"
                )
            steps = Staged(_pool_adjacent_violators(previous.rows, num_partitions))
        num_partitions = min(num_partitions // 2, math.ceil(steps.count / max_steps))

    endpoints = steps.rows.selectExpr(
        "explode(array(low, high)) AS probability",
        "alerts / accounts AS alert_rate",
        "accounts / 2 AS accounts",
    )
    estimator = IsotonicRegression(
        featuresCol="probability",
        labelCol="alert_rate",
        weightCol="accounts",
        predictionCol="calibrated",
    )
    with steps:
        return estimator.fit(endpoints)


def _pool_adjacent_violators(steps: DataFrame, num_partitions: int) -> DataFrame:
    """Merge adjacent steps within each range partition until their alert rates are strictly increasing."""
    column_names = steps.columns

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = []
        for batch in batches:
            for low, high, alerts, accounts in zip(*batch.to_pydict().values()):
                while stack and stack[-1][2] * accounts >= alerts * stack[-1][3]:
                    low, _, prev_alerts, prev_accounts = stack.pop()
                    alerts = alerts + prev_alerts
                    accounts = accounts + prev_accounts
                stack.append((low, high, alerts, accounts))
        if stack:
            yield pa.record_batch(list(map(pa.array, zip(*stack))), column_names)

    return (
        steps.repartitionByRange(num_partitions, "low")
        .sortWithinPartitions("low")
        .mapInArrow(pool_partition, _STEP_SCHEMA)
    )


def save_calibration(calibration: IsotonicRegressionModel, path: str) -> None:
    """Save the calibration model, overwriting any existing one."""
    calibration.write().overwrite().save(str(path))


def calibrate(scores: DataFrame, path: str) -> DataFrame:
    """Add a ``calibrated`` column using a saved model, which interpolates between the scores it was fitted on."""
    return IsotonicRegressionModel.load(str(path)).transform(scores)
