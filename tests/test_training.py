"""Tests that evaluate fitted models on held-out accounts or against a NumPy reference solution."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgersift.ml import calibration
from ledgersift.ml.model_store import load_models, load_newest_model, save_model
from ledgersift.ml.scoring import with_probability
from ledgersift.plans import scoring, training
from ledgersift.sources.tabular import create_local_df
from tests.comparison import roc_auc


@pytest.fixture(scope="module")
def noisy(spark):
    return spark.range(600).selectExpr(
        "string(id) AS acct_id",
        "nullif(id % 23, 5) AS a",
        "id % 17 AS b",
        "int(id % 23 * b > pmod(hash(id), 200)) AS alert_flag",
    )


def compute_validation_auc(scores) -> float:
    validation_scores = scores[scores.subset == "valid"]
    return roc_auc(validation_scores.probability, validation_scores.alert_flag)


def compute_log_losses(scores) -> pd.Series:
    return -np.log(
        scores.probability.where(scores.alert_flag == 1, 1 - scores.probability)
    )


def test_tuning_saves_model_with_lowest_validation_loss(
    spark, bank, labelled, tmp_path
):
    scores = training.tune_risk_model(spark, bank.folder, tmp_path).toPandas()
    scores["loss"] = compute_log_losses(scores)
    np.testing.assert_allclose(
        scores.groupby(["max_leaves", "rate_pct"]).loss.transform("mean"),
        scores.valid_loss,
    )

    best = scores.sort_values(["valid_loss", "max_leaves", "rate_pct"]).iloc[0]
    assert best.is_best and scores.is_best.mean() == 0.25
    saved_settings = json.loads(
        (tmp_path / "tuned_model" / "settings.json").read_text()
    )
    assert (saved_settings["max_leaves"], saved_settings["learning_rate"]) == (
        best.max_leaves,
        best.rate_pct / 100,
    )
    rescored_df = with_probability(
        labelled, load_newest_model(spark, tmp_path / "tuned_model")
    )
    assert rescored_df.where(
        F.col("acct_id") == best.acct_id
    ).first().probability == pytest.approx(best.probability)


@pytest.mark.parametrize("max_steps", [calibration.MAX_STEPS, 20])
def test_calibration_matches_isotonic_regression(spark, tmp_path, max_steps):
    rng = np.random.default_rng(2)
    levels = rng.integers(0, 60, 900)
    labels = (rng.random(900) < levels / 90).astype(int)
    scores_df = create_local_df(
        spark,
        zip((levels / 60).tolist(), labels.tolist()),
        "probability double, alert_flag int",
    )
    calibration.save_calibration(
        calibration.fit_calibration(scores_df.repartition(4), max_steps),
        tmp_path / "map",
    )

    def positive_rate(low, high):
        return labels[(levels >= low) & (levels <= high)].mean()

    expected = {
        level
        / 60: max(
            min(positive_rate(low, high) for high in range(level, 60))
            for low in range(level + 1)
        )
        for level in range(60)
    }
    calibrated_df = calibration.calibrate(scores_df, tmp_path / "map").select(
        "probability", "calibrated"
    )
    assert dict(calibrated_df.collect()) == pytest.approx(expected)


def test_calibration_raises_when_max_steps_is_exceeded(spark):
    scores_df = create_local_df(
        spark,
        [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)],
        "probability double, alert_flag int",
    )
    with pytest.raises(ValueError, match="has 3 steps"):
        calibration.fit_calibration(scores_df, max_steps=2)


def test_calibrated_scores_are_monotonic_and_sum_to_alert_count(spark, bank):
    scores = (
        scoring.calibrate_scores(spark, bank.folder)
        .toPandas()
        .sort_values("probability")
    )
    assert scores.calibrated.is_monotonic_increasing
    assert scores.calibrated.sum() == pytest.approx(scores.alert_flag.sum())
