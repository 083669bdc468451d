import pytest

from ledgersift.ml import metrics
from ledgersift.sources.tabular import create_local_df


def scores(spark, rows):
    return create_local_df(spark, rows, "probability double, alert_flag int")


def test_best_threshold_breaks_ties_by_lowest_value(spark):
    best = metrics.best_threshold(
        scores(spark, [(0.9, 1), (0.6, 1), (0.3, 0), (0.1, 0)])
    ).first()
    assert (best.best_threshold, best.f1) == (0.35, 1.0)


def test_best_threshold_falls_back_to_default_without_true_positives(spark):
    best = metrics.best_threshold(scores(spark, [(0.05, 1), (0.2, 0)])).first()
    assert (best.best_threshold, best.f1, best.tn) == (0.5, 0.0, 1)


def test_classification_metrics_match_confusion_matrix(spark):
    rows = [(0.0, 0)] * 192 + [(1.0, 0)] * 9 + [(0.0, 1)] * 13 + [(1.0, 1)] * 188
    best = metrics.best_threshold(scores(spark, rows)).first()
    assert (best.tn, best.fp, best.fn, best.tp) == (192, 9, 13, 188)
    rates = (best.precision, best.recall, best.f1, best.accuracy)
    assert rates == pytest.approx((0.9543, 0.9353, 0.9447, 0.9453), abs=1e-4)


def test_ranking_metrics_are_null_without_positive_labels(spark):
    result = metrics.compute_score_metrics(scores(spark, [(1.0, 0), (0.0, 0)])).first()
    assert (result.roc_auc, result.average_precision, result.brier) == (None, None, 0.5)


def test_early_stopping_ignores_improvements_after_patience_is_exhausted(spark):
    losses = [
        (1, 10 * step, loss)
        for step, loss in enumerate([0.6, 0.7, 0.4, 0.4, 0.5, 0.1], 1)
    ]
    curve_df = create_local_df(
        spark, losses, "model_id int, tree_no int, log_loss double"
    )
    result = sorted(metrics.mark_early_stop(curve_df, patience=2).collect())
    assert [row.is_reached for row in result] == [True] * 5 + [False]
    assert [row.tree_no for row in result if row.is_best] == [30]
