"""Tests that approximate and unsupervised results stay within their stated error of brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.ml import lookalikes, unsupervised
from ledgersift.operators import sketches
from ledgersift.operators.feature_stats import compute_correlations
from ledgersift.operators.features import NUMERIC_FEATURES
from ledgersift.plans import population
from tests.comparison import roc_auc


@pytest.fixture(scope="module")
def legs(bank):
    return (
        bank.legs.select("acct_id", "counterparty", "channel_type", "txn_date")
        .toArrow()
        .to_pandas()
    )


def test_counterparty_estimates(spark, bank, legs):
    estimates = (
        population.approx_counterparty_counts(spark, bank.folder)
        .toPandas()
        .set_index("acct_id")
        .sort_index()
    )
    np.testing.assert_array_equal(estimates.txn_count, legs.groupby("acct_id").size())
    exact_counts = legs.groupby("acct_id").counterparty.nunique()
    np.testing.assert_allclose(estimates.counterparty_estimate, exact_counts, rtol=0.05)


def test_active_account_estimates(spark, bank, legs):
    estimates = population.approx_active_accounts(spark, bank.folder).collect()
    assert len(estimates) == legs.groupby(["channel_type", "txn_date"]).ngroups
    legs_by_channel = dict(list(legs.groupby("channel_type")))
    for row in estimates:
        channel_legs = legs_by_channel[row.channel_type]
        for window_days, estimate in ((1, row.accounts_1d), (30, row.accounts_30d)):
            active_accounts = channel_legs.acct_id[
                channel_legs.txn_date.between(
                    row.txn_date - window_days + 1, row.txn_date
                )
            ]
            assert estimate == pytest.approx(active_accounts.nunique(), rel=0.05)


def test_percentile_estimates(spark, bank, labelled):
    features = labelled.toPandas()
    estimates = population.approx_feature_percentiles(spark, bank.folder).collect()
    assert len(estimates) == 99 * len(NUMERIC_FEATURES)
    for row in estimates:
        values = features[row.feature]
        assert (
            (values < row.estimate).mean() - 0.002
            <= row.pct / 100
            <= (values <= row.estimate).mean() + 0.002
        )


def test_heavy_hitter_estimates(spark, bank, legs):
    shares = legs.acct_id.value_counts(normalize=True)
    heavy_hitters = {
        row.acct_id
        for row in population.approx_busiest_accounts(spark, bank.folder).collect()
    }
    assert (
        set(shares.index[shares > 0.001])
        <= heavy_hitters
        <= set(shares.index[shares >= 0.0005])
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "if(id % 3 = 0, 'hub', if(id % 900 = 1, 'shop', if(id % 2100 = 2, 'kiosk', string(id))))"
    legs_df = spark.range(0, 378_000, numPartitions=5).selectExpr(
        f"{key_expr} AS acct_id"
    )
    heavy_hitters = sketches.find_heavy_hitter_accounts(legs_df).collect()
    assert {row.total_legs for row in heavy_hitters} == {378_000}
    assert {row.acct_id: row.legs_estimate for row in heavy_hitters} == pytest.approx(
        {"hub": 126_000, "shop": 420}, abs=189
    )


def test_constant_feature_has_null_correlations(labelled):
    pairs = compute_correlations(
        labelled.withColumn("min_amt", F.lit(0.1)).repartition(7)
    ).collect()
    assert len(pairs) == 120
    assert all(
        (row.correlation is None) == ("min_amt" in (row.feature_a, row.feature_b))
        for row in pairs
    )


def test_empty_input_has_no_heavy_hitters(spark):
    assert (
        sketches.find_heavy_hitter_accounts(
            spark.range(0).selectExpr("string(id) AS acct_id")
        ).collect()
        == []
    )


def test_unsupervised_anomaly_scores_detect_alerted_accounts(spark, bank):
    scores = population.unsupervised_anomaly_scores(spark, bank.folder).toPandas()
    sorted_scores = scores.sort_values(
        ["anomaly_score", "acct_id"], ascending=[False, True]
    )
    assert sorted_scores.anomaly_rank.tolist() == list(range(1, len(scores) + 1))
    assert roc_auc(scores.anomaly_score, scores.alert_flag) >= 0.65


@pytest.mark.parametrize(("normal", "matches"), [(0, 0), (3, 3), (200, 5)])
def test_nearest_neighbours_with_few_or_identical_accounts(spark, normal, matches):
    identical_df = spark.range(normal + 1).selectExpr(
        "string(id) AS acct_id",
        "int(id = 0) AS alert_flag",
        *(f"1D AS {name}" for name in NUMERIC_FEATURES),
    )
    assert [
        row.distance
        for row in lookalikes.find_nearest_normal_accounts(identical_df).collect()
    ] == [0.0] * matches
