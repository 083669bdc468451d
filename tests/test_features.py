from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgersift.operators.features import (
    NUMERIC_FEATURES,
    account_features,
    features_from_partial_totals,
    partial_totals,
)
from ledgersift.operators.ledger import legs_from_raw
from tests.comparison import assert_same_rows
from tests.samples import collect_by_key, create_raw_transfers_df, transfer

EXAMPLE_TRANSFERS = [
    transfer("a", "b", "100", 1, "23:00:00"),
    transfer("b", "a", "50", 2, "01:00:00", to_acct_type="UNK", channel_type="UNK"),
    transfer("a", "a", "30", 3, "06:00:00", currency_type="USD", channel_type="02"),
    transfer("c", "d", "oops", 5, "bad", to_acct_type=None, channel_type=None),
    transfer("e", None, "10", 0, "22:00:00", channel_type="-1"),
]

ACCOUNT_ID_STRATEGY = st.sampled_from(["a", " a", "A", "b", "c", "", None])
TRANSFER_STRATEGY = st.builds(
    transfer,
    ACCOUNT_ID_STRATEGY,
    ACCOUNT_ID_STRATEGY,
    st.sampled_from(["0", "-3", "12.5", "1e6", "x"]),
    st.integers(1, 4),
    st.sampled_from(["01:00:00", "25:00:00", ""]),
    channel_type=st.sampled_from(["01", "08", "09", "unk", None]),
)


def test_account_features_match_expected_values(spark):
    features = collect_by_key(
        account_features(
            legs_from_raw(create_raw_transfers_df(spark, EXAMPLE_TRANSFERS))
        )
    )
    expected = {
        "a": [
            4,
            210,
            52.5,
            100,
            30,
            33.040379,
            2,
            2,
            0.5,
            0.5,
            1.904762,
            0.629340,
            3,
            0.25,
            0.25,
        ],
        "b": [
            2,
            150,
            75,
            100,
            50,
            35.355339,
            1,
            2,
            1,
            0,
            1.333333,
            0.471404,
            2,
            0.5,
            0.5,
        ],
        "c": [1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 1],
        "d": [1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 1],
        "e": [1, 10, 10, 10, 10, 0, 1, 1, 1, 0, 0.999999, 0, 1, 1, 0],
    }
    assert features.keys() == expected.keys()
    for account, expected_values in expected.items():
        assert [features[account][name] for name in NUMERIC_FEATURES] == pytest.approx(
            expected_values, abs=1e-6
        )
    assert (features["a"].first_txn, features["a"].last_txn) == (
        datetime(2020, 1, 2, 23),
        datetime(2020, 1, 4, 6),
    )
    assert features["c"].first_txn is None


def test_legacy_option_sets_self_ratio_to_zero(spark):
    features_df = account_features(
        legs_from_raw(create_raw_transfers_df(spark, EXAMPLE_TRANSFERS)),
        legacy_self_ratio=True,
    )
    assert {row.self_txn_ratio for row in features_df.collect()} == {0.0}


@given(st.lists(TRANSFER_STRATEGY, min_size=30, max_size=60))
def test_merged_partial_aggregates_match_full_recompute(spark, rows):
    legs_df = legs_from_raw(create_raw_transfers_df(spark, rows))
    expected = account_features(legs_df).toArrow()
    merged_df = features_from_partial_totals(partial_totals(legs_df, by=["txn_date"]))
    assert_same_rows(merged_df.select(expected.column_names), expected)

    account_ids = [row[column] for row in rows for column in ("from_acct", "to_acct")]
    assert sum(expected["txn_count"].to_pylist()) == sum(map(bool, account_ids))


def test_merged_stddev_is_numerically_stable_for_large_amounts(spark):
    rows = [transfer("a", None, f"100000000{day}", day) for day in (1, 2, 3)]
    totals_df = partial_totals(
        legs_from_raw(create_raw_transfers_df(spark, rows)), by=["txn_date"]
    )
    assert features_from_partial_totals(totals_df).first().std_amt == pytest.approx(1.0)


def test_feature_plan_has_single_pruned_scan_and_no_joins_or_python_udfs(bank, capsys):
    bank.features.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1
    assert not [
        term for term in ("Join", "Python", "memo", "currency_type") if term in plan
    ]
