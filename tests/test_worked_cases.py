"""Tests of query results against hand-computed values on small synthetic inputs, and of query output files."""

import json
import math

import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from ledgersift.ml.model_store import load_threshold, save_model
from ledgersift.ml.tree_model import Node, TreeModel
from ledgersift.plans import behaviour, population, scoring
from ledgersift.plans.dataset import SCHEMAS
from ledgersift.sources.tabular import create_local_df, write_csv
from tests.samples import (
    collect_by_key,
    write_transfers_parquet,
    create_raw_transfers_df,
    transfer,
)

MAX_AMOUNT_OVER_500_MODEL = TreeModel(
    ["max_amt"],
    {
        1: {
            1: Node("max_amt", 500.0, 0.0),
            2: Node(None, None, -2.0),
            3: Node(None, None, 2.0),
        }
    },
)


def read_csv_dir(csv_dir) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part_file, dtype={"acct_id": str})
        for part_file in sorted(csv_dir.glob("*.csv"))
    )


def test_rolling_windows_use_calendar_days(spark, tmp_path):
    payee_by_day = {1: "x", 7: "y", 8: "y", 31: None}
    write_transfers_parquet(
        tmp_path,
        "transfers",
        [transfer("a", payee, str(day), day) for day, payee in payee_by_day.items()],
    )
    assert sorted(
        behaviour.rolling_account_activity(spark, tmp_path)
        .where("acct_id = 'a'")
        .collect()
    ) == [
        ("a", 1, 1, 1, 1, 1, 1, 1, 1),
        ("a", 7, 1, 2, 2, 7, 8, 8, 2),
        ("a", 8, 1, 2, 3, 8, 15, 16, 1),
        ("a", 31, 1, 1, 3, 31, 31, 46, 0),
    ]


def test_pass_through_requires_same_currency_within_one_hour(spark, tmp_path):
    amount_by_time = {
        "09:00:00": "5",
        "10:00:00": "10",
        "11:00:00": "20",
        "11:00:03": "25",
    }
    rows = [
        transfer("a", "b", amount, time=time) for time, amount in amount_by_time.items()
    ]
    other_rows = [
        transfer("c", "a", time="10:00:00"),
        transfer("a", "b", "40", time="10:30:00", currency_type="USD"),
    ]
    write_transfers_parquet(tmp_path, "transfers", rows + other_rows)
    assert collect_by_key(behaviour.pass_through_share(spark, tmp_path))["a"] == (
        "a",
        5,
        100,
        2,
        30,
        0.3,
        2_401,
    )


def test_balances_are_forward_filled_between_transfers(spark, tmp_path):
    write_transfers_parquet(
        tmp_path,
        "transfers",
        [
            transfer("a", "a", day=1),
            transfer("a", "b", "30", 3),
            transfer(None, None, day=10),
        ],
    )
    opening_balances_df = create_local_df(
        spark,
        [(1, " a", "TWD", "20"), (2, "a", "TWD", "junk")],
        SCHEMAS["opening_balances"],
    )
    opening_balances_df.write.parquet(str(tmp_path / "opening_balances.parquet"))
    assert sorted(behaviour.account_balance_profile(spark, tmp_path).collect()) == [
        ("a", "TWD", 20, -10, -10, 20, -4, 8),
        ("b", "TWD", 0, 30, 0, 30, 24, 0),
    ]


def test_feature_drift_bins_by_first_half_deciles(spark, tmp_path):
    early_rows, late_rows = (
        [transfer(f"n{n}", None, amount, day) for n in range(5)]
        for amount, day in (("1", 1), ("2", 9))
    )
    write_transfers_parquet(tmp_path, "transfers", early_rows + late_rows)
    drift = collect_by_key(population.feature_drift(spark, tmp_path))
    # All five accounts move from the lowest bin to the highest, so those bins swap smoothed shares (0.55 and 0.05).
    assert drift["avg_amt"][1:] == (5, 5, 1, 2, pytest.approx(math.log(11)))
    assert drift["txn_count"].psi == 0


@pytest.fixture(scope="module")
def history(spark):
    """Return raw transfers and alerts giving the day each flagged payer was reported."""
    amounts = {
        "caught": "900",
        "missed": "9",
        "false": "900",
        "quiet": "9",
        "known": "900",
        "distant": "900",
    }
    rows = [
        transfer(account, None, amount, day=10) for account, amount in amounts.items()
    ]
    rows += [
        transfer("missed", None, "900", day=20, load_day=35),
        transfer("missed", None, "9", day=38),
    ]
    report_days = {"known": 30, "caught": 60, "missed": 60, "distant": 61}
    alerts_df = create_local_df(
        spark,
        [(account, None, day) for account, day in report_days.items()],
        SCHEMAS["alerts"],
    )
    return create_raw_transfers_df(spark, rows), alerts_df


def test_review_queue_is_written_in_rank_order(spark, bank, tmp_path):
    queue = (
        scoring.review_queue(spark, bank.folder, tmp_path)
        .orderBy("queue_rank")
        .collect()
    )
    assert read_csv_dir(tmp_path / "review_queue").acct_id.tolist() == [
        row.acct_id for row in queue
    ]
