"""Tests that incremental loads are idempotent and independent of batch order."""

from pathlib import Path

import pytest

from ledgersift.jobs.alert_registry import AlertRegistry
from ledgersift.jobs.daily_totals import DailyTotalsStore, compute_daily_totals
from ledgersift.jobs.feature_store import FeatureStore, ScoreStore
from ledgersift.ml.scoring import score
from ledgersift.ml.tree_model import Node, TreeModel
from ledgersift.operators.features import account_features
from ledgersift.operators.ledger import legs_from_raw
from ledgersift.plans.dataset import SCHEMAS
from ledgersift.sources.tabular import create_local_df
from tests.comparison import assert_same_rows
from tests.samples import collect_by_key, create_raw_transfers_df, transfer

HIGH_AVG_AMOUNT_MODEL = TreeModel(
    ["avg_amt"],
    {
        1: {
            1: Node("avg_amt", 50.0, 0.0),
            2: Node(None, None, -1.0),
            3: Node(None, None, 1.0),
        }
    },
)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        transfer("rises", "quiet", "10", day=1),
        transfer("falls", "steady", "60", day=2, channel_type="odd"),
        transfer("rises", "newcomer", "900", day=3),
        transfer("falls", None, "1", day=1, load_day=3, channel_type="odd"),
        transfer("steady", None, "60", day=3),
    ]
    return create_raw_transfers_df(spark, rows)


def list_parquet_files(directory) -> set:
    return set(Path(directory).rglob("*.parquet"))


def test_merge_is_idempotent_and_order_independent(spark, raw, tmp_path):
    store = FeatureStore(spark, tmp_path)
    for load_days in ("3", "1", "3", "1, 2"):
        store.merge(raw.filter(f"load_day IN ({load_days})"))
    assert_same_rows(
        store.features().drop("merge_action"), account_features(legs_from_raw(raw))
    )


def test_incremental_scoring_matches_full_scoring_and_is_idempotent(
    spark, raw, tmp_path
):
    feature_store = FeatureStore(spark, tmp_path)
    score_store = ScoreStore(feature_store, HIGH_AVG_AMOUNT_MODEL)
    for batch_df in (raw.filter("load_day < 3"), raw, raw):
        feature_store.merge(batch_df)
        score_store.refresh()

    outcomes = {
        acct_id: row.outcome
        for acct_id, row in collect_by_key(score_store.changes(3)).items()
    }
    assert outcomes == {
        "rises": "raised",
        "falls": "cleared",
        "newcomer": "new",
        "steady": "same",
    }
    expected_df = score(account_features(legs_from_raw(raw)), HIGH_AVG_AMOUNT_MODEL)
    assert_same_rows(
        score_store.scores(), expected_df.select("acct_id", "probability", "label")
    )


def test_registry_upsert_handles_late_and_duplicate_alerts(spark, tmp_path):
    alerts_df = create_local_df(
        spark,
        [("a", 9, 10), (" a", 9, 20), ("a", 4, 30), ("b", None, 20)],
        SCHEMAS["alerts"],
    )
    registry = AlertRegistry(spark, tmp_path)
    for load_day in (20, 30, 10, 30):
        registry.upsert(alerts_df.filter(f"load_day = {load_day}"))
    assert sorted(registry.read().collect()) == [
        ("a", 4, 9, 2, 10, 30),
        ("b", None, None, 0, 20, 20),
    ]


def test_daily_totals_update_overwrites_only_affected_partitions(spark, raw, tmp_path):
    store = DailyTotalsStore(spark, tmp_path)
    store.update(raw.filter("load_day < 3"))
    files_before = list_parquet_files(tmp_path)

    assert store.update(raw) == [1, 3]
    assert {
        path.parent.name for path in files_before & list_parquet_files(tmp_path)
    } == {"txn_date=2"}
    assert store.update(raw) == []
    assert_same_rows(store.read().drop("written_for"), compute_daily_totals(raw))
