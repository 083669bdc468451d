"""Tests for streaming jobs.

The worst case for recovery is a stream stopping after a batch is written but before Spark commits it.
"""

import shutil

import pyarrow.parquet as pq
import pytest

from ledgersift.ml.tree_model import TreeModel
from ledgersift.plans.dataset import SCHEMAS, Dataset
from ledgersift.session import BROADCAST_ROWS_KEY
from ledgersift.sources.tabular import create_local_df
from ledgersift.streaming import landing as appending
from ledgersift.streaming.aggregates import HourlyChannelStream, RosterScoreStream
from ledgersift.streaming.landing import (
    AlertedLegStream,
    DistinctTransferStream,
    ReturnedTransferStream,
)
from ledgersift.streaming.sessions import SessionStream
from tests.comparison import assert_same_rows, run_reference_sql
from tests.samples import write_transfers_parquet, transfer

TRANSFER_BATCHES = [
    [
        transfer("a", "b", day=50, time="10:00:00"),
        transfer("b", "a", day=50, time="11:00:00", channel_type="x"),
    ],
    [
        transfer("a", "c", day=50, time="10:30:00"),
        transfer("a", "b", day=49, time="11:00:00"),
        transfer("d", "d"),
    ],
    [
        transfer("a", "b", day=50, time="10:00:00", load_day=99),
        transfer("c", "a", day=50, time="09:30:00", channel_type="y"),
        transfer("a", None, day=1, time=None),
    ],
]


def get_stream_inputs(job_class, dataset) -> list:
    inputs_by_job = {
        RosterScoreStream: [dataset.table("roster"), dataset.newest_model],
        AlertedLegStream: [dataset.table("alerts")],
    }
    return inputs_by_job.get(job_class, [])


@pytest.fixture
def small_bank(spark, data_root, tmp_path) -> Dataset:
    """Return a dataset with all transfer batches in one table, plus a roster, alerts and models."""
    write_transfers_parquet(
        tmp_path, "transfers", [row for rows in TRANSFER_BATCHES for row in rows]
    )
    for name in ("risk_models", "tree_nodes"):
        shutil.copy(data_root / "sf0.001" / f"{name}.parquet", tmp_path)
    for name, rows in {
        "roster": [("a", 0, None), ("c", 0, None)],
        "alerts": [("a", 50, 1), ("d", None, 1)],
    }.items():
        pq.write_table(
            create_local_df(spark, rows, SCHEMAS[name]).toArrow(),
            tmp_path / f"{name}.parquet",
        )
    return Dataset(spark, tmp_path)


@pytest.mark.parametrize("broadcast_rows", [10, -1])
def test_account_added_to_roster_is_scored_on_full_history(
    spark, tmp_path, configure, broadcast_rows
):
    configure(BROADCAST_ROWS_KEY, broadcast_rows)
    for i, roster_accounts in enumerate(["b", "ab"]):
        write_transfers_parquet(
            tmp_path / "landing", f"delivery{i}", TRANSFER_BATCHES[i]
        )
        roster_df = create_local_df(spark, roster_accounts, "acct string")
        job = RosterScoreStream(
            spark, tmp_path / "output", roster_df, TreeModel([], {})
        )
        query = job.start(tmp_path / "landing")
        query.awaitTermination()
    assert dict(job.result().select("acct_id", "txn_count").collect()) == {
        "a": 4,
        "b": 3,
    }
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


@pytest.mark.parametrize(
    "job", [DistinctTransferStream, SessionStream, ReturnedTransferStream]
)
def test_batch_prunes_unrelated_day_partitions(spark, tmp_path, job):
    write_transfers_parquet(
        tmp_path / "landing",
        "first",
        [transfer("a", "b", day=10), transfer("a", "b", day=50)],
    )
    job(spark, tmp_path / "output").start(tmp_path / "landing").awaitTermination()
    (unrelated_file,) = (tmp_path / "output").rglob("part=10/*.parquet")
    unrelated_file.write_text("deliberately corrupted for the test")

    write_transfers_parquet(
        tmp_path / "landing",
        "second",
        [transfer("a", "b", day=50), transfer("b", "a", day=50, time="12:10:00")],
    )
    resumed_job = job(spark, tmp_path / "output")
    resumed_job.start(tmp_path / "landing").awaitTermination()
    assert resumed_job.table.batches() == {0, 1}


def test_multi_day_session_is_extended_across_batches(spark, tmp_path):
    job = SessionStream(spark, tmp_path / "output", quiet_seconds=86_400)
    for i, days in enumerate([(1, 2), range(3, 9), (9,)]):
        write_transfers_parquet(
            tmp_path / "landing",
            f"delivery{i}",
            [transfer("a", None, day=day) for day in days],
        )
        job.start(tmp_path / "landing").awaitTermination()
    assert [row.legs for row in job.result().collect()] == [9]


def test_replay_is_idempotent(spark, tmp_path):
    write_transfers_parquet(
        tmp_path, "transfers", [row for rows in TRANSFER_BATCHES for row in rows]
    )
    job = HourlyChannelStream(spark, tmp_path / "output")
    job.replay(tmp_path / "transfers.parquet")
    assert len(job.table.batches()) > 1
    assert_same_rows(
        job.replay(tmp_path / "transfers.parquet"),
        run_reference_sql("stream_hourly_channel_totals", tmp_path),
    )


def test_late_legs_merge_sessions_across_midnight_and_only_affected_rows_are_compacted(
    spark, tmp_path, monkeypatch
):
    unrelated_rows = [transfer(f"client{i}", None, day=2) for i in range(50)]
    early_rows = [
        transfer("a", None, day=1, time="23:40:00"),
        transfer("a", None, day=2, time="00:40:00"),
    ]
    late_rows = [
        transfer("a", None, day=2, time=time)
        for time in ("00:10:00", "01:10:00", "01:40:01")
    ]
    batches = [unrelated_rows + early_rows, late_rows[:1], late_rows[1:]]
    job = SessionStream(spark, tmp_path / "output")
    for i, rows in enumerate(batches):
        write_transfers_parquet(tmp_path / "landing", f"delivery{i}", rows)
        job.start(tmp_path / "landing").awaitTermination()
    write_transfers_parquet(
        tmp_path, "transfers", unrelated_rows + early_rows + late_rows
    )

    compacted_dfs = []
    original_compact = job.table._compact
    monkeypatch.setattr(
        job.table,
        "_compact",
        lambda df, **kwargs: compacted_dfs.append(df) or original_compact(df, **kwargs),
    )
    assert_same_rows(
        job.result(), run_reference_sql("stream_account_sessions", tmp_path)
    )
    assert {row.acct_id for df in compacted_dfs for row in df.collect()} == {"a"}


def test_returned_transfers_join_only_amounts_sent_in_both_directions(
    spark, tmp_path, monkeypatch
):
    input_counts = []
    original_new_matches = appending._new_matches
    monkeypatch.setattr(
        appending,
        "_new_matches",
        lambda *args: input_counts.append(args[0].count())
        or original_new_matches(*args),
    )
    outbound_rows = [transfer("a", "b", str(amount)) for amount in range(1, 50)]
    write_transfers_parquet(
        tmp_path / "landing",
        "first",
        [*outbound_rows, transfer("b", "a", "7", time="13:00:00")],
    )
    job = ReturnedTransferStream(spark, tmp_path / "output")
    job.start(tmp_path / "landing").awaitTermination()
    assert input_counts == [2] and [row.amount for row in job.result().collect()] == [7]


def test_transfer_batch_is_shuffled_once_before_write(spark, tmp_path, monkeypatch):
    job = DistinctTransferStream(spark, tmp_path / "output")
    shuffles = []
    original_write = job.table.write

    def write_spy(df, batches, is_laid_out=False):
        shuffles.append(
            (
                df._jdf.queryExecution().executedPlan().toString().count("Exchange"),
                is_laid_out,
            )
        )
        original_write(df, batches, is_laid_out)

    monkeypatch.setattr(job.table, "write", write_spy)
    write_transfers_parquet(
        tmp_path / "landing",
        "first",
        [transfer("a", "b", day=day % 3) for day in range(9)],
    )
    job.start(tmp_path / "landing").awaitTermination()
    assert shuffles == [(1, True)]
    assert job.result().count() == len(job.result().inputFiles()) == 3
