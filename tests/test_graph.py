from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.graph import (
    communities,
    components,
    cycles,
    funds,
    proximity,
    relays,
    similarity,
)
from ledgersift.graph import network as loops
from ledgersift.graph.network import AccountGraph
from ledgersift.graph.ring_growth import track_ring_growth
from ledgersift.operators.ledger import clean_transfers
from ledgersift.plans.network import (
    account_communities,
    attribute_alerted_funds,
    circular_flow_groups,
    relay_chains,
)
from ledgersift.sources import files
from ledgersift.sources.scratch import Checkpointed
from tests.comparison import assert_same_rows, run_reference_sql
from tests.samples import (
    create_alerts_df,
    collect_by_key,
    write_transfers_parquet,
    create_raw_transfers_df,
    transfer,
)


def write_graph_dataset(edges, data_dir) -> str:
    write_transfers_parquet(data_dir, "transfers", [transfer(*edge) for edge in edges])
    return str(data_dir)


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    staged_dfs = []
    original_staged = components.Staged
    monkeypatch.setattr(
        components, "Staged", lambda df: staged_dfs.append(df) or original_staged(df)
    )
    chain = Checkpointed(spark.range(300).selectExpr("id AS src", "id + 1 AS dst"))
    label_counts = Counter(
        row.label for row in components.label_components(chain).collect()
    )
    assert list(label_counts.values()) == [301]
    assert len(staged_dfs) < 15


def test_hops_to_alert_continues_along_chain_after_most_nodes_are_visited(spark):
    chain = ["alerted", *(f"chain{step}" for step in range(1, 9))]
    edges = [
        *pairwise(chain),
        *(("alerted", f"client{i}") for i in range(200)),
        ("far", "away"),
    ]
    graph = AccountGraph.of(
        clean_transfers(
            create_raw_transfers_df(spark, [transfer(*edge) for edge in edges])
        )
    )
    result = collect_by_key(
        proximity.hops_to_alert(graph, create_alerts_df(spark, ["alerted"]))
    )
    assert [result[account].hops for account in (*chain, "client7", "far")] == [
        *range(9),
        1,
        None,
    ]


def test_circular_groups_match_strongly_connected_components(spark, tmp_path):
    rng = np.random.default_rng(3)
    pairs = [
        (a, a // 6 * 6 + int(rng.integers(8))) for a in range(42) for _ in range(2)
    ]
    reachable = np.eye(44, dtype=bool)
    reachable[tuple(zip(*pairs))] = True
    reachable = np.linalg.matrix_power(reachable, 64)
    groups = {
        f"n{a:02d}": np.flatnonzero(row)
        for a, row in enumerate(reachable & reachable.T)
        if row.sum() > 1
    }
    assert len({group[0] for group in groups.values()}) > 3

    edges = [(f"n{a:02d}", f"n{b:02d}") for a, b in pairs] + [
        ("alone", "alone"),
        (None, "n00"),
        ("n43", None),
    ]
    result = circular_flow_groups(spark, write_graph_dataset(edges, tmp_path)).collect()
    assert sorted(result) == [
        (name, f"n{group[0]:02d}", len(group)) for name, group in groups.items()
    ]


def test_communities_match_cliques_and_report_modularity(spark, tmp_path):
    groups = [[f"{group}{member}" for member in range(6)] for group in "abcd"]
    internal_edges = [edge for group in groups for edge in combinations(group, 2)]
    edges = internal_edges * 2 + list(pairwise(["a0", "b0", "c0"]))
    result = collect_by_key(
        account_communities(
            spark,
            write_graph_dataset([*edges, ("alone", " alone"), (None, "a1")], tmp_path),
        )
    )
    community = {account: row.community_id for account, row in result.items()}
    assert community == {member: group[0] for group in groups for member in group} | {
        "alone": "alone"
    }

    degrees = Counter(community[account] for edge in edges for account in edge)
    expected = 2 * len(internal_edges) / len(edges) - sum(
        (degree / 2 / len(edges)) ** 2 for degree in degrees.values()
    )
    assert result["a0"].modularity == pytest.approx(expected)


def test_merging_adjacent_communities_does_not_improve_modularity(spark, tmp_path):
    edges = [(f"n{node}", f"n{(node + 1) % 120}") for node in range(120)]
    communities_df = account_communities(spark, write_graph_dataset(edges, tmp_path))
    community = dict(communities_df.select("acct_id", "community_id").collect())
    degrees = Counter(community[account] for edge in edges for account in edge)
    adjacent_pairs = [
        (community[a], community[b]) for a, b in edges if community[a] != community[b]
    ]
    assert adjacent_pairs and all(
        degrees[a] * degrees[b] >= 2 * len(edges) for a, b in adjacent_pairs
    )


def test_algorithms_handle_graph_without_edges(spark):
    graph = AccountGraph.of(
        clean_transfers(
            create_raw_transfers_df(spark, [transfer("a", "a"), transfer("b", None)])
        )
    )
    alerts_df = create_alerts_df(spark, ["a"])
    assert sorted(components.connected_components(graph).collect()) == [
        ("a", "a", 1),
        ("b", "b", 1),
    ]
    assert sorted(communities.find_communities(graph).collect()) == [
        ("a", "a", 1, 0.0),
        ("b", "b", 1, 0.0),
    ]
    assert sorted(proximity.hops_to_alert(graph, alerts_df).collect()) == [
        ("a", 0, "a"),
        ("b", None, None),
    ]
    assert sorted(proximity.propagate_risk(graph, alerts_df, steps=1).collect()) == [
        ("a", 1, 1.0),
        ("b", 0, 0.0),
    ]
    assert {
        row.risk
        for row in proximity.propagate_risk(
            graph, alerts_df.limit(0), steps=1
        ).collect()
    } == {0.0}
    for algorithm in (
        components.circular_groups,
        cycles.short_cycles,
        similarity.similar_pairs,
    ):
        assert algorithm(graph).collect() == []


def collect_resting_amounts(spark, rows) -> dict[str, tuple]:
    traced_df = funds.attribute_funds(
        clean_transfers(create_raw_transfers_df(spark, rows)),
        create_alerts_df(spark, ["fraud"]),
    )
    return {row.acct_id: (row.hops, row.resting_amt) for row in traced_df.collect()}


def test_fund_attribution_is_fifo_and_only_matches_later_outflows(spark):
    fifo_rows = [
        transfer("mule", "landlord", "500", day=1),
        transfer("employer", "mule", "150", day=2),
        transfer("fraud", "mule", "100", day=3),
        transfer("mule", "shop", "200", day=4, time="unreadable"),
        transfer("shop", "fraud", "160", day=5),
        transfer("mule", "abroad", "999", day=6, currency_type="USD"),
    ]
    late_inflow_rows = [
        transfer("fraud", "m", "1", 1),
        transfer("m", "store", "1000", 2),
        transfer("fraud", "m", "1000", 50),
    ]
    same_timestamp_rows = [
        transfer("fraud", "quick", "7"),
        transfer("quick", "too-soon", "7"),
    ]
    assert collect_resting_amounts(
        spark, fifo_rows + late_inflow_rows + same_timestamp_rows
    ) == {
        "mule": (1, 50),
        "shop": (2, 40),
        "fraud": (3, 10),
        "m": (1, 1000),
        "store": (2, 1),
        "quick": (1, 7),
    }


def test_fund_attribution_traces_long_low_value_chain_alongside_large_payment(spark):
    chain = ["fraud", *(f"mule{step}" for step in range(1, 106))]
    rows = [
        transfer(*edge, "0.01", day=day) for day, edge in enumerate(pairwise(chain), 1)
    ]
    forwarded = {name: (hops, 0) for hops, name in enumerate(chain) if hops}
    expected = forwarded | {"mule105": (105, 0.01), "rich": (1, 1e12)}
    assert (
        collect_resting_amounts(spark, [*rows, transfer("fraud", "rich", "1e12")])
        == expected
    )


def test_propagate_minimum_checkpoints_only_changed_rows(spark, monkeypatch):
    checkpoints = []
    original_checkpointed = loops.Checkpointed

    def checkpoint_spy(df, **metrics):
        checkpoints.append(original_checkpointed(df, **metrics))
        return checkpoints[-1]

    monkeypatch.setattr(loops, "Checkpointed", checkpoint_spy)
    star_df = spark.range(1, 2_000).selectExpr("0L AS src", "id AS dst")
    chain_df = spark.range(12).selectExpr("-id AS src", "-id - 1 AS dst")
    seed_df = spark.range(1).selectExpr("id AS node", "7 AS value")
    result = loops.propagate_minimum(star_df.union(chain_df), seed_df, F.col("value"))
    assert Counter(row.value for row in result.rows.collect()) == {7: 2_012}
    assert sum(checkpoint.count for checkpoint in checkpoints) < 3 * 2_000
    assert not [
        checkpoint for checkpoint in checkpoints if files.exists(spark, checkpoint.path)
    ]


def test_relay_chains_match_reference_with_hot_account(spark, tmp_path, small_slices):
    rng = np.random.default_rng(5)

    def random_transfer():
        endpoints = rng.permutation(["hub", f"client{rng.integers(6)}"]).tolist()
        return transfer(
            *endpoints,
            str(rng.integers(56, 81)),
            int(rng.integers(1, 9)),
            f"{rng.integers(24)}:00:00",
        )

    relay_rows = [
        transfer(f"r{day}", f"r{day + 1}", str(4096 * 0.875**day), day)
        for day in range(4)
    ]
    write_transfers_parquet(
        tmp_path,
        "transfers",
        [*(random_transfer() for _ in range(500)), *relay_rows, *relay_rows],
    )
    expected = run_reference_sql("relay_chains", tmp_path)
    assert len(expected) > 100 and expected["origin_acct"].to_pylist().count("r0") == 4
    assert_same_rows(relay_chains(spark, tmp_path), expected)


def test_ring_growth_classifies_changes_between_snapshots(spark):
    load_days = {
        "ab": 30,
        "cd": 1,
        "de": 60,
        "eb": 61,
        "xy": 5,
        ("y", "late"): 5,
        ("a", "ok"): 1,
    }
    transfers_df = clean_transfers(
        create_raw_transfers_df(
            spark, [transfer(*edge, load_day=day) for edge, day in load_days.items()]
        )
    )
    alerts_df = create_alerts_df(spark, "abcdexy").union(
        create_alerts_df(spark, ["late"], day=90)
    )
    rings_df = track_ring_growth(transfers_df, alerts_df, [30, 60, 90])
    assert sorted(rings_df.where("snapshot_day > 30 OR ring_id = 'a'").collect()) == [
        (30, "a", 2, 0, None, 2, "new"),
        (60, "a", 2, 1, "a", 0, "unchanged"),
        (60, "c", 3, 1, "c", 1, "grown"),
        (60, "x", 2, 1, "x", 0, "unchanged"),
        (90, "a", 5, 2, "c", 0, "merged"),
        (90, "late", 3, 1, "x", 1, "grown"),
    ]
    assert track_ring_growth(transfers_df, alerts_df, []).collect() == []


def test_attributed_funds_reconcile_with_alerted_account_outflows(
    spark, awkward_dir, small_slices
):
    alert_flags = (
        run_reference_sql("label_accounts", awkward_dir)
        .to_pandas()
        .set_index("acct_id")
        .alert_flag
    )
    transfers = run_reference_sql("ingest_transfers", awkward_dir).to_pandas()
    outflows = transfers[
        (transfers.from_acct.map(alert_flags) == 1)
        & (transfers.to_acct.map(alert_flags) == 0)
        & (transfers.amount > 0)
    ]

    traced = attribute_alerted_funds(spark, awkward_dir).toPandas()
    resting_totals = traced.groupby("currency_type").resting_amt.sum()
    assert resting_totals.to_dict() == pytest.approx(
        outflows.groupby("currency_type").amount.sum().to_dict()
    )
    assert traced.resting_amt.between(0, traced.received_amt * (1 + 1e-12)).all()


def test_community_detection_does_not_rejoin_edges_when_moving_nodes(
    spark, monkeypatch, without_broadcasts
):
    joined_columns = []
    original_lookup = communities.lookup

    def lookup_spy(df, *args, **kwargs):
        joined_columns.extend(df.columns)
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(communities, "lookup", lookup_spy)
    rows = [
        transfer(*edge) for group in ("abc", "xyz") for edge in combinations(group, 2)
    ]
    communities_df = communities.find_communities(
        AccountGraph.of(clean_transfers(create_raw_transfers_df(spark, rows)))
    )
    assert sorted(communities_df.collect()) == [
        (name, group[0], 3, 0.5) for group in ("abc", "xyz") for name in group
    ]
    assert "weight" not in joined_columns


def test_cell_assignment_bounds_row_replication_for_hot_account(spark):
    payments_df = spark.range(4_000).selectExpr(
        "id AS node",
        "if(id % 2 = 0, 'hub', string(id)) AS from_acct",
        "if(id % 2 = 0, string(id), 'hub') AS to_acct",
        "'TWD' AS currency_type",
        "TIMESTAMP_NTZ '2020-01-01 00:00:00' + id * INTERVAL '1' MINUTE AS txn_ts",
        "10000D + id AS amount",
    )
    regular_df, hot_df = relays._assign_cells(
        Checkpointed(payments_df), relays.MIN_FORWARDED_SHARE, 86_400_000_000
    )
    assert regular_df.count() + hot_df.count() <= 5 * 4_000


def test_relay_chains_match_reference_when_cells_span_arrow_batches(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = np.random.default_rng(8)

    def random_transfer():
        amount = rng.choice(["49", "56", "57", "63", "64", "65"])
        day = int(rng.integers(-3, 3))
        return transfer(
            *rng.permutation(list("abcd"))[:2].tolist(),
            amount,
            day,
            f"{rng.integers(4) * 6}:00:00",
        )

    write_transfers_parquet(
        tmp_path, "transfers", [random_transfer() for _ in range(400)]
    )
    expected = run_reference_sql("relay_chains", tmp_path)
    assert len(expected) > 20
    assert_same_rows(relay_chains(spark, tmp_path), expected)


def test_fund_attribution_does_not_materialize_legs_of_regular_accounts(
    spark, monkeypatch
):
    input_counts = []
    original_running_totals = funds.running_totals

    def running_totals_spy(df, *args, **kwargs):
        input_counts.append(df.count())
        return original_running_totals(df, *args, **kwargs)

    monkeypatch.setattr(funds, "running_totals", running_totals_spy)
    unrelated_rows = [transfer(f"payer{i}", f"payee{i}") for i in range(100)]
    traced_rows = [
        transfer("fraud", "mule", "10", 1),
        transfer("mule", "b", "8", 2),
        transfer("mule", "a", "7", 2),
    ]
    assert collect_resting_amounts(spark, unrelated_rows + traced_rows) == {
        "mule": (1, 0),
        "a": (2, 7),
        "b": (2, 3),
    }
    assert max(input_counts) <= len(traced_rows)


def test_risk_propagation_checkpoints_only_reached_accounts(spark, monkeypatch):
    checkpoints = []
    original_checkpointed = proximity.Checkpointed

    def checkpoint_spy(df, **metrics):
        checkpoints.append(original_checkpointed(df, **metrics))
        return checkpoints[-1]

    monkeypatch.setattr(proximity, "Checkpointed", checkpoint_spy)
    rows = [transfer("a", "b"), *(transfer("shop", f"client{i}") for i in range(97))]
    graph = AccountGraph.of(clean_transfers(create_raw_transfers_df(spark, rows)))
    risk_df = proximity.propagate_risk(
        graph, create_alerts_df(spark, ["a"]), steps=2
    ).where("risk > 0")
    assert {row.acct_id: row.risk for row in risk_df.collect()} == pytest.approx(
        {"a": 0.8725, "b": 0.1275}
    )
    assert sum(checkpoint.count for checkpoint in checkpoints) < 2 * 100


def test_similarity_prunes_most_pairs_sharing_one_rare_counterparty(spark, monkeypatch):
    candidates = []
    original_candidates = similarity._candidates
    monkeypatch.setattr(
        similarity,
        "_candidates",
        lambda *args: candidates.append(original_candidates(*args)) or candidates[-1],
    )
    grid_edges = [
        (f"p{x}-{y}", f"line{k}-{(y + k * x) % 7}")
        for x in range(7)
        for y in range(7)
        for k in range(7)
    ]
    similar_edges = [(account, shop) for account in "ab" for shop in "xyz"]
    graph = AccountGraph.of(
        clean_transfers(
            create_raw_transfers_df(
                spark, [transfer(*edge) for edge in grid_edges + similar_edges]
            )
        )
    )
    assert similarity.similar_pairs(graph).collect() == [("a", "b", 3, 1.0)]
    assert candidates[0].count < 10
