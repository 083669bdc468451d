from random import Random

import pytest

from ledgersift.llm.mixing import (
    SourceMix,
    MixSettings,
    round_robin_weights,
    weights_by_name,
)
from ledgersift.sources.tabular import create_local_df

SOURCE_DOCS = {
    "": 40,
    "Z": 2,
    "a": 3_000,
    "b": 150,
    "empty": 3,
    "～": 400,
    "😀": 9,
    None: 700,
}


def reference_water_filling(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by iterative water-filling, capping each source at ``max_epochs`` times its size."""
    allocated: dict = {}
    while remaining := {
        source: weights[source]
        for source in sizes
        if source not in allocated and weights[source] > 0
    }:
        shares = {
            source: (budget - sum(allocated.values()))
            * weight
            / sum(remaining.values())
            for source, weight in remaining.items()
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        allocated |= capped or shares
    return dict.fromkeys(sizes, 0) | allocated


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    sources = [source for source, count in SOURCE_DOCS.items() for _ in range(count)]
    texts = [
        None if source == "empty" else "word\t" * rng.randrange(40)
        for source in sources
    ]
    return create_local_df(
        spark,
        zip(range(len(texts)), texts, sources),
        "doc_id bigint, text string, source string",
    )


def test_sources_meet_water_filling_targets(docs):
    mix = SourceMix(docs, round_robin_weights([1, 2, 3]))
    allocations = mix.takings().collect()
    rows_by_source = {
        source: [row for row in allocations if row.source == source]
        for source in SOURCE_DOCS
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {source: 1 + i % 3 for i, source in enumerate(sizes)}
    targets = reference_water_filling(sizes, weights, sum(sizes.values()), 3)
    assert len(allocations) == sum(SOURCE_DOCS.values())
    assert (
        2
        < sum(targets[source] == 3 * sizes[source] for source in sizes)
        < len(sizes) - 1
    )

    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) <= min(
            3, min(row.copies for row in rows) + 1
        )
    expected = [
        (row.doc_id, epoch) for row in allocations for epoch in range(row.copies)
    ]
    assert sorted(mix.documents().select("doc_id", "epoch").collect()) == sorted(
        expected
    )


def test_sampling_depends_on_seed_but_not_on_query_plan(docs, request):
    def collect_sample(df, seed):
        return sorted(
            SourceMix(df, weights_by_name({"a": 1}), MixSettings(0.3, seed=seed))
            .takings()
            .collect()
        )

    baseline = collect_sample(docs, 1)
    assert baseline != collect_sample(docs, 2)
    request.getfixturevalue("without_broadcasts")
    assert baseline == collect_sample(docs.repartition(5), 1)


def test_oversized_budget_is_capped_at_max_epochs(docs):
    mix = SourceMix(
        docs,
        weights_by_name({"Z": 5, None: 1, "b": -1}),
        MixSettings(budget_share=9, max_epochs=1.5),
    )
    assert all(
        row.target == (row.source in ("Z", None)) * 1.5 * row.source_size
        for row in mix.sources().collect()
    )
