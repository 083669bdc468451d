from itertools import combinations

import pytest

from ledgersift.llm.jaccard import JaccardJoin, JoinSettings
from ledgersift.llm.queries import near_duplicate_classes
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_data_folder,
    run_reference_sql,
    words,
)


def brute_force_similar_pairs(texts: list[list[str]]) -> dict[tuple[int, int], float]:
    shingles = [
        {tuple(text[i : i + 5]) for i in range(max(len(text) - 4, 1))} for text in texts
    ]
    pairs = (
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
    )
    return {
        (a, b): intersection / union
        for a, b, intersection, union in pairs
        if 100 * intersection >= 80 * union
    }


@pytest.fixture(scope="module")
def crowd() -> list[list[str]]:
    """Exact duplicates, variants on both sides of the threshold, a transitive chain, and texts that differ by one word."""
    base = words("base", 120)
    long_text = words("long", 400)
    template = words("form", 60)
    return [
        *(apply_random_edits(base, seed, 1 + seed % 5) for seed in range(70)),
        *(
            apply_random_edits(base, seed, seed % 3) + template[:25]
            for seed in range(100, 130)
        ),
        *[words("copy", 30)] * 40,
        *(long_text[start : start + 100] for start in reversed(range(0, 300, 9))),
        *([*template, f"signed{i}"] for i in range(35)),
        *([*template[:11], f"unlike{i}"] for i in range(6)),
        *([*template[20:31], f"through{i}"] for i in range(4)),
        template[20:31],
        words("edge", 9),
        words("edge", 8),
    ]


def test_near_duplicate_classes_match_reference_sql(spark, data_root, tmp_path, crowd):
    long_text = words("book", 60_000)
    texts = [*crowd, long_text, apply_random_edits(long_text, 0, 900)]
    data_dir = make_data_folder(data_root, tmp_path, [" ".join(text) for text in texts])
    assert_same_rows(
        near_duplicate_classes(spark, data_dir),
        run_reference_sql("near_duplicate_classes", data_dir),
    )


def test_finds_all_similar_pairs_with_hot_shingles_and_tiling(
    spark, crowd, small_slices, without_broadcasts
):
    expected = brute_force_similar_pairs(crowd)
    join = JaccardJoin(documents(spark, crowd), JoinSettings(tile_groups=7))
    links = {(src, dst): similarity for src, dst, similarity in join.links().collect()}
    assert links == pytest.approx({pair: expected[pair] for pair in links})

    def is_linked(a, b) -> bool:
        edge = tuple(sorted((a.representative, b.representative)))
        return edge in links or (a.representative == b.representative and a.is_clique)

    members = sorted(join.membership().collect())
    assert {
        (a.doc_id, b.doc_id) for a, b in combinations(members, 2) if is_linked(a, b)
    } == expected.keys()

    component_ids = list(range(len(crowd)))
    for a, b in expected:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    assert [
        row.component_id for row in sorted(join.classes().collect())
    ] == component_ids


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    near_duplicates = [
        apply_random_edits(words("base", 200), seed, 2) for seed in range(1_000)
    ]
    assert JaccardJoin(documents(spark, near_duplicates)).deduplicated().select(
        "doc_id"
    ).collect() == [(0,)]
    assert sum(pair_counts) < 40 * len(near_duplicates)
