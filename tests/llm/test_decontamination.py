from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgersift.llm.decontamination import LeakDetector, LeakSettings
from ledgersift.llm.queries import benchmark_leaks, read_table
from ledgersift.llm.words import TokenizedTexts, mix64
from ledgersift.sources.tabular import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    tokenize_words,
    words,
)

QUESTION = "which of the following answers is the right one".split()
BENCHMARK_ITEMS = [QUESTION + words(f"item {i}", 12 + 9 * (i // 2)) for i in range(8)]


def make_benchmark_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id bigint, text string")


def brute_force_leaks(
    texts: list[list[str]], settings: LeakSettings
) -> dict[tuple[int, int], float]:
    """Find leaks by fingerprinting every window of every text and comparing it with every benchmark item."""

    def hash_shingles(text):
        return (
            TokenizedTexts(pa.array([" ".join(text)])).hashes.ngrams(3).values.tolist()
        )

    def compute_weighted_counts(shingles):
        weights = {
            shingle: (len(items) // (item_frequency[shingle] or 1)).bit_length()
            for shingle in shingles
        }
        return Counter(
            {
                shingle: count * weights[shingle]
                for shingle, count in Counter(shingles).items()
            }
        )

    def compute_simhash_bits(counts):
        hashes = [np.array(list(counts))]
        while len(hashes) < settings.draws:
            hashes.append(mix64(hashes[-1]))
        return (
            list(counts.values())
            @ ((np.array(hashes)[:, :, None] >> np.arange(64) & 1) * 2 - 1)
            > 0
        )

    def is_within_radius(window, item):
        return (compute_simhash_bits(window) != compute_simhash_bits(item)).sum(
            axis=1
        ).min() <= settings.radius

    items = [hash_shingles(item) for item in BENCHMARK_ITEMS]
    leaks = {}
    item_frequency = Counter(shingle for item in items for shingle in set(item))
    for doc_id, text in enumerate(map(hash_shingles, texts)):
        for item_id, item in enumerate(items):
            item_counts = compute_weighted_counts(item)
            for window in (
                compute_weighted_counts(text[i : i + len(item)])
                for i in range(max(1, len(text) - len(item) + 1))
            ):
                similarity = (window & item_counts).total() / (
                    window | item_counts
                ).total()
                is_contained = (
                    window & item_counts
                ).total() / item_counts.total() >= settings.min_containment
                if (
                    similarity >= settings.min_similarity or is_contained
                ) and is_within_radius(window, item_counts):
                    leaks[doc_id, item_id] = max(
                        similarity, leaks.get((doc_id, item_id), 0)
                    )
    return leaks


@pytest.mark.parametrize(
    "settings",
    [
        LeakSettings(),
        LeakSettings(min_similarity=0.5, radius=11, draws=1, shard_shingles=100),
    ],
)
def test_index_finds_every_window_within_hamming_radius(spark, settings):
    texts = [
        words(n, n % 7)
        + apply_random_edits(BENCHMARK_ITEMS[n % 8], n, n % 5)
        + words(-n, n % 3)
        for n in range(80)
    ]
    expected = brute_force_leaks(texts, settings)
    detector = LeakDetector(
        documents(spark, texts),
        make_benchmark_df(spark, map(" ".join, BENCHMARK_ITEMS)),
        settings,
    )
    assert {
        (row.doc_id, row.item_id): row.similarity
        for row in detector.passages().collect()
    } == pytest.approx(expected)
    assert sum(similarity < 1 for similarity in expected.values()) > 15


def test_recall_is_high_just_above_similarity_threshold(spark):
    items = [words(f"long item {i}", 60) for i in range(300)]
    # Replacing three words preserves 49 of 58 shingles, giving a similarity of 0.73.
    texts = [
        [
            f"other{pos}" if pos in (10, 30, 50) else word
            for pos, word in enumerate(item)
        ]
        for item in items
    ]
    leaks = (
        LeakDetector(
            documents(spark, texts), make_benchmark_df(spark, map(" ".join, items))
        )
        .passages()
        .collect()
    )
    assert all(row.doc_id == row.item_id and row.similarity < 0.75 for row in leaks)
    assert len(leaks) >= 0.97 * len(items)


def test_flags_window_containing_most_of_an_item(spark):
    def replace_words(item: list[str], *positions: int) -> list[str]:
        return [
            f"other{pos}" if pos in positions else word for pos, word in enumerate(item)
        ]

    # The items and their corruptions are synthetic.
    items = [words(f"held item {size}", size) for size in (59, 15, 30)]
    parts = [
        items[0][:48],
        replace_words(items[1], 7),
        replace_words(items[2], 8, 20),
        items[0][:30],
    ]
    texts = [words("before", 40) + part + words("after", 40) for part in parts]
    leaks = sorted(
        LeakDetector(
            documents(spark, texts), make_benchmark_df(spark, map(" ".join, items))
        )
        .passages()
        .collect()
    )
    assert [(row.doc_id, row.item_id) for row in leaks] == [(0, 0), (1, 1), (2, 2)]
    assert [row.similarity for row in leaks] == pytest.approx(
        [46 / 68, 10 / 16, 22 / 34]
    )


def test_locates_reformatted_leaks_at_any_offset_and_ignores_boilerplate(spark):
    reformatted = ",\n“".join(BENCHMARK_ITEMS[3]).upper()
    texts = [
        f"😀 {' '.join(words(1, 50_000))} {reformatted}.",
        QUESTION * 3,
        BENCHMARK_ITEMS[0] + BENCHMARK_ITEMS[1],
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            *map(" ".join, BENCHMARK_ITEMS),
            " ".join(BENCHMARK_ITEMS[3]),
            None,
            "",
            "one",
        ],
    )
    leaks = sorted(
        LeakDetector(documents(spark, texts), benchmark_df).passages().collect()
    )
    assert [(row.doc_id, row.item_id, row.similarity) for row in leaks] == [
        (0, 3, 1),
        (2, 0, 1),
        (2, 1, 1),
    ]
    assert texts[0][leaks[0].start_char : leaks[0].end_char] == reformatted


def test_empty_benchmark_keeps_all_documents(spark):
    assert LeakDetector(
        documents(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).clean_documents().count() == len(BENCHMARK_ITEMS)


def test_detects_all_verbatim_leaks_in_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    items = [
        " ".join(tokenize_words(row.text))
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(tokenize_words(row.text))
        for row in read_table(spark, data_dir, "documents").collect()
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = benchmark_leaks(spark, data_dir).collect()
    assert len(rows) == len(texts)
    assert (
        {row.doc_id for row in rows if row.contaminated and row.similarity == 1}
        == verbatim_ids
        != set()
    )
