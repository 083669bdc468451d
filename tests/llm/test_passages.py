from random import Random

import pyarrow as pa
import pytest

from ledgersift.llm.chaining import align_chain
from ledgersift.llm.passages import remove_repeated_passages, find_repeated_passages
from ledgersift.llm.queries import deduplicated_passages, read_table
from ledgersift.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    tokenize_words,
    words,
)
from tests.samples import collect_by_key


def brute_force_exact_repeats(texts: list[list[str]]) -> set[tuple[int, int]]:
    """Return (doc_id, position) for every word in a 50-gram that also occurs in an earlier document."""
    first_doc_by_ngram: dict[tuple, int] = {}
    return {
        (doc_id, pos)
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - 49)
        if first_doc_by_ngram.setdefault(tuple(text[start : start + 50]), doc_id)
        != doc_id
        for pos in range(start, start + 50)
    }


def brute_force_aligned_repeats(texts: list[list[str]], doc_id: int) -> set[int]:
    """Return the word positions in a document's repeated passages, aligning from every 6-gram shared with an earlier one."""
    copy = texts[doc_id]
    return {
        pos
        for source in texts[:doc_id]
        for y in range(len(source) - 5)
        for x in range(len(copy) - 5)
        if copy[x] == source[y] and copy[x : x + 6] == source[y : y + 6]
        for alignment in align_chain([(x, y, 6)], copy, source, 5, 24)
        if alignment.end - alignment.start >= 50
        for pos in range(alignment.start, alignment.end)
    }


def replace_every_nth_word(step: int, text: list[str], prefix: str = "x") -> list[str]:
    """Corrupt a text by replacing every ``step``-th word with a synthetic placeholder."""
    return [
        f"{prefix}{pos}" if pos % step == step - 1 else word
        for pos, word in enumerate(text)
    ]


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def patchwork() -> list[list[str]]:
    """Texts sliced from one word pool, so earlier texts contain fragments of passages that later ones share in full."""
    rng = Random(0)
    pool = words("pool", 400)
    boilerplate = words("notice", 50)
    fragments = [pool[start : start + 45] for start in range(0, 400, 15)]
    spans = [(rng.randrange(340), rng.randrange(40, 60)) for _ in range(120)]
    padded_excerpts = [
        words(n, 30) + pool[start : start + size] + words(-n - 1, 30)
        for n, (start, size) in enumerate(spans)
    ]
    periodic = [
        ["la"] * 70,
        ["la"] * 300,
        *(words(f"intro {n}", n) + ["ha", "ho"] * (25 + 7 * n) for n in range(20)),
    ]
    return [
        *fragments,
        *padded_excerpts,
        *(words(f"own {n}", n) + boilerplate for n in range(40)),
        *periodic,
    ]


def test_covers_all_exact_repeats_without_false_positives(spark, patchwork, request):
    passages = find_repeated_passages(documents(spark, patchwork)).collect()
    covered = {
        (row.doc_id, pos)
        for row in passages
        for pos in range(row.start_word, row.end_word)
    }
    assert covered >= brute_force_exact_repeats(patchwork)
    for row in passages:
        copy = patchwork[row.doc_id][row.start_word : row.end_word]
        source = patchwork[row.source_id][row.source_start_word : row.source_end_word]
        assert row.source_id < row.doc_id and len(copy) >= 50
        assert edit_distance(copy, source) <= row.edits < (len(copy) + len(source)) / 10

    request.getfixturevalue("small_slices")
    request.getfixturevalue("without_broadcasts")
    assert sorted(
        find_repeated_passages(documents(spark, patchwork)).collect()
    ) == sorted(passages)


def test_finds_edited_copies_when_source_fragments_occur_earlier(
    spark, patchwork, request
):
    source = words("quoted", 180)
    quotes = [
        source[start : start + 45] + words(f"quote {start} {n}", 9 * n)
        for n in range(8)
        for start in range(0, 150, 15)
    ]
    copies = [
        replace_every_nth_word(25, source),
        replace_every_nth_word(18, source, "y"),
        apply_random_edits(source, 1, 9),
    ]
    texts = [*patchwork, *quotes, source, *copies]
    passages = find_repeated_passages(documents(spark, texts)).collect()
    for doc_id in range(len(texts) - len(copies), len(texts)):
        covered = {
            pos
            for row in passages
            if row.doc_id == doc_id
            for pos in range(row.start_word, row.end_word)
        }
        assert (
            covered == brute_force_aligned_repeats(texts, doc_id) and len(covered) > 160
        )

    request.getfixturevalue("small_slices")
    request.getfixturevalue("without_broadcasts")
    assert sorted(find_repeated_passages(documents(spark, texts)).collect()) == sorted(
        passages
    )


def test_finds_heavily_edited_passage_from_one_shared_seed(spark):
    def compute_minimizers(text: list[str]) -> set[int]:
        kmers = TokenizedTexts(pa.array([" ".join(text)])).hashes.ngrams(6).values
        return {kmers[i : i + 8].min() for i in range(len(kmers) - 7)}

    sources = [words(f"short {i}", 60) for i in range(100)]
    copies = [replace_every_nth_word(7, source) for source in sources]
    shared_seed_counts = [
        len(compute_minimizers(source) & compute_minimizers(copy))
        for source, copy in zip(sources, copies)
    ]
    passages = find_repeated_passages(documents(spark, sources + copies)).collect()
    assert shared_seed_counts.count(1) > 10
    actual = sorted(
        (row.source_id, row.doc_id, row.start_word, row.end_word) for row in passages
    )
    assert actual == [
        (source_id, 100 + source_id, 0, 55)
        for source_id, count in enumerate(shared_seed_counts)
        if count
    ]


def test_keeps_only_first_occurrence_of_edited_passage(spark):
    passage = words("passage", 150)
    other_passage = words("other", 60)
    long_text = words("book", 40_000)
    edited_passage = [
        f"x{pos}" if pos % 25 == 12 else word for pos, word in enumerate(passage)
    ]
    filler = " ".join(words("between", 40))
    texts = [
        passage + other_passage,
        f"😀 Intro: {', '.join(edited_passage).upper()}. Outro!",
        f"{' '.join(passage)} {filler} {' '.join(other_passage)}",
        passage[:49],
        long_text,
        long_text[:20]
        + apply_random_edits(long_text[20:-20], 0, 300)
        + long_text[-20:],
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts)
    before = collect_by_key(docs)
    after = collect_by_key(remove_repeated_passages(docs, find_repeated_passages(docs)))
    changed = {
        doc_id: row.text
        for doc_id, row in after.items()
        if row.text != before[doc_id].text
    }
    assert changed == {1: "😀 Intro: Outro!", 2: f"{filler} ", 5: ""}
    assert [after[doc_id].removed_words for doc_id in range(4)] == [0, 150, 210, 0]
    assert {doc_id for doc_id, row in after.items() if row.has_repeat} == {
        0,
        1,
        2,
        4,
        5,
    }


def test_menu_separators_count_towards_passage_length(spark):
    pipe_menu = " | ".join(words(1, 26))
    bullet_menu = " • ".join(words(2, 26))
    short_menu = " | ".join(words(3, 25))
    docs = documents(
        spark,
        [
            pipe_menu,
            f"before {pipe_menu} after",
            bullet_menu,
            bullet_menu,
            short_menu,
            short_menu,
        ],
    )
    after = sorted(
        remove_repeated_passages(docs, find_repeated_passages(docs)).collect()
    )
    assert [row.text for row in after] == [
        pipe_menu,
        "before after",
        bullet_menu,
        "",
        short_menu,
        short_menu,
    ]
    assert [row.removed_words for row in after] == [0, 51, 0, 51, 0, 0]


def test_removes_all_exact_repeats_from_sample_data(spark, data_root):
    def find_exact_repeats(docs):
        return brute_force_exact_repeats(
            [tokenize_words(row.text) for row in docs.orderBy("doc_id").collect()]
        )

    assert find_exact_repeats(read_table(spark, data_root / "sf0.001", "documents"))
    assert not find_exact_repeats(deduplicated_passages(spark, data_root / "sf0.001"))
