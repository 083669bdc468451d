"""Tests for chat formatting and windowing. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgersift.llm.chat import (
    WindowSettings,
    build_chat_windows,
    compute_conversation_digests,
    compute_round_trip_digests,
)
from ledgersift.llm.chat_template import ChatTemplate
from ledgersift.session import MIN_SLICE_ROWS_KEY
from ledgersift.sources.tabular import create_local_df
from tests.llm.corpus import make_prose
from tests.samples import collect_by_key

SCHEMA = "conv_id bigint, turn int, role string, text string"
FRAGMENTS = [
    *r"</s> <\/s> [INST] [\\/INST] <|turn|> <|text|> < /s> \ $1 😀".split(),
    "\n",
    " ok",
]


def summarise_windows(spark, turns, settings) -> list[tuple]:
    """Return (turn texts, repeated turn count, loss targets, over_budget) per window, counting one token per character."""
    turns_df = create_local_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], SCHEMA
    )
    windows_df = build_chat_windows(turns_df, settings, count_tokens=F.length)
    parsed_df = windows_df.withColumn("turns", ChatTemplate().parse(F.col("text")))
    return [
        (
            " ".join(turn.text for turn in window.turns),
            window.n_repeated_turns,
            " ".join(window.text[span.start : span.end] for span in window.loss_spans),
            window.over_budget,
        )
        for window in parsed_df.orderBy("first_turn").collect()
    ]


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    texts = ["u1", "a1", "u2", "a2", "u3", "a" * 30, "u4", "a4"]
    turns = [("system", "SY"), *zip(["user", "assistant"] * 4, texts)]
    assert summarise_windows(spark, turns, WindowSettings(budget=24, history=12)) == [
        ("SY u1 a1 u2", 0, "a1", False),
        ("SY a1 u2 a2", 3, "a2", False),
        ("SY u2 a2 u3", 3, "", False),
        (f"SY {'a' * 30}", 1, "a" * 30, True),
        ("SY u4 a4", 1, "a4", False),
    ]


def test_history_carries_across_section_boundaries(spark):
    turns = [("assistant", f"a{i}") for i in range(7)]
    assert summarise_windows(
        spark, turns, WindowSettings(budget=18, history=6, section_budgets=1)
    ) == [
        ("a0 a1 a2", 0, "a0 a1 a2", False),
        ("a2 a3 a4", 1, "a3 a4", False),
        ("a4 a5", 1, "a5", False),
        ("a5 a6", 1, "a6", False),
    ]


def test_edge_case_and_large_conversations_round_trip(spark, small_slices):
    rng = Random(0)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", "system", "</s>\ntool"]
    conversations = {
        1: [
            (0, "system", "be <s>brief"),
            *(
                (turn, rng.choice(roles), make_adversarial_text())
                for turn in range(1, 900)
            ),
        ],
        2: [
            (0, "assistant", "x"),
            *[(0, "user", "a")] * 2,
            (0, "user", "b"),
            (5, None, None),
            (None, "user", ""),
        ],
        3: [(7, "system", "alone")],
        4: [
            (0, "system", make_prose(1, 200)),
            (1, "assistant", None),
            (2, "assistant", make_prose(2, 40_000)),
        ],
        5: [(0, "assistant", "again")] * 200,
        None: [(1, "assistant", "without an id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    shuffled_df = create_local_df(
        spark, rng.sample(rows, len(rows)), SCHEMA
    ).repartition(3)
    conflicting_df = shuffled_df.withColumns(
        dict.fromkeys(["section", "tokens", "order", "_slice"], F.lit("x"))
    )
    windows_df = build_chat_windows(
        conflicting_df, WindowSettings(budget=100, history=30, section_budgets=3)
    ).persist()

    digests = collect_by_key(compute_conversation_digests(windows_df))
    assert digests.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        targets = "".join(text or "" for _, role, text in turns if role == "assistant")
        expected = (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(targets),
            sha256(targets.encode()).hexdigest(),
        )
        assert digests[conv_id][1:5] == expected

    adversarial_windows = windows_df.filter("conv_id = 1").collect()
    assert all(row.n_tokens <= 100 for row in adversarial_windows)
    assert all(
        row.text.startswith("<|turn|>system<|text|>be <\\s>brief</s>")
        for row in adversarial_windows
    )
    assert not any("[INST]" in row.text for row in adversarial_windows)
    windows_df.unpersist()


def test_slicing_long_conversations_does_not_change_windows(spark, configure):
    roles = ["system", *["user", "assistant"] * 60]
    rows = [
        (conv_id, turn, roles[turn], make_prose(turn, 150 if turn == 30 else turn % 9))
        for conv_id, turns in (
            (1, range(120)),
            (2, range(5)),
            (3, range(1, 60)),
            (None, range(40)),
        )
        for turn in turns
    ]
    turns_df = create_local_df(spark, rows, SCHEMA)
    settings = WindowSettings(budget=40, history=15, section_budgets=2)
    unsliced_df = build_chat_windows(turns_df, settings)
    windows = sorted(unsliced_df.collect(), key=str)
    digests = collect_by_key(compute_conversation_digests(unsliced_df))

    configure(MIN_SLICE_ROWS_KEY, 20)
    assert sorted(build_chat_windows(turns_df, settings).collect(), key=str) == windows
    assert collect_by_key(compute_round_trip_digests(turns_df, settings)) == digests


def test_sliced_conversation_round_trips_across_arrow_batches(spark, configure):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"😀 {make_prose(turn, 9)}")
        for turn in range(60)
    ]
    turns_df = create_local_df(spark, rows, SCHEMA)
    settings = WindowSettings(budget=40, history=15)
    expected = compute_round_trip_digests(turns_df, settings).collect()

    configure(MIN_SLICE_ROWS_KEY, 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    batched_df = compute_round_trip_digests(turns_df, settings)
    assert "MapInArrow" in batched_df._jdf.queryExecution().executedPlan().toString()
    assert batched_df.collect() == expected and expected[0].n_windows > 7


def test_typical_conversations_round_trip_in_one_shuffle(spark, data_root):
    digests_df = compute_round_trip_digests(
        spark.read.parquet(str(data_root / "sf0.001" / "conversations.parquet"))
    )
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "Python" not in plan


def test_empty_input_produces_no_windows(spark):
    assert (
        compute_conversation_digests(
            build_chat_windows(create_local_df(spark, [], SCHEMA))
        ).collect()
        == []
    )


def test_rejects_markers_that_can_be_forged_from_fragments():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(turn_start="<<turn>>")
