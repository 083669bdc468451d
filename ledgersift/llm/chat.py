"""Split conversations into token-budgeted training windows using only Spark SQL functions.

Prefix sums give each turn its token and character offsets within its conversation. Turns are then
grouped into sections a few token budgets long, so a conversation of any length can be distributed
across tasks, and each section is greedily split into windows.

The text of a regular conversation is shuffled once, and all of these steps reuse that partitioning.
Only conversations too long for one task incur the cost of splitting. Both paths produce the same windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgersift.llm.chat_template import ChatTemplate
from ledgersift.llm.columns import let, null_to_empty
from ledgersift.llm.tables import materialize
from ledgersift.operators.joins import lookup, union_all
from ledgersift.operators.ordered import TotalSpec, running_totals, window_totals
from ledgersift.session import MIN_SLICE_ROWS_KEY, get_setting

SYSTEM, ASSISTANT = "system", "assistant"

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging bytes.
_TOKEN_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"

# Three template markers plus the role.
_TURN_OVERHEAD_TOKENS = 4

# Conversations with more text than this are split across tasks, regardless of turn count.
_MAX_UNSPLIT_BYTES = 16 << 20

_WINDOW_SORT_COLUMNS = ("first_turn", "turns", "loss")

_PREFIX_SUMS = {
    "number": TotalSpec("one"),
    "token_end": TotalSpec("tokens"),
    "char_end": TotalSpec("chars"),
    "all_tokens": TotalSpec("tokens", "group"),
}


def count_pieces(text: Column) -> Column:
    """Estimate the token count by counting words, numbers and runs of punctuation or whitespace."""
    return F.regexp_count(text, F.lit(_TOKEN_PATTERN))


@dataclass(frozen=True)
class WindowSettings:
    """Token limits for chat windows.

    A window has at most ``budget`` tokens, of which at most ``history`` overlap with earlier turns.
    A new window also starts at each section boundary, every ``section_budgets * budget`` tokens.
    """

    budget: int = 1024
    history: int = 256
    section_budgets: int = 16

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.budget or self.section_budgets < 1:
            raise ValueError(
                "the history must be smaller than the budget, and a section hold at least one budget"
            )


def build_chat_windows(
    conversations: DataFrame,
    settings: WindowSettings = WindowSettings(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = count_pieces,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of complete turns.

    Each turn is new in exactly one window. A window's new turns are preceded by the conversation's
    leading system turn, if any, and by as many recent turns as the history and budget limits allow.

    The output columns are ``conv_id``, ``first_turn`` (index of the first new turn), ``text``, ``n_tokens``,
    ``n_repeated_turns``, ``over_budget`` and ``loss_spans`` (``start`` and ``end`` code point offsets of
    each new assistant turn's text). Repeated turns are masked, so each response is trained on once.

    An oversized turn is never truncated: it gets its own window, flagged ``over_budget``. A null role
    or text is treated as empty, and a null ``turn`` sorts last. Rows with a duplicate ``turn`` are all
    kept, ordered by role and text (by hash for long texts with a common prefix). Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces no windows.
    """
    return union_all(
        [
            _build_windows(offsets_df, settings)
            for offsets_df in _compute_turn_offsets(
                conversations, template, count_tokens
            )
        ]
    )


def compute_round_trip_digests(
    conversations: DataFrame,
    settings: WindowSettings = WindowSettings(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = count_pieces,
) -> DataFrame:
    """Build chat windows and compute their digests, without reshuffling unsplit conversations.

    Equivalent to applying ``compute_conversation_digests`` to the output of ``build_chat_windows``.
    """
    offset_dfs = _compute_turn_offsets(conversations, template, count_tokens)
    return _compute_digests(
        [_build_windows(offsets_df, settings) for offsets_df in offset_dfs], template
    )


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse windows into digests used to verify that formatting did not drop, duplicate or inject content.

    For each conversation, return the turn count and the SHA-256 of the roles and texts (each followed
    by a newline), the length and SHA-256 of all text under the loss mask, and the total window length.
    SHA-256 cannot be merged from partial results and Spark SQL cannot update it incrementally, so the
    sorted windows of a long conversation stream through one Python task, one batch at a time.
    """
    return _compute_digests(_split_by_length(windows), template)


def _compute_digests(window_dfs: list[DataFrame], template: ChatTemplate) -> DataFrame:
    """Compute digests by aggregation for regular conversations and by streaming for any long ones."""
    digest_fns = (_compute_aggregated_digests, _compute_streaming_digests)
    return union_all(
        [
            digest_fn(_parse_windows(windows, template))
            for digest_fn, windows in zip(digest_fns, window_dfs)
        ]
    )


def _parse_windows(windows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Extract each window's new ``turns``, the text under its ``loss`` mask, and its length."""
    text = F.col("text")
    new_turns = F.filter(
        template.parse(text), lambda _, i: i >= F.col("n_repeated_turns")
    )
    targets = F.transform(
        "loss_spans",
        lambda span: text.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return windows.select(
        "conv_id",
        "first_turn",
        F.transform(
            new_turns,
            lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
        ).alias("turns"),
        F.array_join(
            F.transform(targets, lambda target: template.unescape(target)), ""
        ).alias("loss"),
        F.length(text).alias("chars"),
    )


def _compute_streaming_digests(read: DataFrame) -> DataFrame:
    schema = _compute_aggregated_digests(read).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, windows in groupby(rows, itemgetter("conv_id")):
            turns_hash, loss_hash = sha256(), sha256()
            n_turns = loss_chars = formatted_chars = n_windows = 0
            for window in windows:
                turns_hash.update("".join(window["turns"]).encode())
                loss_hash.update(window["loss"].encode())
                n_turns += len(window["turns"])
                loss_chars += len(window["loss"])
                formatted_chars += window["chars"]
                n_windows += 1
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
                n_windows,
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(arrow_schema.names, values))], arrow_schema
            )

    return (
        read.repartition("conv_id")
        .sortWithinPartitions("conv_id", *_WINDOW_SORT_COLUMNS)
        .mapInArrow(digest_partition, schema)
    )


def _compute_aggregated_digests(read: DataFrame) -> DataFrame:
    grouped_df = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*_WINDOW_SORT_COLUMNS))).alias("read"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = F.flatten("read.turns")
    loss_text = F.array_join("read.loss", "")
    return grouped_df.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("read").cast("long").alias("n_windows"),
    )


def _compute_turn_offsets(
    df: DataFrame, template: ChatTemplate, count_tokens: Callable[[Column], Column]
) -> list[DataFrame]:
    """Return rendered turns with prefix sums: one DataFrame for regular conversations, then one for any long ones."""
    turns_df = df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )

    def add_regular_offsets(regular_df: DataFrame) -> DataFrame:
        # Render after the shuffle so that markers, sort keys and counts are not shuffled.
        rendered_df = _render_turns(
            regular_df.select(*turns_df.columns).repartition("conv_id"),
            template,
            count_tokens,
        )
        return rendered_df.withColumns(
            window_totals(_PREFIX_SUMS, Window.partitionBy("conv_id").orderBy("order"))
        )

    def add_long_offsets(long_df: DataFrame) -> DataFrame:
        # The ID only breaks ties between identical rows, so it does not affect the result.
        rendered_df = _render_turns(long_df, template, count_tokens).withColumn(
            "copy", F.monotonically_increasing_id()
        )
        return running_totals(
            rendered_df, ["conversation"], ["order", "copy"], **_PREFIX_SUMS
        )

    return [
        add_offsets(subset_df)
        for add_offsets, subset_df in zip(
            (add_regular_offsets, add_long_offsets), _split_by_length(turns_df)
        )
    ]


def _split_by_length(df: DataFrame) -> list[DataFrame]:
    """Split rows into regular and long conversations, adding a non-null ``conversation`` key.

    If there are no long conversations, return only the unchanged input.
    """
    keyed_df = df.withColumn(
        "conversation",
        null_to_empty(F.concat(F.lit("="), F.col("conv_id").cast("string"))),
    )
    has_many_rows = F.count("*") > get_setting(df.sparkSession, MIN_SLICE_ROWS_KEY)
    is_long = has_many_rows | (F.sum(F.octet_length("text")) > _MAX_UNSPLIT_BYTES)
    long_ids = materialize(
        keyed_df.groupBy("conversation")
        .agg(is_long.alias("is_long"))
        .where("is_long")
        .drop("is_long")
    )
    if not long_ids.count:
        long_ids.discard()
        return [df]
    return [
        lookup(keyed_df, long_ids.rows, "conversation", how, size=long_ids.count)
        for how in ("anti", "semi")
    ]


def _render_turns(
    turns_df: DataFrame,
    template: ChatTemplate,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Replace each text with its rendered turn, token and character counts, and an ``order`` sort key."""
    role, text = F.col("role"), F.col("text")
    rendered_df = turns_df.withColumns(
        {
            "order": F.struct(
                F.isnull("turn"),
                "turn",
                role,
                F.left(text, F.lit(64)),
                F.xxhash64(text),
            ),
            "rendered": template.render(role, text),
            "header_chars": F.length(template.header(role)),
            "text_chars": F.length(template.escape(text)),
            "tokens": (
                count_tokens(template.escape(text)) + _TURN_OVERHEAD_TOKENS
            ).cast("long"),
        }
    )
    return rendered_df.withColumns(
        {"chars": F.length("rendered"), "one": F.lit(1)}
    ).drop("turn", "text")


def _build_windows(offsets_df: DataFrame, settings: WindowSettings) -> DataFrame:
    turns = F.col("turns")
    system_turn = F.col("system")
    windows = let(
        _compute_window_starts(
            turns,
            settings.budget - F.coalesce(system_turn["tokens"], F.lit(0)),
            settings.history,
        ),
        lambda starts: F.transform(
            starts,
            lambda start, i: _format_window(
                turns, system_turn, start, F.get(starts, i + 1)
            ),
        ),
    )
    windows_df = _build_sections(offsets_df, settings).select(
        "conv_id", F.inline(windows)
    )
    return windows_df.withColumn("over_budget", F.col("n_tokens") > settings.budget)


def _build_sections(offsets_df: DataFrame, settings: WindowSettings) -> DataFrame:
    """Collect each section's ``turns``, preceded by the history it may repeat, and the conversation's ``system`` turn."""
    section_tokens = settings.budget * settings.section_budgets
    token_start = F.col("token_end") - F.col("tokens")
    own_section = F.floor(token_start / section_tokens)
    last_overlap_section = F.floor((token_start + settings.history) / section_tokens)
    is_system = (F.col("number") == 1) & (F.col("role") == SYSTEM)
    turn = F.struct(
        token_start.alias("token_start"),
        "token_end",
        (F.col("char_end") - F.col("chars")).alias("char_start"),
        "header_chars",
        "text_chars",
        "number",
        "rendered",
        is_system.alias("is_system"),
        (F.col("role") == ASSISTANT).alias("is_target"),
        (F.col("section") == own_section).alias("is_own"),
    )
    # Replicate the system turn to every section to avoid a join on the conversation.
    last_section = F.when(
        is_system, F.floor(F.col("all_tokens") / section_tokens)
    ).otherwise(last_overlap_section)
    return (
        offsets_df.withColumn(
            "section", F.explode(F.sequence(own_section, last_section))
        )
        .groupBy("conv_id", "section")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("section") <= last_overlap_section, turn))
            ).alias("turns"),
            F.first(
                F.when(is_system, F.struct("rendered", "tokens")), ignorenulls=True
            ).alias("system"),
        )
    )


def _compute_window_starts(
    turns: Column, available_tokens: Column, max_history_tokens: int
) -> Column:
    """Return the token offsets at which each window's repeated turns (``held``) and ``new`` turns start."""

    def add_turn(window_starts: Column, turn: Column) -> Column:
        start = turn["token_start"]
        end = turn["token_end"]
        min_history_start = F.least(
            start, F.greatest(start - max_history_tokens, end - available_tokens)
        )
        candidate_turns = F.filter(
            turns,
            lambda other: (other["token_start"] >= min_history_start)
            & ~other["is_system"],
        )
        history_start = F.when(turn["is_system"], end).otherwise(
            F.get(candidate_turns, 0)["token_start"]
        )
        fits_in_window = (
            end - F.try_element_at(window_starts, F.lit(-1))["held"] <= available_tokens
        )
        with_new_window = F.array_append(
            window_starts, F.struct(history_start.alias("held"), start.alias("new"))
        )
        return F.when(~turn["is_own"] | fits_in_window, window_starts).otherwise(
            with_new_window
        )

    return F.aggregate(
        turns, F.array().cast("array<struct<held: bigint, new: bigint>>"), add_turn
    )


def _format_window(
    turns: Column, system_turn: Column, window_start: Column, next_start: Column
) -> Column:
    """Format the window from ``window_start`` to ``next_start``, which is null at the end of a section."""
    system_prompt = null_to_empty(system_turn["rendered"])
    is_first = window_start["new"] == 0

    def is_in_window(turn: Column) -> Column:
        is_before_next = next_start.isNull() | (turn["token_start"] < next_start["new"])
        return (turn["token_start"] >= window_start["held"]) & is_before_next

    def build_window(window_turns: Column) -> Column:
        def compute_loss_span(turn: Column) -> Column:
            start = (
                F.length(system_prompt)
                + turn["char_start"]
                - window_turns[0]["char_start"]
                + turn["header_chars"]
            )
            return F.struct(
                start.cast("int").alias("start"),
                (start + turn["text_chars"]).cast("int").alias("end"),
            )

        new_turns = F.filter(
            window_turns, lambda turn: turn["token_start"] >= window_start["new"]
        )
        turn_tokens = F.coalesce(
            F.array_max(window_turns["token_end"]) - window_start["held"], F.lit(0)
        )
        return F.struct(
            F.when(is_first, 0)
            .otherwise(F.get(new_turns, 0)["number"] - 1)
            .alias("first_turn"),
            F.concat(system_prompt, F.array_join(window_turns["rendered"], "")).alias(
                "text"
            ),
            (turn_tokens + F.coalesce(system_turn["tokens"], F.lit(0))).alias(
                "n_tokens"
            ),
            (
                F.size(window_turns)
                - F.size(new_turns)
                + (system_turn.isNotNull() & ~is_first).cast("int")
            ).alias("n_repeated_turns"),
            F.transform(
                F.filter(new_turns, lambda turn: turn["is_target"]), compute_loss_span
            ).alias("loss_spans"),
        )

    return let(F.filter(turns, is_in_window), build_window)
