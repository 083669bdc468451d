"""Chat template for rendering turns as text and parsing them back."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Messages must not be able to inject these markers or the ``reserved`` special tokens. Any that
    occur in a role or text are escaped by inserting a backslash after their first character. An
    occurrence that already has backslashes there gets one more, so escaping is lossless. All other
    text is left unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 for control in self.controls):
            raise ValueError("a control string needs at least two characters")
        first_chars = {control[0] for control in self.controls}
        if any(
            "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string may hold no backslash, and the first character of one only at its start"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape the control strings in ``text``."""
        return F.regexp_replace(text, self._opener(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, self._opener() + r"\\", "$1")

    def header(self, role: Column) -> Column:
        """Render the markers and role that precede a turn's text."""
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render a complete turn."""
        return F.concat(self.header(role), self.escape(text), F.lit(self.turn_end))

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs."""
        turn_start, text_start, turn_end = (
            re.escape(marker)
            for marker in (self.turn_start, self.text_start, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){turn_start}(.*?){text_start}(.*?){turn_end}")
        return F.zip_with(
            F.regexp_extract_all(formatted_text, turn_pattern, 1),
            F.regexp_extract_all(formatted_text, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def _opener(self) -> str:
        """A pattern that captures the first character of a control string, escaped or not."""
        alternatives = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(alternatives)})"
