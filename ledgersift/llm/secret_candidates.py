"""Candidate detection and feature extraction for the secret classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

CONTEXT_CHARS = 60

# Candidate patterns by kind, deliberately broad to favor recall. The first capture group is the candidate.
_PATTERNS = {
    "private_key": re.compile(
        r"(-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s+[\w-]+: \S+)*[\w+/=\s\\]{32,}(?:-----END [A-Z ]*-----)?)",
        re.ASCII,
    ),
    "url_password": re.compile(r"://[^\s/:@]+:([^\s/@]+)@"),
    "assigned_value": re.compile(r"""[=:][ \t]*["'`]?(?!//)([^\s"'`,;&=]{6,}={0,2})"""),
    "token": re.compile(r"(?<![\w+/-])([\w+/-]{16,}(?:\.[\w-]{8,})*={0,2})", re.ASCII),
}

_WORD_PATTERN = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+(?![a-z])")

FEATURES = (
    "length",
    "digit_share",
    "upper_share",
    "lower_share",
    "symbol_share",
    "hex_share",
    "entropy",
    "class_changes",
    "neighbouring_codes",
    "dictionary_coverage",
    "opening",
    "path",
    "previous_word",
    "strongest_word_before",
    "weakest_word_before",
    "weakest_word_after",
)


class Candidate(NamedTuple):
    """A potential secret, with the same-line context ``before`` and ``after`` it and its file ``path``."""

    candidate: str
    before: str
    after: str
    path: str


def find_candidate_spans(text: str) -> list[tuple[int, int, str]]:
    """Return sorted ``(start, end, kind)`` candidate spans. Spans may overlap but never share a start offset."""
    spans: dict[int, tuple[int, int, str]] = {}
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            if not (kind == "token" and match[1].isalpha() and match[1][1:].islower()):
                spans.setdefault(match.start(1), (*match.span(1), kind))
    return sorted(spans.values())


def build_candidate(text: str, start: int, end: int, path: str) -> Candidate:
    """Build a candidate from a text span and its surrounding context on the same line."""
    before = text[max(0, start - CONTEXT_CHARS) : start]
    after = text[end : end + CONTEXT_CHARS]
    return Candidate(
        text[start:end], before.rpartition("\n")[2], after.partition("\n")[0], path
    )


def extract_cues(candidate: Candidate) -> dict[str, list[str]]:
    """Return cues grouped by location. Cues are tokens whose log-odds are learned from labelled findings."""
    tokens_by_location = {
        "opening": [candidate.candidate[:4]],
        "path": _tokenize(candidate.path),
        "before": _tokenize(candidate.before)[-3:],
        "after": _tokenize(candidate.after)[:3],
    }
    return {
        location: [f"{location} {token}" for token in tokens]
        for location, tokens in tokens_by_location.items()
    }


class FeatureContext(NamedTuple):
    """Lookup data for feature extraction: a ``dictionary`` of common words and each cue's ``log_odds`` of a secret."""

    dictionary: frozenset[str]
    log_odds: Mapping[str, float]

    def features(self, candidate: Candidate) -> list[float]:
        """Compute the feature vector of a non-empty candidate, in ``FEATURES`` order."""
        value = candidate.candidate
        length = len(candidate.candidate)
        char_classes = [_classify_char(char) for char in value]
        cue_scores = {
            location: [self.log_odds.get(cue, 0.0) for cue in cues] or [0.0]
            for location, cues in extract_cues(candidate).items()
        }
        return [
            float(length),
            *(
                char_classes.count(char_class) / length
                for char_class in ("digit", "upper", "lower", "symbol")
            ),
            sum(char in "0123456789abcdefABCDEF" for char in value) / length,
            -sum(
                count / length * math.log2(count / length)
                for count in Counter(value).values()
            ),
            sum(left != right for left, right in zip(char_classes, char_classes[1:]))
            / length,
            sum(
                abs(ord(left) - ord(right)) <= 1
                for left, right in zip(value, value[1:])
            )
            / length,
            sum(
                match_length
                for word in _tokenize(value)
                for match_length in self._known_lengths(word)
            )
            / length,
            cue_scores["opening"][0],
            min(cue_scores["path"]) + max(cue_scores["path"]),
            cue_scores["before"][-1],
            max(cue_scores["before"]),
            min(cue_scores["before"]),
            min(cue_scores["after"]),
        ]

    def _known_lengths(self, token: str) -> Iterator[int]:
        """Yield the lengths of greedy longest dictionary matches (3 to 20 letters), or 0 for an unmatched letter."""
        position = 0
        while position < len(token):
            sizes = range(min(20, len(token) - position), 2, -1)
            size = next(
                (
                    size
                    for size in sizes
                    if token[position : position + size] in self.dictionary
                ),
                0,
            )
            yield size
            position += size or 1


def _classify_char(char: str) -> str:
    return (
        "digit"
        if char.isdigit()
        else "upper" if char.isupper() else "lower" if char.isalpha() else "symbol"
    )


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]
