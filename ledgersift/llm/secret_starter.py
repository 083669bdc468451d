"""Synthetic labelled findings to bootstrap training when a team has no reviewed findings yet.

All values come from a seeded random generator. None is or ever was a real credential.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence
from random import Random

from ledgersift.llm.secret_candidates import find_candidate_spans, build_candidate

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# Publicly documented access token formats, as (prefix, alphabet, length after the prefix).
_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
)

# Variable names for credentials, and for harmless values that resemble credentials.
_SECRET_NAMES = """access_key api_key apikey auth_token authorization bearer client_secret credential key secret
    token""".split()
_PASSWORD_NAMES = "db_password passphrase passwd password pwd".split()
_NON_SECRET_NAMES = """account build card checksum commit digest etag hash id integrity md5 name order revision serial
    sha256 trace_id url uuid version""".split()
_PLACEHOLDER_WORDS = "changeme dummy example fake here insert placeholder redacted replace sample your".split()

_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{} = {}",
    "{}: {}",
    '"{}": "{}",',
    "{} {}",
)
_CONFIG_PATHS = (
    ".env",
    "config/production.yaml",
    "deploy/credentials.json",
    "src/settings.py",
)
_SAMPLE_PATHS = (
    ".env.example",
    "README.md",
    "docs/tutorial.md",
    "tests/fixtures/sample.json",
)
_HASH_PATHS = ("CHANGELOG.md", "checksums.txt", "package-lock.json")
_OTHER_PATHS = ("", "", "", "notes.txt", "src/main.py", "web/page.html")

SYNTHETIC_WORDS = frozenset(
    "_".join(
        [*_SECRET_NAMES, *_PASSWORD_NAMES, *_NON_SECRET_NAMES, *_PLACEHOLDER_WORDS]
    ).split("_")
)


def generate_synthetic_findings(
    words: Sequence[str], count: int, seed: int
) -> list[tuple[str, str, str, str, bool]]:
    """Generate about ``count`` (candidate, before, after, path, label) rows, using corpus ``words`` as context."""
    random, rows = Random(seed), []
    words = [word for word in words if word not in SYNTHETIC_WORDS] or ["text"]
    for _ in range(count):
        is_secret = random.random() < 0.4
        value, line, paths = (
            _generate_credential if is_secret else _generate_hard_negative
        )(random, words)
        before, after = (
            " ".join(random.choices(words, k=random.randrange(4))) for _ in range(2)
        )
        text = f"{before} {line} {after}".strip()
        if random.random() < 0.1 and text.isascii() and value == value.lower():
            text, value = text.upper(), value.upper()
        path = random.choice(
            random.choice([paths, _CONFIG_PATHS, _OTHER_PATHS, _OTHER_PATHS])
        )
        offset = text.index(value)
        spans = [
            (start, end)
            for start, end, _ in find_candidate_spans(text)
            if start < offset + len(value) and offset < end
        ]
        rows += [(*build_candidate(text, *span, path), is_secret) for span in spans]
    return rows


def _sample_chars(random: Random, alphabet: str, *lengths: int) -> str:
    return "".join(random.choices(alphabet, k=random.choice(lengths)))


def _random_string(random: Random) -> str:
    return _sample_chars(
        random,
        random.choice([_HEX, _HEX, _ALPHANUMERIC, _BASE64]),
        16,
        20,
        24,
        32,
        40,
        40,
        48,
        64,
    )


def _random_assignment(random: Random, names: Sequence[str], value: str) -> str:
    name = random.choice(names)
    return random.choice(_ASSIGNMENT_TEMPLATES).format(
        random.choice([name, name, name.upper()]), value
    )


def _generate_credential(
    random: Random, words: Sequence[str]
) -> tuple[str, str, Sequence[str]]:
    kind = random.choices(
        ["random", "shaped", "password", "url", "key"], [10, 5, 3, 1, 1]
    )[0]
    if kind == "random":
        value = _random_string(random)
        line = _random_assignment(random, _SECRET_NAMES + _PASSWORD_NAMES, value)
    elif kind == "shaped":
        prefix, alphabet, length = random.choice(_TOKEN_FORMATS)
        value = prefix + _sample_chars(random, alphabet, length)
        line = random.choice(
            [
                value,
                _random_assignment(random, _SECRET_NAMES, value),
                _random_assignment(random, words, value),
            ]
        )
    elif kind == "key":
        pem_label = random.choice(["RSA ", "EC ", "OPENSSH ", ""]) + "PRIVATE KEY"
        body = "\n".join(
            _sample_chars(random, _BASE64, 64) for _ in range(random.randint(1, 3))
        )
        value = "-----BEGIN"
        line = f"-----BEGIN {pem_label}-----\n{body}\n-----END {pem_label}-----"
    else:
        weak_password = f"{random.choice(words).capitalize()}{random.randrange(10, 10_000)}{random.choice(['', '!', '#'])}"
        value = random.choice(
            [
                weak_password,
                _sample_chars(random, _ALPHANUMERIC + "!#$%*", *range(8, 21)),
            ]
        )
        scheme = random.choice(["postgres", "mysql", "redis", "https"])
        user = random.choice(["admin", "root", "user"])
        line = (
            f"{scheme}://{user}:{value}@host.invalid"
            if kind == "url"
            else _random_assignment(random, _PASSWORD_NAMES, value)
        )
    return value, line, _CONFIG_PATHS


def _generate_hard_negative(
    random: Random, words: Sequence[str]
) -> tuple[str, str, Sequence[str]]:
    kind = random.choices(["hash", "number", "name", "placeholder"], [4, 2, 4, 3])[0]
    if kind == "placeholder":
        name = random.choice(_SECRET_NAMES + _PASSWORD_NAMES)
        placeholder = random.choice(_PLACEHOLDER_WORDS)
        filler = random.choice(["x", "X", "0", "*", "1234567890", "abcdefgh"]) * 40
        variants = [
            f"{placeholder}_{name}",
            f"<{placeholder}-{name}>",
            f"${{{name.upper()}}}",
            f"settings.{name}",
            placeholder,
        ]
        value = random.choice(
            [*variants, filler[: random.randint(8, 40)], random.choice(words)]
        )
        return value, _random_assignment(random, [name], value), _SAMPLE_PATHS
    if kind == "hash":
        value = random.choice(
            [_random_string(random)] * 3 + [str(uuid.UUID(int=random.getrandbits(128)))]
        )
    elif kind == "number":
        value = random.choice(["", "-"]).join(
            _sample_chars(random, string.digits, 4) for _ in range(random.randint(2, 6))
        )
    else:
        parts = random.choices(words, k=random.randint(1, 4)) + random.choice(
            [[], [], [str(random.randrange(3000))]]
        )
        separator = random.choice(["", "", "_", "-", "/"])
        case_fn = random.choice([str.lower, str.upper, str.title])
        value = separator.join(map(case_fn, parts))
    lines = [
        value,
        _random_assignment(random, _NON_SECRET_NAMES, value),
        _random_assignment(random, words, value),
    ]
    return value, random.choice(lines), _HASH_PATHS if kind == "hash" else _OTHER_PATHS
