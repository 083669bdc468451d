"""Column expressions for cleaning raw account keys, category codes and amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The canonical code for "unknown", and the aliases that source systems use for it.
UNKNOWN_CODE = "-1"
UNKNOWN_ALIASES = ("", "UNK", "NA", "N/A", "NULL", "None", "nan")

_PLAIN_NUMBER_PATTERN = r"^\d{1,15}+(?:\.\d*+)?\z"
_DECIMAL_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def clean_key(key: Column) -> Column:
    """Trim surrounding whitespace from a key, preserving case. An empty key becomes null."""
    text = key.cast("string")
    # Fast path: nearly all keys start and end in visible ASCII, and checking that is far cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(
        F.nullif(F.btrim(text, F.lit(WHITESPACE_CHARS)), F.lit(""))
    )


def folded_key(key: Column) -> Column:
    """Clean and lowercase a key to match the submission format."""
    return F.lower(clean_key(key))


def clean_code(
    code: Column, unknown_spellings: Sequence[str] = UNKNOWN_ALIASES
) -> Column:
    """Normalize null and all aliases of "unknown" to ``UNKNOWN_CODE``, leaving other codes unchanged."""
    text = code.cast("string")
    return F.when(~text.isin(*unknown_spellings), text).otherwise(UNKNOWN_CODE)


def unknown_flag(code: Column) -> Column:
    """Return 1 if a cleaned code is unknown, otherwise 0."""
    return (code == UNKNOWN_CODE).cast("int")


def parse_number(value: Column) -> Column:
    """Parse a finite decimal number, returning null for invalid input.

    A plain cast would also accept ``12d``, ``NaN`` and hexadecimal floats.
    """
    text = value.cast("string")
    number = F.when(text.rlike(_DECIMAL_NUMBER_PATTERN), text.try_cast("double"))
    # Fast path: the common plain format cannot overflow, so it avoids the second parse.
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double")).when(
        F.abs(number) < float("inf"), number
    )


def clean_amount(amount: Column) -> Column:
    """Parse an amount, defaulting to 0 if it is missing or invalid."""
    return F.coalesce(parse_number(amount), F.lit(0.0))
