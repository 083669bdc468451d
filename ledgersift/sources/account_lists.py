"""Parsing of branch account lists, which arrive as many small CSV files with varying headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.cleaning import clean_key, folded_key
from ledgersift.sources.inputs import ALERT_KEY_NAMES, ROSTER_KEY_NAMES
from ledgersift.sources.headers import BYTE_ORDER_MARK

# A record ends at the next unquoted line break, and a field ends at the next unquoted comma.
# Possessive quantifiers prevent backtracking and unmatched quotes are literal text, so parsing never fails.
_CSV_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n)|")++'
_CSV_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _key_column_position(kind: Column, header: Column) -> Column:
    """Return the 1-based position of the account column in a header, or null if it is missing."""

    def find_positions(
        column_names: Column, candidate_names: tuple[str, ...]
    ) -> list[Column]:
        return [
            F.nullif(F.array_position(column_names, name), F.lit(0))
            for name in candidate_names
        ]

    alert_key_position = F.coalesce(*find_positions(header, ALERT_KEY_NAMES))
    roster_key_position = F.least(
        *find_positions(F.transform(header, folded_key), ROSTER_KEY_NAMES)
    )
    return (
        F.when(kind == "alert", alert_key_position)
        .otherwise(roster_key_position)
        .cast("int")
    )


def parse_account_lists(list_files_df: DataFrame) -> DataFrame:
    """Parse files (``file_id``, ``kind``, ``body``) into one row per record with its cleaned account ID.

    A file without a recognised account column produces a single row with the status ``rejected``.
    """
    text = F.regexp_replace("body", f"^{BYTE_ORDER_MARK}", "")
    records = F.col("records")
    key_position = F.col("key_position")
    has_key_column = key_position.isNotNull()
    with_header_df = (
        list_files_df.withColumn(
            "records", F.regexp_extract_all(text, F.lit(_CSV_RECORD_PATTERN), 0)
        )
        .withColumn("header", F.transform(_fields(F.get(records, 0)), _unquote))
        .withColumn(
            "key_position", _key_column_position(F.col("kind"), F.col("header"))
        )
        .withColumn("key_column", F.try_element_at("header", key_position))
    )
    data_records = F.when(
        has_key_column, F.slice(records, 2, F.size(records))
    ).otherwise(F.array(F.lit("")))
    return (
        with_header_df.select("*", F.posexplode(data_records).alias("index", "record"))
        .withColumn("field", F.try_element_at(_fields(F.col("record")), key_position))
        .withColumn("key", _unquote(F.col("field")))
        .select(
            "file_id",
            F.when(has_key_column, F.col("index") + 1).otherwise(0).alias("record_no"),
            "kind",
            "key_column",
            clean_key(F.col("key")).alias("acct_id"),
            F.when(has_key_column, "ok").otherwise("rejected").alias("status"),
        )
    )
