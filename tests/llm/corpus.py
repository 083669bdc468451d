"""Small test corpora. All texts are synthetic, generated from random syllables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgersift.llm.queries import read_sql
from ledgersift.sources.tabular import create_local_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "É one",
    "é one",
    "two\u00a0words\u3000or\x1cone",
    "\x00 nul \x00\x00 bytes \x00",
    "😀 beyond the 😀 basic plane 😀",
    "x" * 300_000,
    "same " * 3_000,
    "a line\na line\n\n \n \na line\r\na line",
]


def words(seed: int | str, count: int) -> list[str]:
    """Generate ``count`` random words. Different seeds produce non-overlapping word sequences."""
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(seed: int | str, count: int) -> str:
    """Generate prose-like text in which every fourth word is a stop word."""
    return " ".join(
        "the" if pos % 4 == 0 else word for pos, word in enumerate(words(seed, count))
    )


def apply_random_edits(
    original: Sequence[str], seed: int | str, num_edits: int
) -> list[str]:
    """Return a copy of the words with ``num_edits`` random substitutions, insertions or deletions."""
    rng, result = Random(seed), list(original)
    for new_word in words(f"edit {seed}", num_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + 1] = rng.choice(
            [[new_word], [new_word], [new_word, result[pos]], []]
        )
    return result


def tokenize_words(text: str | None) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(
    spark: SparkSession, texts: Iterable[str | Sequence[str] | None]
) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential IDs starting at 0."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        3, "doc_id"
    )


def make_data_folder(
    data_root: Path, output_dir: Path, texts: Sequence[str | None]
) -> str:
    """Write the sf0.001 documents, ``texts`` and the edge-case texts to ``output_dir`` and return its path."""
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    extra_rows = [
        {"doc_id": -i, "text": text}
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS], 1)
    ]
    pq.write_table(
        pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
        output_dir / "documents.parquet",
    )
    return str(output_dir)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(read_sql(name)).to_arrow_table()
