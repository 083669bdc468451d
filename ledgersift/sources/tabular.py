"""Parquet and CSV I/O, with CSV columns resolved by header name."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from ledgersift.sources.headers import read_headers

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so the name may contain dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that Spark would read for a file, directory or glob pattern."""
    return sorted(unquote(uri) for uri in spark.read.text(str(path)).inputFiles())


def read_table(
    spark: SparkSession,
    path: str,
    conform: Callable[[DataFrame], DataFrame] = lambda df: df,
    multiline: bool = True,
    spread: bool = False,
) -> DataFrame:
    """Read files or a directory named ``*.parquet`` as Parquet, and anything else as CSV with a header row.

    CSV values are read as strings, so ``007`` keeps its leading zeros. Spark resolves columns across CSV
    files by position; to resolve them by name, files are grouped by header and ``conform`` is applied to
    each group before the union.

    Multiline CSV files are not splittable. Pass ``multiline=False`` for very large files known to contain
    no quoted line breaks. With ``spread``, multiline input with fewer files than cores is repartitioned
    across all cores, which helps when downstream work costs more than parsing.
    """
    paths = (
        [str(path)] if str(path).endswith(".parquet") else list_data_files(spark, path)
    )
    if paths and all(file_path.endswith(".parquet") for file_path in paths):
        return conform(spark.read.parquet(str(path)))

    paths_by_header = defaultdict(list)
    for file_path, header in read_headers(spark, path, paths).items():
        if header:
            paths_by_header[header].append(file_path)
    if not paths_by_header:
        raise ValueError(f"{path} holds no file with a header")

    conformed_dfs = []
    for header, group_paths in paths_by_header.items():
        schema = StructType(
            [
                StructField(name, StringType())
                for name in _deduplicate_column_names(header)
            ]
        )
        reader = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=multiline)
        df = reader.csv(str(path) if len(paths_by_header) == 1 else group_paths)
        conformed_dfs.append(conform(df))
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        conformed_dfs,
    )
    num_cores = spark.sparkContext.defaultParallelism
    return (
        combined_df.repartition(num_cores)
        if spread and multiline and len(paths) < num_cores
        else combined_df
    )


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Append the column position to empty and duplicate names, comparing case-insensitively as Spark does."""
    lowercase_names = [name.lower() for name in header]
    return [
        (
            name
            if name and lowercase_names.index(name.lower()) == position
            else f"{name}#{position + 1}"
        )
        for position, name in enumerate(header)
    ]


def original_header_name(column: str) -> str:
    """Return a column's name in the CSV header by stripping any deduplication suffix."""
    return re.sub(r"#\d+$", "", column)


def require_columns(
    df: DataFrame, required_columns: Sequence[str], input_name: str
) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{input_name} lacks the required columns {missing_columns}; it has {df.columns}"
        )


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Write CSV files with a header row, overwriting the target directory.

    With ``order_by``, rows are globally sorted, so reading the part files in name order preserves the sort.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    output_df = ordered_df.withColumns(
        {name: quoted_col(name).cast("string") for name in timestamp_columns}
    )
    output_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(str(path))
