"""Read the headers of any number of CSV files without scanning the files in full."""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgersift.session import preferring
from ledgersift.sources import files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_ORDER_MARK = "\ufeff"

# Up to this many files, reading with driver threads is faster than launching a Spark job.
_FEW_FILES = 256
_NUM_THREADS = 16

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
}

Header = tuple[str, ...]


def read_headers(
    spark: SparkSession, path: str, names: Sequence[str]
) -> dict[str, Header]:
    """Return the header of each file that ``path`` resolves to, in the order of ``names``.

    Large file sets are read on the executors. Files that yield no header there, such as empty ones,
    are read on the driver.
    """

    def read_header_on_driver(name: str) -> Header:
        with closing(files.read_lines(spark, name)) as lines:
            return _parse_first_record(lines)

    headers = _read_headers_distributed(spark, path) if len(names) > _FEW_FILES else {}
    remaining_files = [name for name in names if name not in headers]
    with ThreadPoolExecutor(_NUM_THREADS) as pool:
        headers.update(
            zip(remaining_files, pool.map(read_header_on_driver, remaining_files))
        )
    return {name: headers[name] for name in names}


def _read_headers_distributed(spark: SparkSession, path: str) -> dict[str, Header]:
    with preferring(spark, _ONE_TASK_PER_FILE):
        lines_df = spark.read.text(str(path)).select(
            F.input_file_name().alias("uri"),
            F.input_file_block_start().alias("offset"),
            F.make_valid_utf8("value").alias("line"),
        )
        headers = lines_df.mapInArrow(
            _read_partition_header, "uri string, header array<string>"
        ).collect()
    return {unquote(uri): tuple(header) for uri, header in headers if header}


def _read_partition_header(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the header of the partition's first file and stop reading. Skip partitions that start mid-file."""
    first_batch = next(batches, None)
    if first_batch is None or first_batch["offset"][0].as_py():
        return
    uri = first_batch["uri"][0]
    rows = (
        row
        for batch in chain([first_batch], batches)
        for row in zip(batch["uri"], batch["line"])
    )
    header = _parse_first_record(
        line.as_py() + "\n" for line_uri, line in rows if line_uri == uri
    )
    yield pa.record_batch(
        {"uri": [uri.as_py()], "header": pa.array([header], pa.list_(pa.string()))}
    )


def _parse_first_record(lines: Iterable[str]) -> Header:
    records = csv.reader(line.removeprefix(BYTE_ORDER_MARK) for line in lines)
    return tuple(next(filter(None, records), ()))
