"""Utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(base_path: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file or a directory with a ``_SUCCESS`` marker."""
    return exists(spark, join(path, SUCCESS_MARKER) if is_folder(spark, path) else path)


def require_write_complete(spark: SparkSession, path: str) -> str:
    """Return the path, or raise ``FileNotFoundError`` if the output is missing or partially written."""
    if not is_write_complete(spark, path):
        raise FileNotFoundError(
            f"{path} is missing or was not written to the end; run its job again"
        )
    return path


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the lines of a UTF-8 file, decompressing it if needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    jvm = spark._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    stream_reader = jvm.java.io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, "UTF-8"
    )
    with closing(jvm.java.io.BufferedReader(stream_reader)) as reader:
        while (line := reader.readLine()) is not None:
            yield line + "\n"


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    return "".join(read_lines(spark, path)) if exists(spark, path) else None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write or overwrite a small, indented JSON file."""
    write_text(spark, path, json.dumps(content, indent=2) + "\n")


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary path to write to, then rename it to ``path`` so readers never see partial output."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    yield temp_path
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was created by another writer")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a new text file."""
    with published(spark, path) as temp_path:
        write_text(spark, temp_path, text)
