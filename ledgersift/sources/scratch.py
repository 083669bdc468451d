"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Writing a result down cuts its lineage in a way that survives the loss of executors.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgersift.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory under the checkpoint directory.

    If no checkpoint directory is configured, only a local session falls back to a temporary one,
    which is removed when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_temp_folder(sc.master))
    return files.join(
        configured_dir or sc.getCheckpointDir(), f"ledgersift-{sc.applicationId}"
    )


def _get_temp_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="ledgersift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return files.join(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


class MaterializedFrame(ABC):
    """A DataFrame that is computed once and written to storage.

    ``rows`` reads the stored data. When used as a context manager, the data is deleted on exit.
    """

    def __init__(self, df: DataFrame) -> None:
        self.rows, self._path = self._keep(df)

    @abstractmethod
    def _keep(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Write ``df`` to a new directory. Return a DataFrame that reads it back, and the directory path."""

    def __enter__(self) -> MaterializedFrame:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    @property
    def path(self) -> str:
        """The directory containing the materialized data."""
        return self._path

    def discard(self) -> None:
        """Delete the materialized data. ``rows`` must not be read afterwards."""
        fs, hadoop_path = files.resolve_hadoop_path(self.rows.sparkSession, self._path)
        fs.delete(hadoop_path, True)


class CountedFrame(MaterializedFrame):
    """A materialized DataFrame that records its row ``count``.

    Each keyword argument is an aggregate that is observed during materialization and stored in ``metrics``.
    This saves iterative algorithms one Spark job per convergence check.
    """

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        observation = Observation()
        metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
        super().__init__(
            df.observe(observation, F.expr("count(*) AS _rows"), *metric_exprs)
        )
        self.metrics = dict(observation.get)
        self.count: int = self.metrics.pop("_rows")


class Staged(CountedFrame):
    """Materialized as Parquet, which is compact, supports column pruning and gives the optimizer size statistics."""

    def _keep(self, df: DataFrame) -> tuple[DataFrame, str]:
        path = new_scratch_path(df.sparkSession, "staged")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path), path


class ReliableCheckpoint(MaterializedFrame):
    """Materialized as a reliable checkpoint, which has less setup overhead. Suits narrow rows, such as iteration state.

    A checkpoint inherits its source plan's size estimate, and estimates multiply in joins. A loop that
    self-joins its state must therefore also use ``Staged``, or query planning becomes extremely slow.
    """

    def _keep(self, df: DataFrame) -> tuple[DataFrame, str]:
        get_scratch_root(df.sparkSession)
        checkpointed_df = df.checkpoint()
        return (
            checkpointed_df,
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get(),
        )


class Checkpointed(CountedFrame, ReliableCheckpoint):
    """A reliable checkpoint with a row count. Counting adds a few kilobytes to each task result."""


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame so it can be reused without recomputation."""
    return Staged(df).rows
