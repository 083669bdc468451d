"""Parquet tables with exactly-once writes of numbered batches."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.operators.joins import with_bloom_match
from ledgersift.operators.partitions import num_tasks_for_files
from ledgersift.sources import files

DELETED_COLUMN = "_deleted"
COMPACTION_INTERVAL = 8

_VERSION_COLUMN = "_version"
_PARTITION_COLUMN = "part"


@dataclass
class _Manifest:
    version: int = 0
    batch_runs: list[tuple[int, int]] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)

    @property
    def batches(self) -> set[int]:
        return {
            batch_id
            for start, end in self.batch_runs
            for batch_id in range(start, end + 1)
        }

    @property
    def file_name(self) -> str:
        return f"{self.version:010d}.json"


def _consecutive_ranges(numbers: set[int]) -> list[tuple[int, int]]:
    """Return the inclusive (start, end) range of each run of consecutive numbers."""
    starts = sorted(number for number in numbers if number - 1 not in numbers)
    ends = sorted(number for number in numbers if number + 1 not in numbers)
    return list(zip(starts, ends))


class BatchedTable:
    """An append-only, single-writer table.

    Each batch is written to a new directory and is committed only when a new manifest references it.
    A partial write is therefore invisible to readers and safe to retry, and a batch that is already
    in the manifest is skipped.

    Tiered compaction limits the number of directories: by default, every 8th write merges the previous
    seven, every 64th also merges the seven larger ones before those, and so on. Each row is therefore
    rewritten only a few times.

    ``part`` is an integer partition expression, such as the row's day. Reading a subset of
    ``partitions`` prunes the files of all other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_every: int = COMPACTION_INTERVAL,
        part: Column | None = None,
    ) -> None:
        self.spark, self.path = spark, str(path)
        self._merge_every, self._part = merge_every, part
        self._data = files.join(path, "data")
        self._manifests = files.join(path, "manifests")

    def batches(self) -> set[int]:
        """Return the IDs of the committed batches."""
        return self._manifest().batches

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().version > 0

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.folders, partitions)

    def write(
        self, df: DataFrame, batch_ids: Iterable[int], is_laid_out: bool = False
    ) -> None:
        """Append the rows of the given batches, unless those batches are already committed.

        Set ``is_laid_out`` if each task holds rows of only a few table partitions, to avoid a shuffle.
        """
        manifest = self._manifest()
        batch_ids = set(batch_ids)
        committed_ids = batch_ids & manifest.batches
        if manifest.version and committed_ids == batch_ids:
            return
        if committed_ids:
            raise ValueError(
                f"{self.path} already holds some of these batches: {sorted(committed_ids)}"
            )

        version = manifest.version + 1
        retained_dirs = manifest.folders[
            : len(manifest.folders) - self._folders_to_take_in(version)
        ]
        output_df = self._stamp(df, version)
        if dirs_to_compact := manifest.folders[len(retained_dirs) :]:
            output_df = self._compact(
                self._scan(manifest, dirs_to_compact).unionByName(output_df),
                is_whole_table=not retained_dirs,
            )

        new_dir = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        writer = output_df.write
        if self._part is not None:
            partitioned_df = output_df.withColumn(_PARTITION_COLUMN, self._part)
            if dirs_to_compact or not is_laid_out:
                partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
            writer = partitioned_df.write.partitionBy(_PARTITION_COLUMN)
        writer.parquet(files.join(self._data, new_dir))
        new_manifest = _Manifest(
            version,
            _consecutive_ranges(batch_ids | manifest.batches),
            [*retained_dirs, new_dir],
            output_df.schema.jsonValue(),
        )
        files.write_text_atomically(
            self.spark,
            files.join(self._manifests, new_manifest.file_name),
            json.dumps(asdict(new_manifest)),
        )

    def unused_paths(self) -> list[str]:
        """List paths orphaned by superseded or incomplete writes, for a retention job to delete between runs."""
        manifest = self._manifest()
        return [
            files.join(parent, name)
            for parent in (self._data, self._manifests)
            for name in files.list_folder(self.spark, parent)
            if name not in (*manifest.folders, manifest.file_name)
        ]

    def _stamp(self, df: DataFrame, version: int) -> DataFrame:
        return df

    def _compact(self, df: DataFrame, is_whole_table: bool) -> DataFrame:
        return df

    def _folders_to_take_in(self, version: int) -> int:
        next_tier_version, remainder = divmod(version, self._merge_every)
        return (
            0
            if remainder
            else self._merge_every - 1 + self._folders_to_take_in(next_tier_version)
        )

    def _manifest(self) -> _Manifest:
        latest_path = files.last_glob_match(
            self.spark, files.join(self._manifests, "*.json")
        )
        return (
            _Manifest(**json.loads(files.read_text(self.spark, latest_path)))
            if latest_path
            else _Manifest()
        )

    def _scan(
        self,
        manifest: _Manifest,
        dir_names: Sequence[str],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        if not dir_names:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        paths = [files.join(self._data, dir_name) for dir_name in dir_names]
        if partitions is not None:
            partition_dirs = {
                f"{_PARTITION_COLUMN}={partition}" for partition in partitions
            }
            entries = (
                (path, name)
                for path in paths
                for name in files.list_folder(self.spark, path)
            )
            paths = [
                files.join(path, name)
                for path, name in entries
                if name in partition_dirs
            ]
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.option("recursiveFileLookup", True).parquet(*paths)


class UpsertTable(BatchedTable):
    """A merge-on-read table in which a new row replaces the existing row with the same key.

    Only changed rows are written, and reads select the latest version per key. A row whose
    ``_deleted`` column is true is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge_every: int = COMPACTION_INTERVAL,
        part: Column | None = None,
    ) -> None:
        super().__init__(spark, path, merge_every, part)
        self.key = list(key)

    def read(
        self,
        partitions: Collection[int] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``narrow`` filters the stored rows before the deduplication shuffle. If it and ``partitions``
        keep a row, they must also keep all newer versions of that key.
        """
        manifest = self._manifest()
        stored_df = narrow(self._scan(manifest, manifest.folders, partitions))
        latest_df = (
            self._compact(stored_df, is_whole_table=False)
            if len(manifest.folders) > 1
            else stored_df
        )
        return latest_df.filter(~F.col(DELETED_COLUMN)).drop(
            _VERSION_COLUMN, DELETED_COLUMN
        )

    def read_rarely_replaced(self) -> DataFrame:
        """Return the same rows as ``read``, optimised for tables in which most keys have a single version.

        A Bloom filter selects the keys that may have multiple versions. All other rows skip the deduplication shuffle.
        """
        manifest = self._manifest()
        stored_df = self._scan(manifest, manifest.folders).withColumn(
            "_digest", F.xxhash64(*self.key)
        )
        version_counts_df = (
            stored_df.repartition(num_tasks_for_files(stored_df), "_digest")
            .groupBy("_digest")
            .count()
        )
        flagged_df = with_bloom_match(
            stored_df, version_counts_df.filter("count > 1"), ["_digest"]
        ).drop("_digest")
        latest_df = flagged_df.filter("NOT may_match").union(
            self._compact(flagged_df.filter("may_match"), is_whole_table=False)
        )
        return latest_df.filter(~F.col(DELETED_COLUMN)).drop(
            _VERSION_COLUMN, DELETED_COLUMN, "may_match"
        )

    def _stamp(self, df: DataFrame, version: int) -> DataFrame:
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        return df.withColumns(
            {DELETED_COLUMN: is_deleted, _VERSION_COLUMN: F.lit(version)}
        )

    def _compact(self, df: DataFrame, is_whole_table: bool) -> DataFrame:
        """Keep the latest row per key. Tombstones must be retained while older data directories remain."""
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc(_VERSION_COLUMN))
        )
        latest_df = df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        return latest_df.filter(~F.col(DELETED_COLUMN)) if is_whole_table else latest_df
