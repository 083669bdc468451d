"""Base class for streaming jobs: file source, checkpointing and exactly-once micro-batch processing.

Transfers can arrive months late and must still be processed, so no job sets a watermark.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgersift.session import preferring
from ledgersift.sources import files
from ledgersift.sources.batched_table import BatchedTable
from ledgersift.sources.inputs import TRANSFER_SCHEMA, conform_transfers

FILES_PER_BATCH = 10_000
REPLAY_BATCHES = 3

# Streams keep state for every account, which is too large for the default on-heap state store.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that streams transfer files from a landing directory and incrementally updates ``table``.

    The checkpoint is stored under the table path. After a restart, Spark may replay the last micro-batch
    with the same batch ID. Writes are idempotent because already committed batch IDs are skipped.
    """

    def __init__(self, table: BatchedTable) -> None:
        self.table = table
        self.spark = table.spark

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Aggregations here use Spark's state store."""
        return raw_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one new micro-batch of ``transform`` output and write the result to the table."""

    def result(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()

    def start(
        self,
        landing_path: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval`` (e.g. ``"1 minute"``), stop after the available files."""
        reader = self.spark.readStream.schema(TRANSFER_SCHEMA).option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = (
            self.transform(conform_transfers(reader.parquet(str(landing_path))))
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
            .option("checkpointLocation", files.join(self.table.path, "checkpoint"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with preferring(self.spark, _ROCKSDB_STATE_CONF):
            return writer.start()

    def replay(self, history_path: str, num_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay a Parquet table of historical transfers in several micro-batches and return the result.

        The file source reads whole files, so a table with too few files is first split into smaller ones.
        This copy is written once, under the output table's path, so a repeated replay resumes.
        """
        reader = self.spark.read.schema(TRANSFER_SCHEMA)
        landing_path = str(history_path)
        transfers_df = reader.parquet(landing_path)
        if len(transfers_df.inputFiles()) < max(2, num_batches):
            landing_path = files.join(self.table.path, "replayed")
            if not files.is_write_complete(self.spark, landing_path):
                rows_per_file = math.ceil(
                    transfers_df.count()
                    / (num_batches * self.spark.sparkContext.defaultParallelism)
                )
                transfers_df.write.mode("overwrite").option(
                    "maxRecordsPerFile", rows_per_file
                ).parquet(landing_path)
        files_per_batch = math.ceil(
            len(reader.parquet(landing_path).inputFiles()) / num_batches
        )
        self.start(
            landing_path, max(1, min(FILES_PER_BATCH, files_per_batch))
        ).awaitTermination()
        return self.result()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.batches():
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.store(batch_df, batch_id)
