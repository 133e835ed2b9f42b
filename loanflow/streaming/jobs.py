"""Base classes for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanflow.sources.schemas import Schema
from loanflow.sources.stored_table import MergeFunction, StoredTable, append_only
from loanflow.sources.tables import MAX_FILES_PER_BATCH, stream_table


class StreamingJob(ABC):
    """Maintains a result in ``<base_dir>/<name>`` from a stream of the input table ``source``.

    The checkpoint is stored in the same directory, so a restarted job resumes where it stopped.
    Jobs use no watermark, so late rows are never dropped.
    """

    name: str
    source: str

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = f"{base_dir}/{self.name}"

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with the given trigger; by default, process available data and stop."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(
        self, input_dir: str, max_files_per_batch: int = MAX_FILES_PER_BATCH
    ) -> DataFrame:
        """Process all new Parquet files in ``input_dir`` and return the result."""
        self.start(
            stream_table(self.spark, input_dir, self.source, max_files_per_batch)
        ).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...


class UpsertJob(StreamingJob):
    """Upserts each micro-batch into ``table``, using the batch ID for idempotency.

    Spark replays an incomplete batch with the same rows and ID, and the table skips IDs it has
    already committed, so each row is applied exactly once.
    """

    table: StoredTable

    def result(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.absorb)

    def _table(
        self,
        name: str,
        schema: Schema,
        merge_fn: MergeFunction = append_only,
        sorted_by: str | None = None,
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, merge_fn, sorted_by
        )
