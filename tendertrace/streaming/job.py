"""Base class and helpers for streaming jobs: storage layout, triggers and exactly-once batch writes.

Procurement data is reported months late, so no job sets a watermark or drops late rows.
State therefore grows with the data, and is kept in RocksDB unless the session configures another state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tendertrace.sources.versioned import VersionedTable
from tendertrace.workspace import checkpoint

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults. A query copies the session config at startup, so they need not persist."""
    defaults = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one folder and resumes from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *inputs) -> DataStreamWriter:
        """Build the query and its sink for the given inputs, without starting it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the latest batch."""

    def start(self, *inputs, every: str | None = None) -> StreamingQuery:
        """Process the available files and stop, or keep running at trigger interval ``every`` (``"5 minutes"``)."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(*inputs)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start()

    def catch_up(self, *inputs) -> DataFrame:
        """Process the available files and return the result."""
        self.start(*inputs).awaitTermination()
        return self.read()

    def _table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        cluster: Column | None = None,
    ) -> VersionedTable:
        """Return a table versioned by batch id, which makes writes of replayed batches idempotent."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key, cluster)


def _deduplicate_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        yield from pa.table(chunk).group_by(
            chunk.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    Streaming ``dropDuplicates`` shuffles every duplicate to the stateful operator. Deduplicating map-side first
    keeps a frequently repeated row from overloading one task.
    """
    return stream.mapInArrow(_deduplicate_chunks, stream.schema).dropDuplicates()


def foreach_materialized_batch(
    stream: DataFrame, mode: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Checkpoint each batch before calling ``write_batch``, so state commits once however often the batch is read."""
    return stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch, batch_id: write_batch(checkpoint(batch), batch_id)
    )
