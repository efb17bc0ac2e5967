"""Base class for streaming jobs: query startup, checkpointing and backlog processing.

Corrections can arrive years late and must still be applied, so no job sets a watermark. State therefore
grows with the data and is stored in RocksDB or in Parquet. All writes are idempotent, so replaying a
micro-batch after a restart does not double-count rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loopledger.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    default_partition_count,
)
from loopledger.sources.keyed_table import KeyedTable

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Incrementally updates tables in ``job_dir``. Resumes from its checkpoints if restarted on the same directory."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, ready to start."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every``, such as "1 minute", or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = STATE_SETTINGS | {
            SHUFFLE_PARTITIONS: str(default_partition_count(self.spark))
        }
        with default_settings(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/progress/{name}"
                )
                for name, writer in self.writers(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop the queries, and return the output."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def open_table(
        self,
        name: str,
        schema: str,
        key_cols: list[str],
        section: Column | None = None,
        hashed: bool = True,
    ) -> KeyedTable:
        """Open a table in the job's directory; see ``KeyedTable`` for its layout."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key_cols, section, hashed
        )
