"""Shared checkpointing and exactly-once micro-batch processing for streaming jobs.

Late data is always included, so no job sets a watermark. Spark may replay the last batch after a
restart; each table records its last committed batch ID and skips replays.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.operators.frames import shuffle_partitions
from tastemill.operators.ratings import filter_rating_events
from tastemill.session import configured
from tastemill.sources import files, scratch
from tastemill.sources.table import Table

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class LiveJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state Spark manages. Aggregations emit only updated groups."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch from ``prepare``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's committed output so far."""

    def has_result(self) -> bool:
        """Return whether at least one batch has been committed."""
        return bool(
            files.list_children(self.spark, f"{self.folder}/checkpoint/commits")
        )

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        n_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute', or with ``availableNow`` if omitted.

        ``n_partitions`` (default: the session's shuffle partitions) fixes the state partitioning on first start.
        State never expires and would outgrow the heap, so RocksDB is used unless the session sets a state store.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream).writeStream.outputMode("update").trigger(**trigger)
        )
        state_conf = {
            STATE_STORE_SETTING: self.spark.conf.get(
                STATE_STORE_SETTING, ROCKSDB_STATE_STORE
            ),
            "spark.sql.shuffle.partitions": n_partitions
            or shuffle_partitions(self.spark),
        }
        with configured(self.spark, state_conf):
            return writer.foreachBatch(self._on_batch).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, stream: DataFrame, n_partitions: int | None = None) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(stream, n_partitions=n_partitions).awaitTermination()

    def table(self, name: str, keys: Sequence[str] = (), **layout) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", keys, **layout)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that stateful operators run exactly once, and so that downstream joins
        # are planned in a session with adaptive query execution and accurate size statistics.
        with scratch.scope(self.spark):
            self.apply(scratch.materialize(batch, self.spark), batch_id)


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all available input."""
    # The first call can return early if a source listing started before the new files landed.
    query.processAllAvailable()
    query.processAllAvailable()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch in which it first arrives.

    Built-in streaming deduplication has no partial aggregation, so a heavily duplicated row would skew one
    task. An aggregation avoids this. Batch timestamps are checkpointed, so replays emit the same rows.
    """
    grouped = stream.withColumn("_batch", F.current_timestamp()).groupBy(
        *stream.columns
    )
    flagged = grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
    return flagged.filter("_is_new").drop("_is_new")


def deduplicate_rating_events(events: DataFrame) -> DataFrame:
    """Filter the feed to rating events and deduplicate them across batches."""
    return deduplicate_stream(filter_rating_events(events))


def increment_sums(table: Table, increments: DataFrame, batch_id: int) -> None:
    """Add ``increments`` to the stored totals for their keys. Every non-key column is summed."""
    if table.exists():
        increments = scratch.materialize(increments)
        increments = increments.unionByName(
            table.read(only=increments.select(*table.keys))
        )
    sums = (
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in table.keys
    )
    table.upsert(increments.groupBy(*table.keys).agg(*sums), batch_id)
