"""Run streaming queries that write micro-batches to tables."""

import logging
import time
from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.storage.cursor import Cursor, Handler
from tickloom.storage.filesystem import FileSystem
from tickloom.storage.manifest import ConflictError
from tickloom.storage.scratch import scratch_scope
from tickloom.storage.table import Load, Table

log = logging.getLogger(__name__)

# Spark stores the query ID in the checkpoint, so it has the same lifetime as the batch numbers.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def create_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Create a writer with trigger interval ``every``, or an ``availableNow`` trigger if unset."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Handler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch.

    After a failure, Spark retries the unfinished batch with the same rows and the same
    :class:`Load`, so table writes that pass the batch ID are exactly-once. A new checkpoint
    starts a new query, which reprocesses the entire source.
    """

    def process_batch(batch: DataFrame, number: int) -> None:
        started = time.monotonic()
        query_id = batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        with scratch_scope(batch.sparkSession):
            handler(batch, Load(query_id, number))
        log.info(
            "batch %d of %s took %.1f s", number, checkpoint, time.monotonic() - started
        )

    return (
        create_stream_writer(stream, checkpoint, every)
        .foreachBatch(process_batch)
        .start()
    )


def await_query(query: StreamingQuery) -> None:
    """Wait for ``query`` to terminate and propagate any error. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


class LiveView(ABC):
    """A materialized view under ``root``, updated incrementally from a stream or a table's commits.

    All state is in the view's tables and the checkpoint or cursor stored with them. As a result,
    no watermark drops late rows, any session can :meth:`read` the view at any time, and a new
    instance with the same ``root`` resumes where the previous one stopped.
    """

    # Whether the view consumes raw feed messages rather than ticks from the raw table.
    follows_feed: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def select(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns that the view needs.

        Filters and projections here are pushed down to the scan, unlike those in a micro-batch.
        """
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: Load) -> None:
        """Process one batch of selected rows. Safe to retry after a failure at any point."""

    def retract(self, batch: DataFrame, batch_id: Load) -> None:
        """Retract selected rows replaced by a repair. Views of what was received keep them."""

    def settle(self) -> None:
        """Hook called after the view has processed all available source data."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's current contents."""

    def start(self, source: DataFrame | Table, every: str) -> StreamingQuery:
        """Start streaming from ``source`` with trigger interval ``every``."""
        return self._start(source, every)

    def catch_up(self, source: DataFrame | Table) -> Self:
        """Process all data currently available in ``source``, blocking until done."""
        await_query(self._start(source, None))
        self.settle()
        return self

    def _start(self, source: DataFrame | Table, every: str | None) -> StreamingQuery:
        fs = FileSystem(self.spark, self.root)
        cursor = Cursor(fs, self.root)
        checkpoint = f"{self.root}/checkpoint"
        is_table = isinstance(source, Table)
        if cursor.exists() != is_table and (cursor.exists() or fs.exists(checkpoint)):
            raise ConflictError(
                f"{self.root} has rows from another source; they would count twice"
            )

        def process_batch(batch: DataFrame, batch_id: Load) -> None:
            if is_table:
                cursor.advance(
                    source, self._selected(self.apply), self._selected(self.retract)
                )
            else:
                self.apply(batch, batch_id)
            if every:
                self.settle()

        if not is_table:
            return start_foreach_batch(
                self.select(source), checkpoint, process_batch, every
            )
        # Each new manifest triggers an update, and the cursor determines which rows to process.
        commits = self.spark.readStream.option("ignoreMissingFiles", True)
        commits = commits.text(f"{source.manifests.folder}/*.json")
        return start_foreach_batch(
            commits, f"{self.root}/commits", process_batch, every
        )

    def _selected(self, handler: Handler) -> Handler:
        return lambda batch, batch_id: handler(self.select(batch), batch_id)


class AdditiveView(LiveView):
    """A view of additive aggregates that retracts replaced rows by adding their negated values."""

    @abstractmethod
    def count(self, batch: DataFrame, batch_id: Load, sign: int) -> None:
        """Add the sums of ``batch``, multiplied by ``sign``, to the view."""

    def apply(self, batch: DataFrame, batch_id: Load) -> None:
        self.count(batch, batch_id, 1)

    def retract(self, batch: DataFrame, batch_id: Load) -> None:
        self.count(batch, batch_id, -1)
