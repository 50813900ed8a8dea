"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stratamart.sources.versions import VersionLog


class StreamJob(ABC):
    """Writes a stream to a table. The checkpoint is tied to that table and stored in its folder."""

    def __init__(self, path: str):
        self.path = path

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        ``every`` is a trigger interval such as '1 minute'. If omitted, the query processes all
        available input and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream_df).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.path}/_checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the table."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class MicroBatchJob(StreamJob):
    """A job that commits each micro-batch's changes together with its batch ID.

    Spark replays a batch if the job stopped before it was checkpointed. The committed batch ID
    shows whether the batch has already been applied, which makes writes idempotent.
    """

    def __init__(self, log: VersionLog):
        super().__init__(log.path)
        self.log = log

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch unless it has already been committed."""
        if batch_id > self.log.progress:
            self._apply(batch_df, batch_id)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._prepare(stream_df).writeStream.foreachBatch(self.process)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations before ``foreachBatch`` to allow column pruning."""
        return stream_df

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the batch's changes as a single version, with ``batch_id`` as its progress."""
