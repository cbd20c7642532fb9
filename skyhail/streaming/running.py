"""Trigger configuration and lifecycle management for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BYTES_PER_CORE = 128 * 1024 * 1024
MESSAGES_PER_CORE = 500_000
POLL_SECONDS = 0.02


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits.

    Without an ``interval``, such as '10 seconds', a job processes the available data and stops.
    Batches are always bounded: by bytes for a file source, which is read in whole files, and by
    message count for Kafka. The default limit is one wave of tasks on the current cluster.
    """

    interval: str | None = None
    max_bytes: int | None = None
    max_messages: int | None = None

    def batch_bytes(self, spark: SparkSession) -> int:
        return self.max_bytes or BYTES_PER_CORE * spark.sparkContext.defaultParallelism

    def batch_messages(self, spark: SparkSession) -> int:
        return (
            self.max_messages
            or MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        )

    def writer(self, stream_df: DataFrame, checkpoint_path: str) -> DataStreamWriter:
        """Return a stream writer that uses this trigger and checkpoints to ``checkpoint_path``."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).trigger(**trigger_options)


class StreamingJob:
    """Manages the queries of one streaming job. As a context manager, stops them on exit."""

    def __init__(self, *query_starters: Callable[[], StreamingQuery]):
        """Start the queries. If one fails to start, stop those already running."""
        self.queries: list[StreamingQuery] = []
        try:
            for start_query in query_starters:
                self.queries.append(start_query())
        except BaseException:
            self.stop()
            raise

    def __enter__(self) -> StreamingJob:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    @property
    def is_active(self) -> bool:
        return any(query.isActive for query in self.queries)

    def wait(self) -> None:
        """Block until the job terminates. If a query fails, stop the others and raise its error."""
        with self:
            self._wait_until(lambda query: False)

    def wait_for_first_batch(self) -> None:
        """Block until every query has committed a batch or found no data to process."""
        self._wait_until(lambda query: query.lastProgress is not None)

    def catch_up(self) -> None:
        """Block until all data that arrived before this call has been written."""
        for query in self.queries:
            # Call twice: the first may return based on a source poll that began before this call.
            query.processAllAvailable()
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries immediately. An interrupted batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()

    def _wait_until(self, is_ready: Callable[[StreamingQuery], bool]) -> None:
        pending_queries = self.queries
        while pending_queries:
            pending_queries = [
                query
                for query in pending_queries
                if not query.awaitTermination(POLL_SECONDS) and not is_ready(query)
            ]
