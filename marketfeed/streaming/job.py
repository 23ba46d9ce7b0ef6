"""Base class and helpers for streaming jobs: checkpointing, batch labels and two trigger modes."""

import logging
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketfeed.sources.scratch import new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.1


class StreamJob(ABC):
    """A streaming job whose checkpoint and output tables are stored under `job_dir`.

    Reusing an earlier job's directory resumes from its checkpoint. Without a directory, the job starts
    fresh under the shared checkpoint directory. Spark may replay the last batch after a restart, so
    `write` must be idempotent, even after a partial write.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, job_dir: str | None = None):
        self.spark = spark
        self.folder = job_dir or new_scratch_path(spark, self.name)

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame. Called once when the query is defined, not per batch."""
        return rows

    @abstractmethod
    def write(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of prepared rows. `label` is unique to the batch and stable across replays."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @contextmanager
    def running(
        self, rows: DataFrame, every_seconds: float | None = None
    ) -> Iterator[StreamingQuery]:
        """Run the query until the block exits, with the given trigger interval or else `availableNow`."""
        trigger_options = (
            {"processingTime": f"{every_seconds} seconds"}
            if every_seconds
            else {"availableNow": True}
        )
        writer = (
            self.prepare(rows)
            .writeStream.foreachBatch(self._take)
            .trigger(**trigger_options)
        )
        query = writer.start(
            outputMode=self.output_mode,
            # Active queries need unique names, even for instances of the same job.
            queryName=f"{self.name}-{zlib.crc32(self.folder.encode()):08x}",
            checkpointLocation=f"{self.folder}/progress",
        )
        try:
            yield query
        finally:
            query.stop()

    def catch_up(self, rows: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        with self.running(rows) as query:
            query.awaitTermination()
        return self.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        sc = batch_df.sparkSession.sparkContext
        sc.setLocalProperty("spark.scheduler.pool", self.name)
        # Cached batches are read only a few times, so compression isn't worth it. This affects only the query's session.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        # A batch that updates the state store must be fully consumed, and only once.
        if self.output_mode == "append" and batch_df.isEmpty():
            log.info("%s: batch %d has no rows", self.name, batch_id)
            return
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            self.write(batch_df, f"{batch_id}-of-{query_id}")


Streams = dict[StreamJob, StreamingQuery]


@contextmanager
def running_together(
    inputs: Mapping[StreamJob, DataFrame], every_seconds: float | None = None
) -> Iterator[Streams]:
    """Run several jobs concurrently until the block exits, each with its own input and checkpoint."""
    with ExitStack() as stack:
        queries = {
            job: stack.enter_context(job.running(input_df, every_seconds))
            for job, input_df in inputs.items()
        }
        for query in queries.values():
            log.info("stream %s: %s", query.name, query.status["message"])
        yield queries


def await_first_trigger(query: StreamingQuery) -> None:
    """Wait until the query has processed its first batch or found no data available."""
    while not (query.lastProgress or query.status["message"].startswith("Waiting")):
        if query.awaitTermination(_POLL_SECONDS):
            return


def process_all_available(queries: Iterable[StreamingQuery]) -> None:
    """Wait for each query in turn to process all available data, leaving the queries running."""
    for query in queries:
        # Call twice: the first call may return after a source poll that started just before the latest data arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def await_all_terminated(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising the exception of the first one that fails."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query
            for query in active_queries
            if not query.awaitTermination(_POLL_SECONDS)
        ]
