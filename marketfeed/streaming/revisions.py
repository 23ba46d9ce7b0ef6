"""Incremental recomputation that keeps results exact for late, out-of-order and duplicate events.

A watermark would bound the state by dropping late events, and without one Spark's state grows unbounded.
These jobs therefore store their state in a `DeduplicatedTable`: either the events themselves or, where
results are mergeable, per-batch partial aggregates. After each batch they recompute only the affected
time intervals, using the stored rows in and around them, and upsert the results.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, unix_micros

from marketfeed.functions.times import interval_start
from marketfeed.sources.ledger import DeduplicatedTable
from marketfeed.sources.scratch import cached


@dataclass(frozen=True)
class AffectedIntervals:
    """The intervals of `length` microseconds in which a batch has rows, for each value of `keys`."""

    ledger: DeduplicatedTable
    keys: Sequence[str]
    length: int
    # None for the state table's first batch, where every interval is affected.
    batch: DataFrame | None

    def context(self, reach: int = 0) -> DataFrame:
        """Return the stored rows in the affected intervals and in `reach` intervals on either side."""
        if self.batch is None:
            return self.ledger.read()
        candidates = self.ledger.around(self.batch, (reach + 1) * self.length)
        return self._within(candidates, self.ledger.time, reach, reach)

    def leading_up(self, df: DataFrame, time_col: str, reach: int) -> DataFrame:
        """Filter `df` to rows in an affected interval or up to `reach` intervals before one."""
        return df if self.batch is None else self._within(df, time_col, reach, 0)

    def _within(
        self, df: DataFrame, time_col: str, preceding: int, following: int
    ) -> DataFrame:
        batch_intervals = self.batch.select(
            *self.keys, self._interval(self.ledger.time)
        ).distinct()
        start = col("_interval")
        interval_starts = sequence(
            start - preceding * self.length,
            start + following * self.length,
            lit(self.length),
        )
        target_intervals = batch_intervals.withColumn(
            "_interval", explode(interval_starts)
        )
        with_interval = df.select("*", self._interval(time_col))
        return with_interval.join(
            target_intervals, [*self.keys, "_interval"], "left_semi"
        ).select(df.columns)

    def _interval(self, time_col: str) -> Column:
        return unix_micros(interval_start(time_col, self.length)).alias("_interval")


@contextmanager
def revising(
    ledger: DeduplicatedTable,
    batch: DataFrame,
    keys: Sequence[str],
    length: int,
    times: DataFrame | None = None,
) -> Iterator[AffectedIntervals]:
    """Insert a batch into `ledger` and yield the intervals that must be recomputed.

    The first batch may be a large backlog, so it is not cached. It is read only once if `times` is
    provided (see `DeduplicatedTable.insert`).
    """
    if ledger.is_empty():
        ledger.insert(batch, times)
        yield AffectedIntervals(ledger, keys, length, None)
        return
    with cached(batch):
        ledger.insert(batch)
        yield AffectedIntervals(ledger, keys, length, batch)


class SeenEvents:
    """Filters out redelivered events. `details` is the DDL for columns to store besides the ID and arrival time.

    A redelivered event keeps its original `received_at`, so a batch is compared only against stored
    events with the same arrival times, regardless of how late they were.
    """

    def __init__(self, spark: SparkSession, path: str, details: str):
        # `batch` is the label of the batch in which the event was first seen.
        schema = f"event_id bigint, received_at timestamp, batch string, {details}"
        self.ledger = DeduplicatedTable(
            spark, path, schema, ["event_id"], "received_at", repeats=True
        )

    def admit(self, batch: DataFrame, batch_label: str) -> DataFrame:
        """Store and return the deduplicated events first seen in this batch. A replay returns the same events."""
        is_first_batch = self.ledger.is_empty()
        self.ledger.insert(batch.withColumn("batch", lit(batch_label)))
        return (
            self.ledger.read()
            if is_first_batch
            else self.ledger.around(batch).where(col("batch") == batch_label)
        )
