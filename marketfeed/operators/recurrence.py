"""Recurrences: calculations in which each row depends on the result of the previous row.

Window functions cannot express these, so a small vectorized kernel processes the rows while Spark
partitions, sorts and streams them. A long series is read twice, regardless of its block count:

1. Reduce all blocks in parallel to compact *digests*. A digest summarizes the state transition over
   its rows for any initial state.
2. Apply each series' digests in order to get the initial state of every block.
3. Evaluate all blocks in parallel from their initial states.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketfeed.operators.cuts import BLOCK
from marketfeed.operators.series import Series
from marketfeed.schemas import column_names

# Approximate maximum number of rows per digest, which bounds task memory.
DIGEST_ROWS = 1 << 17

# The state is empty before the first row of a series.
State = Sequence[float]
Digest = Sequence[np.ndarray]
BlockId = tuple[str, int]

_DOUBLE_LIST_TYPE = pa.list_(pa.float64())


class Recurrence(ABC):
    """A stateful calculation over consecutive values, whose state is a short sequence of doubles."""

    @property
    @abstractmethod
    def columns(self) -> str:
        """The DDL schema of the output columns."""

    @abstractmethod
    def advance(
        self, values: np.ndarray, state: State
    ) -> tuple[list[np.ndarray], State]:
        """Return the output columns and the final state for a non-empty array of values."""

    @abstractmethod
    def digest(self, values: np.ndarray) -> Digest:
        """Summarize a non-empty array of values for use by `skip`."""

    @abstractmethod
    def skip(self, digest: Digest, state: State) -> State:
        """Return the state that `advance` would reach over the values summarized by `digest`."""


def run_recurrence(
    df: DataFrame, key_col: str, order: Sequence[str], value_col: str, rule: Recurrence
) -> DataFrame:
    """Append the recurrence's output columns. `key_col` (string) and `value_col` (double) must be non-null."""
    series = Series.of(df, [key_col], order)
    runner = _RecurrenceRunner(key_col, value_col, rule)
    schema = StructType([*df.schema, *StructType.fromDDL(rule.columns)])
    add_columns = partial(
        runner.add_columns, entries=_compute_initial_states(series, runner)
    )
    return (
        _partition_and_sort_blocks(series)
        .select(*df.columns, BLOCK)
        .mapInArrow(add_columns, schema)
    )


@dataclass(frozen=True)
class _RecurrenceRunner:
    """Executor-side `mapInArrow` functions. Each expects sorted record batches."""

    key: str
    value: str
    rule: Recurrence

    def digests(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            block_slice for batch in batches for block_slice in self._stretches(batch)
        )
        for (key, block), group in groupby(slices, itemgetter(0)):
            for chunk_index, values in enumerate(
                _rebatch_arrays(map(itemgetter(1), group), DIGEST_ROWS)
            ):
                digest = pa.array(
                    [[np.asarray(part, float) for part in self.rule.digest(values)]],
                    pa.list_(_DOUBLE_LIST_TYPE),
                )
                yield pa.record_batch(
                    {
                        "key": [key],
                        "block": [block],
                        "number": [chunk_index],
                        "digest": digest,
                    }
                )

    def exits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (
            row
            for batch in batches
            for row in zip(batch["key"], batch["block"], batch["digest"])
        )
        states: dict[str, State] = {}
        for (key, block), group in groupby(
            digests, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            for *_, digest in group:
                states[key] = self.rule.skip(
                    [part.values.to_numpy() for part in digest.values],
                    states.get(key, ()),
                )
            yield pa.record_batch(
                {
                    "key": [key],
                    "block": [block],
                    "state": pa.array([states[key]], _DOUBLE_LIST_TYPE),
                }
            )

    def add_columns(
        self, batches: Iterable[pa.RecordBatch], entries: dict[BlockId, State]
    ) -> Iterator[pa.RecordBatch]:
        states = dict(entries)
        for batch in batches:
            block_outputs = []
            for block_id, values in self._stretches(batch):
                new_columns, states[block_id] = self.rule.advance(
                    values, states.get(block_id, ())
                )
                block_outputs.append(new_columns)
            result = batch.drop_columns(BLOCK)
            for name, chunks in zip(
                column_names(self.rule.columns), zip(*block_outputs)
            ):
                result = result.append_column(name, pa.array(np.concatenate(chunks)))
            yield result

    def _stretches(self, batch: pa.RecordBatch) -> Iterator[tuple[BlockId, np.ndarray]]:
        """Yield the ID and values of each block in the batch."""
        keys = batch[self.key]
        blocks = batch[BLOCK].to_numpy()
        values = batch[self.value].to_numpy()
        is_boundary = pc.not_equal(keys[1:], keys[:-1]).to_numpy(
            zero_copy_only=False
        ) | (blocks[1:] != blocks[:-1])
        for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            yield (keys[start].as_py(), int(blocks[start])), values[start:end]


def _rebatch_arrays(
    arrays: Iterable[np.ndarray], min_length: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into chunks of at least `min_length` values. The last chunk may be shorter."""
    buffer: list[np.ndarray] = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= min_length:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _partition_and_sort_blocks(series: Series) -> DataFrame:
    partition_cols = [*series.cuts.keys, BLOCK]
    return series.blocks.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, *series.cuts.order
    )


def _compute_initial_states(
    series: Series, runner: _RecurrenceRunner
) -> dict[BlockId, State]:
    """Return the initial state of each block that continues a series. Collects at most two states per boundary."""
    if not series.cuts:
        return {}
    split_df = _partition_and_sort_blocks(
        series.where(series.cuts.is_divided())
    ).select(runner.key, BLOCK, runner.value)
    digests = split_df.mapInArrow(
        runner.digests,
        "key string, block long, number long, digest array<array<double>>",
    )
    sorted_digests = digests.repartition("key").sortWithinPartitions(
        "key", "block", "number"
    )
    final_states = sorted_digests.mapInArrow(
        runner.exits, "key string, block long, state array<double>"
    ).collect()
    return {(key, block + 1): state for key, block, state in final_states}
