"""Utilities for processing Arrow batches within a task using bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]
Built = TypeVar("Built")

CHUNK_BYTES = 4 << 20


def iter_text_chunks(
    batches: Batches, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of roughly `size` bytes of `text`. Individual values are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(find_run_boundaries(cumulative_bytes // size)):
            yield batch.slice(start, end - start)
            release_memory()


def release_memory() -> None:
    """Release unused memory that Arrow's pool would otherwise retain in workers reused across tasks."""
    pa.default_memory_pool().release_unused()


def iter_group_aligned_batches(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no group spans batches. Group size must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_boundaries(combined[key].to_numpy())[-2]
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(starts[i], starts[i] + lengths[i])` for every i."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the buffer of `data`, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lookup_indices(
    unique_keys: pa.Array, candidates: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return each key's index in `candidates`, or -1. The hash table is built only on the smaller `unique_keys`."""
    key_indices = pc.index_in(candidates, unique_keys).fill_null(-1).to_numpy()
    indices = np.full(len(unique_keys), -1)
    indices[key_indices[key_indices >= 0]] = np.flatnonzero(key_indices >= 0)
    return indices


def broadcast_factory(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast bounded-size arguments and return a getter that lazily calls `factory(*args)` once per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": cloudpickle.dumps(args)})

    def get_or_create() -> Built:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = factory(
                *cloudpickle.loads(worker_cache["arguments"])
            )
        return worker_cache["built"]

    return get_or_create


class MemoizedTransform:
    """Memoize an expensive string-to-binary function.

    Results are cached up to `capacity` bytes. Frequent strings are likely to be cached before it fills up.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 32 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())

    def lookup(self, unique_keys: pa.Array) -> pa.Array:
        indices = lookup_indices(unique_keys, self._keys)
        missing_keys = unique_keys.filter(indices < 0)
        indices[indices < 0] = len(self._keys) + np.arange(len(missing_keys))
        values = pa.concat_arrays(
            [
                self._values,
                self._compute(missing_keys.to_numpy(zero_copy_only=False).tolist()),
            ]
        )
        if self._keys.nbytes + missing_keys.nbytes + values.nbytes <= self._capacity:
            self._keys, self._values = (
                pa.concat_arrays([self._keys, missing_keys]),
                values,
            )
        return values.take(indices)
