"""Recurrences that segment a series into runs, each of which ends as soon as it crosses a threshold.

A run's end depends on its start, and therefore on all earlier values. However, a chunk of values
depends on its history only through the end of its first run. A digest therefore stores:

* the *head*: the values at which the first run can end;
* for each head value, the number of subsequent closed runs and the start of the final, open run;
* the *tail*: the values from the earliest such start onward.

A digest is about as long as two runs.
"""

import math
from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from marketfeed.operators.recurrence import Digest, Recurrence, State

RUN_NO, ENDS_RUN = "run_no", "ends_run"

_SUM_BATCH_SIZE = 1 << 20


class Runs(Recurrence):
    """Adds a 1-based `RUN_NO`, `ENDS_RUN`, and the run statistics named in `figures`.

    The statistics are final in a run's last row, and replaying them as input values is equivalent to
    replaying the whole run. The state is therefore the number of closed runs, followed by the
    statistics of the open run.
    """

    figures: ClassVar[tuple[str, ...]]
    # Offset from the end of one run to the start of the next: 0 if they share a value.
    gap: ClassVar[int]

    @abstractmethod
    def ends(self, values: np.ndarray) -> np.ndarray:
        """Return the end index of a run starting at each index, or `len(values)` if it stays open."""

    @abstractmethod
    def condense(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Aggregate consecutive runs into one row per statistic and one column per run. `ends` is inclusive."""

    def matters(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values that can affect a run that already contains all preceding values."""
        return np.ones(len(values), bool)

    @property
    def columns(self) -> str:
        return ", ".join(
            [
                f"{RUN_NO} bigint",
                f"{ENDS_RUN} boolean",
                *(f"{name} double" for name in self.figures),
            ]
        )

    def advance(
        self, values: np.ndarray, state: State
    ) -> tuple[list[np.ndarray], State]:
        closed_count, *open_stats = state or [0]
        values = np.concatenate([open_stats, values])
        ends_by_start = self.ends(values)
        end_chain = ends_by_start[:1]
        jump_table = self._next_ends(ends_by_start)
        while end_chain[-1] < len(values):
            end_chain = np.concatenate([end_chain, jump_table[end_chain]])
            jump_table = jump_table[jump_table]
        closed_ends = end_chain[end_chain < len(values)]

        starts = np.append(0, closed_ends + self.gap)
        ends = np.append(closed_ends, len(values) - 1)
        stats = self.condense(values, starts[starts <= ends], ends[starts <= ends])
        row_indices = np.arange(len(open_stats), len(values))
        run_indices = np.searchsorted(closed_ends, row_indices)
        columns = [
            int(closed_count) + 1 + run_indices,
            np.isin(row_indices, closed_ends),
            *stats[:, run_indices],
        ]
        return columns, self._state(
            closed_count + len(closed_ends), values[starts[-1] :]
        )

    def digest(self, values: np.ndarray) -> Digest:
        ends = self.ends(values)
        # A run that started before this chunk ends no later than one starting at its first value.
        head = np.flatnonzero(self.matters(values[: ends[0] + 1]))
        next_ends = self._next_ends(ends)[:-1]
        run_counts = (next_ends < len(values)).astype(np.int64)
        last_ends = np.where(run_counts, next_ends, np.arange(len(values)))
        while run_counts[last_ends[head]].any():
            run_counts = run_counts + run_counts[last_ends]
            last_ends = last_ends[last_ends]
        open_starts = last_ends[head] + self.gap
        tail = open_starts.min() + np.flatnonzero(
            self.matters(values[open_starts.min() :][::-1])[::-1]
        )
        return [
            values[head],
            run_counts[head],
            np.searchsorted(tail, open_starts),
            values[tail],
        ]

    def skip(self, digest: Digest, state: State) -> State:
        (closed_count, *open_stats), (head, run_counts, open_starts, tail) = (
            state or [0],
            digest,
        )
        values = np.concatenate([open_stats, head])
        first_end = self.ends(values)[0] - len(open_stats)
        if first_end == len(head):
            return self._state(closed_count, values)
        return self._state(
            closed_count + 1 + run_counts[first_end],
            tail[int(open_starts[first_end]) :],
        )

    def _next_ends(self, ends: np.ndarray) -> np.ndarray:
        """Map each possible run end to the end of the next run. The past-the-end sentinel maps to itself."""
        return np.append(ends[self.gap :], [len(ends)] * (self.gap + 1))

    def _state(self, closed_count: float, open_run: np.ndarray) -> State:
        bounds = np.array([0]), np.array([len(open_run) - 1])
        return [
            float(closed_count),
            *(self.condense(open_run, *bounds)[:, 0].tolist() if len(open_run) else []),
        ]


@dataclass(frozen=True)
class SumRuns(Runs):
    """Ends a run when its `total`, summed in order, reaches `size`. Values must be non-negative."""

    size: float

    figures = ("total",)
    gap = 1

    def ends(self, values: np.ndarray) -> np.ndarray:
        """Bound each end using prefix sums, then resolve rounding ambiguity by bisecting on the run's own sum."""
        prefix_sums = np.cumsum(np.minimum(values, 2 * self.size))
        targets = np.append(0, prefix_sums[:-1]) + self.size
        tolerance = (
            2 * len(values) * np.finfo(float).eps * (prefix_sums[-1] + self.size)
        )
        lower = np.searchsorted(prefix_sums, targets - tolerance)
        upper = np.searchsorted(prefix_sums, targets + tolerance)
        while len(unresolved := np.flatnonzero(lower < upper)):
            midpoints = (lower[unresolved] + upper[unresolved]) // 2
            is_full = self.condense(values, unresolved, midpoints)[0] >= self.size
            upper[unresolved[is_full]], lower[unresolved[~is_full]] = (
                midpoints[is_full],
                midpoints[~is_full] + 1,
            )
        return lower

    def condense(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Sum each run strictly from left to right, vectorizing across runs of similar length."""
        totals, (_, exponents) = np.empty(len(starts)), np.frexp(ends - starts)
        for exponent in np.unique(exponents).tolist():
            bucket = np.flatnonzero(exponents == exponent)
            width = 1 << exponent
            for batch in np.array_split(
                bucket, math.ceil(len(bucket) * width / _SUM_BATCH_SIZE)
            ):
                with np.errstate(over="ignore"):
                    prefix_sums = values.take(
                        starts[batch, None] + np.arange(width), mode="clip"
                    ).cumsum(axis=1)
                totals[batch] = prefix_sums[
                    np.arange(len(batch)), ends[batch] - starts[batch]
                ]
        return totals[None]


@dataclass(frozen=True)
class RangeRuns(Runs):
    """Ends a run when its `high` exceeds `ratio` times its `low`.

    The value that ends a run also starts the next one. Values must be positive.
    """

    ratio: float

    figures = ("low", "high")
    gap = 0

    def ends(self, values: np.ndarray) -> np.ndarray:
        """Find all run ends by vectorized binary search over a min/max sparse table (power-of-two windows)."""
        # A trailing NaN sentinel stops every run at the end of the array.
        padded = np.append(values, np.nan)
        windows = [np.stack([padded, padded])]
        while self._is_open(windows[-1]).any():
            shifted = windows[-1].take(
                np.arange(len(padded)) + (1 << len(windows) - 1), axis=1, mode="clip"
            )
            windows.append(_merge_extremes(windows[-1], shifted))
        ends = np.arange(len(values))
        extremes = windows[0][:, :-1]
        for level in reversed(range(len(windows) - 1)):
            extended = _merge_extremes(extremes, windows[level][:, ends])
            is_open = self._is_open(extended)
            ends = ends + is_open * (1 << level)
            extremes = np.where(is_open, extended, extremes)
        return ends

    def condense(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [
                ufunc(ufunc.reduceat(values, starts), values[ends])
                for ufunc in (np.minimum, np.maximum)
            ]
        )

    def matters(self, values: np.ndarray) -> np.ndarray:
        extremes = np.stack(
            [np.minimum.accumulate(values), np.maximum.accumulate(values)]
        )
        return (np.diff(extremes, prepend=np.nan) != 0).any(axis=0)

    def _is_open(self, extremes: np.ndarray) -> np.ndarray:
        return extremes[1] / self.ratio <= extremes[0]


def _merge_extremes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack([np.minimum(left[0], right[0]), np.maximum(left[1], right[1])])
