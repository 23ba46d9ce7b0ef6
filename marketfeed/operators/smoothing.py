"""Exponential moving averages as a recurrence."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from marketfeed.operators.recurrence import Digest, Recurrence, State


@dataclass(frozen=True)
class ExponentialSmoothing(Recurrence):
    """Exponentially weighted moving averages (EWMAs), each seeded with the first value of the series.

    `weights` maps output column names to smoothing factors. An EWMA is linear in its initial value, so
    a digest only needs the number of values and the seed and results of one reference evaluation.
    """

    weights: Mapping[str, float]

    @property
    def columns(self) -> str:
        return ", ".join(f"{name} double" for name in self.weights)

    def advance(
        self, values: np.ndarray, state: State
    ) -> tuple[list[np.ndarray], State]:
        seeds = state or [values[0]] * len(self.weights)
        averages = [
            _compute_ewma(values, seed, alpha)
            for seed, alpha in zip(seeds, self.weights.values())
        ]
        return averages, [column[-1] for column in averages]

    def digest(self, values: np.ndarray) -> Digest:
        return [
            np.array([len(values), values[0]]),
            np.array(self.advance(values, ())[1]),
        ]

    def skip(self, digest: Digest, state: State) -> State:
        (length, reference_seed), reference_averages = digest
        decays = (1 - np.array([*self.weights.values()])) ** length
        return (
            reference_averages
            + decays * (np.array(state or reference_seed) - reference_seed)
        ).tolist()


def _compute_ewma(values: np.ndarray, seed: float, alpha: float) -> np.ndarray:
    """Compute an EWMA as a prefix scan. Each pass doubles the number of values included in every average."""
    values = np.concatenate([[seed], values])
    averages = np.concatenate([[seed], alpha * values[1:]])
    offset = 1
    while offset < len(values) and (decay := (1 - alpha) ** offset):
        averages[offset:] += decay * averages[:-offset]
        offset *= 2
    # Clip so that rounding errors cannot push an average outside the range of its inputs.
    return np.clip(
        averages, np.minimum.accumulate(values), np.maximum.accumulate(values)
    )[1:]
