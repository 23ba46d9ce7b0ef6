"""The exchange algorithm for word clustering (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998).

Greedily maximises a class bigram model's likelihood by reassigning one unit at a time. Class 0 is reserved for unit 0.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class ContextCounts(NamedTuple):
    """Per-class counts of the other units that follow and precede a unit, plus its self-bigram count."""

    following: np.ndarray
    preceding: np.ndarray
    repeats: float


@dataclass(frozen=True)
class ClassPairs:
    """Class bigram counts, where `counts[a, b]` is the number of times class b follows class a."""

    counts: np.ndarray

    @classmethod
    def of(
        cls, bigram_counts: np.ndarray, classes: np.ndarray, class_count: int
    ) -> "ClassPairs":
        membership = np.eye(class_count)[classes]
        return cls(membership.T @ bigram_counts @ membership)

    def with_unit(
        self, context: ContextCounts, target_class: int, times: int = 1
    ) -> "ClassPairs":
        counts = self.counts.copy()
        counts[target_class] += times * context.following
        counts[:, target_class] += times * context.preceding
        counts[target_class, target_class] += times * context.repeats
        return ClassPairs(counts)

    def without_unit(self, context: ContextCounts, current_class: int) -> "ClassPairs":
        return self.with_unit(context, current_class, times=-1)

    def best_class(self, context: ContextCounts) -> int:
        """Return the class that maximises the likelihood for a currently unassigned unit."""
        following, preceding, repeats = context
        diagonal = self.counts.diagonal()
        totals = self.counts.sum(axis=1) + preceding
        row_gains = _xlogx_delta(
            self.counts[:, following > 0], following[following > 0]
        ).sum(axis=1)
        column_gains = _xlogx_delta(
            self.counts[preceding > 0], preceding[preceding > 0, None]
        ).sum(axis=0)
        # A class's diagonal entry is in both its row and its column, so both increments must be applied together.
        diagonal_correction = _xlogx_delta(
            diagonal + following, preceding + repeats
        ) - _xlogx_delta(diagonal, preceding)
        gains = (
            row_gains
            + column_gains
            + diagonal_correction
            - 2 * _xlogx_delta(totals, following.sum() + repeats)
        )
        return 1 + int(np.argmax(gains[1:]))


def exchange_classes(
    bigram_counts: np.ndarray, class_count: int, sweeps: int
) -> np.ndarray:
    """Return the class of each unit, where `bigram_counts[u, v]` is the number of times unit v follows u.

    Each sweep reassigns every unit in turn to its best class. Stops on convergence or after `sweeps` sweeps.
    """
    frequencies = bigram_counts.sum(axis=0)
    by_frequency = 1 + np.argsort(-frequencies[1:], kind="stable")
    classes = np.zeros(len(bigram_counts), np.int64)
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % (class_count - 1)
    class_pairs = ClassPairs.of(bigram_counts, classes, class_count)

    for _ in range(sweeps):
        previous_classes = classes.copy()
        for unit in by_frequency[frequencies[by_frequency] > 0]:
            self_counts = bigram_counts[unit, unit] * (
                np.arange(class_count) == classes[unit]
            )
            neighbour_counts = (
                np.bincount(classes, counts, class_count) - self_counts
                for counts in (bigram_counts[unit], bigram_counts[:, unit])
            )
            context = ContextCounts(*neighbour_counts, bigram_counts[unit, unit])
            remaining_pairs = class_pairs.without_unit(context, classes[unit])
            classes[unit] = remaining_pairs.best_class(context)
            class_pairs = remaining_pairs.with_unit(context, classes[unit])
        if np.array_equal(classes, previous_classes):
            break
    return classes


def _xlogx_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in n log n when `increment` is added to `counts`."""
    return (counts + increment) * np.log(
        np.maximum(counts + increment, 1)
    ) - counts * np.log(np.maximum(counts, 1))
