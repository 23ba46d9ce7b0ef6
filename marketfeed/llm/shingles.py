"""Word shingling and Jaccard similarity of shingle sets.

Only ASCII letters are lowercased. A text with too few words for a full shingle is treated as a single shingle.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketfeed.llm.batches import lengths_to_offsets, ranges
from marketfeed.llm.words import hash_ngrams, split_words

SHINGLE_WORDS = 5


def shingle_set(text: bytes) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(SHINGLE_WORDS, len(words)))))
    )


def compute_shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and per-text offsets. Every text has at least one hash."""
    words = split_words(pc.ascii_lower(texts))
    pad_length = SHINGLE_WORDS
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], pad_length), 0
    )
    shingle_counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 1)
    starts = ranges(
        words.offsets[:-1] + pad_length * np.arange(len(texts)), shingle_counts
    )
    return hash_ngrams(padded_hashes, SHINGLE_WORDS)[starts], lengths_to_offsets(
        shingle_counts
    )


def are_similar(
    intersection_size: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether Jaccard similarity meets the threshold, using integer arithmetic to avoid rounding errors."""
    return threshold.denominator * intersection_size >= threshold.numerator * (
        size_sum - intersection_size
    )
