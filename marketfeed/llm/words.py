"""Word tokenization on ASCII whitespace, and word n-gram hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketfeed.llm.batches import lengths_to_offsets

_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text on ASCII whitespace, without normalization. Null texts yield no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return encode_word_lists(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def encode_word_lists(word_lists: pa.Array) -> TokenizedTexts:
    """Dictionary-encode texts that are already split into lists of words."""
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective avalanche mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash over every `width` consecutive hashes, in time independent of `width`."""
    num_ngrams = max(0, len(hashes) - width + 1)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _ROLLING_HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(num_ngrams, pow(_ROLLING_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    return mix64((prefix_sums[width:] - prefix_sums[:num_ngrams]) * inverse_powers)
