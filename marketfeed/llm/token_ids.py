"""Batch encoding of texts to token ids with any tokenizer from the `tokenizers` library."""

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketfeed.llm.batches import MemoizedTransform, flatten_bytes, lengths_to_offsets
from marketfeed.llm.words import split_words

# A simple word is a stem of Latin-1 letters followed by at most one punctuation mark.
_STEM = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_MARKS = ".,:;!?"
# Detects tokenizers that are whitespace- or case-sensitive, or that merge words with trailing punctuation.
_PROBE_TEXT = "One two,\n\tthree.  4 FIVE; it's Café: six! Seven? (eight) "


class TextTokenizer:
    """Encodes texts to the same ids as the wrapped tokenizer, without truncation, padding or added special tokens.

    For uncased tokenizers that split on whitespace and punctuation, ids are cached per distinct
    word, which is many times faster. Other tokenizers encode one text at a time.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._spellings = {
            code: self._spelling(chr(code))
            for code in range(256)
            if _STEM.match(chr(code))
        }
        self._memo = MemoizedTransform(
            lambda words: pa.array(map(self._packed_ids, words), pa.binary())
        )
        probe = pa.array([_PROBE_TEXT])
        self.goes_by_word = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, as `id_type`, and per-text offsets. Texts must be non-null."""
        return self._by_word(texts) if self.goes_by_word else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, self.id_type) for encoding in encodings]
        return np.concatenate([np.empty(0, self.id_type), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.vocabulary)
        ).dictionary_encode()
        packed_ids = self._memo.lookup(parts.dictionary).take(parts.indices)
        vocab_size = len(words.vocabulary)
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(
                packed_ids[:vocab_size], packed_ids[vocab_size:], b""
            ).take(words.codes)
        )
        return data.view(self.id_type), offsets[words.offsets] // self.id_type.itemsize

    def _packed_ids(self, word: str) -> bytes:
        """Return a word's token ids as bytes. Stems bypass the normalizer and pre-tokenizer, which dominate runtime."""
        if _STEM.fullmatch(word):
            ids = [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return array(self.id_type.char, ids).tobytes()

    def _spelling(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split `Word,` into `word` and `,` so that its variants share a cache entry. Only simple words are changed."""
    is_simple_word = pc.match_substring_regex(words, f"^{_STEM.pattern}[{_MARKS}]?$")
    stems = pc.if_else(
        is_simple_word, pc.ascii_lower(pc.ascii_rtrim(words, _MARKS)), words
    )
    has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
    return [stems, pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, -1), "")]
