"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
bytes (Berglund and van der Merwe, 2023). Each prefix therefore has exactly one valid last token: the
one that ends there and is compatible with the last token of the preceding prefix. Storing these in a
prefix table lets the encoding be recovered by backtracking. Appending bytes requires no recomputation,
and an edit is re-encoded from its start position.
"""

import base64
import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, make_valid_utf8

from marketfeed.llm.batches import (
    Batches,
    MemoizedTransform,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    broadcast_factory,
    iter_text_chunks,
)
from marketfeed.llm.frames import select_id_and_text
from marketfeed.llm.splitting import Splitter
from marketfeed.llm.words import encode_word_lists

# Pre-tokenization pattern expected by the public 50k byte-level vocabularies. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PREFIX_TABLE_SCHEMA = (
    "doc_id long, text string, last_tokens array<int>, ids array<int>"
)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_DECODE_BATCH_SIZE = 128


class Vocabulary:
    """BPE vocabulary with each token's rank and merge pair. Token bytes are stored as Latin-1 strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = Splitter(pattern)
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        if any(chr(byte) not in self.ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, token in sorted(self.tokens.items()):
            if len(token) > 1:
                self.parts[rank] = self._parts_of(token, rank)

    @classmethod
    def load(cls, ranks_file: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def stay_apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Check whether two tokens are compatible: their bytes encode to the same pair using ranks below `before`.

        Merges are undone in reverse order. At each step, the two tokens at the boundary must not form
        a higher-priority merge. Ties go to the leftmost merge.
        """
        while (
            self.ranks.get(self.tokens[left] + self.tokens[right], math.inf) >= before
        ):
            if left in self.parts and (left > right or right not in self.parts):
                before, left = left, self.parts[left][1]
            elif right in self.parts:
                before, right = right + 1, self.parts[right][0]
            else:
                return True
        return False

    def spellings(self) -> pa.Array:
        """Return token bytes indexed by rank, with null for unused ranks."""
        tokens = map(self.tokens.get, range(max(self.tokens) + 1))
        return pa.array([token and token.encode("latin-1") for token in tokens])

    def _parts_of(self, token: str, rank: int) -> tuple[int, int]:
        for split_index in range(1, len(token)):
            left = self.ranks.get(token[:split_index], rank)
            right = self.ranks.get(token[split_index:], rank)
            if max(left, right) < rank and self.stay_apart(left, right, before=rank):
                return left, right
        raise ValueError(f"token {rank} is no merge of earlier tokens")


class PrefixEncoder:
    """Incremental BPE encoder based on prefix tables, which store the last token of each byte prefix."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = vocabulary.split
        self._memo = MemoizedTransform(self._packed_ids)
        self._stay_apart = lru_cache(1 << 17)(vocabulary.stay_apart)
        self._sizes = {rank: len(token) for rank, token in vocabulary.tokens.items()}
        self._longest = max(self._sizes.values())
        self._matcher = ahocorasick.Automaton()
        for rank, token in vocabulary.tokens.items():
            self._matcher.add_word(token, (rank, len(token)))
        self._matcher.make_automaton()

    def extend(self, piece: bytes, table: list[int]) -> list[int]:
        """Extend a partial prefix table in place to cover all of `piece`, and return it."""
        is_compatible = self._stay_apart
        table_len = len(table)
        for end, (token, token_len) in self._matcher.iter(
            piece.decode("latin-1"), max(0, table_len - self._longest)
        ):
            if end == table_len and (
                token_len > end or is_compatible(table[end - token_len], token)
            ):
                table.append(token)
                table_len += 1
        return table

    def ids(self, table: list[int]) -> list[int]:
        """Recover token IDs by backtracking through the prefix table of one or more consecutive pieces."""
        ids, end = [], len(table) - 1
        while end >= 0:
            ids.append(table[end])
            end -= self._sizes[table[end]]
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token IDs, reusing cached encodings for repeated pieces."""
        pretokenized = map(self._split, texts.to_numpy(zero_copy_only=False))
        pieces = encode_word_lists(
            pa.concat_arrays(
                [pa.array([doc], pa.list_(pa.string())) for doc in pretokenized]
            )
        )
        data, offsets = flatten_bytes(
            self._memo.lookup(pieces.vocabulary).take(pieces.codes)
        )
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(offsets[pieces.offsets] // ids.itemsize, ids)

    def revise(self, old_text: str, table: list[int], new_text: str) -> list[int]:
        """Return `new_text`'s prefix table, recomputing only from the first changed byte to the last changed piece."""
        old, new = (
            [piece.encode() for piece in self._split(text)]
            for text in (old_text, new_text)
        )
        prefix_count = len(commonprefix([old, new]))
        suffix_count = len(
            commonprefix([old[prefix_count:][::-1], new[prefix_count:][::-1]])
        )
        prefix_bytes = sum(map(len, old[:prefix_count]))
        suffix_bytes = sum(map(len, old[len(old) - suffix_count :]))
        new_table = table[:prefix_bytes]
        replaced_piece = b"".join(old[prefix_count : prefix_count + 1])
        for piece in new[prefix_count : len(new) - suffix_count]:
            new_table += self.extend(
                piece,
                table[
                    prefix_bytes : prefix_bytes
                    + len(commonprefix([replaced_piece, piece]))
                ],
            )
        return new_table + table[len(table) - suffix_bytes :]

    def _packed_ids(self, pieces: list[str]) -> pa.Array:
        encodings = [self.ids(self.extend(piece.encode(), [])) for piece in pieces]
        lengths = np.fromiter(map(len, encodings), np.int64)
        return to_binary_array(
            np.fromiter(chain.from_iterable(encodings), np.int32),
            lengths_to_offsets(lengths),
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full `text` without special tokens, returning `doc_id` and `ids`.

    Null or empty text produces no tokens. Null and duplicate document IDs pass through, and there is no shuffle.
    Runtime is linear in the text length, even for arbitrarily long pieces.
    """
    get_encoder = _broadcast_encoder(documents, vocabulary)

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": get_encoder().encode(chunk["text"])}
            )

    return select_id_and_text(documents).mapInArrow(
        encode_batches, "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, replacing it if present. Null `ids` decode to empty bytes.

    Decoding fails if a token ID is not in the vocabulary.
    """
    get_token_bytes = broadcast_factory(
        encoded_df.sparkSession, lambda x: x, vocabulary.spellings()
    )

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        starts = range(0, len(ids), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                _decode_token_ids(
                    ids.slice(start, _DECODE_BATCH_SIZE), get_token_bytes()
                )
                for start in starts
            ]
        )

    return encoded_df.withColumn("decoded", decode_udf("ids"))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run `encode` and `decode` in a single pass, using one Python worker per task instead of two."""
    get_encoder = _broadcast_encoder(documents, vocabulary)
    get_token_bytes = broadcast_factory(
        documents.sparkSession, lambda x: x, vocabulary.spellings()
    )

    def round_trip_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ids = get_encoder().encode(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "decoded": _decode_token_ids(ids, get_token_bytes()),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        round_trip_batches, "doc_id long, ids array<int>, decoded binary"
    )


def build_prefix_tables(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize like `encode`, also returning `text` and `last_tokens` (one entry per byte) for incremental updates."""
    empty_state = {"text": lit(""), "last_tokens": array().cast("array<int>")}
    return revise(
        select_id_and_text(documents)
        .withColumnRenamed("text", "new_text")
        .withColumns(empty_state),
        vocabulary,
    )


def revise(prefix_tables: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Incrementally update `build_prefix_tables` output from a `new_text` column, treating null as empty.

    The result matches a full re-encode, whether text was appended, inserted, replaced or deleted.
    """
    get_encoder = _broadcast_encoder(prefix_tables, vocabulary)

    def reencode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, size=1 << 20):
            edits = zip(chunk["old_text"], chunk["last_tokens"], chunk["text"])
            new_tables = [
                get_encoder().revise(*(value.as_py() for value in edit))
                for edit in edits
            ]
            ids = pa.array(map(get_encoder().ids, new_tables), _TOKEN_IDS_TYPE)
            output = chunk.select(["doc_id", "text"])
            yield output.append_column(
                "last_tokens", pa.array(new_tables, _TOKEN_IDS_TYPE)
            ).append_column("ids", ids)

    new_text = coalesce(make_valid_utf8("new_text"), lit("")).alias("text")
    edits_df = prefix_tables.select(
        col("doc_id").cast("long"),
        col("text").alias("old_text"),
        "last_tokens",
        new_text,
    )
    return edits_df.mapInArrow(reencode_batches, _PREFIX_TABLE_SCHEMA)


def _decode_token_ids(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    tokens = token_bytes.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    data, offsets = flatten_bytes(tokens)
    return to_binary_array(
        data,
        offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )


def _broadcast_encoder(
    df: DataFrame, vocabulary: Vocabulary
) -> Callable[[], PrefixEncoder]:
    return broadcast_factory(df.sparkSession, PrefixEncoder, vocabulary)
