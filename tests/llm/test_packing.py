import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketfeed.llm import queries
from marketfeed.llm.packing import (
    TOKEN_DTYPE,
    first_fit,
    pack_documents,
    build_training_sequences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    to_sorted_tuples,
)

TOKENIZER = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def expected_pieces(
    rows: list[tuple], capacity: int, tokenizer_path: str = TOKENIZER, end_id: int = 2
) -> list[tuple]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    sequences = [
        np.array([*encoding.ids, end_id], TOKEN_DTYPE) for encoding in encodings
    ]
    return to_sorted_tuples(
        (doc_id, start, len(token_ids), token_ids[start : start + capacity].tobytes())
        for (doc_id, _), token_ids in zip(rows, sequences)
        for start in range(0, len(token_ids), capacity)
    )


def check_contiguous_lengths(pieces: list) -> dict[int, int]:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return sequence_lengths


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_packs_each_token_exactly_once_for_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's a<|endoftext|>b",
        make_random_text(0, 30_000),
        "x" * 5000,
        *["same row"] * 40,
        "no id",
    ]
    doc_ids = [*range(len(texts) - 41), *[99] * 40, None]
    pieces_df = pack_documents(
        documents(spark, texts, doc_ids),
        TOKENIZER,
        end_id=2,
        capacity=64,
        group_bytes=20_000,
    )
    pieces = pieces_df.collect()
    actual = to_sorted_tuples(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in pieces
    )
    assert actual == expected_pieces(list(zip(doc_ids, texts)), 64)
    assert max(check_contiguous_lengths(pieces).values()) == 64
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 99}) > 5


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    pieces_df = pack_documents(
        documents(spark, ["a " * 4, "a " * 3, "a"]), TOKENIZER, end_id=2, capacity=8
    )
    sequences = (
        build_training_sequences(pieces_df, pad_id=7, capacity=8)
        .orderBy("sequence_id")
        .collect()
    )
    a_id = Tokenizer.from_file(TOKENIZER).token_to_id("a</w>")
    assert [np.frombuffer(row.ids, TOKEN_DTYPE).tolist() for row in sequences] == [
        [a_id, a_id, a_id, a_id, 2, a_id, 2, 7],
        [a_id, a_id, a_id, 2],
    ]
    assert [row.piece_offsets for row in sequences] == [[0, 5], [0]]


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), TOKENIZER, end_id=2).isEmpty()


def test_supports_whitespace_preserving_tokenizer_and_out_of_vocabulary_end_id(spark):
    texts = [*EDGE_CASE_TEXTS, "Two  spaces,\n\nthen", make_random_text(0, 3000)]
    tokenizer_path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    pieces_df = pack_documents(
        documents(spark, texts), tokenizer_path, end_id=70_000, capacity=64
    )
    expected = expected_pieces(
        list(enumerate(texts)), 64, tokenizer_path, end_id=70_000
    )
    assert (
        to_sorted_tuples(pieces_df, "doc_id", "start", "doc_tokens", "ids") == expected
    )


def test_sample_corpus_is_packed_with_low_padding_overhead(spark, sample_corpus):
    pieces = queries.packed_pieces(spark, sample_corpus).collect()
    expected = expected_pieces(
        to_sorted_tuples(
            queries.read(spark, sample_corpus, "documents"), "doc_id", "text"
        ),
        4096,
    )
    actual = to_sorted_tuples(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
        for piece in pieces
    )
    assert actual == [
        (*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in expected
    ]
    lengths = check_contiguous_lengths(pieces).values()
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
