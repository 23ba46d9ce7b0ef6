import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, replace

from marketfeed.llm import queries
from marketfeed.llm.byte_bpe import (
    SPLIT_PATTERN,
    PrefixEncoder,
    Vocabulary,
    decode,
    encode,
    build_prefix_tables,
    revise,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    to_sorted_tuples,
)

TEXTS = st.text("aeinst 'l\n\t10.-éß語😀\x1c\x85", max_size=40)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(queries.resolve_tokenizer_path(queries.BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def encoder(vocabulary) -> PrefixEncoder:
    return PrefixEncoder(vocabulary)


@pytest.fixture(scope="module")
def merged(vocabulary):
    """Reference BPE encoder that merges pairs with tiktoken, independently of the code under test."""
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(database=None, deadline=None, max_examples=300)
@given(st.text("aeinrst", min_size=1, max_size=60))
def test_prefix_table_matches_reference_for_every_prefix(encoder, merged, word):
    table = encoder.extend(word.encode(), [])
    assert all(
        encoder.ids(table[:end]) == merged(word[:end]) for end in range(len(word) + 1)
    )


@settings(database=None, deadline=None, max_examples=500)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_encoding_matches_full_encoding(
    encoder, merged, prefix, old, new, suffix
):
    text = prefix + old + suffix
    new_text = prefix + new + suffix
    revised = encoder.revise(text, encoder.revise("", [], text), new_text)
    assert revised == encoder.revise("", [], new_text) and encoder.ids(
        revised
    ) == merged(new_text)


def test_every_token_encodes_to_itself(vocabulary, encoder):
    assert all(
        encoder.extend(token.encode("latin-1"), [])[-1] == rank
        for token, rank in vocabulary.ranks.items()
    )


def test_pretokenization_matches_reference_for_all_assigned_characters(encoder, merged):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"a{character}'s 1{character}" for character in assigned_chars]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(merged, texts))


def test_vocabulary_rejects_token_without_valid_merge():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="no merge"):
        Vocabulary({**single_bytes, b"abc": 256})


def test_edge_case_rows_round_trip(spark, vocabulary, merged):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 20_001,
        " " * 5000 + "x",
        make_random_text(0, 50_000),
        "twice",
        "twice",
    ]
    doc_ids = [*range(len(texts) - 3), None, 99, 99]
    actual = decode(encode(documents(spark, texts, doc_ids), vocabulary), vocabulary)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, merged(text or ""), (text or "").encode())
        for doc_id, text in zip(doc_ids, texts)
    )
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).isEmpty()


def test_revise_updates_prefix_tables_after_edits_and_appends(
    spark, vocabulary, merged
):
    tables = build_prefix_tables(
        documents(spark, [None, "the market", "mark my words", "untouched"]), vocabulary
    )
    edited = tables.withColumn(
        "new_text", concat(replace("text", lit("mark"), lit("bask")), lit("ing"))
    )
    expected = ["ing", "the basketing", "bask my wordsing", "untoucheding"]
    actual = to_sorted_tuples(revise(edited, vocabulary), "doc_id", "text", "ids")
    assert actual == [
        (doc_id, text, merged(text)) for doc_id, text in enumerate(expected)
    ]


def test_sample_corpus_encoding_matches_reference(spark, sample_corpus, merged):
    def compute_digests(text: str) -> tuple:
        token_ids = merged(text)
        return (
            len(token_ids),
            sha256(",".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    texts = to_sorted_tuples(
        queries.read(spark, sample_corpus, "documents"), "doc_id", "text"
    )
    assert to_sorted_tuples(queries.token_round_trip(spark, sample_corpus)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in texts
    ]
