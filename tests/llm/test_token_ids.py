from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketfeed.llm import queries
from marketfeed.llm.token_ids import TextTokenizer

FRAGMENTS = [
    *"aJsÉßÿİΣ語😀1 \n\xa0\x1c.,!?'(×̌",
    "The",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def plain(request) -> Tokenizer:
    return Tokenizer.from_file(queries.resolve_tokenizer_path(request.param))


@pytest.fixture(scope="module")
def tokenizer(plain) -> TextTokenizer:
    return TextTokenizer(plain.to_str())


def assert_same_ids(
    tokenizer: TextTokenizer, plain: Tokenizer, texts: list[str]
) -> None:
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_token_ids_match_reference_tokenizer(tokenizer, plain, texts):
    assert_same_ids(tokenizer, plain, texts)


def test_latin_characters_match_reference_at_every_word_position(tokenizer, plain):
    assert_same_ids(
        tokenizer,
        plain,
        [f"{c} {c}a a{c} a{c}b {c}{c}, A{c}." for c in map(chr, range(0x250))],
    )


def test_only_uncased_tokenizer_uses_per_word_encoding(tokenizer, plain):
    assert tokenizer.goes_by_word == (plain.encode("A").ids == plain.encode("a").ids)


def test_ignores_truncation_and_padding_settings(plain):
    fixed_length_tokenizer = Tokenizer.from_str(plain.to_str())
    fixed_length_tokenizer.enable_truncation(4)
    fixed_length_tokenizer.enable_padding(length=4)
    assert_same_ids(
        TextTokenizer(fixed_length_tokenizer.to_str()),
        plain,
        ["", "a", "1234567890 " * 5],
    )
