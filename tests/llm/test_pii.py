"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from marketfeed.llm import queries
from marketfeed.llm.pii import (
    estimate_reliabilities,
    find_spans,
    fit_span_model,
    redact,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, to_sorted_tuples

MASKING_CASES = {
    "😀 write to jo.doe@example.org, or 10.0.0.255.": "😀 write to [EMAIL], or [IP].",
    "\ufeffpay 4111 1111 1111 1111\ufeff or call +1 (555) 555-0100": "\ufeffpay [CARD]\ufeff or call [PHONE]",
    "+4222222222222 is both": "[PHONE] is both",
    "call me at 555-555-0142 or jo [at] example [dot] org": "call me at [PHONE] or [EMAIL]",
    'token = "0123456789abcdef0123456789abcdef", password: not-real': 'token = "[SECRET]", password: [SECRET]',
    "SSN 123-45-6789, born on 01/02/1990": "SSN [SSN], born on [BIRTH_DATE]",
    "pay into DE89 3704 0044 0532 0130 00": "pay into [IBAN]",
    "Dear Mary Miller, he lives at 12 Example Street now": "Dear [NAME], he lives at [ADDRESS] now",
}
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "4111 1111 1111 1112 and 10.0.0.256 and +1 234 fail their checks",
    "commit 0123456789abcdef0123456789abcdef01234567 of 2020-01-02, order 555-555-0142",
    "Licensed under the General Public License in New York. The The The end.",
]


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    weighted_digits = (
        digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits(value)))
    )
    return (
        13 <= len(digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def base_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module", params=["sample", "nothing"])
def model(request, spark, sample_corpus):
    sample_df = queries.read(spark, sample_corpus, "documents")
    return fit_span_model(
        sample_df if request.param == "sample" else documents(spark, [])
    )


def test_base_spans_match_reference_implementation(spark, model):
    fragments = [*"0014259", *"...  --+(@@_a😀\n", "255", "256", "0007", "1.2.", "b.c"]
    fragments += ["a@b.c", "4111111111111111", "+49 30"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=80)) for seed in range(400)
    ]
    rows = to_sorted_tuples(find_spans(documents(spark, texts), model))
    actual = [[span[:3] for span in spans if span.is_base] for _, spans in rows]
    assert actual == list(map(base_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == REFERENCE_RULES.keys()


def test_redacts_pii_and_preserves_clean_text(spark, model):
    df = documents(spark, [*MASKING_CASES, *PII_FREE_TEXTS])
    redacted_df = redact(df, model)
    assert redacted_df.columns == df.columns
    assert [text for _, text in to_sorted_tuples(redacted_df, "doc_id", "text")] == [
        *MASKING_CASES.values(),
        *PII_FREE_TEXTS,
    ]


def test_handles_long_texts_many_spans_and_null_or_duplicate_ids(spark, model):
    long_texts = [
        "a" * 200_000 + " @",
        "1" * 200_000,
        "1 " * 100_000,
        "+1" + " " * 200_000,
    ]
    df = documents(
        spark,
        [*long_texts, "x@y" + ".z" * 50_000, *["é a@b.co " * 20_000] * 2],
        [0, 1, 2, 3, None, 4, 4],
    )
    redacted_texts = [
        text for _, text in to_sorted_tuples(redact(df, model), "doc_id", "text")
    ]
    assert redacted_texts == ["[EMAIL]", *long_texts, *["é [EMAIL] " * 20_000] * 2]
    assert find_spans(documents(spark, []), model).isEmpty()


def test_estimates_reliabilities_from_unlabelled_votes():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    labels = np.where(rng.random((20_000, 1)) < 0.25, 1, -1)
    votes = (
        labels
        * np.where(rng.random((20_000, 5)) < true_reliabilities, 1, -1)
        * (rng.random((20_000, 5)) < 0.6)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates, _ = estimate_reliabilities(
        patterns, np.full(len(counts), np.nan), counts
    )
    np.testing.assert_allclose(estimates, true_reliabilities, atol=0.02)


def test_query_matches_reference_without_python_udfs_or_shuffle(
    spark, sample_corpus, capsys
):
    result_df = queries.personal_data(spark, sample_corpus)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    texts = to_sorted_tuples(
        queries.read(spark, sample_corpus, "documents"), "doc_id", "text"
    )
    for row, (_, text) in zip(to_sorted_tuples(result_df), texts, strict=True):
        spans = [":".join(map(str, span)) for span in base_spans(text)]
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'(?i)token = "(\w+)"', text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        assert row[1:] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
            ",".join(spans + secret_spans),
        )
