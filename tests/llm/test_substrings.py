import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketfeed.llm import queries, statements, substrings
from marketfeed.llm.substrings import (
    WindowCounter,
    remove_repeats,
    deduplicate_substrings,
)
from marketfeed.llm.words import hash_ngrams, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    run_reference_sql,
    to_sorted_tuples,
    words_of,
)


def reference_substring_dedup(texts: list, width: int) -> list[list[str]]:
    tokenized_docs = list(map(words_of, texts))
    windows = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    deduped_docs = []
    for words, doc_windows in zip(tokenized_docs, windows):
        removed_positions = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        deduped_docs.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return deduped_docs


@pytest.mark.parametrize(
    ("width", "sample_share"), [(35, 0.01), (35, 1.0), (9, 1.0), (1, 1.0)]
)
def test_remove_repeats_matches_brute_force(spark, monkeypatch, width, sample_share):
    monkeypatch.setattr(substrings, "SAMPLE_SHARE", sample_share)
    monkeypatch.setattr(substrings, "BUCKET_TEXT_BYTES", 10_000)
    shared_passage = make_random_text("common", 60)
    repeated_passage = make_random_text("twice", 40)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 200,
        f"{repeated_passage} and {repeated_passage}",
        repeated_passage.upper(),
        f"{make_random_text('long', 40_000)} {shared_passage}",
    ]
    texts += [
        f"{make_random_text(i, i)} {shared_passage}\n{make_random_text(-i, 20)}"
        for i in range(1, 40)
    ]
    texts += [
        f"{side} {make_random_text(f'of {size}', size)} {side}"
        for size in (34, 35, 36)
        for side in ("left", "right")
    ]
    texts += [" ".join(random.Random(seed).choices("ab", k=60)) for seed in range(20)]

    actual = to_sorted_tuples(remove_repeats(documents(spark, texts), width))
    for (_, deduped_text, n_words, n_removed), text, expected_words in zip(
        actual, texts, reference_substring_dedup(texts, width), strict=True
    ):
        assert (words_of(deduped_text), n_words, n_removed) == (
            expected_words,
            len(words_of(text)),
            n_words - len(expected_words),
        )
        assert n_removed or deduped_text == text


def test_handles_null_ids_duplicate_ids_and_whitespace(spark):
    texts = [
        "p q r s",
        "p q r s",
        " keep\n\nthis x y z\tend\n",
        "x  y\nz",
        "own words stay ",
        None,
    ]
    df = documents(spark, texts, [1, 1, None, 2, 2, None])
    expected_rows = [
        (None, None, 0, 0),
        (None, "keep\n\nthis\tend", 6, 3),
        (1, "", 4, 4),
        (1, "", 4, 4),
        (2, "", 3, 3),
    ]
    assert to_sorted_tuples(remove_repeats(df, width=3)) == [
        *expected_rows,
        (2, "own words stay ", 3, 0),
    ]
    deduped_df = deduplicate_substrings(df, width=3)
    assert deduped_df.columns == df.columns
    expected_texts = (None, "keep\n\nthis\tend", "own words stay ")
    assert to_sorted_tuples(deduped_df, "text", "remains") == [
        (text, "mine") for text in expected_texts
    ]


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def scatter_windows(texts: list[str], frequent_passage: str = "") -> pa.RecordBatch:
    frequent_hashes = hash_ngrams(
        split_words(pa.array([frequent_passage])).hashes(), substrings.MINIMISER_WORDS
    )
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text_hash": range(len(texts)), "text": texts}
    )
    return next(WindowCounter(35, 1000, frequent_hashes, b"").scatter(batch))


def test_windows_are_grouped_and_deduplicated_before_shuffle():
    shuffle_batch = scatter_windows([make_random_text(0, 5034)] * 50)
    assert (
        sum(shuffle_batch["windows"].to_pylist()) == 5000
        and len(shuffle_batch) < 5000 / 12
    )


def test_frequent_passage_does_not_skew_buckets():
    passage = make_random_text("passage", 34)
    texts = [
        f"{make_random_text(seed, 20)} {passage} {make_random_text(-seed, 20)}"
        for seed in range(1, 500)
    ]
    assert np.bincount(scatter_windows(texts)["bucket"]).max() > 400
    assert np.bincount(scatter_windows(texts, passage)["bucket"]).max() < 25


def test_query_matches_reference_sql(spark, sample_corpus):
    actual = to_sorted_tuples(queries.repeated_passages(spark, sample_corpus))
    assert actual == run_reference_sql(statements.REPEATED_PASSAGES, sample_corpus)
