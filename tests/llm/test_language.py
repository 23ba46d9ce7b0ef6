import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketfeed.llm import queries
from marketfeed.llm.language import (
    ContextTree,
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    to_sorted_tuples,
)

# Two synthetic languages with overlapping alphabets.
LETTERS = {"aa": "aeilmnorst", "bb": "aäkopstuüz"}
TRAINING = [
    (make_random_text(f"{lang}{seed}", 80, letters), lang)
    for lang, letters in LETTERS.items()
    for seed in range(5)
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def context_byte_pairs(text: str) -> list[tuple[bytes, int]]:
        padded = b"\xff" * order + text.encode()
        return [
            (padded[pos - order : pos], padded[pos])
            for pos in range(order, len(padded))
        ]

    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in context_byte_pairs(training_text)
    ):
        for skip in range(order + 1):
            next_byte_counts[context[skip:]][byte] += 1

    def byte_prob(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for skip in range(order + 1):
            candidates = {
                symbol: n
                for symbol, n in next_byte_counts[context[skip:]].items()
                if symbol not in excluded
            }
            total = sum(candidates.values()) + len(candidates)
            if byte in candidates:
                return escape_prob * candidates[byte] / total
            escape_prob *= len(candidates) / total if candidates else 1
            excluded |= candidates.keys()
        return escape_prob / (256 - len(excluded))

    return -sum(
        count * math.log2(byte_prob(*pair))
        for pair, count in Counter(context_byte_pairs(text)).items()
    )


@pytest.fixture(scope="module")
def training(spark):
    texts, langs = zip(*TRAINING, (None, "aa"), ("", "bb"), ("no label", None))
    return documents(spark, texts, langs=langs)


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_match_reference_implementation(spark, training, order):
    texts = [
        "as",
        "to",
        "zäk",
        "quiz 😀",
        make_random_text(1, 30, LETTERS["aa"]),
        "kaputt müz " * 450_000,
        "rest",
    ]
    predictions_df = identify_languages(
        documents(spark, texts).coalesce(1), fit_languages(training, order)
    )
    for (_, predicted_lang, score, bits_per_byte), text in zip(
        to_sorted_tuples(predictions_df), texts, strict=True
    ):
        bits_by_lang = {
            lang: reference_code_length(
                [t for t, label in TRAINING if label == lang], text, order
            )
            for lang in LETTERS
        }
        assert predicted_lang == min(bits_by_lang, key=bits_by_lang.get)
        assert bits_per_byte * len(text.encode()) == pytest.approx(
            bits_by_lang[predicted_lang]
        )
        assert score == pytest.approx(
            1
            / sum(
                2 ** (bits_by_lang[predicted_lang] - bits)
                for bits in bits_by_lang.values()
            )
        )


def test_pruned_tree_respects_size_limit_and_stays_normalized(training):
    model = fit_languages(training, order=3, max_grams=200)
    assert sum(len(ngrams) for ngrams, _ in model.grams.values()) <= 4 * 200
    tree = ContextTree(3, *model.grams["aa"])
    for context in (b"est", b"a s", b"\xff\xff\xff", b"???"):
        ngrams = int.from_bytes(b"\x01" + context + b"\x00") + np.arange(256)
        assert (2 ** -tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_tree_within_size_limit_is_not_pruned(training):
    full_model = fit_languages(training, order=1)
    bounded_model = fit_languages(training, order=1, max_grams=400)
    np.testing.assert_equal(bounded_model.grams, full_model.grams)


def test_pruning_preserves_counts_of_most_frequent_ngrams(training):
    ngrams, counts = fit_languages(training, order=3).grams["aa"]
    retained_ngrams, retained_counts = fit_languages(
        training, order=3, max_grams=200
    ).grams["aa"]
    is_frequent = counts >= retained_counts.min()
    np.testing.assert_equal(
        (retained_ngrams, retained_counts), (ngrams[is_frequent], counts[is_frequent])
    )


def test_rare_ngrams_are_retained_in_large_corpus(spark):
    texts = ["la mar salada " * 100_000, "quiz"]
    model = fit_languages(documents(spark, texts, langs=["aa", "aa"]))
    prediction = identify_languages(documents(spark, ["quiz"]), model).first()
    assert 4 * prediction.bits_per_byte == pytest.approx(
        reference_code_length(texts, "quiz", 4)
    )


def test_handles_edge_cases_and_filters_unknown_languages(spark, training):
    model = fit_languages(training)
    valid_text = make_random_text(2, 40, LETTERS["bb"])
    df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS[:4],
            "совсем другой алфавит",
            valid_text,
            valid_text,
            valid_text,
        ],
        [0, 1, 2, 3, 4, 5, 5, None],
    )
    predictions = to_sorted_tuples(identify_languages(df, model))
    assert predictions[1:5] == [(doc_id, "und", 0.0, None) for doc_id in range(4)]
    assert [predictions[i][:2] for i in (0, 6, 7)] == [
        (None, "bb"),
        (5, "bb"),
        (5, "bb"),
    ]
    assert to_sorted_tuples(filter_known_languages(df, model)) == to_sorted_tuples(
        df.where(col("text") == valid_text)
    )


def test_ties_are_broken_alphabetically(spark):
    tied_df = documents(spark, ["same text", "same text"], langs=["zz", "yy"])
    assert (
        to_sorted_tuples(
            identify_languages(tied_df, fit_languages(tied_df)), "lang_pred", "score"
        )
        == [("yy", 0.5)] * 2
    )


def test_empty_training_and_prediction_input(spark, training):
    empty_df = documents(spark, [])
    assert to_sorted_tuples(
        identify_languages(documents(spark, ["text"]), fit_languages(empty_df))
    ) == [(0, "und", 0.0, None)]
    assert to_sorted_tuples(
        filter_known_languages(
            documents(spark, ["text", "42"]), fit_languages(empty_df)
        ),
        "text",
    ) == [("text",)]
    assert identify_languages(empty_df, fit_languages(training)).isEmpty()


def test_held_out_accuracy(spark, sample_corpus):
    predictions_df = queries.document_languages(spark, sample_corpus).where("held_out")
    held_out = predictions_df.join(
        queries.read(spark, sample_corpus, "documents"), "doc_id"
    ).collect()
    assert (
        len(held_out) > 200
        and np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
    )
