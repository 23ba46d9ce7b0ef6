"""Tests for toxicity scoring. The abusive texts and the toxic stem "zorp" are synthetic."""

import random

import numpy as np
import pytest

from marketfeed.llm import queries
from marketfeed.llm.label_model import fit_label_model
from marketfeed.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int, *toxic_words: str) -> str:
    return " ".join(
        [make_random_text(seed, 40), *random.Random(seed).sample(toxic_words, 2)]
    )


def test_duplicate_labelling_functions_are_detected_and_counted_once():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.7, 0.4], [0.01, 0.02, 0.01, 0.2]
    )
    vote_matrix = (rng.random(vote_rates.shape) < vote_rates)[:, [0, 1, 2, 3, 3, 3]]
    patterns, counts = np.unique(vote_matrix, axis=0, return_counts=True)
    model = fit_label_model(
        patterns,
        np.full(len(counts), np.nan),
        counts,
        np.ones(6, int),
        patterns.any(axis=1),
    )

    np.testing.assert_allclose(
        model.accuracies,
        [true_labels[votes].mean() for votes in vote_matrix.T],
        atol=0.04,
    )
    assert model.correlations[3, 4] > 0.95 and abs(model.correlations[0, 3]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_learns_new_stem_from_labels_and_scores_edge_case_rows(spark):
    texts = [
        (
            make_random_text(doc_id, 40)
            if doc_id % 5
            else make_toxic_text(doc_id, "zorpa", "Zorpen!", "zorpish", "zorpo")
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
        (2, 0),
    ]
    corpus_df = documents(
        spark, [*texts, *EDGE_CASE_TEXTS], [*range(300), 7, 7, None, 301, 302, 303, 304]
    )
    model = fit_toxicity(corpus_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [stem for stems in model.lexicons.values() for stem in stems] == ["zorp"]

    toxic_texts = [
        f"{make_random_text('long', 30_000)} «zorpul», ZORPEK",
        "you stupid,worthless moron",
        "zorpy zorps",
        "zorpy zorps",
    ]
    scores = to_sorted_tuples(
        score_toxicity(
            documents(
                spark, [*toxic_texts, *EDGE_CASE_TEXTS], [1, 1, 1, 1, *[None] * 7]
            ),
            model,
        )
    )
    assert all(0 < score < 0.5 for _, score in scores[:7]) and all(
        0.5 < score <= 1 for _, score in scores[7:]
    )


def test_learns_from_builtin_labelling_functions_without_labels(spark):
    texts = [
        (
            make_toxic_text(doc_id, "idiot", "scum", "pathetic", "moron")
            if doc_id % 8 == 0
            else make_random_text(doc_id, 40)
        )
        for doc_id in range(240)
    ]
    corpus_df = documents(
        spark,
        [
            text.upper() + "!!!" if doc_id % 8 == 1 else text
            for doc_id, text in enumerate(texts)
        ],
    )
    scores = to_sorted_tuples(
        score_toxicity(
            corpus_df, fit_toxicity(corpus_df, spark.createDataFrame([], LABELS_SCHEMA))
        )
    )
    assert [doc_id for doc_id, score in scores if score >= 0.5] == list(
        range(0, 240, 8)
    )


def test_empty_input(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert to_sorted_tuples(score_toxicity(documents(spark, ["any text"]), model)) == [
        (0, pytest.approx(0.1))
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, large_corpus):
    predictions_df = queries.document_toxicity(spark, large_corpus).join(
        queries.read(spark, large_corpus, "labels"), "doc_id"
    )
    predicted, is_toxic, is_prose = np.array(
        to_sorted_tuples(
            predictions_df.where("held_out"), "predicted", "toxic", "quality"
        ),
        bool,
    ).T
    assert (
        is_toxic.sum() > 50
        and is_toxic[predicted].mean() > 0.95
        and predicted[is_toxic & is_prose].mean() > 0.95
    )
    # Overall recall is lower: 5% of toxic labels are on junk text with no abusive words, which no text-based score can detect.
    assert predicted[is_toxic].mean() > 0.9
