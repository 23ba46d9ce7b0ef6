import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketfeed.llm import queries
from marketfeed.llm.class_model import BACKOFF_WEIGHT, fit_class_model, score_documents
from marketfeed.llm.exchange import exchange_classes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_random_text,
    to_sorted_tuples,
    words_of,
)

GRAMMAR = [
    ("the", "a", "some"),
    ("cat", "dog", "bird", "fox"),
    ("runs", "sleeps", "sings"),
]
SENTENCES = [
    " ".join(map(random.Random(seed).choice, GRAMMAR * 4)) for seed in range(80)
]
END_TOKEN = ""


def tokenize_text(text: str | None) -> list[str]:
    return [*words_of(ascii_lower(text)), END_TOKEN]


def log_likelihood(bigram_counts: np.ndarray, classes: np.ndarray) -> float:
    membership = np.eye(classes.max() + 1)[classes]
    class_bigrams = membership.T @ bigram_counts @ membership
    return sum(n * math.log(n) for n in class_bigrams.ravel() if n) - 2 * sum(
        n * math.log(n) for n in class_bigrams.sum(0) if n
    )


def test_exchange_converges_to_local_optimum():
    tokens = np.random.default_rng(0).zipf(1.4, 3000) % 25
    bigram_counts = np.zeros((25, 25))
    np.add.at(bigram_counts, (tokens, np.roll(tokens, -1)), 1)
    classes = exchange_classes(bigram_counts, class_count=5, sweeps=100)
    final_likelihood = log_likelihood(bigram_counts, classes)
    assert final_likelihood > log_likelihood(
        bigram_counts, exchange_classes(bigram_counts, class_count=5, sweeps=0)
    )
    candidates = (
        np.where(np.arange(25) == unit, target, classes)
        for unit in range(1, 25)
        for target in range(1, 5)
    )
    assert (
        max(log_likelihood(bigram_counts, candidate) for candidate in candidates)
        <= final_likelihood + 1e-6
    )


def test_learns_parts_of_speech_and_word_order(spark):
    model = fit_class_model(documents(spark, SENTENCES), class_count=4)
    classes = [set(model.classes[model.units.of(pa.array(words))]) for words in GRAMMAR]
    assert sorted(map(list, classes)) == [[1], [2], [3]]
    grammatical, scrambled = (
        score_documents(documents(spark, ["a fox sings", "sings fox a"]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        grammatical.base_score == pytest.approx(scrambled.base_score)
        and grammatical.perplexity < scrambled.perplexity / 10
    )


def test_words_beyond_unit_limit_are_reassigned_from_suffix_class(spark):
    training_texts = [
        *SENTENCES,
        *["the rings runs a cat brings"] * 35,
        "the cat stings",
    ]
    model = fit_class_model(
        documents(spark, training_texts), class_count=4, word_units=10
    )
    cat, sings, rings, brings = model.classes[
        model.units.of(pa.array(["cat", "sings", "rings", "brings"]))
    ]
    assert (
        rings == cat != sings == brings
        and "stings" not in model.units.words.to_pylist()
    )


@pytest.mark.parametrize(
    ("prefix", "broadcast_words"), [("", 10), ("x" * 70, 10_000)], ids=["many", "long"]
)
def test_class_assignment_does_not_depend_on_broadcast(spark, prefix, broadcast_words):
    def fit_and_score(prefix: str, broadcast_words: int) -> list[tuple]:
        sentence = f"the {prefix}rings runs a cat {prefix}brings"
        training_texts = [
            *SENTENCES,
            *[sentence] * 35,
            f"{prefix}rings {prefix}rings",
            "the cat stings",
            None,
        ]
        fit_kwargs = {
            "class_count": 4,
            "word_units": 10,
            "broadcast_words": broadcast_words,
        }
        model = fit_class_model(documents(spark, training_texts), **fit_kwargs)
        texts = [sentence, sentence, f"some {prefix}RINGS stings", "a fox sings", None]
        return to_sorted_tuples(
            score_documents(documents(spark, texts, [0, 0, None, 1, 2]), model)
        )

    assert fit_and_score(prefix, broadcast_words) == list(
        map(pytest.approx, fit_and_score("", 10_000))
    )


@pytest.mark.parametrize("broadcast_words", [0, 12, 10_000])
def test_scores_match_reference_implementation(spark, broadcast_words):
    training_texts = [
        *SENTENCES,
        *EDGE_CASE_TEXTS,
        make_random_text(0, 400, "abcé"),
        "The CAT " + "x" * 500,
    ]
    fit_kwargs = {
        "class_count": 6,
        "word_units": 8,
        "ending_units": 20,
        "broadcast_words": broadcast_words,
    }
    model = fit_class_model(documents(spark, training_texts), **fit_kwargs)
    texts = [
        *training_texts[75:],
        make_random_text(1, 30_000, "abcé"),
        "unseen twice twice",
        *["The dog abc unseen"] * 3,
    ]
    doc_ids = [*range(len(texts) - 4), 99, 99, 99, None]

    words = sorted(
        {token for text in training_texts + texts for token in tokenize_text(text)}
        - {END_TOKEN}
    )
    class_by_token = {
        END_TOKEN: 0,
        **dict(zip(words, model.classes[model.units.of(pa.array(words))])),
    }
    if model.moved_words is not None:
        class_by_token.update(to_sorted_tuples(model.moved_words, "word", "class"))
    token_counts = Counter(
        token for text in training_texts for token in tokenize_text(text)
    )
    class_sizes = Counter({class_id: 0.1 for class_id in range(1, 6)})
    for token, n in token_counts.items():
        class_sizes[class_by_token[token]] += n + 0.1

    def class_trigrams(text: str | None) -> list[tuple]:
        classes = [0, 0, *map(class_by_token.get, tokenize_text(text))]
        return list(zip(classes, classes[1:], classes[2:]))

    ngram_counts = Counter(
        ngram[skip:]
        for text in training_texts
        for ngram in class_trigrams(text)
        for skip in range(3)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())

    def transition_prob(ngram: tuple) -> float:
        backoff_prob = transition_prob(ngram[1:]) if ngram[1:] else 1 / 6
        weight = 6 * BACKOFF_WEIGHT
        return (ngram_counts[ngram] + weight * backoff_prob) / (
            context_counts[ngram[:-1]] + weight
        )

    def reference_scores(text: str | None) -> tuple:
        tokens = tokenize_text(text)
        corpus_size = token_counts.total() + 0.1 * (len(token_counts) + 1)
        base_score = sum(
            math.log10((token_counts[token] + 0.1) / corpus_size) for token in tokens
        )
        emission_score = sum(
            math.log10((token_counts[token] + 0.1) / class_sizes[class_by_token[token]])
            for token in tokens
        )
        score = emission_score + sum(
            math.log10(transition_prob(ngram)) for ngram in class_trigrams(text)
        )
        return (
            len(tokens),
            sum(token in token_counts for token in tokens),
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )

    expected = to_sorted_tuples(
        (doc_id, *reference_scores(text)) for doc_id, text in zip(doc_ids, texts)
    )
    assert to_sorted_tuples(
        score_documents(documents(spark, texts, doc_ids), model)
    ) == list(map(pytest.approx, expected))


def test_empty_training_and_scoring_input(spark):
    model = fit_class_model(documents(spark, []))
    scored = score_documents(documents(spark, ["two words"]), model).first()
    assert (model.tokens, scored.n_tokens, scored.n_known, scored.base_score) == (
        0,
        3,
        0,
        0,
    ) and scored.score < 0
    assert score_documents(documents(spark, []), model).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_corpus):
    held_out_df = queries.document_perplexities(spark, sample_corpus).where("held_out")
    gain, total_tokens = held_out_df.agg(
        F.sum(col("score") - col("base_score")), F.sum("n_tokens")
    ).first()
    assert 10 ** (gain / total_tokens) > 2
