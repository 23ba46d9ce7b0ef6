"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Lexicon and regex voters (labelling functions) are applied to every document. A generative label model
estimates their accuracies and correlations from vote pattern counts and any available ground-truth
labels. Its posteriors, including those of unlabelled documents, are then used to train a logistic
regression on the votes and on hashed words and prefixes, which generalises beyond the lexicons.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from marketfeed.llm.batches import Batches, broadcast_factory, iter_text_chunks
from marketfeed.llm.frames import stored, select_id_and_text
from marketfeed.llm.label_model import LabelModel, fit_label_model
from marketfeed.llm.logistic import SparseRows, fit_logistic, logit, sigmoid
from marketfeed.llm.toxicity_voters import (
    CALM_PATTERNS,
    HEATED_PATTERNS,
    VOTERS,
    cast_votes,
    distinct_doc_word_pairs,
    learn_lexicons,
    split_normalized_words,
    sorted_distinct,
)
from marketfeed.llm.words import hash_strings
from marketfeed.sources.scratch import scratch_scope

NUM_HASHED_FEATURES = 1 << 18
PREFIX_LENGTH = 5
# The classifier's L2 penalty, in units of documents.
RIDGE = 0.5

# Feature layout: the intercept, one feature per voter, then the hashed features.
_HASHED_FEATURE_OFFSET = 1 + len(VOTERS)
_NUM_FEATURES = _HASHED_FEATURE_OFFSET + NUM_HASHED_FEATURES


@dataclass(frozen=True)
class ToxicityModel:
    """The learned lexicons, the label model over `VOTERS`, and the linear classifier's weights."""

    lexicons: dict[str, list[str]]
    label_model: LabelModel
    weights: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_examples: int = 10_000,
    max_entries: int = 4_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on `documents`, given `labels` with `toxic` (0 or 1) for a subset of `doc_id`s.

    A sample of at most `max_labelled` labelled documents is used to learn the lexicons and supervise
    the label model. The classifier is fitted on a sample of at most `max_examples` documents with
    at most `max_entries` non-zero features in total. Both samples are selected by a hash of the id.
    Voter statistics are computed over all rows.

    Null labels and labels without a matching document are ignored, and conflicting labels resolve to 1.
    Without labels, only the built-in voters provide supervision. Without documents, every score is the prior.
    """
    texts_df = select_id_and_text(documents)
    valid_labels_df = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).where("toxic IN (0, 1)")
    with scratch_scope():
        sampled_labels_df = stored(
            _sample(
                valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
                max_labelled,
            ),
            "anchors",
        )
        lexicons = learn_lexicons(
            stored(_join_texts(sampled_labels_df, texts_df), "labelled")
        )
        label_model = _train_label_model(
            texts_df.join(broadcast(sampled_labels_df), "doc_id", "left"), lexicons
        )
        example_ids_df = _sample(
            texts_df.select("doc_id").distinct(), max_examples
        ).join(broadcast(sampled_labels_df), "doc_id", "left")
        examples_df = _join_texts(stored(example_ids_df, "example-ids"), texts_df)
        return ToxicityModel(
            lexicons,
            label_model,
            _fit_classifier(examples_df, lexicons, label_model, max_entries),
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its `text` as a whole is toxic.

    The score depends only on `text`, with null treated as empty. Null and duplicate ids pass through,
    and no shuffle is required.
    """
    get_model = broadcast_factory(documents.sparkSession, lambda model: model, model)

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            _, features = _extract_features(chunk["text"], get_model().lexicons)
            scores = sigmoid(_build_feature_matrix(features).times(get_model().weights))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    return select_id_and_text(documents).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _sample(df: DataFrame, size: int) -> DataFrame:
    return df.dropna(subset="doc_id").orderBy(xxhash64("doc_id"), "doc_id").limit(size)


def _join_texts(sample_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join one text per id onto a sample that is small enough to broadcast."""
    return (
        texts_df.join(broadcast(sample_df), "doc_id")
        .groupBy(*sample_df.columns)
        .agg(F.max("text").alias("text"))
    )


def _train_label_model(
    texts_df: DataFrame, lexicons: dict[str, list[str]]
) -> LabelModel:
    """Fit the label model from at most three counts per vote pattern: toxic, non-toxic and unlabelled."""
    voter_bits = 1 << np.arange(len(VOTERS))

    def encode_votes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            votes = cast_votes(
                chunk["text"], split_normalized_words(chunk["text"]), lexicons
            )
            yield pa.record_batch(
                {"fired": votes @ voter_bits, "toxic": chunk["toxic"]}
            )

    pattern_counts_df = (
        texts_df.mapInArrow(encode_votes, "fired long, toxic int")
        .groupBy("fired", "toxic")
        .count()
    )
    bitmasks, labels, counts = (
        np.array(sorted(pattern_counts_df.collect(), key=str), float).reshape(-1, 3).T
    )
    votes = bitmasks.astype(np.int64)[:, None] & voter_bits > 0
    is_toxic_voter = np.array([name not in CALM_PATTERNS for name in VOTERS])
    is_abuse_voter = is_toxic_voter & [name not in HEATED_PATTERNS for name in VOTERS]
    return fit_label_model(
        votes,
        labels,
        counts,
        is_toxic_voter.astype(int),
        votes[:, is_abuse_voter].any(axis=1),
    )


def _extract_features(
    texts: pa.Array, lexicons: dict[str, list[str]]
) -> tuple[np.ndarray, pa.Array]:
    """Return the vote matrix and the indices of each text's non-zero features."""
    words = split_normalized_words(texts)
    votes, (doc_indices, codes) = cast_votes(
        texts, words, lexicons
    ), distinct_doc_word_pairs(words)
    vote_rows, vote_columns = np.nonzero(np.insert(votes, 0, True, axis=1))
    entries = [vote_rows << 32 | vote_columns]
    for terms in (
        words.vocabulary,
        pc.utf8_slice_codeunits(words.vocabulary, 0, PREFIX_LENGTH),
    ):
        feature_indices = _HASHED_FEATURE_OFFSET + (
            hash_strings(terms) % NUM_HASHED_FEATURES
        ).astype(np.int64)
        entries.append(doc_indices << 32 | feature_indices[codes])
    sorted_entries = sorted_distinct(np.concatenate(entries))
    offsets = np.searchsorted(sorted_entries, np.arange(len(texts) + 1) << 32)
    return votes, pa.ListArray.from_arrays(offsets, sorted_entries.astype(np.int32))


def _build_feature_matrix(features: pa.Array) -> SparseRows:
    """Build a sparse matrix with 1 for the intercept and votes, and hashed features scaled to about unit L2 norm per text."""
    rows = pc.list_parent_indices(features).to_numpy()
    columns = pc.list_flatten(features).to_numpy()
    values = np.where(
        columns < _HASHED_FEATURE_OFFSET, 1, (np.bincount(rows) ** -0.5)[rows]
    )
    return SparseRows(rows, columns, values, (len(features), _NUM_FEATURES))


def _fit_classifier(
    examples_df: DataFrame,
    lexicons: dict[str, list[str]],
    label_model: LabelModel,
    max_entries: int,
) -> np.ndarray:
    """Fit the classifier weights to each example's label, falling back to its posterior if unlabelled."""

    def featurise(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            votes, features = _extract_features(chunk["text"], lexicons)
            soft_labels = pc.coalesce(
                chunk["toxic"].cast(pa.float64()),
                pa.array(label_model.posterior(votes)),
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "belief": soft_labels, "features": features}
            )

    features_df = stored(
        examples_df.mapInArrow(
            featurise, "doc_id long, belief double, features array<int>"
        ),
        "examples",
    )
    sizes_by_hash = sorted(
        features_df.select(xxhash64("doc_id"), F.size("features")).collect()
    )
    if (
        cutoff := np.searchsorted(
            np.cumsum([size for _, size in sizes_by_hash]), max_entries, side="right"
        )
    ) < len(sizes_by_hash):
        features_df = features_df.where(xxhash64("doc_id") < sizes_by_hash[cutoff][0])
    sample = features_df.toArrow().sort_by("doc_id")
    initial_weights = np.zeros(_NUM_FEATURES)
    initial_weights[0] = logit(label_model.positive_share)
    matrix = _build_feature_matrix(sample["features"].combine_chunks())
    return fit_logistic(
        matrix,
        sample["belief"].to_numpy(),
        np.ones(len(sample)),
        initial_weights,
        RIDGE,
    )
