"""Lexicon and regex voters (labelling functions) for toxicity detection.

A lexicon is a list of stems. A stem matches by prefix, or matches an exact word if it ends in `$`.
"""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from marketfeed.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    iter_text_chunks,
)
from marketfeed.llm.words import TokenizedTexts, split_words

# Common abusive terms in English, German, French and Spanish.
ABUSIVE_LEXICONS = {
    "insults": "cretin dumb$ idiot imbecil jerk$ loser moron stupid",
    "contempt": "disgusting filth pathetic scum trash$ vermin worthless",
    "profanity": "asshole bastard bitch bullshit fuck shit",
    "foreign_insults": "abruti arschloch connard crétin dummkopf estúpid gilipollas imbécil pendej salaud trottel",
}
# RE2 patterns for abusive phrases and obfuscated spellings.
ABUSIVE_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)?(?: such)?(?: an?)? (?:clown|disgrace|fool|idiot|joke|loser|moron|pig)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:beat|destroy|hurt|kill) you|kill yourself|hope you die)\b",
    "dismissal": r"(?i)\b(?:get lost|go to hell|i hate you|nobody likes you|shut up)\b",
    "disguise": r"(?i)\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|[i1]d[i1]0t|1d[i1]ot|id1ot|m0r[o0]n|stup1d|l0ser)",
}
# Signs of a heated tone, which correlates with abuse but is not abusive in itself.
HEATED_PATTERNS = {
    "shouting": "[A-Z]{4}[ !]+[A-Z]{3,}[ !]+[A-Z]{4}",
    "exclaiming": "[!?]{3}",
}
# Patterns that indicate a text is unlikely to be toxic.
CALM_PATTERNS = {
    "courtesy": r"(?i)\b(?:best regards|danke|gracias|merci|please|thank you|thanks)\b",
    "legal_notice": "All rights reserved|Licensed under|Released under",
}
# Lexicons learned from labelled texts, mapped to the minimum precision required of their stems.
LEARNED_LEXICONS = {"sure_stems": 0.9, "likely_stems": 0.0}
# Aggregate voters: at least two distinct lexicon matches, and match density (excluding the first) above DENSE_SHARE.
SUMMARIES = ("several_hits", "dense_hits")
DENSE_SHARE = 1 / 250

VOTERS = (
    *ABUSIVE_LEXICONS,
    *LEARNED_LEXICONS,
    *SUMMARIES,
    *ABUSIVE_PATTERNS,
    *HEATED_PATTERNS,
    *CALM_PATTERNS,
)

STEM_LENGTHS = range(3, 11)
MAX_CANDIDATE_STEMS, MAX_LEARNED_STEMS = 2000, 500
MIN_TOXIC_TEXTS, MIN_PRECISION = 3, 0.5

_SEPARATORS = (string.punctuation + string.digits).encode()
_TO_SPACES = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)
# A toxic text is covered once this many of its distinct words match a selected stem.
_TARGET_HITS = 2


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, removing punctuation and digits."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    words = split_words(to_binary_array(_TO_SPACES[data], offsets).view(pa.string()))
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), "¡¿«»‘’‚“”„…–—"
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def distinct_doc_word_pairs(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (document index, word code) pairs as two parallel arrays."""
    return np.divmod(sorted_distinct(words.owners() << 32 | words.codes), 1 << 32)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def cast_votes(
    texts: pa.Array, words: TokenizedTexts, learned_lexicons: dict[str, list[str]]
) -> np.ndarray:
    """Return a boolean matrix indicating which `VOTERS` fire on each text."""
    lexicons = [
        *(stems.split() for stems in ABUSIVE_LEXICONS.values()),
        *(learned_lexicons[name] for name in LEARNED_LEXICONS),
    ]
    in_lexicon = _match_stems(
        words.vocabulary, [stem for stems in lexicons for stem in stems]
    )
    hit_positions = np.flatnonzero(in_lexicon[words.codes])
    doc_indices = np.searchsorted(words.offsets, hit_positions, side="right") - 1
    codes = words.codes[hit_positions]

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    votes = [
        count_per_text(doc_indices[_match_stems(words.vocabulary.take(codes), stems)])
        > 0
        for stems in lexicons
    ]
    distinct_hits = count_per_text(sorted_distinct(doc_indices << 32 | codes) >> 32)
    votes += [distinct_hits > 1, distinct_hits > 1 + DENSE_SHARE * words.counts]
    for pattern in {**ABUSIVE_PATTERNS, **HEATED_PATTERNS, **CALM_PATTERNS}.values():
        votes.append(
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        )
    return np.stack(votes, axis=1)


def learn_lexicons(labelled_df: DataFrame) -> dict[str, list[str]]:
    """Learn stems that predict toxicity from a materialized, size-limited table of `(text, toxic)`.

    Stems are selected greedily to cover the toxic texts that are not yet covered. This excludes stems
    that merely co-occur with abuse, such as the other words of a heavily duplicated text.
    """
    candidates = _find_candidate_stems(labelled_df)
    stems = pa.array([row.stem for row in candidates], pa.string())
    precisions = np.array([row.precision for row in candidates])

    def count_hits(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hits = np.zeros((len(chunk), len(stems)), np.uint8)
            for chunk_stems, doc_indices, codes, word_counts in _iter_stem_counts(
                split_normalized_words(chunk["text"])
            ):
                stem_indices = (
                    pc.index_in(chunk_stems, stems).fill_null(-1).to_numpy()[codes]
                )
                hits[
                    doc_indices[stem_indices >= 0], stem_indices[stem_indices >= 0]
                ] = np.minimum(word_counts[stem_indices >= 0], 255)
            yield pa.record_batch(
                {
                    "hits": to_binary_array(
                        hits.ravel(), np.arange(len(chunk) + 1) * len(stems)
                    )
                }
            )

    lexicons: dict[str, list[str]] = {name: [] for name in LEARNED_LEXICONS}
    if not candidates:
        return lexicons
    packed_hits = (
        labelled_df.where("toxic = 1")
        .mapInArrow(count_hits, "hits binary")
        .toArrow()["hits"]
    )
    hits = flatten_bytes(packed_hits.combine_chunks())[0].reshape(-1, len(stems))
    hits_needed = np.full(len(hits), _TARGET_HITS, np.uint8)
    stem_weights = precisions**2
    for _ in range(MAX_LEARNED_STEMS):
        hits, hits_needed = hits[hits_needed > 0], hits_needed[hits_needed > 0]
        marginal_hits = np.minimum(hits, hits_needed[:, None])
        gains = (
            marginal_hits.sum(axis=0)
            * stem_weights
            * (np.count_nonzero(marginal_hits, axis=0) >= MIN_TOXIC_TEXTS)
        )
        if gains[best := gains.argmax()] == 0:
            break
        name = next(
            name
            for name, min_precision in LEARNED_LEXICONS.items()
            if precisions[best] >= min_precision
        )
        lexicons[name].append(best_stem := candidates[best].stem)
        hits_needed = hits_needed - marginal_hits[:, best]
        # Subtract this stem's hits from overlapping longer or shorter stems to avoid double counting.
        is_overlapping = [
            best_stem.startswith(row.stem) or row.stem.startswith(best_stem)
            for row in candidates
        ]
        hits[:, is_overlapping] -= np.minimum(hits[:, is_overlapping], hits[:, [best]])
    return lexicons


def _match_stems(words: pa.Array, stems: list[str]) -> np.ndarray:
    if not stems:
        return np.zeros(len(words), bool)
    pattern = "|".join(re.escape(stem).replace(r"\$", "$") for stem in stems)
    return pc.match_substring_regex(words, f"^(?:{pattern})").to_numpy(
        zero_copy_only=False
    )


def _iter_stem_counts(
    words: TokenizedTexts,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For each stem length, yield the stems and parallel arrays of document index, stem code and distinct word count."""
    doc_indices, codes = distinct_doc_word_pairs(words)
    terminated_words = pc.binary_join_element_wise(words.vocabulary, "", "$")
    lengths = pc.utf8_length(terminated_words).to_numpy()[codes]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terminated_words, 0, length).dictionary_encode()
        is_long_enough = lengths >= length
        pairs = (
            doc_indices[is_long_enough] << 32
            | stems.indices.to_numpy()[codes[is_long_enough]]
        )
        distinct_pairs, word_counts = np.unique(pairs, return_counts=True)
        yield stems.dictionary, *np.divmod(distinct_pairs, 1 << 32), word_counts


def _find_candidate_stems(labelled_df: DataFrame) -> list[Row]:
    """Return `(stem, precision)` rows for the stems that are most predictive of toxicity.

    Long texts contain most stems by chance, so a text is down-weighted when the stem's density in it is low.
    """

    def count_stems(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_normalized_words(chunk["text"])
            labels = chunk["toxic"].to_numpy()
            for stems, doc_indices, codes, word_counts in _iter_stem_counts(words):
                weights = np.minimum(
                    word_counts / (DENSE_SHARE * words.counts[doc_indices]), 1
                )
                metrics = {
                    "toxic": labels[doc_indices],
                    "weight": weights,
                    "toxic_weight": weights * labels[doc_indices],
                }
                sums = {
                    name: np.bincount(codes, values, len(stems)).astype(float)
                    for name, values in metrics.items()
                }
                yield pa.record_batch({"stem": stems, **sums}).filter(
                    sums["weight"] > 0
                )

    counts_df = labelled_df.mapInArrow(
        count_stems, "stem string, toxic double, weight double, toxic_weight double"
    )
    precision = F.sum("toxic_weight") / (F.sum("weight") + 1)
    stem_stats_df = counts_df.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), precision.alias("precision")
    )
    candidates_df = stem_stats_df.where(
        (col("toxic") >= MIN_TOXIC_TEXTS) & (col("precision") >= MIN_PRECISION)
    )
    return candidates_df.orderBy(
        desc(col("toxic") * col("precision") ** 2), desc("stem")
    ).take(MAX_CANDIDATE_STEMS)
