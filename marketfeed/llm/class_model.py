"""Score documents with a class-based n-gram language model (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(word | class). A document's tokens are its
ASCII-lowercased words followed by one end-of-sequence (EOS) token.

Classes are learned by exchange clustering of *units*, in two stages. First, each of the most frequent
words is its own unit, and all other words are grouped into units by suffix. This bounds the problem
size while still counting every token. Second, each remaining word that meets a minimum count is split
from its suffix unit and reassigned independently, in parallel on the executors (Uszkoreit and Brants,
2008). Words below that count and unseen words use the class of their suffix.

All word counts are exact. Counts of frequent words are broadcast, while the rest are joined from a
table that grows with the corpus, so a frequent word is never a shuffle key. Class assignments work
the same way: those of non-broadcast words are joined to the documents that contain them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    octet_length,
    pmod,
    posexplode_outer,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from marketfeed.llm.batches import (
    Batches,
    lengths_to_offsets,
    broadcast_factory,
    lookup_indices,
    iter_text_chunks,
)
from marketfeed.llm.exchange import ClassPairs, ContextCounts, exchange_classes
from marketfeed.llm.frames import (
    join_summary,
    filter_most_frequent,
    stored,
    select_id_and_text,
    sanitized_text,
)
from marketfeed.llm.words import TokenizedTexts, split_words
from marketfeed.sources.scratch import scratch_scope

# Additive smoothing applied to every word count, including unknown words.
PSEUDO_COUNT = 0.1
# Interpolation weight of the next lower-order model, in tokens per class.
BACKOFF_WEIGHT = 4
SUFFIX_BYTES = 3
MAX_BROADCAST_WORD_BYTES = 64

# EOS is unit 0 and class 0. It also pads the history before a document's first word.
_EOS_ID = 0
_COUNT_BATCH_SIZE = 8 << 20
_EXCHANGE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class UnitVocabulary:
    """Assigns unit IDs in order: EOS, `words`, the suffixes in `endings`, and a catch-all for other suffixes."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def of(self, words: pa.Array) -> np.ndarray:
        """Map distinct words to their unit IDs."""
        suffixes = pc.binary_slice(words.cast(pa.binary()), -SUFFIX_BYTES, 1 << 30)
        suffix_idx = pc.index_in(suffixes, self.endings).fill_null(len(self.endings))
        word_idx = lookup_indices(words, self.words)
        return 1 + np.where(
            word_idx >= 0, word_idx, len(self.words) + suffix_idx.to_numpy()
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. `log_transitions` has one axis per history position and one for the next class. Logs are base 10.

    `moved_words` holds the new `class` of each rare `word` reassigned from its suffix's `former` class, or is None
    if there were no reassignments.
    """

    units: UnitVocabulary
    classes: np.ndarray
    log_transitions: np.ndarray
    log_class_sizes: np.ndarray
    frequent_words: pa.Table
    rare_words: DataFrame
    moved_words: DataFrame | None
    ends: int
    tokens: int
    distinct_tokens: int


def fit_class_model(
    documents: DataFrame,
    order: int = 3,
    class_count: int = 64,
    word_units: int = 2048,
    ending_units: int = 1024,
    sweeps: int = 6,
    min_word_count: int = 30,
    broadcast_words: int = 1 << 19,
) -> ClassModel:
    """Fit the model on the full `text` of every row. Nulls are treated as empty, and duplicate rows all count.

    Words that occur at least `min_word_count` times are assigned a class individually, broadcast or not.
    The driver collects `(word_units + ending_units) ** 2` bigram counts, `class_count ** order` transition
    counts, and at most `broadcast_words` words of bounded length.
    """
    texts = documents.select(sanitized_text().alias("text"))
    vocabulary = stored(_count_words(texts), "vocabulary")
    eos_count = texts.count()
    is_short = octet_length("word") <= MAX_BROADCAST_WORD_BYTES
    frequent = _collect_by_frequency(
        filter_most_frequent(vocabulary.where(is_short), broadcast_words), "word"
    )
    rare = (
        vocabulary.where(~is_short | (col("n") < frequent["n"][-1].as_py()))
        if len(frequent)
        else vocabulary
    )
    suffixes = _get_top_suffixes(vocabulary, ending_units)

    words = frequent["word"].combine_chunks()
    base_units = UnitVocabulary(words[:word_units], suffixes["ending"].combine_chunks())
    bigram_counts = _count_ngrams(
        texts,
        _symbols(texts, base_units, np.arange(len(base_units))),
        len(base_units),
        2,
    )
    classes = exchange_classes(bigram_counts, class_count, sweeps)
    units = UnitVocabulary(
        words[: max(word_units, np.sum(frequent["n"].to_numpy() >= min_word_count))],
        base_units.endings,
    )
    class_pairs = ClassPairs.of(bigram_counts, classes, class_count)
    reassigned = _reassign_rare_words(
        texts,
        rare.where(col("n") >= min_word_count),
        words,
        base_units,
        classes,
        class_pairs,
    )
    classes = _reassign_additional_words(texts, base_units, units, classes, class_pairs)
    with scratch_scope():
        annotated_texts = _with_reassigned_words(texts, words, reassigned)
        transitions = _count_ngrams(
            annotated_texts, _symbols(texts, units, classes), class_count, order
        )

    unit_words = _count_words_per_unit(
        units, suffixes["n"].to_numpy(), vocabulary.count()
    )
    class_tokens = transitions.reshape(-1, class_count).sum(axis=0)
    class_words = np.bincount(
        classes, unit_words, class_count
    ) + _compute_class_size_deltas(reassigned, class_count)
    # Each class has one entry beyond its words: EOS for the EOS class, and an unknown word for the others.
    class_sizes = class_tokens + PSEUDO_COUNT * (class_words + 1)
    totals = (
        eos_count,
        int(class_tokens.sum()),
        int(unit_words.sum()) + (eos_count > 0),
    )
    log_tables = np.log10(_smooth_ngram_counts(transitions)), np.log10(class_sizes)
    return ClassModel(units, classes, *log_tables, frequent, rare, reassigned, *totals)


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score`, `score` and `perplexity` per row.

    `score` is the log10 probability of the full text. `base_score` is the equivalent under a unigram
    model smoothed by `PSEUDO_COUNT`, a baseline for measuring the gain from classes. Null or empty
    text is scored as a single EOS token. Rows with null or duplicate IDs are all preserved.
    """
    texts = _with_reassigned_words(
        select_id_and_text(documents), model.frequent_words["word"], model.moved_words
    )
    partial_scores = _compute_partial_scores(
        texts.withColumn("text_hash", xxhash64("text")), model
    )
    rare_tokens = coalesce("times", lit(0))
    # Keep each document's partial sums on its first exploded row so the texts are only scanned once.
    is_first_row = coalesce("pos", lit(0)) == 0
    exploded = partial_scores.select(
        "*", posexplode_outer("rare").alias("pos", "entry")
    ).select(
        "doc_id", "text_hash", "entry.*", when(is_first_row, col("sums")).alias("sums")
    )
    with_rare_counts = exploded.join(model.rare_words, "word", "left")
    totals = with_rare_counts.groupBy("doc_id", "text_hash").agg(
        count("sums").alias("copies"),
        *(
            F.max(col("sums")[name]).alias(name)
            for name in ("n_tokens", "n_known", "log_counts", "log_classes")
        ),
        F.sum(when(col("n") > 0, rare_tokens).otherwise(0)).alias("rare_known"),
        F.sum(rare_tokens * log10(coalesce("n", lit(0)) + PSEUDO_COUNT)).alias(
            "rare_log_counts"
        ),
    )
    log_counts = col("log_counts") + col("rare_log_counts") / col("copies")
    log_corpus_size = float(
        np.log10(model.tokens + PSEUDO_COUNT * (model.distinct_tokens + 1))
    )
    score = log_counts + col("log_classes")
    return _replicate_rows(totals, "copies").select(
        "doc_id",
        "n_tokens",
        expr("n_known + rare_known div copies").alias("n_known"),
        (log_counts - col("n_tokens") * log_corpus_size).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _split_lowercase_words(chunk: pa.RecordBatch) -> TokenizedTexts:
    return split_words(pc.ascii_lower(chunk["text"]))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for words in map(
            _split_lowercase_words, iter_text_chunks(batches, _COUNT_BATCH_SIZE)
        ):
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes)}
            )

    return (
        texts.mapInArrow(count_partition, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _collect_by_frequency(counts: DataFrame, key: str) -> pa.Table:
    return counts.toArrow().sort_by([("n", "descending"), (key, "ascending")])


def _get_top_suffixes(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the most common suffixes with their distinct word counts `n`."""
    suffix = substring(col("word").cast("binary"), -SUFFIX_BYTES, SUFFIX_BYTES).alias(
        "ending"
    )
    with scratch_scope():
        suffix_counts = stored(
            vocabulary.groupBy(suffix).agg(count("*").alias("n")), "endings"
        )
        return _collect_by_frequency(
            filter_most_frequent(suffix_counts, limit), "ending"
        )


def _count_words_per_unit(
    units: UnitVocabulary, suffix_counts: np.ndarray, vocab_size: int
) -> np.ndarray:
    word_suffix_idx = UnitVocabulary(units.words[:0], units.endings).of(units.words) - 1
    suffix_counts = np.append(suffix_counts, vocab_size - suffix_counts.sum())
    remaining = suffix_counts - np.bincount(
        word_suffix_idx, minlength=len(suffix_counts)
    )
    return np.concatenate([[0], np.ones(len(units.words)), remaining])


def _symbols(
    texts: DataFrame, units: UnitVocabulary, unit_symbols: np.ndarray
) -> Callable[[pa.Array], np.ndarray]:
    """Return a broadcast lookup that maps words to their units' symbols, for use in tasks over `texts`."""
    get_tables = broadcast_factory(
        texts.sparkSession, lambda *tables: tables, units, unit_symbols
    )

    def lookup_symbols(words: pa.Array) -> np.ndarray:
        units, unit_symbols = get_tables()
        return unit_symbols[units.of(words)]

    return lookup_symbols


def _reassign_additional_words(
    texts: DataFrame,
    base_units: UnitVocabulary,
    units: UnitVocabulary,
    classes: np.ndarray,
    class_pairs: ClassPairs,
) -> np.ndarray:
    """Extend `classes` from `base_units` to `units`, assigning each additional word to its best class."""
    start = 1 + len(base_units.words)
    class_count = len(class_pairs.counts)
    classes = np.insert(
        classes, start, classes[base_units.of(units.words[len(base_units.words) :])]
    )
    end = 1 + len(units.words)
    n_cells = _context_vector_size(class_count)
    get_tables = broadcast_factory(
        texts.sparkSession, lambda *tables: tables, units, classes
    )

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        units, classes = get_tables()
        is_candidate = np.repeat(
            [False, True, False], [start, end - start, len(units) - end]
        )
        for words in map(_split_lowercase_words, iter_text_chunks(batches)):
            keys, counts = _count_class_contexts(
                words, units.of(words.vocabulary), is_candidate, classes, class_count
            )
            yield pa.record_batch({"cell": keys, "n": counts})

    def reassign_batch(rows: pa.Table) -> pa.Table:
        unit_ids, row_idx = np.unique(
            rows["cell"].to_numpy() // n_cells, return_inverse=True
        )
        counts = np.zeros((len(unit_ids), n_cells))
        counts[row_idx, rows["cell"].to_numpy() % n_cells] = rows["n"]
        return pa.table(
            {
                "unit": unit_ids,
                "class": _find_best_classes(
                    counts, get_tables()[1][unit_ids], class_pairs
                ),
            }
        )

    contexts = (
        texts.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    batched = contexts.withColumn(
        "lot", floor(col("cell") / (n_cells * _EXCHANGE_BATCH_SIZE))
    ).groupBy("lot")
    with scratch_scope():
        assignments = stored(
            batched.applyInArrow(reassign_batch, "unit long, class long"), "moves"
        ).toArrow()
    classes[assignments["unit"].to_numpy()] = assignments["class"].to_numpy()
    return classes


def _reassign_rare_words(
    texts: DataFrame,
    candidates: DataFrame,
    frequent: pa.Array,
    base_units: UnitVocabulary,
    classes: np.ndarray,
    class_pairs: ClassPairs,
) -> DataFrame | None:
    """Return `(word, former, class)` for candidates reassigned from their suffix's class, or None if there are none.

    `candidates` must not contain any word in `frequent`.
    """
    batch_count = math.ceil(candidates.count() / _EXCHANGE_BATCH_SIZE)
    class_count = len(class_pairs.counts)
    if not batch_count:
        return None
    n_cells = _context_vector_size(class_count)
    get_tables = broadcast_factory(
        texts.sparkSession, lambda *tables: tables, base_units, classes, frequent
    )

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        base_units, classes, frequent = get_tables()
        for words in map(_split_lowercase_words, iter_text_chunks(batches)):
            # Chunk-local word IDs start at 1 because 0 is reserved for EOS.
            current_classes = np.append(
                _EOS_ID, classes[base_units.of(words.vocabulary)]
            )
            is_rare = np.append(False, lookup_indices(words.vocabulary, frequent) < 0)
            keys, counts = _count_class_contexts(
                words,
                np.arange(1, len(current_classes)),
                is_rare,
                current_classes,
                class_count,
            )
            yield pa.record_batch(
                {
                    "word": words.vocabulary.take(keys // n_cells - 1),
                    "cell": keys % n_cells,
                    "n": counts,
                }
            )

    def reassign_batch(rows: pa.Table) -> pa.Table:
        base_units, classes, _ = get_tables()
        words = rows["word"].combine_chunks().dictionary_encode()
        counts = np.zeros((len(words.dictionary), n_cells))
        counts[words.indices.to_numpy(), rows["cell"].to_numpy()] = rows["n"]
        current_classes = classes[base_units.of(words.dictionary)]
        return pa.table(
            {
                "word": words.dictionary,
                "former": current_classes,
                "class": _find_best_classes(counts, current_classes, class_pairs),
            }
        )

    partial_counts = texts.mapInArrow(count_partition, "word string, cell long, n long")
    contexts = (
        join_summary(partial_counts, candidates.select("word"), "word")
        .groupBy("word", "cell")
        .agg(F.sum("n").alias("n"))
    )
    batched = contexts.withColumn(
        "lot", pmod(xxhash64("word"), lit(batch_count))
    ).groupBy("lot")
    assignments = batched.applyInArrow(
        reassign_batch, "word string, former long, class long"
    )
    reassigned = stored(assignments.where(col("class") != col("former")), "moved-words")
    return None if reassigned.isEmpty() else reassigned


def _context_vector_size(class_count: int) -> int:
    """Return the context vector length: one cell per following class, one per preceding class, one for self-bigrams."""
    return 2 * class_count + 1


def _count_class_contexts(
    words: TokenizedTexts,
    symbols: np.ndarray,
    is_candidate: np.ndarray,
    classes: np.ndarray,
    class_count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate symbols' sparse context vectors as keys (`symbol * n_cells + cell`) and counts."""
    # Every document ends with EOS, so EOS also precedes the first word of the next document.
    right = _grams(words, symbols, len(classes), 1)
    n_cells = _context_vector_size(class_count)
    left = np.roll(right, 1)
    left_idx = np.flatnonzero(is_candidate[left])
    right_idx = np.flatnonzero(is_candidate[right] & (left != right))
    following = np.where(
        left[left_idx] == right[left_idx], n_cells - 1, classes[right[left_idx]]
    )
    keys = (
        left[left_idx] * n_cells + following,
        right[right_idx] * n_cells + class_count + classes[left[right_idx]],
    )
    return np.unique(np.concatenate(keys), return_counts=True)


def _find_best_classes(
    counts: np.ndarray, current_classes: np.ndarray, class_pairs: ClassPairs
) -> list[int]:
    """Return the best class for each word, given its context vector and current class."""
    class_count = len(class_pairs.counts)
    contexts = map(
        ContextCounts, counts[:, :class_count], counts[:, class_count:-1], counts[:, -1]
    )
    return [
        class_pairs.without_unit(context, current).best_class(context)
        for context, current in zip(contexts, current_classes)
    ]


def _compute_class_size_deltas(
    reassigned: DataFrame | None, class_count: int
) -> np.ndarray:
    """Return the net change in each class's word count due to reassignments."""
    deltas = np.zeros(class_count)
    if reassigned is not None:
        for old_class, new_class, word_count in (
            reassigned.groupBy("former", "class").count().collect()
        ):
            deltas[[old_class, new_class]] += -word_count, word_count
    return deltas


def _with_reassigned_words(
    texts: DataFrame, frequent: pa.Array | pa.ChunkedArray, reassigned: DataFrame | None
) -> DataFrame:
    """Add a `moved` column listing each document's reassigned words and classes. No-op if `reassigned` is None."""
    if reassigned is None:
        return texts
    get_frequent_words = broadcast_factory(
        texts.sparkSession, lambda words: words, frequent
    )

    def extract_rare_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _split_lowercase_words(chunk)
            is_rare = (lookup_indices(words.vocabulary, get_frequent_words()) < 0)[
                words.codes
            ]
            vocab_size = max(1, len(words.vocabulary))
            doc_idx, codes = np.divmod(
                np.unique(words.owners()[is_rare] * vocab_size + words.codes[is_rare]),
                vocab_size,
            )
            yield pa.record_batch(
                {
                    "digest": chunk["digest"].take(doc_idx),
                    "word": words.vocabulary.take(codes),
                }
            )

    keyed = texts.withColumn("digest", unhex(sha2("text", 256)))
    matches = (
        keyed.select("digest", "text")
        .mapInArrow(extract_rare_words, "digest binary, word string")
        .join(reassigned, "word")
    )
    by_text = matches.groupBy("digest").agg(
        collect_set(struct("word", "class")).alias("moved")
    )
    return join_summary(keyed, by_text, "digest", "left").drop("digest")


def _apply_reassignments(
    chunk: pa.RecordBatch, words: TokenizedTexts, classes: np.ndarray
) -> np.ndarray:
    """Return `classes` for the chunk's vocabulary, with overrides from the `moved` column if present."""
    if "moved" not in chunk.column_names:
        return classes
    reassigned = chunk["moved"].flatten()
    indices = lookup_indices(words.vocabulary, reassigned.field("word"))
    return np.where(
        indices >= 0, np.append(reassigned.field("class"), _EOS_ID)[indices], classes
    )


def _grams(
    words: TokenizedTexts, symbols: np.ndarray, base: int, order: int
) -> np.ndarray:
    """Encode the n-gram ending at each token, including EOS, as an integer with one base-`base` digit per symbol."""
    shifted = np.insert(
        symbols.astype(np.int64)[words.codes], words.offsets[1:], _EOS_ID
    )
    ngrams = shifted
    doc_starts = lengths_to_offsets(words.counts + 1)[:-1]
    for _ in range(order - 1):
        shifted = np.roll(shifted, 1)
        shifted[doc_starts] = _EOS_ID
        shifted *= base
        ngrams += shifted
    return ngrams


def _count_ngrams(
    texts: DataFrame,
    lookup_symbols: Callable[[pa.Array], np.ndarray],
    base: int,
    order: int,
) -> np.ndarray:
    """Count symbol n-grams across all documents and return a dense array with `order` axes."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(base**order, np.int32)
            for chunk in iter_text_chunks([batch]):
                words = _split_lowercase_words(chunk)
                symbols = _apply_reassignments(
                    chunk, words, lookup_symbols(words.vocabulary)
                )
                np.add.at(counts, _grams(words, symbols, base, order), np.int32(1))
            ngram_ids = np.flatnonzero(counts).astype(np.int32)
            yield from pa.table({"gram": ngram_ids, "n": counts[ngram_ids]}).to_batches(
                1 << 18
            )

    totals = (
        texts.mapInArrow(count_partition, "gram int, n int")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    dense = np.bincount(totals["gram"].to_numpy(), totals["n"].to_numpy(), base**order)
    return dense.astype(float, copy=False).reshape([base] * order)


def _smooth_ngram_counts(counts: np.ndarray) -> np.ndarray:
    """Return the distribution of the last axis given the others, recursively interpolated with lower orders."""
    class_count = counts.shape[-1]
    lower_order = (
        _smooth_ngram_counts(counts.sum(axis=0)) if counts.ndim > 1 else 1 / class_count
    )
    weight = BACKOFF_WEIGHT * class_count
    return (counts + weight * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + weight
    )


def _compute_partial_scores(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Return each document's partial `sums` from the broadcast tables and the `rare` words that still need a join."""
    tables = (
        model.units,
        model.classes,
        model.log_transitions - model.log_class_sizes,
        model.frequent_words,
    )
    get_tables = broadcast_factory(texts.sparkSession, lambda *tables: tables, *tables)
    eos_count = model.ends

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        units, classes, log_classes, frequent = get_tables()
        for chunk in iter_text_chunks(batches):
            words = _split_lowercase_words(chunk)
            doc_idx = words.owners()
            vocab_size = max(1, len(words.vocabulary))
            counts = np.append(frequent["n"], 0)[
                lookup_indices(words.vocabulary, frequent["word"])
            ]
            is_rare = (counts == 0)[words.codes]
            log_counts = np.where(counts > 0, np.log10(counts + PSEUDO_COUNT), 0)[
                words.codes
            ]
            word_classes = _apply_reassignments(
                chunk, words, classes[units.of(words.vocabulary)]
            )
            ngrams = _grams(words, word_classes, len(log_classes), log_classes.ndim)
            sums = {
                "n_tokens": words.counts + 1,
                "n_known": np.bincount(doc_idx[~is_rare], minlength=len(chunk))
                + (eos_count > 0),
                "log_counts": np.bincount(doc_idx, log_counts, len(chunk))
                + np.log10(eos_count + PSEUDO_COUNT),
                "log_classes": np.add.reduceat(
                    log_classes.ravel()[ngrams],
                    lengths_to_offsets(words.counts + 1)[:-1],
                ),
            }
            keys, term_freqs = np.unique(
                doc_idx[is_rare] * vocab_size + words.codes[is_rare], return_counts=True
            )
            rare = pa.record_batch(
                {"word": words.vocabulary.take(keys % vocab_size), "times": term_freqs}
            ).to_struct_array()
            rare = pa.ListArray.from_arrays(
                np.searchsorted(keys, np.arange(len(chunk) + 1) * vocab_size), rare
            )
            scored = chunk.select(["doc_id", "text_hash"]).append_column("rare", rare)
            yield scored.append_column("sums", pa.record_batch(sums).to_struct_array())

    schema = (
        "doc_id long, text_hash long, rare array<struct<word string, times long>>,"
        " sums struct<n_tokens long, n_known long, log_counts double, log_classes double>"
    )
    return texts.mapInArrow(score_partition, schema)


def _replicate_rows(df: DataFrame, count_col: str, step: int = 1 << 16) -> DataFrame:
    """Repeat each row `count_col` times. Exploding in two stages keeps arrays small even for billions of copies."""
    for sequence_expr in (
        f"sequence(0, {count_col} - 1, {step})",
        f"sequence(1, least({count_col} - copy, {step}))",
    ):
        df = df.withColumn("copy", explode(expr(sequence_expr)))
    return df.drop("copy")
