"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte is
encoded in the longest context where it was observed, after an escape from each longer one (escape method C,
with exclusion). The model is static, and predicts the language that encodes a text in the fewest bits.

A byte n-gram is packed into one integer: a leading 1, followed by the bytes in order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    col,
    desc,
    element_at,
    explode,
    length,
    lit,
    octet_length,
    when,
)

from marketfeed.functions.columns import once, build_struct
from marketfeed.llm.batches import (
    Batches,
    flatten_bytes,
    broadcast_factory,
    release_memory,
)
from marketfeed.llm.frames import (
    join_summary,
    unique_column_name,
    stored,
    sanitized_text,
)
from marketfeed.sources.scratch import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_ORDER = 6
# Tolerance for very short texts: the code length may exceed the raw size by this many bits and still match.
SPARE_BITS = 24

# Padding prepended to every text as its initial context. This byte never occurs in UTF-8.
_START_BYTE = 0xFF
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Sorted n-grams of 1 to `order + 1` bytes and their counts, keyed by language."""

    order: int
    grams: dict[str, tuple[np.ndarray, np.ndarray]]


def fit_languages(
    documents: DataFrame, order: int = 4, max_grams: int | None = None
) -> LanguageModel:
    """Fit a model by counting byte n-grams over the full `text` of every row with a non-null `lang`.

    Every n-gram is kept with its exact count, so the model, which is collected and broadcast, grows with
    the number of distinct n-grams. Rows are not deduplicated.

    Set `max_grams` to cap the number of n-grams of each length, split equally across languages. Only
    languages that exceed their quota are pruned; their rarest n-grams back off to shorter contexts.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")

    def count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                for _, _, ngrams in _iter_max_order_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": unique_ngrams,
                            "n": counts,
                        }
                    )

    labelled = documents.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna(subset="lang")
    total = F.sum("n").alias("n")
    max_order_counts = (
        labelled.mapInArrow(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(total)
    )
    suffixes = array(
        *(
            col("gram") % (1 << 8 * size) + (1 << 8 * size)
            for size in range(1, order + 2)
        )
    )
    with scratch_scope():
        counts = stored(
            max_order_counts.withColumn("gram", explode(suffixes))
            .groupBy("lang", "gram")
            .agg(total),
            "grams",
        )
        language_sizes = (
            counts.where(col("gram") < 1 << 9)
            .groupBy("lang")
            .agg(total)
            .take(MAX_LANGUAGES + 1)
        )
        if len(language_sizes) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        if not language_sizes:
            return LanguageModel(order, {})
        retained_counts = (
            counts
            if max_grams is None
            else _prune_ngrams(counts, max_grams // len(language_sizes))
        )
        weights = retained_counts.select(
            "lang", "gram", col("n").cast("double")
        ).toArrow()
    tables = {
        name: weights.filter(pc.field("lang") == name).sort_by("gram")
        for name, _ in sorted(language_sizes)
    }
    return LanguageModel(
        order,
        {
            name: (table[1].to_numpy(), table[2].to_numpy())
            for name, table in tables.items()
        },
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its posterior probability `score`, and `bits_per_byte` for each row.

    The prediction uses only `text`. A text that is null or has no letters gets `und` with score 0 and null
    `bits_per_byte`, as does every text if the model is empty. Ties are broken by language name.
    Null and duplicate ids pass through, and no shuffle is needed.
    """
    prediction = _predict_language(documents.sparkSession, model)
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose text is in one of the model's languages.

    A text is rejected if it is null or has no letters, if no language reaches `min_score`, or if its
    shortest code length exceeds its raw size by more than `SPARE_BITS`, as happens with an unseen script.
    An empty model accepts every text that contains a letter.
    """
    if not model.grams:
        return documents.where(_has_letter())
    prediction_col = unique_column_name(documents, "verdict")
    # The explode blocks predicate pushdown, which would otherwise evaluate the prediction twice.
    scored = documents.select(
        "*",
        explode(array(_predict_language(documents.sparkSession, model))).alias(
            prediction_col
        ),
    )
    excess_bits = (col(prediction_col).bits_per_byte - 8) * octet_length("text")
    return scored.where(
        (col(prediction_col).score >= min_score) & (excess_bits <= SPARE_BITS)
    ).drop(prediction_col)


class ContextTree:
    """PPM context tree for one language. Every suffix of a stored n-gram must also be present."""

    def __init__(self, order: int, ngrams: np.ndarray, weights: np.ndarray):
        self._order = order
        self._grams = ngrams
        self._weights = np.append(weights, 0)
        self._contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
        sizes = np.searchsorted(
            1 << 8 * np.arange(1, MAX_ORDER + 2), ngrams, side="right"
        )
        suffix_weights = self._weights[
            _lookup_sorted(ngrams, _ngram_suffix(ngrams, sizes - 1))
        ]
        # Each table ends with a zero sentinel, which unknown contexts (index -1) resolve to.
        self._symbols, self._totals, self._excluded = (
            np.bincount(context_indices, values, len(self._contexts) + 1)
            for values in (None, weights, suffix_weights)
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding `order` bytes."""
        probs = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        longer_context = np.full(len(ngrams), -1)
        for size in range(self._order + 1, 0, -1):
            suffixes = _ngram_suffix(ngrams[pending], size)
            context = _lookup_sorted(self._contexts, suffixes >> 8)
            weight = self._weights[_lookup_sorted(self._grams, suffixes)]
            escape_count = self._symbols[context] - self._symbols[longer_context]
            total = (
                self._totals[context] - self._excluded[longer_context] + escape_count
            )
            has_new_symbols = escape_count > 0
            probs[pending[has_new_symbols]] *= (
                np.where(weight > 0, weight, escape_count)[has_new_symbols]
                / total[has_new_symbols]
            )
            pending = pending[weight == 0]
            longer_context = context[weight == 0]
        probs[pending] /= 256 - self._symbols[longer_context]
        return -np.log2(probs)


def _prune_ngrams(counts: DataFrame, quota: int) -> DataFrame:
    """Keep at most `quota` n-grams per length and language. All lengths share a cutoff to preserve suffixes."""
    histogram = counts.groupBy(
        "lang", length(F.hex("gram")).alias("digits"), "n"
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang", "digits").orderBy(desc("n"))
    )
    over_quota = histogram.withColumn("taken", cumulative_count).where(
        col("taken") > quota
    )
    cutoffs = over_quota.groupBy("lang").agg(F.max("n").alias("cutoff"))
    return join_summary(counts, cutoffs, "lang", "left").where(
        "n > coalesce(cutoff, 0)"
    )


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a `(lang_pred, score, bits_per_byte)` struct for the `text` column."""
    unknown = build_struct(
        lang_pred=lit(UNDETERMINED),
        score=lit(0.0),
        bits_per_byte=lit(None).cast("double"),
    )
    if not model.grams:
        return unknown
    order = model.order
    get_trees = broadcast_factory(
        spark,
        lambda *tables: [ContextTree(order, *table) for table in tables],
        *model.grams.values(),
    )

    @arrow_udf("array<double>")
    def code_lengths(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), len(get_trees())))
        for text_indices, starts, ngrams in _iter_max_order_ngrams(texts, order):
            unique_ngrams, _ = np.unique(ngrams, return_counts=True)
            inverse_indices = pc.index_in(ngrams, pa.array(unique_ngrams)).to_numpy()
            for language, tree in enumerate(get_trees()):
                bits[text_indices, language] += np.add.reduceat(
                    tree.code_lengths(unique_ngrams)[inverse_indices], starts
                )
        return pa.FixedSizeListArray.from_arrays(bits.ravel(), len(get_trees())).cast(
            pa.list_(pa.float64())
        )

    def select_best_language(bits: Column) -> Column:
        min_bits = array_min(bits)
        normalizer = once(
            min_bits,
            lambda best: aggregate(
                bits, lit(0.0), lambda acc, x: acc + F.pow(2.0, best - x)
            ),
        )
        language = element_at(
            lit(list(model.grams)), array_position(bits, min_bits).cast("int")
        )
        return build_struct(
            lang_pred=language,
            score=1 / normalizer,
            bits_per_byte=min_bits / octet_length(sanitized_text()),
        )

    return when(
        _has_letter(), once(code_lengths(sanitized_text()), select_best_language)
    ).otherwise(unknown)


def _iter_max_order_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Extract the n-gram of `order + 1` bytes ending at each byte, in bounded chunks regardless of text length.

    Yields the indices of the texts in the chunk, the start offset of each text's n-grams, and the n-grams.
    """
    data, offsets = flatten_bytes(texts)
    for start in range(0, len(data), _CHUNK_BYTES):
        context_start = max(0, start - order)
        end = min(start + _CHUNK_BYTES, len(data))
        text_starts = (
            offsets[(offsets > context_start) & (offsets < end)] - context_start
        )
        padded = np.insert(
            data[context_start:end], np.repeat([0, *text_starts], order), _START_BYTE
        )
        ngrams = np.ones(len(padded) - order, np.int64)
        for position in range(order + 1):
            ngrams <<= 8
            ngrams |= padded[position : position + len(ngrams)]
        ngrams = ngrams[padded[order:] != _START_BYTE][start - context_start :]
        bounds = np.clip(offsets, start, end) - start
        text_indices = np.flatnonzero(np.diff(bounds))
        yield text_indices, bounds[text_indices], ngrams
        release_memory()


def _ngram_suffix(ngrams: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    leading_one = 1 << 8 * size
    return ngrams & (leading_one - 1) | leading_one


def _lookup_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `keys`, or -1 if it is missing."""
    indices = np.searchsorted(keys, values, side="right") - 1
    return np.where(keys[indices] == values, indices, -1) if len(keys) else indices
