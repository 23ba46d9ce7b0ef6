"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams, so identical windows have the same
minimiser. Consecutive windows that share a minimiser form a super-k-mer, which is shuffled to that
minimiser's bucket as a single compressed string. Each bucket sorts its windows to group duplicates
and verifies them word by word (Li et al., 2013; Deorowicz et al., 2015). Each word is shuffled about
three times, rather than once per window that contains it.

Three optimisations keep buckets small without affecting the result. Windows are deduplicated within
each input chunk before the shuffle. Phrases that are frequent in a sample are excluded as minimisers,
and a window containing only such phrases is keyed by its own hash. Finally, each bucket deduplicates
its super-k-mers incrementally as batches arrive.
"""

import re
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    left,
    lit,
    struct,
    when,
    xxhash64,
)

from marketfeed.llm.batches import (
    Batches,
    flatten_bytes,
    broadcast_factory,
    ranges,
    find_run_boundaries,
    iter_text_chunks,
)
from marketfeed.llm.frames import (
    filter_most_frequent,
    estimate_partition_count,
    unique_column_name,
    stored,
    materialize_result,
    select_id_and_text,
    sanitized_text,
)
from marketfeed.llm.words import TokenizedTexts, hash_ngrams, mix64, split_words

MINIMISER_WORDS = 6
BUCKET_TEXT_BYTES = 1 << 20
# A phrase is common if it occurs at least COMMON_COUNT times in a SAMPLE_SHARE sample of the documents.
COMMON_COUNT, SAMPLE_SHARE = 16, 1 / 128
MAX_COMMON_PHRASES = 1 << 20

_PHRASE_SLOTS = 1 << 24
_NO_MINIMISER = np.iinfo(np.uint64).max
_DICTIONARY_BYTES = 16 << 10
_DICTIONARY_SAMPLES = 2000
_SAMPLE_CHARACTERS = 400
_SPACED_WORD = re.compile(rb"\s*\S+")
# A run of consecutive windows in the document identified by (doc_id, text_hash).
_RUN_COLUMNS = ["doc_id", "text_hash", "first", "windows"]
_RUN_SCHEMA = "doc_id long, text_hash long, first int, windows int"


def remove_repeats(documents: DataFrame, width: int = 35) -> DataFrame:
    """Remove every sequence of `width` consecutive words that occurs more than once in the corpus.

    Returns `doc_id`, the remaining `text`, the original `n_words` and `n_removed` for each row. All
    occurrences are removed, including repeats within one document. Retained words keep their leading
    whitespace, and texts without duplicates are unchanged; null stays null and has no words. Rows with
    a null or duplicate id are ordinary documents, so every passage of a duplicated row is a duplicate.

    `documents` should be materialized: it is scanned several times, and task retries require a
    deterministic row order.
    """
    return _with_deduplicated_text(
        documents.select("doc_id", "text"), width, "remains"
    ).select("doc_id", "remains.*")


def deduplicate_substrings(documents: DataFrame, width: int = 35) -> DataFrame:
    """Deduplicate `text` as `remove_repeats` does, keeping all columns and dropping rows that lose every word."""
    name = unique_column_name(documents, "remains")
    result_col = col(name)
    deduplicated_df = _with_deduplicated_text(documents, width, name)
    is_fully_removed = (result_col.n_removed > 0) & (
        result_col.n_removed == result_col.n_words
    )
    return (
        deduplicated_df.where(~is_fully_removed)
        .withColumn("text", result_col.text)
        .drop(name)
    )


def find_repeated_runs(documents: DataFrame, width: int) -> DataFrame:
    """Return runs of duplicated windows as `(doc_id, text_hash, first, windows)`. Runs may overlap."""
    texts_df = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    counter_args = (
        width,
        estimate_partition_count(documents, BUCKET_TEXT_BYTES),
        _find_common_phrases(texts_df, width),
        _build_compression_dictionary(texts_df),
    )
    get_counter = broadcast_factory(
        documents.sparkSession, WindowCounter, *counter_args
    )

    def scatter(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield from get_counter().scatter(chunk)

    def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from get_counter().count_bucket(batches)

    bucketed_df = texts_df.mapInArrow(
        scatter, f"{_RUN_SCHEMA}, packed binary, bucket long"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(count_bucket, _RUN_SCHEMA)


class WindowCounter:
    """Compresses and buckets super-k-mers on the map side, and counts each bucket's windows on the reduce side."""

    def __init__(
        self, width: int, buckets: int, common_phrases: np.ndarray, dictionary: bytes
    ):
        self._width = width
        self._buckets = np.uint64(buckets)
        self._is_common = np.zeros(_PHRASE_SLOTS, bool)
        self._is_common[common_phrases & (_PHRASE_SLOTS - 1)] = True
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._pack = zstandard.ZstdCompressor(
            level=1, dict_data=zstd_dict, write_dict_id=False
        ).compress
        self._unpack = zstandard.ZstdDecompressor(dict_data=zstd_dict).decompress

    def scatter(self, chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the chunk's distinct windows as super-k-mers, then its local duplicates as runs with null `packed`."""
        words = split_words(chunk["text"])
        starts, is_first, is_repeated = _count_windows(words, self._width)

        def build_bucketed_batch(
            run_starts: np.ndarray,
            run_lengths: np.ndarray,
            payloads: list,
            keys: np.ndarray,
        ) -> pa.RecordBatch:
            runs = _build_run_batch(
                chunk, words, run_starts, run_lengths
            ).append_column("packed", pa.array(payloads, pa.binary()))
            return runs.append_column(
                "bucket", pa.array((mix64(keys) % self._buckets).astype(np.int64))
            )

        keys = self._keys(words, starts[is_first])
        run_indices, run_starts, run_lengths = _group_windows_into_runs(
            words, starts[is_first], keys
        )
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(words.vocabulary, "", " ").take(words.codes)
        )
        text_bytes = data.tobytes()
        spans = zip(
            offsets[run_starts].tolist(),
            offsets[run_starts + run_lengths + self._width - 1].tolist(),
        )
        yield build_bucketed_batch(
            run_starts,
            run_lengths,
            [self._pack(text_bytes[start : end - 1]) for start, end in spans],
            keys[run_indices],
        )

        _, run_starts, run_lengths = _group_windows_into_runs(
            words, starts[is_repeated]
        )
        yield build_bucketed_batch(
            run_starts,
            run_lengths,
            [None] * len(run_starts),
            run_starts.astype(np.uint64) + keys.sum(),
        )

    def count_bucket(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the duplicated runs in one bucket, keeping only one copy of each super-k-mer in memory."""
        distinct_rows = None
        for batch in batches:
            yield batch.filter(batch["packed"].is_null()).select(_RUN_COLUMNS)
            new_rows = batch.filter(batch["packed"].is_valid())
            rows = (
                new_rows
                if distinct_rows is None
                else pa.concat_batches([distinct_rows, new_rows])
            )
            payload_codes = rows["packed"].dictionary_encode().indices.to_numpy()
            _, first_indices, counts = np.unique(
                payload_codes, return_index=True, return_counts=True
            )
            yield rows.select(_RUN_COLUMNS).filter(counts[payload_codes] > 1)
            distinct_rows = rows.take(first_indices)
        decompressed = list(
            map(self._unpack, distinct_rows["packed"].to_numpy(zero_copy_only=False))
        )
        words = split_words(pa.array(decompressed, pa.binary()).view(pa.string()))
        starts, _, is_repeated = _count_windows(words, self._width)
        _, run_starts, run_lengths = _group_windows_into_runs(
            words, starts[is_repeated]
        )
        yield _build_run_batch(
            distinct_rows,
            words,
            run_starts,
            run_lengths,
            distinct_rows["first"].to_numpy(),
        )

    def _keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Return the partition key of each window at `starts`: its minimiser, or its hash if all its phrases are common."""
        hashes = words.hashes()
        phrase_width = min(MINIMISER_WORDS, self._width)
        min_hashes = hash_ngrams(hashes, phrase_width)
        min_hashes[self._is_common[min_hashes & (_PHRASE_SLOTS - 1)]] = _NO_MINIMISER
        covered = 1
        phrases_per_window = self._width - phrase_width + 1
        while step := min(covered, phrases_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return np.where(
            min_hashes == _NO_MINIMISER, hash_ngrams(hashes, self._width), min_hashes
        )[starts]


def _count_windows(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window start offsets, a first-occurrence mask and a mask of windows that occur more than once.

    Windows are sorted by a random fingerprint. A hash collision triggers a retry with a new seed.
    """
    starts = ranges(words.offsets[:-1], np.maximum(words.counts - width + 1, 0))
    for seed in count():
        word_hashes = np.random.default_rng(seed).integers(
            1 << 64, size=len(words.vocabulary), dtype=np.uint64
        )
        fingerprints = hash_ngrams(word_hashes[words.codes], width)[starts]
        order = np.argsort(fingerprints)
        bounds = find_run_boundaries(fingerprints[order])
        group_sizes = np.diff(bounds)
        first_starts = np.empty_like(starts)
        is_repeated = np.empty(len(starts), bool)
        first_starts[order] = np.repeat(
            np.minimum.reduceat(starts[order], bounds[:-1]), group_sizes
        )
        is_repeated[order] = np.repeat(group_sizes > 1, group_sizes)
        is_first = first_starts == starts
        duplicates, originals = starts[~is_first], first_starts[~is_first]
        if all(
            np.array_equal(
                words.codes[offset:][duplicates], words.codes[offset:][originals]
            )
            for offset in range(width)
        ):
            return starts, is_first, is_repeated


def _group_windows_into_runs(
    words: TokenizedTexts, starts: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group each text's consecutive windows with equal keys into runs.

    Returns each run's index in `starts`, the offset of its first word, and its window count.
    """
    bounds = find_run_boundaries(
        starts - np.arange(len(starts)), words.owners()[starts], *keys
    )
    return bounds[:-1], starts[bounds[:-1]], np.diff(bounds)


def _build_run_batch(
    rows: pa.RecordBatch,
    words: TokenizedTexts,
    run_starts: np.ndarray,
    run_lengths: np.ndarray,
    base_offsets: np.ndarray | int = 0,
) -> pa.RecordBatch:
    """Build a batch of runs, converting offsets into `words` to document-relative offsets.

    `words` is the tokenized text of `rows`, and `base_offsets` is each row's word offset in its document.
    """
    row_indices = np.searchsorted(words.offsets, run_starts, side="right") - 1
    doc_offsets = run_starts + (base_offsets - words.offsets[:-1])[row_indices]
    doc_keys = rows.select(_RUN_COLUMNS[:2]).take(row_indices)
    return pa.record_batch(
        [*doc_keys.columns, doc_offsets.astype(np.int32), run_lengths.astype(np.int32)],
        _RUN_COLUMNS,
    )


def _find_common_phrases(texts_df: DataFrame, width: int) -> np.ndarray:
    """Return the hashes of frequent phrases that would cause bucket skew if used as minimisers."""

    def hash_phrases(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes = hash_ngrams(
                split_words(chunk["text"]).hashes(), min(MINIMISER_WORDS, width)
            )
            yield pa.record_batch({"phrase": hashes.view(np.int64)})

    phrases_df = (
        texts_df.select("text")
        .sample(SAMPLE_SHARE, seed=0)
        .mapInArrow(hash_phrases, "phrase long")
    )
    counts_df = (
        phrases_df.groupBy("phrase")
        .agg(F.count("*").alias("n"))
        .where(col("n") >= COMMON_COUNT)
    )
    return (
        filter_most_frequent(stored(counts_df, "phrases"), MAX_COMMON_PHRASES)
        .toArrow()["phrase"]
        .to_numpy()
    )


def _build_compression_dictionary(texts_df: DataFrame) -> bytes:
    """Train a Zstandard dictionary, since strings as short as super-k-mers compress poorly without one."""
    snippets = (
        texts_df.select(left("text", lit(_SAMPLE_CHARACTERS)))
        .where("text != ''")
        .take(_DICTIONARY_SAMPLES)
    )
    samples = [snippet.encode() for (snippet,) in snippets]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=8, level=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Omitting the dictionary only lowers the compression ratio.
        return b""


def _with_deduplicated_text(documents: DataFrame, width: int, name: str) -> DataFrame:
    """Add the struct `(text, n_words, n_removed)` as the column `name`."""

    def aggregate_spans() -> DataFrame:
        spans = array("first", col("first") + col("windows") + (width - 1))
        return (
            find_repeated_runs(documents, width)
            .groupBy("doc_id", "text_hash")
            .agg(collect_set(spans).alias("spans"))
        )

    repeats_df = materialize_result(aggregate_spans, "repeats").select(
        struct("doc_id", "text_hash", "spans").alias(name)
    )
    repeats_col = col(name)
    join_condition = repeats_col.doc_id.eqNullSafe(col("doc_id").cast("long")) & (
        repeats_col.text_hash == xxhash64(sanitized_text())
    )
    text = when(col("text").isNotNull(), sanitized_text())
    # The explode blocks predicate pushdown past the UDF, which would otherwise be evaluated twice.
    return documents.join(repeats_df, join_condition, "left").withColumn(
        name, explode(array(_make_span_remover()(text, repeats_col.spans)))
    )


def _make_span_remover() -> Callable:
    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = map(
            _remove_spans,
            texts.cast(pa.binary()).to_numpy(zero_copy_only=False),
            spans.to_pylist(),
        )
        return pa.array(
            results,
            pa.struct(
                {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
            ),
        )

    return remove_spans_udf


def _remove_spans(
    text: bytes | None, spans: list[list[int]] | None
) -> tuple[bytes | None, int, int]:
    if not spans:
        return text, len((text or b"").split()), 0
    words = _SPACED_WORD.findall(text.rstrip())
    retained_words, position = [], 0
    for start, end in sorted(spans):
        retained_words += words[position:start]
        position = max(position, end)
    retained_words += words[position:]
    return (
        b"".join(retained_words).lstrip(),
        len(words),
        len(words) - len(retained_words),
    )
