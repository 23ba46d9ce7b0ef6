"""Pack tokenised documents into training sequences with little padding.

Documents are split into pieces no longer than a sequence, and the pieces are hash-partitioned into
groups of bounded size. Each group is packed independently by first-fit decreasing, using a tournament
tree of remaining bin capacities to find the first bin that fits in logarithmic time (Johnson, 1974).
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from marketfeed.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    broadcast_factory,
    ranges,
    iter_text_chunks,
)
from marketfeed.llm.frames import estimate_partition_count, select_id_and_text
from marketfeed.llm.token_ids import TextTokenizer

TOKEN_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise `text`, append `end_id`, and pack the token ids into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` within the document, `doc_tokens`,
    `ids` (little-endian unsigned 32-bit integers), and the piece's `sequence_id` and `offset`.
    Only documents longer than a sequence are split. Each group holds about `group_bytes` of text.

    `tokenizer_path` is any `tokenizers` definition file; its truncation and padding settings are ignored.
    Null or empty text yields only `end_id`. Rows with a null or duplicate `doc_id` are all packed.
    Pieces of equal length are packed in `doc_id` order. Empty input returns no rows.
    """
    num_groups = estimate_partition_count(documents, group_bytes)
    pieces = _tokenize_into_pieces(
        documents, Path(tokenizer_path).read_text(encoding="utf-8"), end_id, capacity
    )
    group_id = pmod(xxhash64(lit(seed), "doc_id", "start", "salt"), lit(num_groups))

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("doc_id", "start", "ids")),
            ]
        )
        bins, offsets = first_fit(table["length"].to_pylist(), capacity)
        sequence_ids = pa.array((table["group"][0].as_py() << 32) + bins)
        upcast_table = table.drop(["group", "ids"]).append_column(
            "ids", _upcast_token_ids(table["ids"], table["length"].to_numpy())
        )
        return upcast_table.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(offsets)
        )

    grouped_pieces = pieces.withColumn("group", group_id).drop("salt").groupBy("group")
    return grouped_pieces.applyInArrow(
        pack_group, f"{PIECE_SCHEMA}, sequence_id long, offset long"
    )


def build_training_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate packed pieces into `(sequence_id, n_tokens, piece_offsets, ids)` rows.

    `ids` is padded to `capacity` unless `n_tokens` is a power of two, which is already a valid batch shape.
    """
    sorted_parts = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    token_count = col("n_tokens")
    pad_length = (
        when(bit_count(token_count) == 1, 0)
        .otherwise(capacity - token_count)
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), pad_length)
    )
    ids = concat(
        aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part)), padding
    )
    return sequences.select(
        "sequence_id",
        token_count,
        col("parts.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the first bin it fits. Return the bin indices and offsets within the bins."""
    num_leaves = 1 << max(0, len(lengths) - 1).bit_length()
    # Node i has children 2i and 2i + 1, and stores the maximum free space of any bin in its subtree.
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for index, length in enumerate(lengths):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[index], offsets[index] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _tokenize_into_pieces(
    documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise documents and split them into pieces. `salt` is 0 except to spread duplicate ids across groups.

    To reduce shuffle size, `ids` use the narrowest dtype that fits the vocabulary.
    """
    get_tokenizer = broadcast_factory(
        documents.sparkSession, TextTokenizer, tokenizer_json
    )

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        id_dtype = np.promote_types(
            get_tokenizer().id_type, np.min_scalar_type(TOKEN_DTYPE.type(end_id))
        )
        for chunk in iter_text_chunks(batches):
            text_ids, offsets = get_tokenizer().encode(chunk["text"])
            ids = np.insert(text_ids.astype(id_dtype), offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            starts = ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            salts = (
                chunk["position"].to_numpy()
                * chunk["doc_id"].to_pandas().duplicated().to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                    "salt": salts[doc_indices],
                }
            )

    indexed_documents = select_id_and_text(documents).withColumn(
        "position", monotonically_increasing_id()
    )
    return indexed_documents.mapInArrow(tokenize_batches, f"{PIECE_SCHEMA}, salt long")


def _upcast_token_ids(ids: pa.ChunkedArray, lengths: np.ndarray) -> pa.Array:
    """Upcast token ids from the dtype used for the shuffle to `TOKEN_DTYPE`."""
    data, _ = flatten_bytes(ids.combine_chunks())
    return to_binary_array(
        data.view(f"u{len(data) // lengths.sum()}").astype(TOKEN_DTYPE),
        lengths_to_offsets(lengths),
    )
