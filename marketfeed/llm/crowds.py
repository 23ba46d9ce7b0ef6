"""Find the remaining near-duplicate links in oversized branches, where similar texts are not always neighbours.

Uses prefix filtering: with shingles sorted by ascending frequency, the prefixes of two similar texts must overlap
(Bayardo, Ma and Srikant, 2007; Xiao et al., 2008). Texts connected this way form a candidate cluster (`crowd`), and
links never cross clusters. Texts that share only boilerplate are separated here, however many there are.

Each cluster is hash-partitioned into cells, and a task compares two cells by matrix multiplication. Cells of the
largest group are never paired with each other, which avoids comparing near-duplicates that are already grouped.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketfeed.llm.batches import Batches, iter_text_chunks
from marketfeed.llm.frames import (
    find_components,
    join_summary,
    stored,
    materialize_result,
)
from marketfeed.llm.shingles import are_similar, compute_shingle_hashes, shingle_set

_CELL_SHINGLES, _CELL_TEXTS = 1 << 18, 1 << 10
_SHINGLE_BATCH_SIZE = 1 << 11
_LEVELS_PER_DOUBLING, _LEVEL_BITS = 8, 10


def find_cross_group_links(
    members: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all pairs of linked groups as `(node, partner)`.

    Expects materialized inputs: `members` as `(node, n_shingles, group)` and `texts` as `(node, text)`.
    """

    def compare_tile(rows: pa.Table) -> pa.Table:
        groups = rows["group"].to_numpy()
        sizes = rows["n_shingles"].to_numpy()
        is_linked = are_similar(
            _compute_overlap_matrix(rows["text"]), sizes[:, None] + sizes, threshold
        ) & (groups[:, None] > groups)
        return pa.table(
            list(np.unique(groups[np.argwhere(is_linked)], axis=0).T),
            ["node", "partner"],
        )

    clusters = materialize_result(
        lambda: members.join(
            find_candidate_clusters(members.join(texts, "node"), threshold), "node"
        ),
        "crowds",
    )
    return (
        _assign_tiles(clusters)
        .join(texts, "node")
        .groupBy("tile")
        .applyInArrow(compare_tile, "node long, partner long")
    )


def find_candidate_clusters(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Cluster `(node, n_shingles, text)` rows and return `(node, crowd)`. Omitted texts have no near-duplicates."""

    def is_in_prefix(min_overlap: Fraction) -> Column:
        """Check whether this shingle and the more frequent ones cover at least `min_overlap` of their text."""
        return (col("commoner") + 1).cast("long") * min_overlap.denominator >= col(
            "n_shingles"
        ) * min_overlap.numerator

    # Two similar texts overlap in at least `threshold` of the larger text and this fraction of the smaller.
    smaller_text_overlap = 2 * threshold / (1 + threshold)
    prefix_shingles = _find_shared_shingles(texts).where(is_in_prefix(threshold))
    prefixes = stored(
        prefix_shingles.select(
            "node", "key", is_in_prefix(smaller_text_overlap).alias("leads")
        ),
        "rare-shingles",
    )
    representatives = (
        prefixes.where("leads").groupBy("key").agg(F.min("node").alias("partner"))
    )
    edges = (
        join_summary(prefixes, representatives, "key")
        .select("node", "partner")
        .where("node != partner")
        .distinct()
    )
    return find_components(stored(edges, "ties")).toDF("node", "crowd")


def _find_shared_shingles(texts: DataFrame) -> DataFrame:
    """Return `(node, n_shingles, commoner, key)` for each shingle that occurs in multiple texts.

    `commoner` is the shingle's zero-based rank within its text, by descending approximate frequency.
    """

    def hash_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes, offsets = compute_shingle_hashes(chunk["text"])
            hash_lists = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield chunk.drop_columns("text").append_column("hashes", hash_lists)

    as_strings = texts.select("node", "n_shingles", col("text").cast("string"))
    hashed = stored(
        as_strings.mapInArrow(
            hash_partition, "node long, n_shingles long, hashes array<long>"
        ),
        "shingles",
    )
    shingles = hashed.select(
        "node", "n_shingles", explode(array_distinct("hashes")).alias("hash")
    )
    # Any fixed ordering finds all links, so pack an approximate frequency and the hash's high bits into one sort key.
    frequency_level = floor(log2("count") * _LEVELS_PER_DOUBLING)
    key = shiftleft(frequency_level, 64 - _LEVEL_BITS) + shiftrightunsigned(
        "hash", _LEVEL_BITS
    )
    keys = (
        shingles.groupBy("hash")
        .count()
        .where("count > 1")
        .select("hash", key.alias("key"))
    )
    sorted_keys = sort_array(collect_list("key"), asc=False).alias("keys")
    per_text = (
        join_summary(shingles, keys, "hash")
        .groupBy("node", "n_shingles")
        .agg(sorted_keys)
    )
    return per_text.select(
        "node", "n_shingles", posexplode("keys").alias("commoner", "key")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every `tile` (pair of cells) that includes its cell.

    A cluster's largest group occupies the *inner* cells, and all other groups occupy the *outer* cells.
    """
    weight = F.sum(greatest("n_shingles", lit(_CELL_SHINGLES // _CELL_TEXTS)))
    groups = members.groupBy("crowd", "group").agg(weight.alias("weight"))
    largest = F.max(struct("weight", "group"))
    layouts = groups.groupBy("crowd").agg(
        largest.group.alias("largest"),
        ceil(largest.weight / _CELL_SHINGLES).alias("inner"),
        ceil((F.sum("weight") - largest.weight) / _CELL_SHINGLES).alias("outer"),
    )
    n_inner, n_outer, cell, paired_cell = map(col, ("inner", "outer", "own", "other"))
    is_inner = col("group") == col("largest")
    node_hash = xxhash64("node")
    tile = xxhash64("crowd", least(cell, paired_cell), greatest(cell, paired_cell))
    return (
        join_summary(members, layouts.where(n_outer > 0), "crowd")
        .withColumn(
            "own",
            when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
                pmod(node_hash, n_outer)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
                )
            ),
        )
        .select("node", "n_shingles", "group", tile.alias("tile"))
    )


def _compute_overlap_matrix(texts: pa.ChunkedArray) -> np.ndarray:
    """Count the shingles shared by each pair of texts. Only off-diagonal entries are meaningful."""
    shingle_ids: dict[tuple[bytes, ...], int] = defaultdict(count().__next__)
    id_sets = [
        np.fromiter(map(shingle_ids.__getitem__, shingle_set(text.as_py())), np.int64)
        for text in texts
    ]
    doc_idx = np.repeat(np.arange(len(id_sets)), list(map(len, id_sets)))
    shingles = np.concatenate(id_sets)
    is_shared = np.bincount(shingles) > 1
    doc_idx = doc_idx[is_shared[shingles]]
    col_idx = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]

    overlaps = np.zeros((len(id_sets), len(id_sets)), np.int64)
    n_shared = np.count_nonzero(is_shared)
    for start in range(0, n_shared, _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(id_sets), min(_SHINGLE_BATCH_SIZE, n_shared - start)), np.float32
        )
        in_batch = (col_idx >= start) & (col_idx < start + _SHINGLE_BATCH_SIZE)
        incidence[doc_idx[in_batch], col_idx[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
