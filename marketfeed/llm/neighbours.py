"""Approximate nearest neighbour search using one-bit quantization (RaBitQ; Gao and Long, 2024).

For each vector, the index stores the sign bits of its randomly rotated residual from a centre, and two
correction factors: the residual's norm, and how well the signs align with it. These give an unbiased
estimate of any inner product, with an error bound. A vector is reranked by exact distance only if
that bound allows it to be among the nearest.

Vectors and queries are both hash-partitioned into blocks of bounded size, so neither side is broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from marketfeed.llm.frames import stored, materialize_result
from marketfeed.llm.vectors import as_matrix, deduplicate_vectors

_QUERY_BATCH_SIZE = 256
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class BitIndex:
    """Quantized index with one row per dimension and block, holding ids, codes, correction factors and vectors."""

    blocks: DataFrame
    block_count: int
    block_components: int
    min_bits: int
    seed: int


def build_index(
    vectors: DataFrame,
    min_bits: int = 256,
    block_components: int = 1 << 19,
    seed: int = 0,
) -> BitIndex:
    """Quantize every valid `embedding` to one bit per dimension, using at least `min_bits` bits.

    A block holds about `block_components` vector components. Null, empty, zero and non-finite vectors
    are dropped, as are rows with a null `vec_id`. Duplicate ids resolve to the smallest valid vector.
    """

    def encode_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        embeddings = as_matrix(table["embedding"])
        # Unlike the mean, the median is robust to outliers.
        centre = np.median(embeddings, axis=0)
        directions, norms = _normalize_and_rotate(embeddings, centre, min_bits, seed)
        block = {
            "dimension": table["dimension"][:1],
            "block": table["block"][:1],
            "centre": [centre],
            "ids": [table["vec_id"].to_numpy()],
            "codes": [np.packbits(directions > 0, axis=1).tobytes()],
            "radii": [norms],
            "alignments": [
                np.where(
                    norms > 0,
                    np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1]),
                    1,
                )
            ],
            "originals": [embeddings.tobytes()],
        }
        return pa.table(block)

    schema = (
        "dimension int, block long, centre array<double>, ids array<long>, codes binary,"
        " radii array<double>, alignments array<double>, originals binary"
    )
    blocked_vectors, block_count = _assign_blocks(vectors, block_components, "block")
    blocks = stored(
        blocked_vectors.groupBy("dimension", "block").applyInArrow(
            encode_block, schema
        ),
        "bit-index",
    )
    return BitIndex(blocks, block_count, block_components, min_bits, seed)


def nearest_neighbours(
    index: BitIndex, queries: DataFrame, k: int = 10, confidence: float = 3.5
) -> DataFrame:
    """Find the `k` nearest indexed vectors to each query by Euclidean distance, excluding the query's own id.

    Returns `query_id`, a 1-based `rank`, `vec_id`, and the exact distance `score`; ties go to the
    smaller id. The error bound is `confidence` standard deviations wide, so at 3.5 the probability of
    missing a true neighbour is below 1 in 4,000. Queries are validated and deduplicated as in `build_index`,
    and are compared only with vectors of the same dimension; if there are none, the query returns no rows.
    """
    min_bits, seed = index.min_bits, index.seed

    def search_block(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(index_block) or not len(query_block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        arrays = index_block.select(["centre", "ids", "radii", "alignments"])
        centre, ids, norms, alignments = (
            column[0].values.to_numpy() for column in arrays.columns
        )
        embeddings = np.frombuffer(index_block["originals"][0].as_buffer()).reshape(
            len(ids), -1
        )
        codes = np.frombuffer(index_block["codes"][0].as_buffer(), np.uint8).reshape(
            len(ids), -1
        )
        query_ids = query_block["vec_id"].to_numpy()
        query_vectors = as_matrix(query_block["embedding"])
        query_directions, query_norms = _normalize_and_rotate(
            query_vectors, centre, min_bits, seed
        )
        results = []
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            bounds = estimate_distance_bounds(
                codes,
                norms,
                alignments,
                query_directions[batch],
                query_norms[batch],
                confidence,
            )
            for query_id, query, estimates, lower_bounds in zip(
                query_ids[batch], query_vectors[batch], *bounds
            ):
                indices, distances = _rerank(
                    query,
                    embeddings,
                    np.flatnonzero(ids != query_id),
                    estimates,
                    lower_bounds,
                    k,
                )
                results.append(
                    (np.full(len(indices), query_id), ids[indices], distances)
                )
        return pa.table(list(map(np.concatenate, zip(*results))), _NEIGHBOUR_SCHEMA)

    def compute_top_k() -> DataFrame:
        blocked_queries, query_block_count = _assign_blocks(
            queries, index.block_components, "query_block"
        )
        group_keys = ["dimension", "block", "query_block"]
        index_groups = _replicate_per_block(
            index.blocks, "query_block", query_block_count
        ).groupBy(*group_keys)
        query_groups = _replicate_per_block(
            blocked_queries, "block", index.block_count
        ).groupBy(*group_keys)
        candidates = index_groups.cogroup(query_groups).applyInArrow(
            search_block, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)

    return materialize_result(compute_top_k, "neighbours")


def estimate_distance_bounds(
    codes: np.ndarray,
    norms: np.ndarray,
    alignments: np.ndarray,
    query_directions: np.ndarray,
    query_norms: np.ndarray,
    confidence: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return estimates and lower bounds of the distances from queries (rows) to quantized vectors (columns)."""
    bits = query_directions.shape[1]
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    cosines = (
        query_directions.astype(np.float32) @ signs.T / (alignments * math.sqrt(bits))
    )
    errors = confidence * np.sqrt(np.maximum(1 / alignments**2 - 1, 0) / (bits - 1))
    norm_diff = query_norms[:, None] - norms
    geometric_mean_norm = np.sqrt(query_norms[:, None]) * np.sqrt(norms)

    def to_distances(cosines: np.ndarray) -> np.ndarray:
        return np.hypot(
            norm_diff, geometric_mean_norm * np.sqrt(2 * np.maximum(1 - cosines, 0))
        )

    return to_distances(cosines), to_distances(cosines + errors)


def _rerank(
    query: np.ndarray,
    embeddings: np.ndarray,
    candidates: np.ndarray,
    estimates: np.ndarray,
    lower_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of the `k` nearest candidates.

    A candidate is pruned if its lower bound exceeds the largest exact distance among the estimated top `k`.
    """
    if len(candidates) > k:
        estimated_top_k = candidates[np.argpartition(estimates[candidates], k)[:k]]
        cutoff = _l2_norms(embeddings[estimated_top_k] - query).max() * (1 + 1e-9)
        candidates = np.union1d(
            estimated_top_k, candidates[lower_bounds[candidates] <= cutoff]
        )
    distances = _l2_norms(embeddings[candidates] - query)
    nearest = np.argsort(distances, kind="stable")[:k]
    return candidates[nearest], distances[nearest]


def _normalize_and_rotate(
    vectors: np.ndarray, centre: np.ndarray, min_bits: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals from `centre` as unit vectors randomly rotated into code space, and their norms."""
    bits = 8 * math.ceil(max(min_bits, len(centre)) / 8)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, len(centre)))
    )
    norms = _l2_norms(vectors - centre)
    return (vectors - centre) / np.where(norms > 0, norms, 1)[
        :, None
    ] @ rotation.T, norms


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row. Scaling by powers of two prevents overflow without losing precision."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1))
    return np.ldexp(
        np.linalg.norm(np.ldexp(vectors, -exponents[:, None]), axis=1), exponents
    )


def _assign_blocks(
    vectors: DataFrame, block_components: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return the valid vectors with their `dimension` and a hash-based block id, and the number of blocks."""
    total_components = vectors.agg(F.sum(array_size("embedding"))).first()[0] or 0
    block_count = max(1, math.ceil(total_components / block_components))
    partition_cols = {
        "dimension": size("embedding"),
        block_col: pmod(xxhash64("vec_id"), lit(block_count)),
    }
    return (
        deduplicate_vectors(vectors).dropna().withColumns(partition_cols),
        block_count,
    )


def _replicate_per_block(df: DataFrame, block_col: str, block_count: int) -> DataFrame:
    return df.withColumn(
        block_col, explode(sequence(lit(0).cast("long"), lit(block_count - 1)))
    )
