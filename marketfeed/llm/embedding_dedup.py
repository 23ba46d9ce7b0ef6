"""Detect near-duplicate embeddings with p-stable locality-sensitive hashing (LSH; Datar et al., 2004).

Each hash table buckets a normalised vector by a few randomly shifted, quantised Gaussian projections.
Only IDs are shuffled to find bucket collisions, and only colliding vectors are compared, by exact
cosine similarity. Hot buckets are partitioned into cells so that each pair of cells (a tile) is a
matrix multiplication of bounded size. Tasks do not emit every matching pair, only a link count per
vector and enough links to preserve the connected components.

Two vectors within half the threshold angle of the same point are guaranteed to link. Near-duplicates
that close to their cluster's centroid therefore form a clique (`core`), whose links are counted
without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    mode,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketfeed.llm.batches import (
    Batches,
    find_run_boundaries,
    iter_group_aligned_batches,
)
from marketfeed.llm.frames import (
    find_components,
    join_summary,
    stored,
    materialize_result,
)
from marketfeed.llm.vectors import dot, flatten_embeddings, deduplicate_vectors, unit

# Grid width as a multiple of the maximum link distance. This value roughly minimises the number of tables.
GRID_WIDTH = 6.5
# Expected number of unrelated vectors that collide with a given vector in one table.
FALSE_POSITIVES_PER_BUCKET = 0.1
# Buckets with more vectors than this are searched for a clique.
HOT_BUCKET_THRESHOLD = 32

_HASH_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-9
_TILE_COLUMNS = ("tile", "table", "side", "node", "copies")
_LINK_SCHEMA = "node long, n_links long, partner long"


@dataclass(frozen=True)
class HashTables:
    """`tables` independent hash functions, each made of `projections` quantised random projections."""

    tables: int
    projections: int
    width: float
    seed: int
    _by_dimension: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "HashTables":
        """Choose enough projections to limit false positives, then enough tables to meet `miss_rate`."""
        max_distance = math.sqrt(2 - 2 * threshold)
        width = GRID_WIDTH * max_distance
        random_collision_prob = _collision_probability(math.sqrt(2), width)
        projections = max(
            1,
            math.ceil(
                math.log(
                    FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1),
                    random_collision_prob,
                )
            ),
        )
        tables = math.log(miss_rate) / math.log1p(
            -(_collision_probability(max_distance, width) ** projections)
        )
        return cls(math.ceil(tables), projections, width, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in every table. Buckets are not shared across tables or dimensions."""
        dimension = unit_vectors.shape[1]
        shape = (self.tables, self.projections)
        if dimension not in self._by_dimension:
            rng = np.random.default_rng([self.seed, dimension])
            directions = rng.standard_normal((dimension, math.prod(shape))) / self.width
            weights = rng.integers(1 << 63, size=(self.tables, self.projections + 1))
            self._by_dimension[dimension] = directions, rng.random(shape), weights
        directions, shifts, weights = self._by_dimension[dimension]
        grid_coords = np.floor(
            (unit_vectors @ directions).reshape(-1, *shape) + shifts
        ).astype(np.int64)
        return np.einsum("vtp,tp->vt", grid_coords, weights[:, 1:]) + weights[:, 0]


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    cell_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose cosine similarity is at least `threshold`, which must be strictly between 0 and 1.

    Returns one row per `vec_id` with `n_links` (links to other vectors), `component_id` (the minimum ID
    in its connected component) and `kept` (true for the vector with that ID). There are no false positives.
    A pair exactly at the threshold is missed with probability `miss_rate` regardless of input size, and
    more similar pairs are missed far less often.

    Null, empty, zero and non-finite embeddings are never linked, nor are vectors of different dimensions.
    Rows are deduplicated by ID, keeping the minimum valid `embedding`, and rows with a null ID are dropped.
    Cost is linear for exact duplicates and tightly clustered near-duplicates. Only clusters too dispersed
    to form a clique are compared pairwise, in tiles of `cell_rows` by `cell_rows`.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie strictly between 0 and 1")

    def find_duplicates() -> DataFrame:
        deduplicated = stored(deduplicate_vectors(vectors), "vectors")
        copy_counts = (
            deduplicated.dropna()
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        distinct_df = stored(copy_counts, "distinct-vectors")
        hashing = HashTables.sized_for(distinct_df.count(), threshold, miss_rate, seed)
        entries = stored(_find_shared_buckets(distinct_df, hashing), "entries")
        cliques = stored(
            _find_cliques(
                entries.where(col("count") > HOT_BUCKET_THRESHOLD),
                distinct_df,
                threshold,
            ),
            "cores",
        )
        tiles = _assign_tiles(
            entries.join(cliques.select("node", "core"), "node", "left"), cell_rows
        ).join(distinct_df, "node")
        links = stored(
            _links(tiles, hashing, threshold).unionByName(
                _summarize_clique_links(cliques)
            ),
            "links",
        )
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = distinct_df.join(degrees, "node", "left").join(
            find_components(links), "node", "left"
        )
        component = coalesce("component", "node", "vec_id")
        return deduplicated.join(nodes, "embedding", "left").select(
            "vec_id",
            (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            component.alias("component_id"),
            (component == col("vec_id")).alias("kept"),
        )

    return materialize_result(find_duplicates, "embedding-duplicates")


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points `distance` apart fall in the same interval of one projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -ratio * ratio / 2
    )


def _find_shared_buckets(distinct_df: DataFrame, hashing: HashTables) -> DataFrame:
    """Return `(bucket, node, table, count)` for each member of a bucket that holds more than one vector."""

    def hash_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["embedding"])
            for dimension in pc.unique(dimensions):
                same_dim_rows = batch.filter(pc.equal(dimensions, dimension))
                for start in range(0, len(same_dim_rows), _HASH_BATCH_SIZE):
                    chunk = same_dim_rows.slice(start, _HASH_BATCH_SIZE)
                    components, _, norms = _rescale_embeddings(chunk["embedding"])
                    buckets = hashing.buckets(
                        components.reshape(len(chunk), -1) / norms[:, None]
                    )
                    bucket_lists = pa.FixedSizeListArray.from_arrays(
                        buckets.ravel(), hashing.tables
                    )
                    yield pa.record_batch(
                        {
                            "node": chunk["node"],
                            "buckets": bucket_lists.cast(pa.list_(pa.int64())),
                        }
                    )

    hashed = distinct_df.mapInArrow(hash_partition, "node long, buckets array<long>")
    entries = stored(hashed, "buckets").select(
        "node", posexplode("buckets").alias("table", "bucket")
    )
    return join_summary(
        entries, entries.groupBy("bucket").count().where("count > 1"), "bucket"
    )


def _find_cliques(
    hot_entries: DataFrame, distinct_df: DataFrame, threshold: float
) -> DataFrame:
    """Return clique members as `(core, node, copies)`. Cliques are disjoint, and every pair within one is linked."""
    # A cluster spans many buckets. Use the largest as its ID, since it also holds most members of the others.
    primary_buckets = hot_entries.groupBy("node").agg(
        max_by("bucket", struct("count", "bucket")).alias("home")
    )
    cluster_ids = (
        hot_entries.join(primary_buckets, "node")
        .groupBy("bucket")
        .agg(mode("home", deterministic=True))
        .toDF("home", "core")
    )
    clustered = join_summary(primary_buckets, cluster_ids, "home").join(
        distinct_df, "node"
    )
    members = stored(
        clustered.select(
            "core", "node", "copies", unit(col("embedding")).alias("unit")
        ),
        "crowds",
    )

    sums = (
        members.select("core", posexplode("unit"))
        .groupBy("core", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids = sums.groupBy("core").agg(
        sort_array(collect_list(struct("pos", "total"))).total.alias("mean")
    )
    similarity = dot(col("unit"), col("mean"))
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    with_centroids = join_summary(
        members, centroids.withColumn("mean", unit(col("mean"))), "core"
    )
    return with_centroids.where(similarity >= half_angle_cosine).select(
        "core", "node", "copies"
    )


def _summarize_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("core").agg(
        F.min("node").alias("partner"), F.sum("copies").alias("total")
    )
    return join_summary(cliques, totals, "core").selectExpr(
        "node", "partner", "total - copies AS n_links"
    )


def _assign_tiles(entries: DataFrame, cell_rows: int) -> DataFrame:
    """Return `(tile, table, side, node, core)`. Within a tile, side 0 is compared with itself, or side 1 with side 2.

    A bucket's largest clique occupies the *inner* cells, which are paired only with the remaining *outer* cells.
    """
    clique_sizes = (
        entries.dropna(subset="core")
        .groupBy("bucket", "core")
        .agg(count("*").alias("size"))
    )
    largest = clique_sizes.groupBy("bucket").agg(
        F.max(struct("size", "core")).alias("largest")
    )
    is_inner = col("core") == col("largest.core")
    inner_rows = coalesce("largest.size", lit(0))
    n_inner = ceil(inner_rows / cell_rows)
    n_outer = ceil((col("count") - inner_rows) / cell_rows)
    node_hash = xxhash64("node")
    cell = col("own")
    paired_cell = col("other")
    paired = (
        join_summary(entries, largest, "bucket", "left")
        .where(n_outer > 0)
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
    )
    tile = xxhash64("bucket", least(cell, paired_cell), greatest(cell, paired_cell))
    side = when(cell == paired_cell, 0).when(cell < paired_cell, 1).otherwise(2)
    return paired.select(
        tile.alias("tile"), "table", side.alias("side"), "node", "core"
    )


def _links(tiles: DataFrame, hashing: HashTables, threshold: float) -> DataFrame:
    """Return `(node, partner, n_links)`: links that span each component, with partial link counts per node."""

    def compare_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows in iter_group_aligned_batches(batches, "tile"):
            components, offsets, norms = _rescale_embeddings(rows["embedding"])
            tile, table, side, node, copy_counts = (
                rows[name].to_numpy() for name in _TILE_COLUMNS
            )
            in_clique = rows["core"].is_valid().to_numpy(zero_copy_only=False)
            clique = rows["core"].fill_null(0).to_numpy()
            summaries = []
            for start, end in pairwise(
                find_run_boundaries(tile, table, np.diff(offsets)).tolist()
            ):
                matrix = components[offsets[start] : offsets[end]].reshape(
                    end - start, -1
                )
                first, second = _find_similar_pairs(
                    matrix, norms[start:end], side[start:end], threshold
                )
                # Links within a clique are counted separately, even if it shares a bucket with a larger clique.
                has_clique = in_clique[start:end]
                clique_ids = clique[start:end]
                same_clique = (
                    has_clique[first]
                    & has_clique[second]
                    & (clique_ids[first] == clique_ids[second])
                )
                first = first[~same_clique]
                second = second[~same_clique]
                if len(first):
                    # Deduplicate across tables: count a pair only in the first table where it collides.
                    for buckets in hashing.buckets(matrix / norms[start:end, None]).T[
                        : table[start]
                    ]:
                        no_collision = buckets[first] != buckets[second]
                        first = first[no_collision]
                        second = second[no_collision]
                    summaries.append(
                        _summarize_links(
                            first, second, node[start:end], copy_counts[start:end]
                        )
                    )
            if summaries:
                yield pa.record_batch(
                    list(np.concatenate(summaries, axis=1)),
                    ["node", "n_links", "partner"],
                )

    tile_links = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "table", "side")
        .mapInArrow(compare_tiles, _LINK_SCHEMA)
    )
    return tile_links.groupBy("node", "partner").agg(F.sum("n_links").alias("n_links"))


def _rescale_embeddings(
    embeddings: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return rescaled components, offsets and norms. Power-of-two scaling avoids overflow and preserves cosines."""
    components, offsets = flatten_embeddings(embeddings)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(components), offsets[:-1]))
    components = np.ldexp(components, -np.repeat(exponents, np.diff(offsets)))
    return (
        components,
        offsets,
        np.sqrt(np.add.reduceat(components * components, offsets[:-1])),
    )


def _find_similar_pairs(
    matrix: np.ndarray, norms: np.ndarray, sides: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each unique pair in a tile whose cosine similarity is at least `threshold`."""
    left_end, right_start = (
        (np.searchsorted(sides, 2),) * 2 if sides[0] else (len(sides), 0)
    )
    cosines = (
        matrix[:left_end]
        @ matrix[right_start:].T
        / (norms[:left_end, None] * norms[right_start:])
    )
    first, second = np.nonzero(cosines >= threshold)
    second += right_start
    return first[first < second], second[first < second]


def _summarize_links(
    first: np.ndarray, second: np.ndarray, nodes: np.ndarray, copy_counts: np.ndarray
) -> np.ndarray:
    """Return three rows: linked node IDs, their link counts, and the minimum ID in each node's tile-local component."""
    src = np.concatenate([first, second])
    dst = np.concatenate([second, first])
    degrees = np.bincount(src, copy_counts[dst], len(nodes)).astype(np.int64)
    labels = nodes.copy()
    while (labels[first] != labels[second]).any():
        np.minimum.at(labels, src, labels[dst])
    return np.stack([nodes, degrees, labels])[:, degrees > 0]
