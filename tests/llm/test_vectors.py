import math
from unittest import mock

import numpy as np

from marketfeed.llm import embedding_dedup, queries, statements
from marketfeed.llm.embedding_dedup import HashTables, embedding_duplicates
from marketfeed.llm.neighbours import (
    build_index,
    estimate_distance_bounds,
    nearest_neighbours,
)
from tests.llm.support import (
    find_connected_components,
    run_reference_sql,
    to_sorted_tuples,
    vectors,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def units(embeddings: np.ndarray) -> np.ndarray:
    return embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)


def test_links_match_brute_force_for_clusters_exact_duplicates_and_chains(spark):
    rng = np.random.default_rng(1)
    base_vectors = units(rng.standard_normal((150, 32)))
    cluster = base_vectors[0] + rng.choice(
        [0.02, 0.04], (120, 1)
    ) * rng.standard_normal((120, 32))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    embeddings = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                chain,
                np.tile(cluster[3], (60, 1)),
                7 * base_vectors[5:8],
            ]
        )
    )
    adjacency = (units(embeddings) @ units(embeddings).T >= 0.95) & ~np.eye(
        len(embeddings), dtype=bool
    )
    component_ids = find_connected_components(len(embeddings), np.argwhere(adjacency))

    result_df = embedding_duplicates(
        vectors(spark, embeddings), miss_rate=1e-7, cell_rows=16
    )
    assert to_sorted_tuples(result_df) == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(embeddings))
    ]


def test_links_are_counted_once_when_clusters_share_buckets(spark):
    rng = np.random.default_rng(6)
    centres = np.repeat(
        units(rng.standard_normal((60, 12))), rng.integers(40, 100, 60), axis=0
    )
    embeddings = centres + 0.03 * rng.standard_normal(centres.shape)
    link_counts = (units(embeddings) @ units(embeddings).T >= 0.95).sum(axis=1) - 1

    result_df = embedding_duplicates(
        vectors(spark, embeddings), miss_rate=1e-7, cell_rows=64
    )
    assert to_sorted_tuples(result_df, "vec_id", "n_links") == list(
        enumerate(link_counts)
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark):
    rng = np.random.default_rng(5)
    embeddings = np.vstack(
        [1 + 0.05 * rng.standard_normal((3000, 32)), rng.standard_normal((50, 32))]
    )
    tile_row_counts = []
    original_links = embedding_dedup._links

    def links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    with mock.patch.object(embedding_dedup, "_links", links_spy):
        actual = to_sorted_tuples(
            embedding_duplicates(vectors(spark, embeddings), cell_rows=16),
            "n_links",
            "component_id",
        )
    assert actual == [(0, vec_id) for vec_id in range(3000, 3050)] + [(2999, 0)] * 3000
    assert tile_row_counts[0] < len(embeddings)


def test_deduplication_handles_edge_case_vectors(spark):
    at_threshold = [19.0, 5, 3, 2, 1]
    below_threshold = [19.0, -5, -3, -2, -1.001]
    embeddings = [
        [1.0, 0, 0, 0, 0],
        at_threshold,
        below_threshold,
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1, 0],
        *INVALID_VECTORS * 2,
    ]
    bad_id_embeddings = [at_threshold, None, at_threshold]
    result_df = embedding_duplicates(
        vectors(
            spark, embeddings + bad_id_embeddings, [*range(len(embeddings)), 1, 1, None]
        )
    )
    expected_rows = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert to_sorted_tuples(result_df) == expected_rows + [
        (vec_id, 0, vec_id, True) for vec_id in range(5, len(embeddings))
    ]


def test_lsh_meets_miss_rate_and_separates_dissimilar_vectors():
    rng = np.random.default_rng(2)
    anchors, unrelated = (units(rng.standard_normal((3000, 64))) for _ in range(2))
    orthogonal = units(
        unrelated - (unrelated * anchors).sum(axis=1, keepdims=True) * anchors
    )
    hash_tables = HashTables.sized_for(10_000, threshold=0.95, miss_rate=0.02, seed=0)
    collisions = hash_tables.buckets(anchors) == hash_tables.buckets(
        0.95 * anchors + math.sqrt(1 - 0.95**2) * orthogonal
    )
    assert 0.97 < collisions.any(axis=1).mean() < 0.995
    assert (
        hash_tables.buckets(anchors) == hash_tables.buckets(unrelated)
    ).mean() < 1e-4


def test_neighbours_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(3)
    embeddings = rng.standard_normal((900, 24)) * rng.uniform(0.5, 2, (900, 1)) + 5
    embeddings[600:] = embeddings[0]
    df = vectors(spark, embeddings)
    actual = to_sorted_tuples(
        nearest_neighbours(
            build_index(df, block_components=5000), df.where("vec_id % 3 = 0")
        )
    )

    expected = []
    for query_id in range(0, len(embeddings), 3):
        distances = np.linalg.norm(embeddings - embeddings[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    assert actual == expected


def test_distance_bounds_hold_and_prune_most_reranking_candidates():
    rng = np.random.default_rng(4)
    rotation = np.linalg.qr(rng.standard_normal((256, 32)))[0].T
    points, query_vectors = (
        units(rng.standard_normal((count, 32))) @ rotation for count in (4000, 20)
    )
    codes = np.packbits(points > 0, axis=1)
    alignments = np.abs(points).sum(axis=1) / 16
    estimates, lower_bounds = estimate_distance_bounds(
        codes, np.ones(4000), alignments, query_vectors, np.ones(20), confidence=3.5
    )
    true_distances = np.linalg.norm(query_vectors[:, None] - points, axis=2)
    assert abs((estimates**2 - true_distances**2).mean()) < 0.005
    assert (lower_bounds > true_distances).mean() < 1e-3
    assert (lower_bounds <= np.sort(true_distances)[:, 9:10]).mean() < 0.1


def test_neighbour_search_handles_edge_case_vectors(spark):
    embeddings = [
        [1.0, 0],
        [4.0, 4],
        [1.0, 5],
        [1e200, 0],
        [1.0, 2, 3],
        *INVALID_VECTORS,
    ]
    df = vectors(
        spark, [*embeddings, [4.0, 4], [1.0, 0]], [*range(len(embeddings)), 1, None]
    )
    result_df = nearest_neighbours(
        build_index(df), df.where("vec_id = 0 OR vec_id > 3 OR vec_id IS NULL")
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 1, 5.0),
        (0, 2, 2, 5.0),
        (0, 3, 3, 1e200),
    ]


def test_empty_input(spark):
    empty_df = vectors(spark, [])
    assert embedding_duplicates(empty_df).isEmpty()
    assert nearest_neighbours(build_index(empty_df), empty_df).isEmpty()


def test_queries_match_reference_sql(spark, sample_corpus):
    duplicates_df = queries.duplicate_embeddings(spark, sample_corpus)
    assert to_sorted_tuples(duplicates_df) == run_reference_sql(
        statements.DUPLICATE_EMBEDDINGS, sample_corpus
    )
    neighbours_df = queries.embedding_neighbours(spark, sample_corpus)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    np.testing.assert_allclose(
        to_sorted_tuples(neighbours_df),
        run_reference_sql(statements.EMBEDDING_NEIGHBOURS, sample_corpus),
        rtol=1e-12,
    )
