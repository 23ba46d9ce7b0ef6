import random
from fractions import Fraction
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from marketfeed.llm import crowds, queries, statements
from marketfeed.llm.forest import LEAF_SIZE, find_prefix_neighbours
from marketfeed.llm.near_duplicates import (
    drop_near_duplicates,
    duplicate_groups,
    compute_minhash_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    find_connected_components,
    make_random_text,
    run_reference_sql,
    to_sorted_tuples,
    words_of,
)


def mutate_words(text: str, n_changes: int, seed: object) -> str:
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_changes):
        words[pos] = f"new-{seed}-{pos}"
    return " ".join(words)


def shingles(text: str | None) -> set[str]:
    words = words_of(ascii_lower(text))
    return {
        " ".join(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {""}


def reference_duplicate_groups(texts: list, threshold_pct: int) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(
        (doc_id for doc_id, doc_shingles in enumerate(shingle_sets) if doc_shingles), 2
    )
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in enumerate(find_connected_components(len(texts), edges))
    ]


def test_groups_match_brute_force_for_clusters_exact_duplicates_and_chains(spark):
    original = make_random_text("original", 300)
    long_text = make_random_text("long", 30_000)
    boundary_words = make_random_text("exact", 104).split()
    chain = [make_random_text("chain", 200)]
    for step in range(15):
        chain.append(mutate_words(chain[-1], 2, f"step{step}"))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "Äb",
        "äb",
        "a b c d",
        "a b c d e",
        *chain,
        *[original] * 40,
    ]
    texts += [mutate_words(original, 1 + seed % 7, seed) for seed in range(200)]
    texts += [mutate_words(long_text, 1, seed) for seed in range(30)]
    texts += [
        " ".join(words)
        for words in (boundary_words, boundary_words[:89], boundary_words[16:])
    ]
    random.Random(0).shuffle(texts)
    assert to_sorted_tuples(
        duplicate_groups(documents(spark, texts), 0.85, region_rows=16)
    ) == reference_duplicate_groups(texts, 85)


def test_finds_all_duplicates_in_cluster_without_central_document(spark, monkeypatch):
    monkeypatch.setattr(crowds, "_CELL_SHINGLES", 5000)
    base_words = make_random_text("shared", 400).split()
    edit_positions = range(5, 400, 10)
    edits_per_doc = [
        random.Random(seed).sample(edit_positions, 6) for seed in range(120)
    ]
    texts = [
        " ".join(
            "other" if pos in edits else word for pos, word in enumerate(base_words)
        )
        for edits in edits_per_doc
    ]
    expected = reference_duplicate_groups(texts, 90)
    assert 60 < sum(is_kept for *_, is_kept in expected) < 115
    assert to_sorted_tuples(duplicate_groups(documents(spark, texts), 0.9)) == expected


def test_finds_all_duplicates_when_branch_exceeds_region_size(spark):
    template = make_random_text("template", 1000)
    texts = [
        f"{template} {make_random_text(doc_id, 25 if doc_id < 147 else 10)}"
        for doc_id in range(150)
    ]
    texts += [
        f"{template} {make_random_text(doc_id, 11)}" for doc_id in range(150, 250)
    ]
    expected = reference_duplicate_groups(texts, 98)
    assert [
        (doc_id, group_id) for doc_id, _, group_id, is_kept in expected if not is_kept
    ] == [(148, 147), (149, 147)]
    assert (
        to_sorted_tuples(
            duplicate_groups(documents(spark, texts), 0.98, region_rows=LEAF_SIZE)
        )
        == expected
    )


def test_candidate_clusters_ignore_shared_template_and_include_pairs_at_threshold(
    spark,
):
    template = make_random_text("template", 200)
    full_words = make_random_text("whole", 104).split()
    shifted_words = make_random_text("shifted", 104).split()
    texts = [
        " ".join(words)
        for words in (
            full_words,
            full_words[:84],
            shifted_words[:94],
            shifted_words[10:],
        )
    ]
    texts += [f"{template} {make_random_text(seed, 30)}" for seed in range(50)]
    assert [
        group_id
        for _, _, group_id, is_kept in reference_duplicate_groups(texts, 80)
        if not is_kept
    ] == [0, 2]
    rows = [(node, len(shingles(text)), text) for node, text in enumerate(texts)]
    clusters_df = crowds.find_candidate_clusters(
        spark.createDataFrame(rows, "node long, n_shingles long, text string"),
        Fraction(4, 5),
    )
    assert to_sorted_tuples(clusters_df) == [(0, 0), (1, 0), (2, 2), (3, 2)]


def test_keeps_one_unmodified_row_per_group(spark):
    text = make_random_text(0, 100)
    other_text = make_random_text(1, 100)
    texts = [
        text,
        text,
        mutate_words(text, 2, 0),
        other_text,
        "same id",
        None,
        None,
        text,
    ]
    df = documents(spark, texts, [1, 1, 2, 3, 3, 4, 5, None])
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns and set(to_sorted_tuples(deduped_df)) < set(
        to_sorted_tuples(df)
    )
    assert to_sorted_tuples(deduped_df, "doc_id") == [(None,), (1,), (3,), (4,), (5,)]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [make_random_text(0, 400), mutate_words(make_random_text(0, 400), 10, 0)]
    shingles_a, shingles_b = map(shingles, texts)
    estimates = [
        np.equal(*compute_minhash_signatures(pa.array(texts), seed)).mean()
        for seed in range(40)
    ]
    assert np.mean(estimates) == pytest.approx(
        len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=0.02
    )


def test_prefix_neighbours_are_adjacent_or_share_a_small_branch():
    labels = sorted(np.random.default_rng(0).integers(2, size=(120, 7)).tolist())
    expected = set()
    for i, j in combinations(range(120), 2):
        prefix = commonprefix([labels[i], labels[j]])
        if prefix and (
            j == i + 1
            or sum(label[: len(prefix)] == prefix for label in labels) <= LEAF_SIZE
        ):
            expected.add((i, j))
    assert {
        pair
        for pairs in find_prefix_neighbours(np.array(labels), np.zeros(120))
        for pair in zip(*pairs)
    } == expected


def test_query_matches_reference_sql(spark, sample_corpus):
    actual = to_sorted_tuples(queries.duplicate_documents(spark, sample_corpus))
    assert actual == run_reference_sql(statements.DUPLICATE_DOCUMENTS, sample_corpus)
