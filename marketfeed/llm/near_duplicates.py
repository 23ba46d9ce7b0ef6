"""Near-duplicate detection using MinHash signatures, an LSH forest, and exact verification.

Exact duplicates are removed first, so the forest indexes each text once. Candidate pairs are verified on
the full shingle sets in two passes: first each text's best-supported candidate, then all pairs that still
span different groups. No candidate that could change a group is skipped, yet a large cluster of
near-duplicates costs about one comparison per text.

In an oversized branch of the forest, similar texts are not always neighbours. `crowds` finds the remaining
links there exactly, so the false negative rate doesn't depend on branch size.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    md5,
    struct,
    unhex,
)

from marketfeed.llm.batches import Batches, to_binary_array, iter_text_chunks
from marketfeed.llm.crowds import find_cross_group_links
from marketfeed.llm.forest import (
    DIGIT_DTYPE,
    SIGNATURE_LENGTH,
    generate_candidate_pairs,
    assign_tree_regions,
)
from marketfeed.llm.frames import (
    find_components,
    unique_column_name,
    stored,
    materialize_result,
    select_id_and_text,
    sanitized_text,
)
from marketfeed.llm.shingles import are_similar, compute_shingle_hashes, shingle_set

# Small enough for a chunk's shingles to stay in the CPU cache while all hash functions are applied.
_CHUNK_BYTES = 1 << 20


def duplicate_groups(
    documents: DataFrame, threshold: float = 0.8, region_rows: int = 1024, seed: int = 0
) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its connected
    component), and `kept` (true for the document with that id). ASCII letters are lowercased. A text of
    fewer than five words is a single shingle, and a text that is null or has no words matches nothing.

    There are no false positives; see `forest` for the false negative rate. Rows that share an id are one
    document, represented by the text with the smallest MD5 digest. Rows with a null id are dropped.
    """
    return _compute_duplicate_groups(documents, threshold, region_rows, seed).drop(
        "digest", "n_rows"
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, region_rows: int = 1024, seed: int = 0
) -> DataFrame:
    """Return one unmodified row for each document that `duplicate_groups` keeps, plus all rows with a null id.

    Most rows only go through an anti-join against the excluded ids, so their texts are shuffled at most once.
    """
    key_col = unique_column_name(documents, "listed")
    groups = _compute_duplicate_groups(documents, threshold, region_rows, seed)
    join_key = col(key_col)
    doc_id = col("doc_id")
    has_duplicate_id = col("n_rows") > 1
    excluded_ids = stored(
        groups.where(~col("kept") | has_duplicate_id).select(doc_id.alias(key_col)),
        "contested-ids",
    )
    canonical_keys = groups.where(col("kept") & has_duplicate_id).select(
        struct("doc_id", "digest").alias(key_col)
    )
    is_canonical = (join_key.doc_id == doc_id) & (join_key.digest == _text_digest())
    canonical_rows = documents.join(
        stored(canonical_keys, "winners"), is_canonical, "left_semi"
    ).dropDuplicates(["doc_id"])
    return documents.join(excluded_ids, join_key == doc_id, "left_anti").union(
        canonical_rows
    )


def compute_minhash_signatures(texts: pa.Array, seed: int) -> np.ndarray:
    """Return the low bits of each text's minimum shingle hash under each of `SIGNATURE_LENGTH` hash functions."""
    hashes, offsets = compute_shingle_hashes(texts)
    shingles = hashes.astype(np.uint32)
    starts = offsets[:-1]
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=SIGNATURE_LENGTH, dtype=np.uint32
        )
        | 1
    )
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, starts) for multiplier in multipliers
    ]
    return np.stack(min_hashes, axis=1).astype(DIGIT_DTYPE)


def _text_digest() -> Column:
    return unhex(md5(sanitized_text()))


def _compute_duplicate_groups(
    documents: DataFrame, threshold: float, region_rows: int, seed: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_id_and_text(documents).dropna(subset="doc_id")

    def assign_groups() -> DataFrame:
        sketches = stored(_compute_sketches(texts, seed), "sketches")
        by_digest = sketches.where("n_shingles > 0").groupBy(
            "digest", "n_shingles", "signature"
        )
        distinct_sketches = stored(
            by_digest.agg(F.min("doc_id").alias("node"), count("*").alias("copies")),
            "distinct-texts",
        )
        components = _find_duplicate_components(
            texts, distinct_sketches, threshold, region_rows
        )
        nodes = distinct_sketches.select("digest", "node").join(
            components, "node", "left"
        )
        component = coalesce("component", "node", "doc_id")
        result_cols = component.alias("component_id"), (
            component == col("doc_id")
        ).alias("kept")
        return sketches.join(nodes, "digest", "left").select(
            "doc_id", "n_shingles", *result_cols, "digest", "n_rows"
        )

    return materialize_result(assign_groups, "duplicate-groups")


def _compute_sketches(texts: DataFrame, seed: int) -> DataFrame:
    """Return one `(digest, n_shingles, signature)` per `doc_id`, along with that id's row count `n_rows`."""

    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            text_bytes = chunk["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
            shingle_counts = pa.array(
                [len(shingle_set(text)) for text in text_bytes], pa.int64()
            )
            signatures = to_binary_array(
                compute_minhash_signatures(chunk["text"], seed).ravel(),
                np.arange(len(chunk) + 1) * SIGNATURE_LENGTH,
            )
            yield chunk.drop_columns("text").append_column(
                "n_shingles", shingle_counts
            ).append_column("signature", signatures)

    schema = "doc_id long, digest binary, n_shingles long, signature binary"
    sketches = texts.withColumn("digest", _text_digest()).mapInArrow(
        sketch_batches, schema
    )
    canonical_sketch = F.min(struct("digest", "n_shingles", "signature")).alias("least")
    return (
        sketches.groupBy("doc_id")
        .agg(canonical_sketch, count("*").alias("n_rows"))
        .select("doc_id", "least.*", "n_rows")
    )


def _get_candidate_texts(
    texts: DataFrame, distinct_sketches: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Materialize `(node, text)` for the texts in any candidate pair, so the corpus is shuffled at most once."""
    candidate_nodes = candidates.select(
        explode(array("node", "partner")).alias("node")
    ).distinct()
    candidate_keys = distinct_sketches.select("node", "digest").join(
        candidate_nodes, "node"
    )
    keyed_texts = texts.select(
        col("doc_id").alias("node"),
        _text_digest().alias("digest"),
        col("text").cast("binary"),
    )
    candidate_texts = keyed_texts.join(
        candidate_keys, ["node", "digest"], "left_semi"
    ).dropDuplicates(["node", "digest"])
    return stored(candidate_texts.drop("digest"), "involved-texts")


def _find_duplicate_components(
    all_texts: DataFrame,
    distinct_sketches: DataFrame,
    threshold: float,
    region_rows: int,
) -> DataFrame:
    """Return `(node, component)` for the distinct texts that have at least one near-duplicate."""
    min_similarity = Fraction(threshold).limit_denominator()
    assignments = stored(
        assign_tree_regions(distinct_sketches, region_rows), "placements"
    )
    candidates = stored(
        generate_candidate_pairs(assignments, distinct_sketches, threshold),
        "candidates",
    )
    texts = _get_candidate_texts(all_texts, distinct_sketches, candidates)
    top_candidates = candidates.groupBy("node").agg(
        F.min(struct(-col("support"), "partner")).partner.alias("partner")
    )
    initial_components = find_components(
        stored(_verify_pairs(top_candidates, texts, min_similarity), "early-links")
    )

    def select_groups(endpoint: str) -> DataFrame:
        return initial_components.select(
            col("node").alias(endpoint), col("component").alias(f"{endpoint}_group")
        )

    with_groups = candidates.join(select_groups("partner"), "partner", "left").join(
        select_groups("node"), "node", "left"
    )
    group_cols = {
        f"{endpoint}_group": coalesce(f"{endpoint}_group", endpoint)
        for endpoint in ("node", "partner")
    }
    cross_group_pairs = (
        with_groups.withColumns(group_cols)
        .where("node_group != partner_group")
        .drop("support")
    )
    dense_branch_nodes = distinct_sketches.join(
        assignments.where("is_crowded"), "node", "left_semi"
    ).join(initial_components, "node", "left")
    members = dense_branch_nodes.select(
        "node", "n_shingles", coalesce("component", "node").alias("group")
    )
    dense_branch_edges = find_cross_group_links(
        stored(members, "crowded-texts"), texts, min_similarity
    )
    cross_group_edges = dense_branch_edges.union(
        _verify_pairs(cross_group_pairs, texts, min_similarity).select(*group_cols)
    ).distinct()
    group_components = find_components(stored(cross_group_edges, "late-links"))

    merged = initial_components.join(
        group_components.toDF("component", "merged"), "component", "left"
    )
    return group_components.join(initial_components, "node", "left_anti").union(
        merged.select("node", coalesce("merged", "component"))
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the rows of `pairs` whose `node` and `partner` have a Jaccard similarity of at least `threshold`."""

    @arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=4)(shingle_set)
        matches = []
        for pair in zip(left_texts, right_texts):
            left, right = (get_shingles(text.as_py()) for text in pair)
            matches.append(
                are_similar(len(left & right), len(left) + len(right), threshold)
            )
        return pa.array(matches, pa.bool_())

    with_texts = pairs.join(texts.toDF("partner", "partner_text"), "partner").join(
        texts, "node"
    )
    return with_texts.where(is_near_duplicate("text", "partner_text")).select(
        *pairs.columns
    )
