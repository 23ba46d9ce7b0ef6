"""Candidate pair generation using an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree rotates the signature by a different offset and sorts the texts by the rotated signature.
A *branch* is the set of texts that share a prefix. Candidates are the neighbours in these sort orders
with the longest common prefix: a text is paired with all others in its largest branch of at most
`LEAF_SIZE` texts, so the prefix depth adapts to the local density.

In a large cluster of near-duplicates, most are more similar to the original than to each other, but few
sort next to it. Each member of a larger branch is therefore also paired with that branch's representative.

There is no global sort. Each tree is partitioned into regions, the largest branches that fit in a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from marketfeed.llm.batches import Batches, flatten_bytes, iter_group_aligned_batches
from marketfeed.llm.frames import join_summary, stored

DIGIT_DTYPE = np.dtype("<u2")
# For texts with a similarity of 0.8, the probability that none of the 32 six-digit prefixes match is 6e-5.
TREES, MIN_DEPTH = 32, 6
SIGNATURE_LENGTH = TREES * MIN_DEPTH
LEAF_SIZE = 8

_DEPTHS = [MIN_DEPTH << exponent for exponent in range(TREES.bit_length())]
# Skip verification when signature agreement is more than this many standard deviations below the threshold.
_PRUNING_MARGIN = 5


def assign_tree_regions(signatures: DataFrame, region_rows: int) -> DataFrame:
    """Assign each text to a region in every `tree` where it shares a prefix with another text.

    Expects materialized `(node, copies, signature)` rows. Each output row has the text's `region`, whether any
    of its branches exceeds `LEAF_SIZE` (`is_crowded`), and the representatives of those branches (`typical`).
    """
    if region_rows < LEAF_SIZE:
        raise ValueError(f"region_rows must be at least {LEAF_SIZE}")
    root_bytes = MIN_DEPTH * DIGIT_DTYPE.itemsize
    root_prefixes = (
        substring("signature", tree * root_bytes + 1, root_bytes)
        for tree in range(TREES)
    )
    entries = signatures.select(
        "node", posexplode(array(*root_prefixes)).alias("tree", "root")
    )
    entries = entries.withColumn("root", xxhash64("tree", "root"))
    collisions = join_summary(
        entries, entries.groupBy("root").count().where("count > 1"), "root"
    )

    # The more prefix collisions a text has across all trees, the more central it is in its cluster.
    members = collisions.groupBy("node").agg(
        F.sum("count").alias("company"),
        collect_list(struct("tree", "count")).alias("roots"),
    )
    depths = when(col("count") > LEAF_SIZE, lit(_DEPTHS)).otherwise(lit(_DEPTHS[:1]))
    branch = xxhash64("tree", _signature_prefix(col("depth")))
    paths = (
        stored(members.join(signatures, "node"), "members")
        .select("*", inline("roots"))
        .withColumn("depth", explode(depths))
        .select("node", "company", "copies", "tree", "depth", branch.alias("branch"))
    )
    representative = F.min(struct(-col("company"), -col("copies"), "node")).node
    branches = paths.groupBy("branch").agg(
        count("*").alias("size"), representative.alias("typical")
    )

    size = col("size")
    # Even identical signatures can overflow a region, so salt the region key, differently for each tree.
    region = xxhash64(
        "branch", pmod(xxhash64("node", "tree"), ceil(size / region_rows))
    )
    eligible_depth = when(
        (size <= region_rows) | (col("depth") == SIGNATURE_LENGTH), col("depth")
    )
    return (
        join_summary(paths, branches.where(size > 1), "branch")
        .groupBy("node", "tree")
        .agg(
            coalesce(min_by(region, eligible_depth), xxhash64("node", "tree")).alias(
                "region"
            ),
            bool_or(size > LEAF_SIZE).alias("is_crowded"),
            collect_set(when(size > LEAF_SIZE, col("typical"))).alias("typical"),
        )
    )


def generate_candidate_pairs(
    assignments: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Return `(node, partner, support)` candidates, where `support` counts how often a pair was generated.

    `assignments` is the materialized result of `assign_tree_regions`.
    """
    representative_pairs = assignments.select(
        "node", explode("typical").alias("partner")
    ).where("node != partner")
    rotated = assignments.join(signatures, "node").select(
        "region", "node", _signature_prefix(lit(SIGNATURE_LENGTH)).alias("label")
    )
    min_agreement = (
        threshold
        - _PRUNING_MARGIN * (threshold * (1 - threshold) / SIGNATURE_LENGTH) ** 0.5
    )

    def generate_neighbour_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_group_aligned_batches(batches, "region"):
            labels = (
                flatten_bytes(batch["label"])[0]
                .view(DIGIT_DTYPE)
                .reshape(-1, SIGNATURE_LENGTH)
            )
            nodes = batch["node"].to_numpy()
            for left, right in find_prefix_neighbours(
                labels, batch["region"].to_numpy()
            ):
                is_candidate = (labels[left] == labels[right]).mean(
                    axis=1
                ) >= min_agreement
                endpoints = nodes[left[is_candidate]], nodes[right[is_candidate]]
                yield pa.record_batch(
                    {"node": np.maximum(*endpoints), "partner": np.minimum(*endpoints)}
                )

    sorted_regions = rotated.repartition("region").sortWithinPartitions(
        "region", "label", "node"
    )
    pairs = sorted_regions.mapInArrow(
        generate_neighbour_pairs, "node long, partner long"
    ).union(representative_pairs)
    return pairs.groupBy("node", "partner").agg(count("*").alias("support"))


def find_prefix_neighbours(
    labels: np.ndarray, regions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of sorted labels in a region that are adjacent or share a branch of at most `LEAF_SIZE`."""
    mismatches = labels[1:] != labels[:-1]
    adjacent_prefix_lengths = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), labels.shape[1]
    ) * (regions[1:] == regions[:-1])
    # For each row, find the longest prefix that it shares with `LEAF_SIZE` other rows.
    window_prefix_lengths = sliding_window_view(
        np.pad(adjacent_prefix_lengths, LEAF_SIZE), LEAF_SIZE
    ).min(axis=1)
    overflow_depth = sliding_window_view(window_prefix_lengths, LEAF_SIZE + 1).max(
        axis=1
    )
    prefix_lengths = adjacent_prefix_lengths
    for distance in range(1, min(LEAF_SIZE, len(labels))):
        left = np.flatnonzero(
            prefix_lengths > (overflow_depth[:-distance] if distance > 1 else 0)
        )
        yield left, left + distance
        prefix_lengths = np.minimum(
            prefix_lengths[:-1], adjacent_prefix_lengths[distance:]
        )


def _signature_prefix(depth: Column) -> Column:
    """Return the first `depth` digits of `signature` after rotating it by the offset for `tree`."""
    start = col("tree") * (MIN_DEPTH * DIGIT_DTYPE.itemsize) + 1
    return substring(
        concat("signature", "signature"), start, depth * DIGIT_DTYPE.itemsize
    )
