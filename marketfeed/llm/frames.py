"""DataFrame helpers shared by several operators."""

import math
from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
)

from marketfeed.operators.components import connected_components
from marketfeed.sources.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEVELS_PER_DOUBLING = 64


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitized_text().alias("text"))


def estimate_partition_count(documents: DataFrame, partition_bytes: int) -> int:
    """Return how many partitions of about `partition_bytes` the texts need, regardless of cluster size."""
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(total_bytes / partition_bytes))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` to shared scratch storage and immediately clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_result(compute: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialize the result of `compute` and release its intermediate scratch data."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stored, compute(), name)


def join_summary(
    rows: DataFrame, summary: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate on its grouping key, tolerating key skew.

    A direct join would reuse the aggregate's partitioning and pin each key to one task. Materializing
    it lets Spark broadcast it if it is small, and otherwise split skewed keys across tasks.
    """
    return rows.join(stored(summary, "summary"), join_key, how)


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `n`. Rows with nearly equal `n` are kept or dropped together.

    The cutoff comes from a histogram, which avoids merging every partition's top rows in a single task.
    `counts` is read twice.
    """
    bucket = floor(log2("n") * _LEVELS_PER_DOUBLING)
    cumulative_count = 0
    for bucket_id, row_count in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += row_count
        if cumulative_count > limit:
            return counts.where(bucket > bucket_id)
    return counts


def find_components(edges: DataFrame) -> DataFrame:
    """Map materialized `(node, partner)` edges to `(node, component)`, labelled by the smallest reachable node."""
    forward_edges = edges.select("node", col("partner").alias("neighbour"))
    return connected_components(forward_edges.union(edges.select("partner", "node")))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
