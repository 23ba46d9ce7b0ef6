"""Embedding validation, normalization and conversion helpers for the vector operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    col,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from marketfeed.functions.columns import once
from marketfeed.llm.batches import lengths_to_offsets


def _max_abs_component(vector: Column) -> Column:
    """Return the largest absolute component. NaN sorts above infinity, so either propagates to the result."""
    return greatest(array_max(vector), -array_min(vector))


def dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def unit(vector: Column) -> Column:
    """L2-normalize a finite vector in double precision. A zero vector yields null components."""

    def divide(components: Column, divisor: Column) -> Column:
        return once(
            divisor.cast("double"),
            lambda denominator: transform(
                components, lambda x: try_divide(x, denominator)
            ),
        )

    return once(
        divide(vector, _max_abs_component(vector)),
        lambda scaled: divide(scaled, sqrt(dot(scaled, scaled))),
    )


def valid_embedding() -> Column:
    """Return the `embedding` column, or null if it is empty, all zeros, or has a null or non-finite component."""
    embedding = col("embedding")
    max_abs = _max_abs_component(col("embedding"))
    has_no_nulls = size(array_compact(embedding)) == size(embedding)
    return when(has_no_nulls & (max_abs > 0) & (max_abs < float("inf")), embedding)


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per non-null `vec_id` with its minimum valid embedding, or null if it has none."""
    keyed_df = vectors.select(col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    return keyed_df.groupBy("vec_id").agg(F.min(valid_embedding()).alias("embedding"))


def flatten_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all components as a flat float64 array, along with per-vector offsets."""
    components = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    return components, lengths_to_offsets(pc.list_value_length(embeddings).to_numpy())


def as_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return flatten_embeddings(embeddings)[0].reshape(len(embeddings), -1)
