"""Iterative sigma clipping for an outlier-robust mean."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, sqrt, try_divide

from marketfeed.functions.columns import alias_columns
from marketfeed.sources.scratch import materialize


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, num_stddevs: float
) -> DataFrame:
    """Drop values more than `num_stddevs` sample standard deviations from their group's mean, until convergence.

    Returns the keys, `row_count`, `kept_count`, the `mean` of the retained values, and the number of
    `rounds` that dropped values. Values must be finite and have the same sign. Equal values are always
    clipped together, so the computation runs on value counts. A group's retained values always form one
    range, so only two bounds are carried between iterations, and no group is ever collected.
    """
    keys = list(keys)
    value_counts_df = materialize(
        df.groupBy(*keys, col(value_col).alias("level")).agg(
            F.count("*").alias("weight")
        ),
        "levels",
    )
    low, high, mean, threshold = map(col, ("low", "high", "mean", "reach"))
    has_outliers = (low < mean - threshold) | (high > mean + threshold)
    bounds = alias_columns(
        floor=greatest(low, mean - threshold), ceiling=least(high, mean + threshold)
    )

    retained_df = value_counts_df.withColumn("row_count", lit(None).cast("bigint"))
    results = []
    for iteration in count():
        stats_df = materialize(
            _compute_clip_stats(retained_df, keys, num_stddevs), "clipping"
        )
        converged_df = stats_df.where(~has_outliers).select(
            *keys, "row_count", "kept_count", "mean"
        )
        results.append(converged_df.withColumn("rounds", lit(iteration)))
        active_df = stats_df.where(has_outliers).select(*keys, "row_count", *bounds)
        if active_df.isEmpty():
            return reduce(DataFrame.unionByName, results)
        retained_df = value_counts_df.join(active_df, keys).where(
            "level BETWEEN floor AND ceiling"
        )


def _compute_clip_stats(
    value_counts_df: DataFrame, keys: list[str], num_stddevs: float
) -> DataFrame:
    """Compute each group's range, mean and `reach`, the maximum allowed distance from the mean.

    Moments are computed on values min-max scaled to [0, 1], so that squaring cannot overflow.
    """
    ranges_df = materialize(
        value_counts_df.groupBy(keys).agg(
            *alias_columns(low=F.min("level"), high=F.max("level"))
        ),
        "ranges",
    )
    weight = col("weight")
    value_range = col("high") - col("low")
    scaled = coalesce(try_divide(col("level") - col("low"), value_range), lit(0.0))
    kept_count = F.sum(weight)
    total = F.sum(scaled * weight)
    sum_squares = F.sum(scaled * scaled * weight)
    variance = greatest(
        try_divide(sum_squares - total * total / kept_count, kept_count - 1), lit(0.0)
    )
    agg_exprs = alias_columns(
        row_count=coalesce(F.max("row_count"), kept_count),
        kept_count=kept_count,
        mean=col("low") + total / kept_count * value_range,
        reach=num_stddevs * sqrt(variance) * value_range,
    )
    return (
        value_counts_df.join(ranges_df, keys)
        .groupBy(*keys, "low", "high")
        .agg(*agg_exprs)
    )
