"""Pearson correlation within groups, and between all series of a panel."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from marketfeed.functions.columns import alias_columns

# Each task multiplies two tiles of about this many series over this many periods.
TILE_SERIES = 512
TILE_PERIODS = 512

# Squared correlation above which two variables are treated as collinear.
COLLINEAR = 0.999999

_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_EXTREMES = {"low_x": F.min, "high_x": F.max, "low_y": F.min, "high_y": F.max}
_MOMENTS_SCHEMA = ", ".join(
    [
        "left string",
        "right string",
        *[f"{name} double" for name in (*_SUMS, *_EXTREMES)],
    ]
)


def varies(value: str) -> Column:
    """Return an aggregate that checks whether a column is non-constant within a group.

    Compares min and max because rounding can give a constant column a non-zero variance.
    """
    return F.min(value) < F.max(value)


def correlation(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation, which is null if either column is constant."""
    return when(
        varies(x) & varies(y),
        _clamp_correlation(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))),
    )


def is_non_collinear(x: str, y: str) -> Column:
    """Return an aggregate that checks whether the covariance matrix of `x` and `y` is safely invertible."""
    return coalesce(correlation(x, y) ** 2 <= COLLINEAR, lit(False))


def correlation_matrix(
    panel: DataFrame, series_count: int, series_per_tile: int = TILE_SERIES
) -> DataFrame:
    """Compute pairwise correlations from `(series, period, value)` rows over each pair's common periods.

    Returns `(left, right, period_count, correlation)` with `left < right`. Periods are integers, and
    values should be centred near zero. `series_count` is an upper bound used to size the tiles.

    A self-join would emit one row per pair and period. Instead, each task reduces a bounded tile of
    the panel to partial sums by matrix multiplication, and Spark aggregates the results.
    """
    num_tiles = max(1, math.ceil(series_count / series_per_tile))
    tile_pairs = (
        panel.withColumn("tile", pmod(F.hash("series"), lit(num_tiles)))
        .withColumn("stretch", floor(col("period") / TILE_PERIODS))
        .withColumn("other_tile", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {
                "low_tile": least("tile", "other_tile"),
                "high_tile": greatest("tile", "other_tile"),
            }
        )
    )
    moments = tile_pairs.groupBy("stretch", "low_tile", "high_tile").applyInPandas(
        _compute_tile_moments, _MOMENTS_SCHEMA
    )

    agg_funcs = dict.fromkeys(_SUMS, F.sum) | _EXTREMES
    totals = moments.groupBy("left", "right").agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
    n, x, y, xx, yy, xy = map(col, _SUMS)
    denominator_squared = greatest((xx - x * x / n) * (yy - y * y / n), lit(0.0))
    coefficient = try_divide(xy - x * y / n, sqrt(denominator_squared))
    both_vary = (col("low_x") < col("high_x")) & (col("low_y") < col("high_y"))
    metrics = alias_columns(
        period_count=n.cast("bigint"),
        correlation=when(both_vary, _clamp_correlation(coefficient)),
    )
    return totals.select("left", "right", *metrics)


def _clamp_correlation(coefficient: Column) -> Column:
    """Clamp to [-1, 1], since rounding can push a perfect correlation slightly out of range."""
    return when(F.abs(coefficient) <= 1, coefficient).otherwise(signum(coefficient))


def _compute_tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute partial sums, minima and maxima for each pair of series assigned to this tile pair."""
    pivoted = tile.pivot(index="period", columns="series", values="value").sort_index(
        axis="columns"
    )
    names = pivoted.columns.to_numpy()
    values = pivoted.to_numpy()
    present = ~np.isnan(values)
    weights = present.astype(float)
    filled = np.where(present, values, 0.0)

    # Entry [i, j] of each matrix aggregates series i over the periods in which series j is present.
    counts, sums, squares = (
        terms.T @ weights for terms in (weights, filled, filled**2)
    )
    products = filled.T @ filled
    minima = np.column_stack(
        [np.fmin.reduce(values[period_mask]) for period_mask in present.T]
    )
    maxima = np.column_stack(
        [np.fmax.reduce(values[period_mask]) for period_mask in present.T]
    )

    tile_ids = tile.groupby("series")["tile"].first()[names].to_numpy()
    in_tile_pair = (
        tile_ids[:, None] + tile_ids[None, :]
        == tile["low_tile"].iat[0] + tile["high_tile"].iat[0]
    )
    i, j = np.nonzero(np.triu(in_tile_pair & (counts > 0), k=1))
    moments = (
        counts[i, j],
        sums[i, j],
        sums[j, i],
        squares[i, j],
        squares[j, i],
        products[i, j],
    )
    extremes = (minima[i, j], maxima[i, j], minima[j, i], maxima[j, i])
    return pd.DataFrame(
        dict(
            zip(
                ("left", "right", *_SUMS, *_EXTREMES),
                (names[i], names[j], *moments, *extremes),
            )
        )
    )
