"""Exact quantiles for groups of any size. Spark's built-in `percentile` holds a whole group in memory."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from marketfeed.operators.series import Running, Series, WindowFrame

MEDIAN = Fraction(1, 2)


def rank_series(series: Series, weight_col: str | None = None) -> Series:
    """Add the rank and size columns needed by `value_at_or_above_quantile` to a series ordered by value.

    `weight_col` is an optional frequency weight: the number of equal values that each row represents.
    """
    row_weight = weight_col or lit(1)
    return series.running(
        _rank=Running.sum(row_weight), _size=Running.sum(row_weight, WindowFrame.WHOLE)
    )


def value_at_or_above_quantile(value_col: str, quantile: Fraction) -> Column:
    """Return `value_col` for rows ranked at or above ceil(quantile * n), and null otherwise.

    Requires the columns added by `rank_series`. The minimum of the result is the quantile value.
    """
    return when(
        col("_rank") * quantile.denominator >= col("_size") * quantile.numerator,
        col(value_col),
    )
