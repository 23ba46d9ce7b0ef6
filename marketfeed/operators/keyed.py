"""Top-N and deduplication by key. Spark applies the limit within each input partition before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketfeed.functions.columns import ColumnOrName


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, with a 1-based row number in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `version_cols` (last write wins)."""
    newest_first: list[Column] = [col(name).desc() for name in version_cols]
    return top_per_key(df, keys, newest_first, 1, "_recency").drop("_recency")
