"""Misra-Gries summary: finds the heavy hitters of an unbounded stream with a fixed number of counters.

Summaries are merged as in Agarwal et al., "Mergeable Summaries" (2012). Regardless of batching, a
counter underestimates its key's true count by at most total / (max_counters + 1).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when


def merge_counts(counts: DataFrame, max_counters: int) -> DataFrame:
    """Merge `(key, count)` rows from earlier summaries or new data into at most `max_counters` rows."""
    totals = counts.groupBy("key").agg(F.sum("count").alias("count"))
    top_counts = totals.orderBy(desc("count"), "key").limit(max_counters + 1)
    window = Window.partitionBy()
    decrement = when(
        count("*").over(window) > max_counters, F.min("count").over(window)
    ).otherwise(0)
    return top_counts.withColumn("count", col("count") - decrement).where(
        col("count") > 0
    )
