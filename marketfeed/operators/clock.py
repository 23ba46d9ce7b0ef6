"""Window operations over rows pre-aggregated into fixed time intervals, which bounds partition size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lag,
    unix_micros,
    when,
)

from marketfeed.functions.times import (
    DAY,
    interval_start,
    micros_between,
    add_micros,
    utc_day,
)

Aggregate = Callable[[str], Column]


def apply_time_windows(
    intervals_df: DataFrame,
    keys: Sequence[str],
    time: str,
    *steps: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Apply window `steps` in order, with a total lookback of up to `before` and lookahead of up to `after` microseconds.

    `intervals_df` must have one row per key and interval. Windows are partitioned by key and UTC day,
    and rows near midnight are replicated into the adjacent day's partition.
    """
    if max(before, after) > DAY:
        raise ValueError("a frame may reach one day at most")
    partition_days = array_distinct(
        array(
            utc_day(add_micros(time, -after)),
            utc_day(time),
            utc_day(add_micros(time, before)),
        )
    )
    df = intervals_df.withColumn("_clock", unix_micros(time)).withColumn(
        "_day", explode(partition_days)
    )
    for step in steps:
        df = df.withColumns(step(Window.partitionBy(*keys, "_day").orderBy("_clock")))
    return df.where(col("_day") == utc_day(time)).drop("_day", "_clock")


def sessionize(
    rows: DataFrame, keys: Sequence[str], time: str, gap: int, **aggregations: Aggregate
) -> DataFrame:
    """Group each key's rows into sessions in which consecutive rows are at most `gap` microseconds apart.

    Returns one row per session with the keys, `start_time`, `end_time` and the aggregated columns.
    `aggregations` maps columns of `rows` to functions that can re-aggregate their own results, such
    as `sum` or `min`.

    Sessions may be of any length. Rows are pre-aggregated into intervals of length `gap` before the
    shuffle. The intervals are then merged per day, and finally the few sessions near midnight are merged.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {
            "start_time": F.min,
            "end_time": F.max,
            **aggregations,
        }.items()
    ]

    def merge_adjacent_spans(spans_df: DataFrame, partition_key: Column) -> DataFrame:
        window = Window.partitionBy(*keys, "_zone").orderBy("start_time")
        idle_micros = micros_between(lag("end_time").over(window), "start_time")
        flagged_df = spans_df.withColumn("_zone", partition_key).withColumn(
            "_starts", idle_micros > gap
        )
        numbered_df = flagged_df.withColumn(
            "_run", count(when(col("_starts"), 1)).over(window)
        )
        return (
            numbered_df.groupBy(*keys, "_zone", "_run")
            .agg(*agg_exprs)
            .drop("_zone", "_run")
        )

    events_df = rows.withColumns({"start_time": col(time), "end_time": col(time)})
    intervals_df = events_df.groupBy(*keys, interval_start(time, gap)).agg(*agg_exprs)
    daily_sessions_df = merge_adjacent_spans(intervals_df, utc_day("start_time"))
    first_day = utc_day(add_micros("start_time", -gap))
    last_day = utc_day(add_micros("end_time", gap))
    return merge_adjacent_spans(
        daily_sessions_df, when(first_day == last_day, first_day)
    )
