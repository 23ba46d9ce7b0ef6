"""Event delivery metrics: latency, connection outages and feed partition load."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lead,
    lit,
    struct,
    unix_micros,
)

from marketfeed.functions.columns import alias_columns, with_columns_no_pushdown
from marketfeed.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    event_time,
    interval_start,
    micros_between,
)
from marketfeed.operators.clock import sessionize
from marketfeed.operators.quantiles import (
    MEDIAN,
    value_at_or_above_quantile,
    rank_series,
)
from marketfeed.operators.series import Running, Series
from marketfeed.sources.scratch import materialize
from marketfeed.sources.tables import read_table


def compute_hourly_latency(
    events_df: DataFrame, late_threshold: int = MINUTE
) -> DataFrame:
    """Compute exact latency quantiles in microseconds per exchange and arrival hour, deduplicating redeliveries."""
    timestamped_df = with_columns_no_pushdown(
        events_df.where(col("exchange").isNotNull()), sent_at=event_time("time_text")
    )
    latency_cols = alias_columns(
        hour_start=interval_start("received_at", HOUR),
        delay=micros_between("sent_at", "received_at"),
    )
    latency_df = (
        timestamped_df.where(col("sent_at").isNotNull())
        .select("event_id", "exchange", *latency_cols)
        .distinct()
    )

    group_cols = ["exchange", "hour_start"]
    agg_exprs = alias_columns(
        event_count=count("*"),
        median_delay=F.min(value_at_or_above_quantile("delay", MEDIAN)),
        p99_delay=F.min(value_at_or_above_quantile("delay", Fraction(99, 100))),
        max_delay=F.max("delay"),
        late_count=count_if(col("delay") > late_threshold),
        early_count=count_if(col("delay") < 0),
    )
    return (
        rank_series(Series.of(latency_df, group_cols, ["delay", "event_id"]))
        .rows.groupBy(group_cols)
        .agg(*agg_exprs)
    )


def detect_outages(
    messages_df: DataFrame, gap_threshold: int = 2 * MINUTE
) -> DataFrame:
    """Find each venue's message gaps longer than `gap_threshold`, and count other venues' messages during each gap.

    The count distinguishes a single dropped connection from an outage of the whole capture process.
    """
    sessions_df = materialize(
        sessionize(messages_df, ["venue"], "received_at", gap_threshold),
        "connected-runs",
    )
    session_series = Series.of(sessions_df, ["venue"], ["start_time"], after=1).sliding(
        lambda window_spec: {"gap_end": lead("start_time").over(window_spec)}
    )
    gaps_df = session_series.rows.where(col("gap_end").isNotNull()).withColumnRenamed(
        "end_time", "gap_start"
    )
    outages_df = _count_messages_in_gaps(
        gaps_df.select("venue", "gap_start", "gap_end"), messages_df, gap_threshold
    )
    gap_seconds = micros_between("gap_start", "gap_end") / SECOND
    return outages_df.select(
        "venue",
        "gap_start",
        "gap_end",
        gap_seconds.alias("gap_seconds"),
        "other_messages",
    )


def _count_messages_in_gaps(
    gaps_df: DataFrame, messages_df: DataFrame, gap_threshold: int
) -> DataFrame:
    """Add `other_messages`: the cumulative message count just before a gap's end minus the count at its start."""

    def to_position(time_col: str) -> Column:
        return unix_micros(time_col) * 4

    # `turn` breaks timestamp ties: a gap's end sorts before messages with the same timestamp, and its start after them.
    unpivoted_df = gaps_df.selectExpr(
        "*", "stack(2, gap_end, -1, gap_start, 1) AS (at, turn)"
    )
    boundaries_df = unpivoted_df.withColumn("position", to_position("at") + col("turn"))

    # A time bucket of length `gap_threshold` contains at most two gap boundaries per venue. Its messages between
    # the same two boundaries share a position, so partial aggregation reduces them to one row before the shuffle.
    bucket_boundaries_df = boundaries_df.groupBy(
        interval_start("at", gap_threshold).alias("start")
    ).agg(collect_set("position").alias("edges"))
    bucketed_df = messages_df.withColumn(
        "start", interval_start("received_at", gap_threshold)
    ).join(bucket_boundaries_df, "start", "left")
    previous_boundary = array_max(
        F.filter("edges", lambda boundary: boundary < to_position("received_at"))
    )
    message_counts_df = bucketed_df.groupBy(
        coalesce(previous_boundary + 1, to_position("start")).alias("position")
    ).count()

    timeline_df = boundaries_df.unionByName(message_counts_df, allowMissingColumns=True)
    cumulative_df = (
        Series.of(materialize(timeline_df, "arrivals"), [], ["position"])
        .running(so_far=Running.sum("count"))
        .rows
    )
    gap_message_count = F.sum(-col("turn") * coalesce("so_far", lit(0)))
    return (
        cumulative_df.where(isnotnull("turn"))
        .groupBy(gaps_df.columns)
        .agg(gap_message_count.alias("other_messages"))
    )


def compute_partition_load(records_df: DataFrame) -> DataFrame:
    """Compute each feed partition's share of the hourly records, and its hottest key's share of the partition."""
    hour = interval_start("produced_at", HOUR).alias("hour_start")
    key_counts_df = records_df.groupBy(hour, "feed_partition", "record_key").count()
    agg_exprs = alias_columns(
        record_count=F.sum("count"),
        key_count=count("record_key"),
        top_key=F.min(struct(-col("count"), "record_key"))["record_key"],
        top_key_share=F.max("count") / F.sum("count"),
    )
    partition_load_df = key_counts_df.groupBy("hour_start", "feed_partition").agg(
        *agg_exprs
    )
    hourly_total = F.sum("record_count").over(Window.partitionBy("hour_start"))
    return partition_load_df.withColumn(
        "hour_share", col("record_count") / hourly_total
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery latency and late event counts per venue and hour."""
    return compute_hourly_latency(read_table(spark, data_dir, "trade_events"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which a venue's connection delivered no messages for over two minutes."""
    return detect_outages(read_table(spark, data_dir, "venue_messages"))


def feed_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's hourly partition skew and the most frequent symbol in each partition."""
    return compute_partition_load(read_table(spark, data_dir, "trade_feed"))
