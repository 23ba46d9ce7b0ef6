"""Subscription filtering and timestamp parsing for trade events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    unix_millis,
    when,
)

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.markets import normalize_symbol
from marketfeed.functions.times import (
    extract_date_string,
    event_time,
    model_time,
    stored_time,
    detect_time_format,
)
from marketfeed.sources.tables import read_table

# The venues' names for the channels that carry fills.
FILL_CHANNELS = (
    "forceOrder",
    "liquidation",
    "liquidation-orders",
    "trade",
    "market_trades",
)


def _get_fill_subscriptions(subscriptions_df: DataFrame) -> DataFrame:
    """Return the subscriptions to fill channels, with symbols normalized to match trade events."""
    symbol = when(col("exchange") == "kraken", normalize_symbol("symbol")).otherwise(
        col("symbol")
    )
    return subscriptions_df.where(col("channel").isin(*FILL_CHANNELS)).withColumn(
        "symbol", symbol
    )


def filter_subscribed_events(
    events_df: DataFrame, subscriptions_df: DataFrame
) -> DataFrame:
    """Return the events that match a symbol subscription or an exchange-wide wildcard subscription.

    Two equi-joins keep the cost per event constant, regardless of the number of subscriptions.
    """
    subscription_keys_df = (
        _get_fill_subscriptions(subscriptions_df)
        .select("exchange", "symbol")
        .distinct()
    )
    symbol_keys_df = subscription_keys_df.withColumn("_by_symbol", lit(True))
    wildcard_keys_df = subscription_keys_df.where(col("symbol").isNull()).select(
        "exchange", lit(True).alias("_for_all")
    )
    joined_df = events_df.join(symbol_keys_df, ["exchange", "symbol"], "left").join(
        wildcard_keys_df, "exchange", "left"
    )
    return joined_df.where(col("_by_symbol") | col("_for_all")).select(
        events_df.columns
    )


def count_deliveries_by_subscription(
    events_df: DataFrame, subscriptions_df: DataFrame
) -> DataFrame:
    """Return the delivery count and the first and last arrival times for each fill subscription."""
    symbol_stats_df = events_df.groupBy("exchange", "symbol").agg(
        *alias_columns(
            deliveries=count("*"), first=F.min("received_at"), last=F.max("received_at")
        )
    )
    # Also emit each row with a null symbol so that it matches both symbol and wildcard subscriptions.
    exploded_df = symbol_stats_df.withColumn(
        "symbol", explode(array_distinct(array("symbol", lit(None))))
    )
    fill_subscriptions_df = _get_fill_subscriptions(subscriptions_df)
    join_key = struct("exchange", "symbol").alias("asked")
    joined_df = fill_subscriptions_df.select("*", join_key).join(
        exploded_df.select(join_key, "deliveries", "first", "last"), "asked", "left"
    )
    agg_exprs = alias_columns(
        delivery_count=coalesce(F.sum("deliveries"), lit(0)),
        first_received_at=F.min("first"),
        last_received_at=F.max("last"),
    )
    return joined_df.groupBy(fill_subscriptions_df.columns).agg(*agg_exprs)


def normalize_event_times(events_df: DataFrame) -> DataFrame:
    """Return each event's time format, parsed timestamp, and the representations used by the model and the store."""
    time_cols = alias_columns(
        time_form=detect_time_format("time_text"),
        event_time=event_time("time_text"),
        ts_seconds=unix_millis(model_time("time_text")) / 1000,
        stored_time=stored_time("time_text"),
    )
    deduplicated_df = events_df.select("event_id", "time_text").distinct()
    return deduplicated_df.select("event_id", *time_cols).withColumn(
        "stored_date", extract_date_string("stored_time")
    )


def subscribed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the events that match at least one subscription."""
    return filter_subscribed_events(
        read_table(spark, data_dir, "trade_events"),
        read_table(spark, data_dir, "subscriptions"),
    )


def subscription_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries per subscription to help find misspelled or inactive subscriptions."""
    events_df = read_table(spark, data_dir, "trade_events")
    return count_deliveries_by_subscription(
        events_df, read_table(spark, data_dir, "subscriptions")
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the venues' mixed timestamp formats to a common event time, and show how each is stored."""
    return normalize_event_times(read_table(spark, data_dir, "trade_events"))
