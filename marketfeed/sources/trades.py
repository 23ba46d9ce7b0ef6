"""Typed, validated views of trades for downstream analyses.

A trade is *valid* if it has an exchange, a symbol, a parseable timestamp, and a finite, positive
price and quantity. It is *listed* if its exchange and symbol appear in the instruments table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from marketfeed.functions.columns import with_columns_no_pushdown
from marketfeed.functions.markets import is_liquidation, is_spot
from marketfeed.functions.numbers import is_positive, parse_number
from marketfeed.functions.times import event_time
from marketfeed.sources.tables import read_table

AMOUNT_COLUMNS = ("price", "quantity", "notional_value")

# Sort keys for stored trades and live events within a symbol or asset. Fills of one order share a time, so IDs break ties.
TRADE_ORDER = ("trade_time", "trade_id")
EVENT_ORDER = ("trade_time", "event_id")


def cast_to_doubles(df: DataFrame, *columns: str) -> dict[str, Column]:
    """Return expressions that parse string columns as doubles and pass numeric columns through."""
    dtypes = dict(df.dtypes)
    return {
        name: parse_number(name) if dtypes[name] == "string" else col(name)
        for name in columns
    }


def filter_valid_trades(trades_df: DataFrame) -> DataFrame:
    """Return the valid stored trades or events, with numeric price and quantity, `trade_time` and `turnover`."""
    non_null_df = trades_df.where(
        col("exchange").isNotNull() & col("symbol").isNotNull()
    )
    typed_df = with_columns_no_pushdown(
        non_null_df,
        trade_time=event_time("time_text"),
        **cast_to_doubles(trades_df, "price", "quantity")
    )
    valid_df = typed_df.where(
        col("trade_time").isNotNull() & is_positive("price") & is_positive("quantity")
    )
    return valid_df.withColumn("turnover", col("price") * col("quantity"))


def listed(trades_df: DataFrame, instruments_df: DataFrame) -> DataFrame:
    """Return the listed trades with their `asset`. Duplicate listings resolve to the lowest `instrument_id`.

    Spark decides whether to broadcast the listings based on their size.
    """
    listings_df = instruments_df.groupBy("exchange", "symbol").agg(
        min_by("asset", "instrument_id").alias("asset")
    )
    return trades_df.join(listings_df, ["exchange", "symbol"])


def read_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_trades(read_table(spark, data_dir, "market_trades"))


def read_spot_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_trades(spark, data_dir).where(is_spot())


def read_listed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_trades(
        listed(
            read_table(spark, data_dir, "market_trades"),
            read_table(spark, data_dir, "instruments"),
        )
    )


def read_listed_liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listed_trades(spark, data_dir).where(is_liquidation())
