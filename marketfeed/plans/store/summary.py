"""Daily trade summaries per symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from marketfeed.functions.columns import alias_columns, with_columns_no_pushdown
from marketfeed.functions.markets import KEY_SEPARATOR, key_date, key_symbol
from marketfeed.functions.numbers import all_finite
from marketfeed.plans.store.lookups import matches_partition_key, report_missing
from marketfeed.sources.tables import read_table
from marketfeed.sources.trades import AMOUNT_COLUMNS, cast_to_doubles

DAILY_SUMMARY_SCHEMA = (
    "symbol string, trade_date string, trade_count bigint, avg_price double, high_price double, low_price double, "
    "total_volume double, total_notional double, buy_count bigint, sell_count bigint"
)


def build_daily_summary(trades: DataFrame) -> DataFrame:
    """Aggregate batch or streaming trades by partition key, using only rows with finite amounts.

    The buy and sell counts require `side` to be exactly 'buy' or 'sell'. Apply `normalized_side`
    first to include venue-specific spellings.
    """
    keyed = trades.where(col("trade_partition").contains(KEY_SEPARATOR))
    valid = with_columns_no_pushdown(
        keyed, **cast_to_doubles(trades, *AMOUNT_COLUMNS)
    ).where(all_finite(*AMOUNT_COLUMNS))
    aggregations = {
        "trade_count": count("*"),
        "avg_price": F.round(avg("price"), 4),
        "high_price": F.max("price"),
        "low_price": F.min("price"),
        "total_volume": F.round(F.sum("quantity"), 4),
        "total_notional": F.round(F.sum("notional_value"), 2),
        "buy_count": count_if(col("side") == "buy"),
        "sell_count": count_if(col("side") == "sell"),
    }
    key_parts = alias_columns(
        symbol=key_symbol("trade_partition"), trade_date=key_date("trade_partition")
    )
    return (
        valid.groupBy("trade_partition")
        .agg(*alias_columns(**aggregations))
        .select(*key_parts, *aggregations)
    )


def get_summary_for_day(
    trades: DataFrame, symbol: str, date: str, required: bool = False
) -> DataFrame:
    """Return the summary for a symbol and date, aggregating only the rows with that partition key."""
    summary = build_daily_summary(trades.where(matches_partition_key(symbol, date)))
    if summary.isEmpty():
        report_missing(f"trades of {symbol} on {date}", required)
    return summary


def symbol_daily_summary(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    date: str | None = None,
    required: bool = False,
) -> DataFrame:
    """Summarize the stored trades per symbol and day: count, prices, volume, notional value, buys and sells."""
    if (symbol is None) != (date is None):
        raise ValueError("give both a symbol and a date, or neither")
    trades = read_table(spark, data_dir, "market_trades")
    return (
        build_daily_summary(trades)
        if symbol is None
        else get_summary_for_day(trades, symbol, date, required)
    )
