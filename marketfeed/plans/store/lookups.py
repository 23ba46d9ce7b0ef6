"""Dashboard lookups over trades and forecasts. Stored values are returned unchanged."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.markets import KEY_SEPARATOR
from marketfeed.operators.keyed import top_per_key
from marketfeed.operators.series import Running, Series
from marketfeed.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_PAGE_SIZE = 1000
RECENT_FORECASTS_LIMIT = 50


class NotFound(LookupError):
    """Raised when a required lookup matches no rows."""


def report_missing(description: str, required: bool) -> None:
    """Raise `NotFound` if the lookup is required; otherwise log a warning and allow an empty result."""
    if required:
        raise NotFound(f"not found: {description}")
    log.warning("not found: %s", description)


def matches_partition_key(symbol: str, date: str) -> Column:
    return col("trade_partition") == f"{symbol}{KEY_SEPARATOR}{date}"


def get_first_page(trades: DataFrame, limit: int = MAX_PAGE_SIZE) -> DataFrame:
    """Return the first `limit` trades, ordered by ID so the page doesn't depend on the file layout."""
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(
            f"the limit must be between 1 and {MAX_PAGE_SIZE}, not {limit}"
        )
    return (
        trades.orderBy("trade_id")
        .limit(limit)
        .withColumn("result_count", F.count("*").over(Window.partitionBy()))
    )


def get_trades_by_symbol(
    trades: DataFrame, symbol: str, required: bool = False
) -> DataFrame:
    """Return all trades for a symbol, with the total match count in `result_count`."""
    matches = trades.where(col("symbol") == symbol)
    return matches.withColumn(
        "result_count", _count_matches(matches, f"trades of {symbol}", required)
    )


def get_trades_by_partition_key(
    trades: DataFrame, symbol: str, date: str, required: bool = False
) -> DataFrame:
    """Return the trades for a symbol-date partition key, with `row_no` assigned in ID order."""
    matches = trades.where(matches_partition_key(symbol, date))
    numbered = (
        Series.of(matches, ["trade_partition"], ["trade_id"])
        .running(row_no=Running.count())
        .rows
    )
    return numbered.withColumn(
        "result_count",
        _count_matches(matches, f"trades of {symbol} on {date}", required),
    )


def _count_matches(matches: DataFrame, description: str, required: bool) -> Column:
    """Return the row count as a literal. This costs a one-column scan but avoids a single-partition shuffle."""
    count = matches.count()
    if not count:
        report_missing(description, required)
    return lit(count).cast("bigint")


def get_latest_forecasts(
    forecasts: DataFrame,
    symbol: str | None = None,
    limit: int = RECENT_FORECASTS_LIMIT,
    required: bool = False,
) -> DataFrame:
    """Return the latest `limit` forecasts per symbol, or for `symbol` only. `recency` is 1 for the newest."""
    if symbol is not None:
        forecasts = forecasts.where(col("symbol") == symbol)
        if forecasts.isEmpty():
            report_missing(f"forecasts of {symbol}", required)
    latest = top_per_key(
        forecasts,
        ["symbol"],
        [desc("predicted_at"), desc("time_text")],
        limit,
        "recency",
    )
    return latest.withColumn(
        "result_count", F.max("recency").over(Window.partitionBy("symbol"))
    )


def summarize_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecast count, time range and latest predicted price for each symbol."""
    aggregations = alias_columns(
        prediction_count=F.count("*"),
        first_predicted_at=F.min("predicted_at"),
        last_predicted_at=F.max("predicted_at"),
        last_predicted_price=max_by("predicted_price", "predicted_at"),
    )
    return forecasts.groupBy("symbol").agg(*aggregations)


def list_trades(
    spark: SparkSession, data_dir: str, limit: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return a deterministic first page of stored trades, up to 1000 rows."""
    return get_first_page(read_table(spark, data_dir, "market_trades"), limit)


def trades_by_symbol(
    spark: SparkSession, data_dir: str, symbol: str = "BTC-USD", required: bool = False
) -> DataFrame:
    """Look up the stored trades for a symbol across all dates and exchanges."""
    return get_trades_by_symbol(
        read_table(spark, data_dir, "market_trades"), symbol, required
    )


def trades_by_symbol_date(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "BTC-USD",
    date: str = "2026-03-03",
    required: bool = False,
) -> DataFrame:
    """Look up the stored trades for a symbol and date by partition key."""
    return get_trades_by_partition_key(
        read_table(spark, data_dir, "market_trades"), symbol, date, required
    )


def all_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored forecast unchanged."""
    return read_table(spark, data_dir, "price_predictions")


def prediction_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols that have forecasts."""
    return summarize_forecasts(all_predictions(spark, data_dir))


def latest_predictions(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    required: bool = False,
) -> DataFrame:
    """Return the 50 latest forecasts per symbol, or for `symbol` only."""
    return get_latest_forecasts(
        all_predictions(spark, data_dir), symbol, required=required
    )
