"""Labels and features based on elapsed time, rather than on trade counts as in the price model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.numbers import relative_change
from marketfeed.functions.times import MINUTE, add_micros
from marketfeed.operators.asof import AsOfJoin
from marketfeed.operators.series import Running
from marketfeed.operators.trailing import aggregate_trailing_window
from marketfeed.sources.trades import TRADE_ORDER, read_valid_trades


def build_time_horizon_labels(
    trades: DataFrame, horizon: int = 5 * MINUTE
) -> DataFrame:
    """Label each trade with the first trade of the same symbol at least `horizon` later, if there is one."""
    prices = trades.select("trade_id", "symbol", "trade_time", "price")
    queries_and_candidates = prices.withColumn("asks", explode(lit([True, False])))
    forward_join = AsOfJoin(["symbol"], TRADE_ORDER, ["price"], forward=True)
    labelled = forward_join.among(
        queries_and_candidates, col("asks"), at=add_micros("trade_time", horizon)
    )
    label_cols = alias_columns(
        label_time="match.trade_time",
        label_price="match.price",
        label_return=relative_change("match.price", "price"),
    )
    return labelled.select(*prices.columns, *label_cols)


def add_trailing_window_features(
    trades: DataFrame, window_length: int = 5 * MINUTE
) -> DataFrame:
    """For each trade, compute its symbol's trade count, volume, VWAP, high and low over a trailing window."""
    aggregated = aggregate_trailing_window(
        trades,
        ["symbol"],
        "trade_time",
        "trade_id",
        window_length,
        trade_count=Running.count(),
        volume=Running.sum("quantity"),
        turnover=Running.sum("turnover"),
        high_price=Running.max("price"),
        low_price=Running.min("price"),
    )
    vwap = (col("turnover") / col("volume")).alias("vwap")
    return aggregated.select(
        "trade_id",
        "symbol",
        "trade_time",
        "trade_count",
        "volume",
        vwap,
        "high_price",
        "low_price",
    )


def five_minute_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trade with its symbol's price five minutes later, the nominal forecast horizon."""
    return build_time_horizon_labels(read_valid_trades(spark, data_dir))


def trailing_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol features over a trailing five-minute window for each trade."""
    return add_trailing_window_features(read_valid_trades(spark, data_dir))
