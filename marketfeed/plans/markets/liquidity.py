"""Spot market liquidity, estimated from trades because the feed has no order book data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, try_divide, when

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.markets import normalized_side
from marketfeed.functions.numbers import basis_points
from marketfeed.functions.times import MINUTE, interval_start, utc_day
from marketfeed.plans.markets.prices import closing_price
from marketfeed.sources.trades import read_spot_trades

# Price impact is normalized to this amount of turnover.
IMPACT_TURNOVER = 1_000.0


def detect_sweeps(trades: DataFrame) -> DataFrame:
    """Return orders filled at multiple prices. Fills with the same market, side and time count as one order.

    `slippage_bps` measures how much worse the order's VWAP is than its best fill price.
    """
    with_side = trades.withColumn("side", normalized_side()).where(
        col("side").isNotNull()
    )
    aggregates = alias_columns(
        fill_count=count("*"),
        quantity=F.sum("quantity"),
        vwap=F.sum("turnover") / F.sum("quantity"),
        low_price=F.min("price"),
        high_price=F.max("price"),
    )
    orders = with_side.groupBy("exchange", "symbol", "side", "trade_time").agg(
        *aggregates
    )
    best_price = when(col("side") == "buy", col("low_price")).otherwise(
        col("high_price")
    )
    sweeps = orders.where(col("low_price") < col("high_price"))
    return sweeps.withColumn("slippage_bps", F.abs(basis_points("vwap", best_price)))


def compute_daily_illiquidity(trades: DataFrame) -> DataFrame:
    """Compute Amihud illiquidity per market and day: the mean absolute minute return in bps per `IMPACT_TURNOVER`.

    Each return is measured from the close of the same day's previous minute with trades.
    """
    minute = interval_start("trade_time", MINUTE).alias("minute")
    minute_aggregates = alias_columns(close=closing_price(), turnover=F.sum("turnover"))
    minute_bars = trades.groupBy("exchange", "symbol", minute).agg(*minute_aggregates)
    group_cols = ["exchange", "symbol", "trade_day"]
    abs_return = F.abs(
        basis_points(
            "close", lag("close").over(Window.partitionBy(group_cols).orderBy("minute"))
        )
    )
    returns = minute_bars.withColumn("trade_day", utc_day("minute")).withColumn(
        "move", abs_return
    )
    daily_aggregates = alias_columns(
        minute_count=count("*"),
        turnover=F.sum("turnover"),
        illiquidity=avg(try_divide("move", "turnover")) * IMPACT_TURNOVER,
    )
    return (
        returns.groupBy(group_cols)
        .agg(*daily_aggregates)
        .where(col("minute_count") > 1)
    )


def order_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spot orders that swept multiple price levels, and measure their slippage."""
    return detect_sweeps(read_spot_trades(spark, data_dir))


def venue_illiquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price impact of equal turnover across spot venues, per symbol and day."""
    return compute_daily_illiquidity(read_spot_trades(spark, data_dir))
