"""Trend indicators: moving averages, momentum signals, order flow and daily top movers."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, log, struct, when

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.markets import normalized_side
from marketfeed.functions.numbers import relative_change
from marketfeed.functions.times import MINUTE, interval_start, utc_day
from marketfeed.operators.keyed import top_per_key
from marketfeed.operators.recurrence import run_recurrence
from marketfeed.operators.runs import ENDS_RUN, RUN_NO, RangeRuns
from marketfeed.operators.series import Running, Series, WindowFrame
from marketfeed.operators.smoothing import ExponentialSmoothing
from marketfeed.plans.markets.prices import closing_price, opening_price
from marketfeed.sources.trades import TRADE_ORDER, read_valid_trades, read_spot_trades

_TRADE_PRICE_COLUMNS = ("trade_id", "symbol", "trade_time", "price")


def moving_averages(
    trades: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow EMAs of each symbol's price, with smoothing factor 2 / (span + 1)."""
    smoothing = ExponentialSmoothing(
        {"ema_fast": 2 / (fast_span + 1), "ema_slow": 2 / (slow_span + 1)}
    )
    return run_recurrence(
        trades.select(*_TRADE_PRICE_COLUMNS), "symbol", TRADE_ORDER, "price", smoothing
    )


def drift_signals(trades: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Return the trades at which a two-sided CUSUM of log returns since the last signal crosses `threshold`.

    Upward drift is the log return from the lowest price since that signal; downward drift is from the highest.
    """
    runs = run_recurrence(
        trades.select(*_TRADE_PRICE_COLUMNS),
        "symbol",
        TRADE_ORDER,
        "price",
        RangeRuns(math.exp(threshold)),
    )
    is_up = col("price") == col("high")
    signal_cols = alias_columns(
        signal_no=RUN_NO,
        direction=when(is_up, "up").otherwise("down"),
        drift=log("price") - log(when(is_up, col("low")).otherwise(col("high"))),
    )
    return runs.where(ENDS_RUN).select("trade_id", "symbol", "trade_time", *signal_cols)


def detect_crossovers(
    trades: DataFrame, upper_threshold: float = 1.0005, lower_threshold: float = 0.9995
) -> DataFrame:
    """Return the trades at which a symbol's trend reverses.

    The trend is determined by the ratio of the 6-trade to the 11-trade moving average. Between the
    two thresholds the trend is unchanged (hysteresis), which prevents noise from triggering signals.
    """

    def compute_rolling_averages(window: WindowSpec) -> dict[str, Column]:
        has_full_window = lag("price", 10).over(window).isNotNull()
        return {
            f"rolling_avg_{lookback}": when(
                has_full_window, avg("price").over(window.rowsBetween(-lookback, 0))
            )
            for lookback in (5, 10)
        }

    ratio = col("rolling_avg_5") / col("rolling_avg_10")
    trend_series = (
        Series.of(trades, ["symbol"], TRADE_ORDER, before=10)
        .sliding(compute_rolling_averages)
        .with_columns(
            trend=when(ratio > upper_threshold, "up").when(
                ratio < lower_threshold, "down"
            )
        )
        .where(col("trend").isNotNull())
        .running(
            previous=Running.max(struct(*TRADE_ORDER, "trend"), WindowFrame.BEFORE)
        )
    )
    crossovers = trend_series.rows.where(col("trend") != col("previous.trend"))
    return crossovers.select(
        "trade_id", "symbol", "trade_time", "trend", "rolling_avg_5", "rolling_avg_10"
    )


def compute_order_flow(
    trades: DataFrame, interval_length: int = 5 * MINUTE
) -> DataFrame:
    """Compute buy and sell volume per symbol and interval, with the interval and day-to-date buy shares."""

    def sum_side_volume(side: str) -> Column:
        return F.sum(when(col("side") == side, col("quantity")).otherwise(0.0))

    interval = interval_start("trade_time", interval_length).alias("interval_start")
    with_side = trades.withColumn("side", normalized_side())
    volumes = with_side.groupBy("symbol", interval).agg(
        *alias_columns(
            buy_volume=sum_side_volume("buy"), sell_volume=sum_side_volume("sell")
        )
    )

    buy_volume = col("buy_volume")
    total_volume = col("buy_volume") + col("sell_volume")
    day_to_date_window = Window.partitionBy("symbol", "day").orderBy("interval_start")
    buy_shares = {
        "buy_share": buy_volume / total_volume,
        "day_buy_share": F.sum(buy_volume).over(day_to_date_window)
        / F.sum(total_volume).over(day_to_date_window),
    }
    return (
        volumes.where(total_volume > 0)
        .withColumn("day", utc_day("interval_start"))
        .withColumns(buy_shares)
        .drop("day")
    )


def get_top_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` gainers and `top_n` losers by open-to-close return."""
    prices = alias_columns(open_price=opening_price(), close_price=closing_price())
    daily_prices = trades.groupBy(
        utc_day("trade_time").alias("trade_day"), "symbol"
    ).agg(*prices)
    returns = daily_prices.withColumn(
        "day_return", relative_change("close_price", "open_price")
    ).where(col("day_return") != 0)
    with_direction = returns.withColumn(
        "direction", when(col("day_return") > 0, "gainer").otherwise("loser")
    )
    ranked = top_per_key(
        with_direction,
        ["trade_day", "direction"],
        [F.abs("day_return").desc(), "symbol"],
        top_n,
        "place",
    )
    return ranked.select(
        "trade_day",
        "direction",
        "place",
        "symbol",
        "open_price",
        "close_price",
        "day_return",
    )


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's trend with a fast and a slow exponential moving average over all its trades."""
    return moving_averages(read_valid_trades(spark, data_dir))


def cusum_momentum_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the trades at which a spot price has drifted one percent since the previous signal."""
    return drift_signals(read_spot_trades(spark, data_dir))


def momentum_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal momentum shifts where a symbol's short rolling average crosses its long one."""
    return detect_crossovers(read_valid_trades(spark, data_dir))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track buying versus selling pressure per spot symbol in five-minute intervals."""
    return compute_order_flow(read_spot_trades(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten biggest gainers and ten biggest losers among the spot symbols."""
    return get_top_movers(read_spot_trades(spark, data_dir))
