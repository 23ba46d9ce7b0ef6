"""Evaluation of stored forecasts against subsequent trades."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    expr,
    lit,
    signum,
    timestamp_seconds,
    unix_seconds,
)

from marketfeed.functions.columns import alias_columns, with_columns_no_pushdown
from marketfeed.functions.numbers import all_finite, relative_change
from marketfeed.functions.times import MINUTE, event_time, add_micros, utc_day
from marketfeed.operators.asof import AsOfJoin
from marketfeed.plans.forecasting.model import error_metrics, rmse
from marketfeed.plans.store.lookups import all_predictions
from marketfeed.sources.trades import TRADE_ORDER, cast_to_doubles, read_valid_trades

_PRICE_COLUMNS = ("current_price", "predicted_price")


def _with_valid_trade_time(forecasts_df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        forecasts_df, trade_time=event_time("time_text")
    ).where(col("trade_time").isNotNull())


def join_actual_prices(
    forecasts_df: DataFrame, trades_df: DataFrame, horizon: int = 5 * MINUTE
) -> DataFrame:
    """As-of join each valid forecast to `actual`, its symbol's last price within `horizon` after the scored trade.

    Forecasts without a matching trade are dropped.
    """
    valid_df = with_columns_no_pushdown(
        _with_valid_trade_time(forecasts_df),
        **cast_to_doubles(forecasts_df, *_PRICE_COLUMNS)
    ).where(all_finite(*_PRICE_COLUMNS))
    projected_df = valid_df.select(
        "symbol", "predicted_at", "trade_time", *_PRICE_COLUMNS
    )
    # Subtract one microsecond to exclude trades with the same timestamp as the scored trade.
    asof_join = AsOfJoin(["symbol"], TRADE_ORDER, ["price"], within=horizon - 1)
    joined_df = asof_join.join(
        projected_df,
        trades_df,
        at=add_micros("trade_time", horizon),
        row_id="predicted_at",
    )
    return (
        joined_df.withColumn("actual", col("match.price"))
        .where(col("actual").isNotNull())
        .drop("match")
    )


def compute_errors_by_symbol(outcomes_df: DataFrame) -> DataFrame:
    """Compute per-symbol error metrics and the no-change baseline RMSE from `join_actual_prices` output."""
    metrics = error_metrics("predicted_price", "actual")
    agg_exprs = alias_columns(
        scored_count=count("*"), **metrics, naive_rmse=rmse("current_price", "actual")
    )
    return outcomes_df.groupBy("symbol").agg(*agg_exprs)


def backtest(outcomes_df: DataFrame) -> DataFrame:
    """Compute daily returns per symbol, before fees, from trading each `join_actual_prices` row's predicted direction."""
    direction = signum(col("predicted_price") - col("current_price"))
    signals_df = outcomes_df.where((col("current_price") > 0) & (direction != 0))
    gain = direction * relative_change("actual", "current_price")
    agg_exprs = alias_columns(
        signal_count=count("*"),
        hit_count=count_if(gain > 0),
        miss_count=count_if(gain < 0),
        total_gain=F.sum(gain),
    )
    daily_df = signals_df.groupBy(
        "symbol", utc_day("trade_time").alias("trade_day")
    ).agg(*agg_exprs)
    return daily_df.withColumn(
        "running_gain",
        F.sum("total_gain").over(Window.partitionBy("symbol").orderBy("trade_day")),
    )


def coverage(forecasts_df: DataFrame, trades_df: DataFrame) -> DataFrame:
    """Compute the fraction of trades with a forecast for the same exchange and second, per symbol and day.

    Uses a union and aggregation so that a busy second yields one row, avoiding a many-to-many join explosion.
    """
    key_cols = ["symbol", "exchange", unix_seconds("trade_time").alias("second")]
    trade_keys_df = trades_df.select(*key_cols, lit(True).alias("is_trade"))
    forecast_keys_df = _with_valid_trade_time(forecasts_df).select(
        *key_cols, lit(False).alias("is_trade")
    )
    per_second_df = (
        trade_keys_df.unionByName(forecast_keys_df)
        .groupBy("symbol", "exchange", "second")
        .agg(*alias_columns(trades=count_if("is_trade"), is_scored=~every("is_trade")))
        .where(col("trades") > 0)
    )
    count_exprs = alias_columns(
        trade_count=F.sum("trades"),
        scored_count=F.sum(expr("if(is_scored, trades, 0)")),
    )
    daily_df = per_second_df.groupBy(
        "symbol", utc_day(timestamp_seconds("second")).alias("trade_day")
    ).agg(*count_exprs)
    return daily_df.withColumn("coverage", col("scored_count") / col("trade_count"))


def prediction_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared per symbol for the stored forecasts against actual prices."""
    return compute_errors_by_symbol(
        join_actual_prices(
            all_predictions(spark, data_dir), read_valid_trades(spark, data_dir)
        )
    )


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored forecasts, reporting directional hits, misses and hypothetical returns."""
    return backtest(
        join_actual_prices(
            all_predictions(spark, data_dir), read_valid_trades(spark, data_dir)
        )
    )


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of stored trades that have a forecast, per symbol and day."""
    return coverage(
        all_predictions(spark, data_dir), read_valid_trades(spark, data_dir)
    )
