"""Risk metrics: realized volatility, maximum drawdown and asset return correlations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from marketfeed.functions.columns import alias_columns, build_struct
from marketfeed.functions.markets import is_spot
from marketfeed.functions.numbers import log_return
from marketfeed.functions.times import HOUR, MINUTE, utc_day
from marketfeed.operators.components import connected_components
from marketfeed.operators.correlation import correlation_matrix
from marketfeed.operators.series import Running, Series
from marketfeed.plans.markets.prices import get_closing_prices
from marketfeed.sources.scratch import materialize
from marketfeed.sources.trades import (
    TRADE_ORDER,
    read_listed_trades,
    read_valid_trades,
    read_spot_trades,
)


def _log_return_columns(in_order: WindowSpec) -> dict[str, Column]:
    return {"change": log_return("close", lag("close").over(in_order))}


def compute_daily_volatility(trades: DataFrame) -> DataFrame:
    """Compute realized and downside volatility per symbol and day as the root sum of squared minute log returns."""
    minute_closes = get_closing_prices(trades, ["symbol"], MINUTE).withColumn(
        "trade_day", utc_day("interval_start")
    )
    returns = minute_closes.withColumns(
        _log_return_columns(
            Window.partitionBy("symbol", "trade_day").orderBy("interval_start")
        )
    )
    minute_return = col("change")
    aggregates = alias_columns(
        return_count=count("*"),
        volatility=sqrt(F.sum(minute_return * minute_return)),
        downside_volatility=sqrt(
            F.sum(when(minute_return < 0, minute_return * minute_return).otherwise(0.0))
        ),
    )
    return (
        returns.where(minute_return.isNotNull())
        .groupBy("symbol", "trade_day")
        .agg(*aggregates)
    )


def compute_max_drawdowns(trades: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown from its running peak. Ties use the earliest peak and trough."""
    running_peak = Running.max(
        build_struct(price="price", earliness=-unix_micros("trade_time"))
    )
    with_peak = (
        Series.of(trades, ["symbol"], TRADE_ORDER).running(peak=running_peak).rows
    )
    drawdowns = with_peak.withColumn("drawdown", 1 - col("price") / col("peak.price"))
    trough = F.min(
        struct(-col("drawdown"), *TRADE_ORDER, "drawdown", "price", "peak")
    ).alias("trough")
    output_cols = alias_columns(
        drawdown="trough.drawdown",
        peak_price="trough.peak.price",
        peak_time=timestamp_micros(-col("trough.peak.earliness")),
        trough_price="trough.price",
        trough_time="trough.trade_time",
    )
    return drawdowns.groupBy("symbol").agg(trough).select("symbol", *output_cols)


def hourly_closes(trades: DataFrame) -> DataFrame:
    """Materialize each asset's hourly closing prices, since computing correlations reads them several times."""
    return materialize(get_closing_prices(trades, ["asset"], HOUR), "hourly-closes")


def compute_return_correlations(closes: DataFrame, min_hours: int = 5) -> DataFrame:
    """Compute pairwise return correlations from `hourly_closes`, over the hours where both assets have a return."""
    returns = (
        Series.of(closes, ["asset"], ["interval_start"], before=1)
        .sliding(_log_return_columns)
        .rows
    )
    hour_index = (unix_micros("interval_start") / HOUR).cast("bigint")
    panel = returns.where(col("change").isNotNull()).select(
        alias_columns(series="asset", period=hour_index, value="change")
    )
    pairs = correlation_matrix(
        panel, series_count=closes.select("asset").distinct().count()
    )
    return pairs.toDF("asset_a", "asset_b", "hour_count", "correlation").where(
        col("hour_count") >= min_hours
    )


def cluster_correlated_assets(
    closes: DataFrame, min_correlation: float = 0.7, min_hours: int = 10
) -> DataFrame:
    """Cluster the assets in `hourly_closes` into connected components, with strongly correlated pairs as edges."""
    correlated_pairs = compute_return_correlations(closes, min_hours).where(
        col("correlation") >= min_correlation
    )
    edges = materialize(
        correlated_pairs.selectExpr(
            "stack(2, asset_a, asset_b, asset_b, asset_a) AS (node, neighbour)"
        ),
        "links",
    )
    components = connected_components(edges).join(edges.groupBy("node").count(), "node")

    assets = (
        closes.select("asset")
        .distinct()
        .join(components, col("asset") == col("node"), "left")
    )
    members = assets.withColumn("group_asset", coalesce("component", "asset"))
    # Each window partition holds at most one row per listed asset.
    group_size = count("*").over(Window.partitionBy("group_asset"))
    return members.select(
        "asset",
        "group_asset",
        *alias_columns(group_size=group_size, link_count=coalesce("count", lit(0)))
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each spot symbol's daily realized volatility and downside volatility."""
    return compute_daily_volatility(read_spot_trades(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's largest peak-to-trough decline."""
    return compute_max_drawdowns(read_valid_trades(spark, data_dir))


def asset_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly spot returns for each pair of assets."""
    return compute_return_correlations(
        hourly_closes(read_listed_trades(spark, data_dir).where(is_spot()))
    )


def comoving_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets with strongly correlated returns to identify shared risk."""
    return cluster_correlated_assets(
        hourly_closes(read_listed_trades(spark, data_dir).where(is_spot()))
    )
