"""Market-wide estimates from mergeable sketches, computed in one pass with fixed memory and minimal shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from marketfeed.functions.columns import alias_columns, build_struct
from marketfeed.functions.times import DAY, HOUR, interval_start, utc_day
from marketfeed.sources.trades import read_valid_trades

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_turnover_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of trade turnover per exchange and day."""
    estimates = percentile_approx(
        "turnover", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = {name: estimates[index] for index, name in enumerate(QUANTILES)}
    day = utc_day("trade_time").alias("trade_day")
    return trades.groupBy("exchange", day).agg(
        *alias_columns(trade_count=count("*"), **quantile_cols)
    )


def estimate_market_breadth(trades: DataFrame) -> DataFrame:
    """Estimate distinct symbols and price levels. Daily and overall counts merge the hourly HLL sketches."""
    sketch_aggregates = alias_columns(
        trade_count=count("*"),
        symbols=hll_sketch_agg(xxhash64("symbol"), REGISTER_BITS),
        levels=hll_sketch_agg(xxhash64("symbol", "price"), REGISTER_BITS),
    )
    hourly_sketches = trades.groupBy(
        interval_start("trade_time", HOUR).alias("hour")
    ).agg(*sketch_aggregates)

    period_starts = {
        "hour": col("hour"),
        "day": interval_start("hour", DAY),
        "all": lit(None).cast("timestamp"),
    }
    periods = array(
        *[
            build_struct(grain=lit(grain), period_start=start)
            for grain, start in period_starts.items()
        ]
    )
    rollup_aggregates = alias_columns(
        trade_count=F.sum("trade_count"),
        symbol_count=hll_sketch_estimate(hll_union_agg("symbols")),
        level_count=hll_sketch_estimate(hll_union_agg("levels")),
    )
    return (
        hourly_sketches.select("*", inline(periods))
        .groupBy("grain", "period_start")
        .agg(*rollup_aggregates)
    )


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of trade turnover per venue and day, to set alert thresholds."""
    return estimate_turnover_quantiles(read_valid_trades(spark, data_dir))


def approx_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many symbols and price levels were traded per hour, per day and overall."""
    return estimate_market_breadth(read_valid_trades(spark, data_dir))
