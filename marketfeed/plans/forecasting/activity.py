"""Market activity models: next-minute liquidation forecasts and hourly regime clustering."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.markets import is_liquidation
from marketfeed.functions.numbers import all_finite, basis_points
from marketfeed.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    interval_start,
    micros_between,
    add_micros,
)
from marketfeed.operators.clock import apply_time_windows
from marketfeed.operators.correlation import varies
from marketfeed.plans.forecasting.validation import split_off_last_day
from marketfeed.schemas import column_names
from marketfeed.sources.scratch import materialize, create_small_dataframe
from marketfeed.sources.trades import read_listed_trades, read_valid_trades

# Exponential decay time constant for a liquidation's weight in `heat`, so an ongoing cascade stands out.
DECAY_TIME = 10 * SECOND

_DOWNSCALE_FACTOR = 2.0**-560
_LIQUIDATION_FORECAST_SCHEMA = "asset string, minute_start timestamp, liquidation_count bigint, next_count bigint, forecast_count double"
_ACTIVITY_FEATURES = (
    "liquidation_count",
    "trade_count",
    "heat",
    "last_five_minutes",
    "last_hour",
)


def build_minute_features(trades: DataFrame) -> DataFrame:
    """Build end-of-minute features and the `next_count` label for each asset and minute with listed trades."""

    def build_window_counts(window: WindowSpec) -> dict[str, Column]:
        frames = {
            "last_five_minutes": (-5 * MINUTE, -MINUTE),
            "last_hour": (-HOUR, -MINUTE),
            "next_count": (MINUTE, MINUTE),
        }
        return {
            name: coalesce(
                F.sum("liquidation_count").over(window.rangeBetween(*frame)), lit(0)
            )
            for name, frame in frames.items()
        }

    age = micros_between("trade_time", add_micros("minute_start", MINUTE))
    metrics = alias_columns(
        liquidation_count=count_if(is_liquidation()),
        trade_count=count("*"),
        heat=F.sum(when(is_liquidation(), exp(-age / DECAY_TIME)).otherwise(0.0)),
    )
    bucketed_trades = trades.withColumn(
        "minute_start", interval_start("trade_time", MINUTE)
    )
    minute_stats = bucketed_trades.groupBy("asset", "minute_start").agg(*metrics)
    return apply_time_windows(
        minute_stats,
        ["asset"],
        "minute_start",
        build_window_counts,
        before=HOUR,
        after=MINUTE,
    )


def compute_liquidation_forecasts(trades: DataFrame) -> DataFrame:
    """Forecast the last day's per-minute liquidations by ridge regression on log counts, trained on earlier days."""
    log_features = {f"log_{name}": log1p(name) for name in _ACTIVITY_FEATURES}
    examples = materialize(build_minute_features(trades), "minutes").withColumns(
        {**log_features, "label": log1p("next_count")}
    )
    train_df, test_df = split_off_last_day(examples, "minute_start")
    if train_df.isEmpty():
        return create_small_dataframe(trades.sparkSession, _LIQUIDATION_FORECAST_SCHEMA)

    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="features"),
        LinearRegression(regParam=1e-3),
    ]
    predictions = Pipeline(stages=stages).fit(train_df).transform(test_df)
    forecast_count = greatest(expm1("prediction"), lit(0.0))
    return predictions.withColumn("forecast_count", forecast_count).select(
        column_names(_LIQUIDATION_FORECAST_SCHEMA)
    )


def cluster_regimes(
    trades: DataFrame, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster symbol-hours with more than one trade using k-means on three standardized log features."""
    # If a turnover or price ratio overflows or underflows a double, derive its log from the operands instead.
    scaled_turnover = F.sum(
        (col("price") * _DOWNSCALE_FACTOR) * (col("quantity") * _DOWNSCALE_FACTOR)
    )
    features = {
        "log_trades": log(count("*")),
        "log_turnover": _first_finite(
            log(F.sum("turnover")),
            log(scaled_turnover) - 2 * math.log(_DOWNSCALE_FACTOR),
            F.max(log("price") + log("quantity")),
        ),
        "log_range": _first_finite(
            log1p(basis_points(F.max("price"), F.min("price"))),
            log(F.max("price")) - log(F.min("price")) + math.log(10_000),
        ),
    }
    aggregated = trades.groupBy(
        "symbol", interval_start("trade_time", HOUR).alias("hour_start")
    ).agg(*alias_columns(**features))
    hourly_features = materialize(aggregated.where(col("log_trades") > 0), "hours")
    if not any(hourly_features.agg(*map(varies, features)).first()):
        return hourly_features.withColumn("regime", lit(0))

    stages = [
        VectorAssembler(inputCols=list(features), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=50, tol=0.005),
    ]
    clustered = Pipeline(stages=stages).fit(hourly_features).transform(hourly_features)
    return clustered.select(*hourly_features.columns, col("prediction").alias("regime"))


def _first_finite(*columns: Column) -> Column:
    return coalesce(*(when(all_finite(column), column) for column in columns))


def forecast_liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of each asset's next-minute liquidation count and apply it to the held-out last day."""
    return compute_liquidation_forecasts(read_listed_trades(spark, data_dir))


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-hours into four market regimes by activity and price range."""
    return cluster_regimes(read_valid_trades(spark, data_dir))
