"""Outlier detection for bad prints and anomalous trades, and outlier-robust reference prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    lag,
    log,
    try_divide,
    var_samp,
)

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.numbers import log_return
from marketfeed.functions.times import HOUR, interval_start
from marketfeed.operators.clipping import sigma_clip
from marketfeed.operators.correlation import is_non_collinear
from marketfeed.operators.quantiles import (
    MEDIAN,
    value_at_or_above_quantile,
    rank_series,
)
from marketfeed.operators.series import Running, Series, WindowFrame
from marketfeed.sources.scratch import materialize
from marketfeed.sources.trades import TRADE_ORDER, read_listed_trades, read_valid_trades

# The median absolute deviation of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745
# The 99.9% quantile of the chi-squared distribution with two degrees of freedom.
ANOMALY_SCORE_THRESHOLD = 13.8


def _with_hour(trades: DataFrame) -> DataFrame:
    return trades.withColumn("hour_start", interval_start("trade_time", HOUR))


def detect_price_outliers(
    trades: DataFrame, score_threshold: float = 3.5, min_trades: int = 5
) -> DataFrame:
    """Return trades whose absolute modified z-score within their symbol and hour exceeds `score_threshold`.

    Prices move in ticks, so the exact medians are computed over count-weighted price levels rather than trades.
    """
    group_cols = ["symbol", "hour_start"]
    hourly_trades = _with_hour(trades)
    price_levels = Series.of(
        hourly_trades.groupBy(*group_cols, "price").count(), group_cols, ["price"]
    )
    with_median = rank_series(price_levels, "count").running(
        median_price=Running.min(
            value_at_or_above_quantile("price", MEDIAN), WindowFrame.WHOLE
        )
    )
    deviation = col("price") - col("median_price")
    ranked_deviations = rank_series(
        with_median.with_columns(distance=F.abs(deviation)).reordered(
            ["distance", "price"]
        ),
        "count",
    )
    hourly_stats = ranked_deviations.rows.groupBy(*group_cols, "median_price").agg(
        *alias_columns(
            mad=F.min(value_at_or_above_quantile("distance", MEDIAN)),
            trade_count=F.sum("count"),
        )
    )
    valid_stats = materialize(
        hourly_stats.where((col("trade_count") >= min_trades) & (col("mad") > 0)),
        "hourly-medians",
    )

    scored = hourly_trades.join(valid_stats, group_cols).withColumn(
        "score", NORMAL_MAD * deviation / col("mad")
    )
    outliers = scored.where(F.abs("score") > score_threshold)
    return outliers.select(
        "trade_id", *group_cols, "price", "median_price", "mad", "score"
    )


def compute_sigma_clipped_prices(
    trades: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each asset's hourly mean price after sigma clipping until no outliers remain."""
    clipped = sigma_clip(
        _with_hour(trades), ["asset", "hour_start"], "price", num_stddevs
    )
    return clipped.withColumnsRenamed(
        {"row_count": "trade_count", "mean": "reference_price"}
    )


def compute_anomaly_scores(trades: DataFrame, min_samples: int = 30) -> DataFrame:
    """Score each trade by the squared Mahalanobis distance of its log return and log size within its symbol."""
    returns = Series.of(trades, ["symbol"], TRADE_ORDER, before=1).sliding(
        lambda window: {"log_return": log_return("price", lag("price").over(window))}
    )
    with_features = returns.rows.where(col("log_return").isNotNull()).withColumn(
        "log_quantity", log("quantity")
    )
    x, y = "log_return", "log_quantity"
    features = materialize(with_features.select("trade_id", "symbol", x, y), "points")

    moments = alias_columns(
        mean_x=avg(x),
        mean_y=avg(y),
        xx=var_samp(x),
        yy=var_samp(y),
        xy=covar_samp(x, y),
    )
    is_fitted = (count("*") >= min_samples) & is_non_collinear(x, y)
    models = (
        features.groupBy("symbol")
        .agg(*moments, is_fitted.alias("is_fitted"))
        .where("is_fitted")
    )
    scored = features.join(materialize(models, "fits"), "symbol").select(
        *features.columns, _squared_mahalanobis_distance(x, y).alias("score")
    )
    return scored.withColumn("is_anomaly", col("score") > ANOMALY_SCORE_THRESHOLD)


def _squared_mahalanobis_distance(x: str, y: str) -> Column:
    dx = col(x) - col("mean_x")
    dy = col(y) - col("mean_y")
    var_x = col("xx")
    var_y = col("yy")
    cov_xy = col("xy")
    return try_divide(
        var_y * dx * dx - 2 * cov_xy * dx * dy + var_x * dy * dy,
        var_x * var_y - cov_xy * cov_xy,
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trades whose price is far from their symbol's hourly median."""
    return detect_price_outliers(read_valid_trades(spark, data_dir))


def clipped_reference_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly cross-venue reference price per asset that is robust to bad prints."""
    return compute_sigma_clipped_prices(read_listed_trades(spark, data_dir))


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score from each trade's return and size, using a model fitted per symbol."""
    return compute_anomaly_scores(read_valid_trades(spark, data_dir))
