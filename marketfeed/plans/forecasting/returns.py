"""Models of the return over the next five trades. Unlike prices, returns are comparable across symbols."""

import logging
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    expr,
    lit,
    sort_array,
    sqrt,
    tanh,
    try_divide,
    when,
)

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.numbers import relative_change
from marketfeed.functions.times import utc_day
from marketfeed.operators.correlation import is_non_collinear
from marketfeed.plans.forecasting.features import build_training_set
from marketfeed.plans.forecasting.model import mae, rmse, side_by_side
from marketfeed.plans.forecasting.validation import split_off_last_day
from marketfeed.schemas import column_names
from marketfeed.sources.scratch import (
    materialize,
    new_scratch_path,
    create_small_dataframe,
)
from marketfeed.sources.tables import read_table
from marketfeed.sources.versions import SnapshotTable

log = logging.getLogger(__name__)

MIN_RETURN_TRAIN_ROWS = 500
RETURN_METRICS_SCHEMA = "test_day date, test_rows bigint, rmse double, mae double, naive_rmse double, naive_mae double"

_DIRECTIONS_SCHEMA = (
    "trade_id string, symbol string, went_up boolean, up_probability double"
)
_RETURN_FORECASTS_SCHEMA = (
    "trade_id string, symbol string, test_day date, price double, log_return double, "
    "predicted_return double, predicted_price double"
)

# Scale for relative price moves. Much larger moves, such as bad prints, saturate the tanh transform.
TYPICAL_MOVE = 0.01


def fit_linear_return_models(examples_df: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a per-symbol least squares regression of the return on `price_change_1` and `price_change_3`.

    Coefficients are solved from covariances, which Spark aggregates without collecting a symbol's rows.
    Residuals need a second pass because their closed form loses precision when the fit is good.
    """
    valid_df = examples_df.where((col("price") > 0) & (col("label") > 0))
    regression_cols = alias_columns(
        a="price_change_1", b="price_change_3", y=relative_change("label", "price")
    )
    regression_df = materialize(valid_df.select("symbol", *regression_cols), "returns")

    var_a, cov_ab, var_b, cov_ay, cov_by = (
        covar_pop(*pair) for pair in ("aa", "ab", "bb", "ay", "by")
    )
    determinant = when(is_non_collinear("a", "b"), var_a * var_b - cov_ab * cov_ab)
    slope_a = try_divide(var_b * cov_ay - cov_ab * cov_by, determinant)
    slope_b = try_divide(var_a * cov_by - cov_ab * cov_ay, determinant)
    agg_exprs = alias_columns(
        row_count=count("*"),
        intercept=avg("y") - slope_a * avg("a") - slope_b * avg("b"),
        coef_change_1=slope_a,
        coef_change_3=slope_b,
    )
    coefficients_df = materialize(
        regression_df.groupBy("symbol")
        .agg(*agg_exprs)
        .where(col("row_count") >= min_rows),
        "fits",
    )

    residual = expr("y - intercept - coef_change_1 * a - coef_change_3 * b")
    return (
        regression_df.join(coefficients_df, "symbol")
        .groupBy(coefficients_df.columns)
        .agg(sqrt(avg(residual**2)).alias("rmse"))
    )


def _build_direction_features() -> dict[str, Column]:
    """Build features that compare the price with its recent history, scaled to [-1, 1] with tanh.

    Each difference is normalized two ways: by `TYPICAL_MOVE` and by the symbol's current volatility.
    """
    reference_cols = (
        "price_lag_1",
        "price_lag_3",
        "price_lag_5",
        "rolling_avg_5",
        "rolling_avg_10",
    )
    price = col("price")
    volatility = col("volatility_5")
    ratios = {"unrest": (volatility, price * TYPICAL_MOVE)}
    for name in reference_cols:
        ratios[f"moves_above_{name}"] = (price - col(name), col(name) * TYPICAL_MOVE)
        ratios[f"deviations_above_{name}"] = (price - col(name), volatility)
    return {
        name: coalesce(tanh(try_divide(*ratio)), lit(0.0))
        for name, ratio in ratios.items()
    }


def predict_up_probabilities(examples_df: DataFrame) -> DataFrame:
    """Predict price increase probabilities for the last day, using a logistic regression trained on earlier days."""
    feature_exprs = _build_direction_features() | {"side_numeric": col("side_numeric")}
    projected_df = examples_df.select(
        "trade_id",
        "symbol",
        "ts",
        *alias_columns(**feature_exprs, went_up=col("label") > col("price")),
    )
    features_df = materialize(projected_df, "signals").withColumn(
        "outcome", col("went_up").cast("double")
    )
    train_df, test_df = split_off_last_day(features_df, "ts")
    if train_df.isEmpty():
        return create_small_dataframe(examples_df.sparkSession, _DIRECTIONS_SCHEMA)

    stages = [
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        LogisticRegression(labelCol="outcome", family="binomial", regParam=1e-3),
    ]
    predictions_df = Pipeline(stages=stages).fit(train_df).transform(test_df)
    return predictions_df.withColumn(
        "up_probability", vector_to_array("probability")[1]
    ).select(column_names(_DIRECTIONS_SCHEMA))


def predict_log_returns(examples_df: DataFrame) -> DataFrame:
    """Predict each day's log returns with a ridge regression trained on examples whose label predates that day.

    Days with fewer than `MIN_RETURN_TRAIN_ROWS` training rows are skipped. The predicted price is
    derived from the log return, so it is always positive.
    """
    spark = examples_df.sparkSession
    log_price = F.log("price")
    # Log distance to the median of the current and two lagged prices, so the model can fully correct a bad print.
    median_price = sort_array(array("price", "price_lag_1", "price_lag_3"))[1]
    outlier_correction = coalesce(F.log(median_price) - log_price, lit(0.0))
    feature_exprs = _build_direction_features() | {
        "side_numeric": col("side_numeric"),
        "misprint": outlier_correction,
    }
    derived_cols = alias_columns(
        test_day=utc_day("ts"),
        label_day=utc_day("label_ts"),
        log_return=F.log("label") - log_price,
    )
    valid_df = examples_df.where((col("price") > 0) & (col("label") > 0))
    features_df = materialize(
        valid_df.select(
            "trade_id",
            "symbol",
            "price",
            *derived_cols,
            *alias_columns(**feature_exprs),
        ),
        "returns",
    )
    features_df = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(features_df)

    def predict_day(day: str) -> DataFrame | None:
        train_df = features_df.where(col("label_day") < day)
        if train_df.count() < MIN_RETURN_TRAIN_ROWS:
            return None
        model = LinearRegression(
            labelCol="log_return", predictionCol="predicted_return", regParam=1e-4
        ).fit(train_df)
        predictions_df = model.transform(features_df.where(col("test_day") == day))
        forecasts_df = predictions_df.withColumn(
            "predicted_price", col("price") * exp("predicted_return")
        )
        return forecasts_df.select(column_names(_RETURN_FORECASTS_SCHEMA))

    days = [
        day
        for (day,) in features_df.select(col("test_day").cast("string"))
        .distinct()
        .collect()
    ]
    daily_forecasts = [
        df for df in side_by_side(spark, predict_day, days) if df is not None
    ]
    return reduce(
        DataFrame.union,
        daily_forecasts,
        create_small_dataframe(spark, _RETURN_FORECASTS_SCHEMA),
    )


def return_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute RMSE and MAE per test day for `predict_log_returns` output and for a no-change baseline."""
    metrics = {
        f"{prefix}{metric_fn.__name__}": metric_fn(prediction, "log_return")
        for prefix, prediction in (("", "predicted_return"), ("naive_", lit(0.0)))
        for metric_fn in (rmse, mae)
    }
    return forecasts_df.groupBy("test_day").agg(
        *alias_columns(test_rows=count("*"), **metrics)
    )


def forecast_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast log returns out of sample, and save daily error metrics for the model and a no-change baseline."""
    forecasts_df = predict_log_returns(
        build_training_set(read_table(spark, data_dir, "market_trades"))
    )
    metrics_table = SnapshotTable(
        spark,
        output_dir or new_scratch_path(spark, "return-errors"),
        RETURN_METRICS_SCHEMA,
    )
    metrics_table.replace(return_errors(forecasts_df))
    for row in sorted(metrics_table.read().collect()):
        log.info("errors of the return forecasts: %s", row.asDict())
    return forecasts_df


def symbol_return_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one small linear model per symbol that forecasts its return from its recent price changes."""
    return fit_linear_return_models(
        build_training_set(read_table(spark, data_dir, "market_trades"))
    )


def price_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for whether a symbol's price is higher five trades later, and score the held-out last day."""
    return predict_up_probabilities(
        build_training_set(read_table(spark, data_dir, "market_trades"))
    )
