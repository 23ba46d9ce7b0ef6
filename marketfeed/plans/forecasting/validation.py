"""Validation and hyperparameter tuning of the price model on held-out days.

A random split would leak data and inflate the scores, since neighbouring rows share most of their prices.
"""

import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.times import utc_day
from marketfeed.plans.forecasting.features import (
    materialize_features,
    build_training_set,
)
from marketfeed.plans.forecasting.model import (
    DEFAULT_SETTINGS,
    ModelRegistry,
    ModelSettings,
    fit_price_model,
    mae,
    predictions,
    price_model_fitter,
    rmse,
    side_by_side,
)
from marketfeed.sources.scratch import new_scratch_path, create_small_dataframe
from marketfeed.sources.tables import read_table

MIN_TRAIN_ROWS = 100
DEPTHS = (3, 5)
STEP_SIZES = (0.1, 0.3)

_WALK_FORWARD_REPORT_SCHEMA = (
    "test_day date, train_rows bigint, test_rows bigint, "
    "rmse double, mae double, naive_rmse double, baseline_mae double"
)
_TUNING_REPORT_SCHEMA = (
    "max_depth int, step_size double, train_rows bigint, validation_rows bigint, "
    "rmse double, mae double, baseline_mae double, is_best boolean"
)


def materialize_training_set(trades_df: DataFrame) -> DataFrame:
    """Build and materialize the training set so that it isn't recomputed on every training pass."""
    return materialize_features(build_training_set(trades_df))


def split_off_last_day(
    examples_df: DataFrame, time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split the examples into (train, holdout), holding out the last day that has data."""
    (last_day,) = examples_df.agg(utc_day(F.max(time_col)).cast("string")).first()
    is_train = utc_day(time_col) < lit(last_day)
    return examples_df.where(is_train), examples_df.where(~is_train)


def _evaluate_predictions(
    train_rows: int, mean_label: float, predictions_df: DataFrame
) -> dict:
    """Compute holdout error metrics for a model and for the no-change and mean-label baselines."""
    agg_exprs = alias_columns(
        test_rows=count("*"),
        rmse=rmse("prediction"),
        mae=mae("prediction"),
        naive_rmse=rmse("price"),
        baseline_mae=mae(lit(mean_label)),
    )
    return {"train_rows": train_rows, **predictions_df.agg(*agg_exprs).first().asDict()}


def run_walk_forward(
    examples_df: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate each day with a model trained on the examples whose label was known before that day began."""
    grouped_by_day = examples_df.groupBy(
        alias_columns(day=utc_day("ts"), label_day=utc_day("label_ts"))
    )
    daily_totals = (
        grouped_by_day.agg(*alias_columns(rows=count("*"), labels=F.sum("label")))
        .sort("label_day", "day")
        .collect()
    )

    def evaluate_day(day: datetime.date) -> dict | None:
        train_totals = [
            row for row in daily_totals if row.label_day and row.label_day < day
        ]
        if (train_rows := sum(row.rows for row in train_totals)) < MIN_TRAIN_ROWS:
            return None
        mean_label = sum(row.labels for row in train_totals) / train_rows
        train_df = examples_df.where(utc_day("label_ts") < day.isoformat())
        predictions_df = predictions(
            fit_price_model(train_df, settings),
            examples_df.where(utc_day("ts") == day.isoformat()),
        )
        return {
            "test_day": day,
            **_evaluate_predictions(train_rows, mean_label, predictions_df),
        }

    report_rows = side_by_side(
        examples_df.sparkSession,
        evaluate_day,
        sorted({row.day for row in daily_totals}),
    )
    return create_small_dataframe(
        examples_df.sparkSession, _WALK_FORWARD_REPORT_SCHEMA, filter(None, report_rows)
    )


def tune_hyperparameters(
    examples_df: DataFrame,
    registry: ModelRegistry,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Grid search `DEPTHS` and `STEP_SIZES`, validating on the last day, and register the model with the lowest RMSE."""
    spark = examples_df.sparkSession
    train_df, validation_df = split_off_last_day(examples_df, "ts")
    if train_df.isEmpty():
        return create_small_dataframe(spark, _TUNING_REPORT_SCHEMA)

    param_grid = [
        {"max_depth": depth, "step_size": step}
        for depth, step in product(DEPTHS, STEP_SIZES)
    ]
    with price_model_fitter(train_df, settings) as fit:
        models = side_by_side(spark, lambda params: fit(**params), param_grid)
    train_rows, mean_label = train_df.agg(count("*"), avg("label")).first()
    results = side_by_side(
        spark,
        lambda model: _evaluate_predictions(
            train_rows, mean_label, predictions(model, validation_df)
        ),
        models,
    )
    # Ties go to the first grid entry, which is the simpler model. A saved model includes its hyperparameters.
    best_index = min(range(len(param_grid)), key=lambda index: results[index]["rmse"])
    registry.save(models[best_index], results[best_index])
    report_rows = [
        {
            **params,
            **result,
            "validation_rows": result["test_rows"],
            "is_best": index == best_index,
        }
        for index, (params, result) in enumerate(zip(param_grid, results))
    ]
    return create_small_dataframe(spark, _TUNING_REPORT_SCHEMA, report_rows)


def walk_forward_validation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run walk-forward validation of the price model and compare it with a no-change baseline."""
    return run_walk_forward(
        materialize_training_set(read_table(spark, data_dir, "market_trades")), settings
    )


def tune_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune the price model's depth and step size on the held-out last day, and save the best model."""
    examples_df = materialize_training_set(read_table(spark, data_dir, "market_trades"))
    return tune_hyperparameters(
        examples_df,
        ModelRegistry(spark, output_dir or new_scratch_path(spark, "models")),
        settings,
    )
