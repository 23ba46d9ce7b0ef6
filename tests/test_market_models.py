"""Test models other than the price model against NumPy references and by their performance on holdout data."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketfeed.plans.forecasting.drift import compute_drift_metrics
from marketfeed.plans.forecasting.features import training_features


def test_drift_is_detected_only_in_shifted_feature(spark, odd_market):
    features_df = training_features(spark, odd_market)
    metrics = compute_drift_metrics(
        features_df, features_df.withColumn("quantity", col("quantity") * 1000)
    ).collect()
    assert [row.feature for row in metrics if row.moved_share] == ["quantity"]
    assert [row.feature for row in metrics if row.stability_index > 0.25] == [
        "quantity"
    ]
