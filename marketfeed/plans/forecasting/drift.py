"""Feature drift detection between the live feed and the price model's training data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    log,
    signum,
    try_divide,
)

from marketfeed.functions.columns import alias_columns
from marketfeed.plans.forecasting.features import (
    FEATURES,
    scoring_features,
    build_training_set,
)
from marketfeed.sources.tables import read_table

# Row count substituted for a bin that is empty in one dataset, which keeps the stability index finite.
EMPTY_BIN_PSEUDOCOUNT = 0.5


def compute_drift_metrics(training_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compare the live and training distributions of each feature.

    `moved_share` is the total variation distance: the fraction of live rows that would have to
    change bins for the distributions to match. `stability_index` is the population stability index
    (PSI), where 0.25 is the conventional warning threshold. Both are null if either dataset is empty.

    Values are binned by sign and natural logarithm. These fixed bins suit both prices and returns,
    need no extra pass over the data, and number a few thousand at most.
    """
    combined_df = training_df.select(*FEATURES, lit(False).alias("is_live")).union(
        live_df.select(*FEATURES, lit(True))
    )
    unpivoted_df = combined_df.unpivot("is_live", list(FEATURES), "feature", "value")
    count_exprs = alias_columns(
        training=count_if(~col("is_live")), live=count_if("is_live")
    )
    bin_counts_df = unpivoted_df.groupBy(
        "feature", signum("value"), floor(log(F.abs("value")))
    ).agg(*count_exprs)

    def bin_share(count_col: str, min_count: float = 0.0) -> Column:
        return try_divide(
            greatest(count_col, lit(min_count)),
            F.sum(count_col).over(Window.partitionBy("feature")),
        )

    actual = bin_share("live", EMPTY_BIN_PSEUDOCOUNT)
    expected = bin_share("training", EMPTY_BIN_PSEUDOCOUNT)
    terms = {
        "gap": F.abs(bin_share("live") - bin_share("training")),
        "surprise": (actual - expected) * log(actual / expected),
    }
    agg_exprs = alias_columns(
        training_rows=F.sum("training"),
        live_rows=F.sum("live"),
        moved_share=F.sum("gap") / 2,
        stability_index=F.sum("surprise"),
    )
    return bin_counts_df.withColumns(terms).groupBy("feature").agg(*agg_exprs)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training set and the scored feed."""
    return compute_drift_metrics(
        build_training_set(read_table(spark, data_dir, "market_trades")),
        scoring_features(spark, data_dir),
    )
