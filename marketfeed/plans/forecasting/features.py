"""The price model's 13 features, for historical trades and live records.

Both paths share `build_rolling_features` to prevent training-serving skew.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    lead,
    stddev,
    try_divide,
    when,
)

from marketfeed.functions.columns import with_columns_no_pushdown
from marketfeed.functions.markets import notional_value, side_sign
from marketfeed.functions.numbers import all_finite
from marketfeed.functions.times import (
    SECOND,
    interval_start,
    live_model_time,
    model_time,
)
from marketfeed.operators.series import Series
from marketfeed.plans.ingestion.records import decode_records
from marketfeed.plans.store.quality import clean_trades, is_clean
from marketfeed.sources.scratch import materialize
from marketfeed.sources.tables import read_table

log = logging.getLogger(__name__)

ROLLING_FEATURES = (
    "price_lag_1",
    "price_lag_3",
    "price_lag_5",
    "price_change_1",
    "price_change_3",
    "rolling_avg_5",
    "rolling_avg_10",
    "rolling_vol_5",
    "volatility_5",
    "side_numeric",
)
FEATURES = ("price", "quantity", "notional_value", *ROLLING_FEATURES)

# Minimum required history, maximum lookback and label horizon, all measured in trades.
WARM_UP_ROWS = 5
LOOKBACK_ROWS = 10
LABEL_HORIZON_ROWS = 5

# Live features use only records of the same symbol produced in the same tumbling window of this length.
SCORING_INTERVAL = 30 * SECOND


def build_rolling_features(window_spec: WindowSpec) -> dict[str, Column]:
    """Build `ROLLING_FEATURES` over a symbol's trades. A name's numeric suffix is the number of preceding trades."""
    price_lags = {
        offset: lag("price", offset).over(window_spec)
        for offset in (1, 3, WARM_UP_ROWS)
    }
    frames = {
        offset: window_spec.rowsBetween(-offset, 0)
        for offset in (WARM_UP_ROWS, LOOKBACK_ROWS)
    }
    return {
        **{f"price_lag_{offset}": price for offset, price in price_lags.items()},
        **{
            f"price_change_{offset}": try_divide(
                col("price") - price_lags[offset], price_lags[offset]
            )
            for offset in (1, 3)
        },
        **{
            f"rolling_avg_{offset}": avg("price").over(frame)
            for offset, frame in frames.items()
        },
        "rolling_vol_5": F.sum("quantity").over(frames[WARM_UP_ROWS]),
        "volatility_5": stddev("price").over(frames[WARM_UP_ROWS]),
        "side_numeric": side_sign(),
    }


def build_historical_features(trades_df: DataFrame) -> DataFrame:
    """Build features for stored trades, keeping rows where all are finite. Add `label` and `label_ts` where available."""
    timestamped_df = with_columns_no_pushdown(
        clean_trades(trades_df), ts=model_time("time_text")
    ).where(col("ts").isNotNull())

    def build_features_and_label(window_spec: WindowSpec) -> dict[str, Column]:
        label_cols = {
            "label": lead("price", LABEL_HORIZON_ROWS).over(window_spec),
            "label_ts": lead("ts", LABEL_HORIZON_ROWS).over(window_spec),
        }
        return build_rolling_features(window_spec) | label_cols

    series = Series.of(
        timestamped_df,
        ["symbol"],
        ["ts", "trade_id"],
        before=LOOKBACK_ROWS,
        after=LABEL_HORIZON_ROWS,
    )
    valid_df = series.sliding(build_features_and_label).rows.where(
        all_finite(*FEATURES)
    )
    return valid_df.select("trade_id", "symbol", "ts", *FEATURES, "label", "label_ts")


def labelled(features_df: DataFrame) -> DataFrame:
    return features_df.where(all_finite("label"))


def build_training_set(trades_df: DataFrame) -> DataFrame:
    """Return the rows of `build_historical_features` that have a finite label."""
    return labelled(build_historical_features(trades_df))


def materialize_features(features_df: DataFrame) -> DataFrame:
    """Materialize features and labels without Parquet dictionary encoding, which costs more time than it saves here."""
    return materialize(features_df, "examples", plain=[*FEATURES, "label"])


def count_trades(trades_df: DataFrame) -> int:
    """Return the total row count and, in the same pass, log how many clean trades have unparseable timestamps."""
    is_dropped = when(model_time("time_text").isNull(), is_clean(trades_df))
    total_count, dropped_count = trades_df.agg(count("*"), count_if(is_dropped)).first()
    log.log(
        logging.WARNING if dropped_count else logging.INFO,
        "%d trades left out for unreadable times",
        dropped_count,
    )
    return total_count


def build_live_features(
    decoded_df: DataFrame, tiebreak_cols: Sequence[str] = ()
) -> DataFrame:
    """Build features for decoded feed records with at least `WARM_UP_ROWS` preceding records in their interval.

    Records with a missing timestamp or amount still occupy a row in the window. `is_scorable` flags
    records that have a timestamp and all-finite features. Timestamp ties are broken by `tiebreak_cols`,
    then by feed partition and offset.
    """
    derived_cols = {
        "batch_start": interval_start("produced_at", SCORING_INTERVAL),
        "ts": live_model_time("time_text"),
        "notional_value": notional_value(),
    }
    records_df = decoded_df.where(col("symbol").isNotNull()).withColumns(derived_cols)
    order_cols = ["ts", "time_text", *tiebreak_cols, "feed_partition", "feed_offset"]
    series = Series.of(
        records_df, ["symbol", "batch_start"], order_cols, before=LOOKBACK_ROWS
    ).sliding(
        lambda window_spec: build_rolling_features(window_spec)
        | {"_far_back": lag("feed_offset", WARM_UP_ROWS).over(window_spec)}
    )
    warmed_up_df = series.rows.where(col("_far_back").isNotNull()).drop("_far_back")
    return warmed_up_df.withColumn(
        "is_scorable", col("ts").isNotNull() & all_finite(*FEATURES)
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set: per-symbol lags, changes, rolling statistics and the price five trades ahead."""
    trades_df = read_table(spark, data_dir, "market_trades")
    count_trades(trades_df)
    return build_training_set(trades_df).drop("label_ts")


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's features for feed records, treating each 30-second batch independently."""
    scorable_df = build_live_features(
        decode_records(read_table(spark, data_dir, "trade_feed"))
    ).where("is_scorable")
    return scorable_df.select(
        "feed_partition",
        "feed_offset",
        "batch_start",
        "symbol",
        "exchange",
        "time_text",
        "ts",
        *FEATURES,
    )
