"""Compute the model's rolling features on the live stream, preserving history across micro-batches."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.times import utc_day
from marketfeed.operators.keyed import top_per_key
from marketfeed.operators.series import Series
from marketfeed.plans.forecasting.features import (
    LOOKBACK_ROWS,
    ROLLING_FEATURES,
    build_rolling_features,
)
from marketfeed.schemas import column_names
from marketfeed.sources.scratch import materialize
from marketfeed.sources.tables import stream_table
from marketfeed.sources.trades import filter_valid_trades
from marketfeed.sources.versions import KeyedTable, SnapshotTable
from marketfeed.streaming.job import StreamJob
from marketfeed.streaming.revisions import SeenEvents

ARRIVAL_ORDER = ("received_at", "event_id")

_FILL_SCHEMA = "symbol string, price double, quantity double"
_FEATURES_SCHEMA = ", ".join(
    ["event_id bigint", _FILL_SCHEMA, *[f"{name} double" for name in ROLLING_FEATURES]]
)


class ContinuousFeatures(StreamJob):
    """Computes rolling features for each event, partitioned by symbol and ordered by arrival.

    An in-order batch needs only the state in `tails`: the latest few events of each symbol, plus
    its first. If a batch contains out-of-order events, the surrounding events are loaded from nearby
    day partitions, and the features of the events that follow them are recomputed.
    """

    name = "continuous-features"

    def __init__(self, spark: SparkSession, job_dir: str | None = None):
        super().__init__(spark, job_dir)
        self.seen = SeenEvents(
            spark, f"{self.folder}/events", f"{_FILL_SCHEMA}, side string"
        )
        self.tails = SnapshotTable(
            spark, f"{self.folder}/tails", self.seen.ledger.schema
        )
        self.features = KeyedTable(
            spark, f"{self.folder}/features", _FEATURES_SCHEMA, ["symbol", "event_id"]
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return filter_valid_trades(rows).select(
            *ARRIVAL_ORDER, *column_names(_FILL_SCHEMA), "side"
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        new_df = self.seen.admit(batch_df, label)
        self.features.upsert(
            _compute_affected_features(
                new_df.unionByName(self._neighbours(new_df, label)), label
            ),
            label,
        )
        combined_df = new_df.unionByName(self.tails.read())
        self.tails.replace(
            _get_latest_events(combined_df)
            .unionByName(_get_earliest_events(combined_df, 1))
            .distinct(),
            label,
        )

    def read(self) -> DataFrame:
        return self.features.read()

    def _neighbours(self, new_df: DataFrame, label: str) -> DataFrame:
        """Return a superset of the events from earlier batches within `LOOKBACK_ROWS` rows of a new event."""
        tails_df = self.tails.read()
        if not self.tails.latest():
            return tails_df
        sort_key = struct(*ARRIVAL_ORDER)
        batch_bounds_df = new_df.groupBy("symbol").agg(
            *alias_columns(first=F.min(sort_key), last=F.max(sort_key))
        )
        history_bounds_df = tails_df.groupBy("symbol").agg(
            *alias_columns(first_day=utc_day(F.min("received_at")), end=F.max(sort_key))
        )
        late_symbols_df = materialize(
            batch_bounds_df.join(history_bounds_df, "symbol").where(
                col("first") < col("end")
            ),
            "overtaken",
        )
        if late_symbols_df.isEmpty():
            return tails_df

        history_df = self._reaching_back(late_symbols_df, label)
        preceding_df = _get_latest_events(history_df.where(sort_key < col("first")))
        overlapping_df = history_df.where(sort_key.between(col("first"), col("last")))
        following_df = _get_earliest_events(
            history_df.where(sort_key > col("last")), LOOKBACK_ROWS
        )
        context_df = (
            preceding_df.unionByName(overlapping_df)
            .unionByName(following_df)
            .select(tails_df.columns)
        )
        return materialize(
            tails_df.join(late_symbols_df, "symbol", "left_anti").unionByName(
                context_df
            ),
            "neighbours",
        )

    def _reaching_back(self, late_symbols_df: DataFrame, label: str) -> DataFrame:
        """Load history for symbols with late events, going back at least `LOOKBACK_ROWS` rows before `first` if available."""
        all_days = self.seen.ledger.days()
        (start_day,) = late_symbols_df.agg(
            utc_day(F.min("first.received_at")).cast("string")
        ).first()
        scan_days = [day for day in all_days if day >= start_day]
        while True:
            history_df = (
                self.seen.ledger.read(scan_days)
                .where(col("batch") != label)
                .join(late_symbols_df, "symbol")
            )
            lookback_counts_df = (
                history_df.where(struct(*ARRIVAL_ORDER) < col("first"))
                .groupBy("symbol")
                .count()
            )
            incomplete_df = late_symbols_df.join(
                lookback_counts_df.where(col("count") >= LOOKBACK_ROWS),
                "symbol",
                "left_anti",
            )
            if (
                scan_days == all_days
                or incomplete_df.where(col("first_day") < scan_days[0]).isEmpty()
            ):
                return history_df
            scan_days = all_days[-2 * len(scan_days) :]


def _get_earliest_events(events_df: DataFrame, limit: int) -> DataFrame:
    return top_per_key(events_df, ["symbol"], ARRIVAL_ORDER, limit, "_rank").drop(
        "_rank"
    )


def _get_latest_events(events_df: DataFrame) -> DataFrame:
    return top_per_key(
        events_df, ["symbol"], list(map(desc, ARRIVAL_ORDER)), LOOKBACK_ROWS, "_rank"
    ).drop("_rank")


def _compute_affected_features(events_df: DataFrame, label: str) -> DataFrame:
    """Compute features for the events whose lookback window includes an event from this batch."""

    def build_feature_columns(window: WindowSpec) -> dict[str, Column]:
        is_changed = F.max(col("batch") == label).over(
            window.rowsBetween(-LOOKBACK_ROWS, 0)
        )
        return build_rolling_features(window) | {"is_changed": is_changed}

    features_df = (
        Series.of(events_df, ["symbol"], ARRIVAL_ORDER, before=LOOKBACK_ROWS)
        .sliding(build_feature_columns)
        .rows
    )
    return features_df.where(col("is_changed") & col("price_lag_5").isNotNull())


def stream_continuous_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the rolling features on the live stream without dropping rows at batch boundaries."""
    return ContinuousFeatures(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "trade_events")
    )
