"""Streaming liquidation jobs: high-turnover alerts and cross-venue propagation (echoes)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, explode, lit, window

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.markets import (
    LIQUIDATION_EXCHANGES,
    is_liquidation,
    venue_flag,
)
from marketfeed.functions.times import (
    MINUTE,
    SECOND,
    interval_start,
    micros_between,
    add_micros,
)
from marketfeed.operators.asof import AsOfJoin
from marketfeed.schemas import column_names
from marketfeed.sources.ledger import DeduplicatedTable
from marketfeed.sources.tables import read_table, stream_table
from marketfeed.sources.trades import EVENT_ORDER, listed, filter_valid_trades
from marketfeed.sources.versions import KeyedTable
from marketfeed.streaming.job import StreamJob
from marketfeed.streaming.revisions import SeenEvents, revising

ALERT_WINDOW_MINUTES = 5
ALERT_MIN_VENUES = 2
ALERT_TURNOVER_THRESHOLD = 100_000.0
MAX_ECHO_DELAY = 10 * SECOND

_ASSET_VENUE_TIME_SCHEMA = "asset string, exchange string, trade_time timestamp"
_LIQUIDATION_SCHEMA = f"event_id bigint, {_ASSET_VENUE_TIME_SCHEMA}"
_MINUTE_TOTALS_SCHEMA = "batch string, asset string, minute_start timestamp, liquidation_count bigint, venues int, turnover double"
_ALERTS_SCHEMA = "asset string, window_start timestamp, liquidation_count bigint, venue_count int, turnover double"
_ECHOES_SCHEMA = f"{_LIQUIDATION_SCHEMA}, echo_event_id bigint, echo_exchange string, delay_micros bigint"


def aggregate_minute_totals(liquidations: DataFrame) -> DataFrame:
    """Aggregate liquidations per asset and minute, with a `venue_flag` bitmask of the exchanges involved."""
    agg_exprs = alias_columns(
        liquidation_count=count("*"),
        venues=bit_or(venue_flag()),
        turnover=F.sum("turnover"),
    )
    return liquidations.groupBy(
        "asset", interval_start("trade_time", MINUTE).alias("minute_start")
    ).agg(*agg_exprs)


def detect_alert_windows(minute_totals: DataFrame) -> DataFrame:
    """Return the sliding windows (one-minute slide) in which an asset's minute totals meet both alert thresholds."""
    agg_exprs = alias_columns(
        liquidation_count=F.sum("liquidation_count"),
        venue_count=bit_count(bit_or("venues")),
        turnover=F.sum("turnover"),
    )
    windows = minute_totals.groupBy(
        "asset", window("minute_start", f"{ALERT_WINDOW_MINUTES} minutes", "1 minute")
    ).agg(*agg_exprs)
    alerts = windows.where(
        (col("venue_count") >= ALERT_MIN_VENUES)
        & (col("turnover") >= ALERT_TURNOVER_THRESHOLD)
    )
    return alerts.withColumn("window_start", col("window.start")).select(
        column_names(_ALERTS_SCHEMA)
    )


def with_echoes(liquidations: DataFrame) -> DataFrame:
    """Join each liquidation to its echo: the next one for the same asset on another venue within `MAX_ECHO_DELAY`."""
    # Replicate each liquidation per venue: it is the probe row for its own venue and a match candidate for the others.
    exploded = liquidations.withColumn(
        "venue", explode(lit(list(LIQUIDATION_EXCHANGES)))
    )
    forward_join = AsOfJoin(
        ["asset", "venue"],
        EVENT_ORDER,
        ["exchange"],
        forward=True,
        within=MAX_ECHO_DELAY - 1,
    )
    matched = forward_join.among(
        exploded, asks=col("venue") == col("exchange"), at=add_micros("trade_time", 1)
    )
    echo_cols = alias_columns(
        echo_event_id="match.event_id",
        echo_exchange="match.exchange",
        delay_micros=micros_between("trade_time", "match.trade_time"),
    )
    return matched.select(*column_names(_LIQUIDATION_SCHEMA), *echo_cols)


class _LiquidationJob(StreamJob):
    """Base class for jobs that process valid liquidation events for listed instruments."""

    def __init__(self, spark: SparkSession, instruments: DataFrame, folder: str | None):
        super().__init__(spark, folder)
        self.instruments = instruments

    def prepare(self, df: DataFrame) -> DataFrame:
        liquidations = filter_valid_trades(
            listed(df.where(is_liquidation()), self.instruments)
        )
        return liquidations.select(
            *column_names(_LIQUIDATION_SCHEMA), "turnover", "received_at"
        )


class LiquidationAlerts(_LiquidationJob):
    """Maintains one alert per asset and qualifying window. Window totals only grow, so alerts are never retracted."""

    name = "liquidation-alerts"

    def __init__(
        self, spark: SparkSession, instruments: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, instruments, folder)
        self.seen = SeenEvents(
            spark,
            f"{self.folder}/events",
            f"{_ASSET_VENUE_TIME_SCHEMA}, turnover double",
        )
        totals_key = ["asset", "minute_start", "batch"]
        self.minutes = DeduplicatedTable(
            spark,
            f"{self.folder}/minutes",
            _MINUTE_TOTALS_SCHEMA,
            totals_key,
            "minute_start",
        )
        self.alerts = KeyedTable(
            spark, f"{self.folder}/alerts", _ALERTS_SCHEMA, ["asset", "window_start"]
        )

    def write(self, batch: DataFrame, batch_label: str) -> None:
        overlap_minutes = ALERT_WINDOW_MINUTES - 1
        totals = aggregate_minute_totals(
            self.seen.admit(batch, batch_label)
        ).withColumn("batch", lit(batch_label))
        with revising(self.minutes, totals, ["asset"], MINUTE) as affected:
            windows = detect_alert_windows(affected.context(overlap_minutes))
            self.alerts.upsert(
                affected.leading_up(windows, "window_start", overlap_minutes),
                batch_label,
            )

    def read(self) -> DataFrame:
        return self.alerts.read()


class LiquidationEchoes(_LiquidationJob):
    """Matches each liquidation to its echo. Late events are matched too, and may become the echo of earlier events."""

    name = "liquidation-echoes"

    def __init__(
        self, spark: SparkSession, instruments: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, instruments, folder)
        self.events = DeduplicatedTable(
            spark,
            f"{self.folder}/events",
            _LIQUIDATION_SCHEMA,
            ["event_id"],
            "trade_time",
            repeats=True,
        )
        self.echoes = KeyedTable(
            spark,
            f"{self.folder}/echoes",
            _ECHOES_SCHEMA,
            ["asset", "trade_time", "event_id"],
        )

    def write(self, batch: DataFrame, batch_label: str) -> None:
        with revising(self.events, batch, ["asset"], MAX_ECHO_DELAY) as affected:
            echoes = with_echoes(affected.context(reach=1))
            self.echoes.upsert(
                affected.leading_up(echoes, "trade_time", reach=1), batch_label
            )

    def read(self) -> DataFrame:
        return self.echoes.read()


def stream_liquidation_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when an asset has high liquidation turnover across multiple venues within five minutes."""
    job = LiquidationAlerts(
        spark, read_table(spark, data_dir, "instruments"), output_dir
    )
    return job.catch_up(stream_table(spark, data_dir, "trade_events"))


def stream_liquidation_echoes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each streamed liquidation to the next one for the same asset on another venue, to track contagion."""
    job = LiquidationEchoes(
        spark, read_table(spark, data_dir, "instruments"), output_dir
    )
    return job.catch_up(stream_table(spark, data_dir, "trade_events"))
