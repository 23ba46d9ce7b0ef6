"""Streaming jobs that maintain the dashboard tables: ticker, minute candles and daily summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, min_by, when

from marketfeed.functions.times import MINUTE, interval_start
from marketfeed.operators.keyed import top_per_key
from marketfeed.plans.ingestion.records import decode_records
from marketfeed.plans.markets.prices import build_partial_candles, candles
from marketfeed.plans.store.layout import as_stored_trades
from marketfeed.plans.store.summary import DAILY_SUMMARY_SCHEMA, build_daily_summary
from marketfeed.schemas import column_names
from marketfeed.sources.ledger import DeduplicatedTable
from marketfeed.sources.tables import stream_table
from marketfeed.sources.trades import EVENT_ORDER, filter_valid_trades
from marketfeed.sources.versions import KeyedTable, SnapshotTable
from marketfeed.streaming.job import StreamJob
from marketfeed.streaming.revisions import SeenEvents, revising

MARKET_KEY = ("exchange", "symbol")

_QUOTES_SCHEMA = "exchange string, symbol string, event_id bigint, trade_time timestamp, price double"
_FILL_SCHEMA = "exchange string, symbol string, trade_time timestamp, price double, quantity double, turnover double"
_ORDERED_PRICE_TYPE = "struct<trade_time: timestamp, event_id: bigint, price: double>"
_PARTIAL_CANDLES_SCHEMA = (
    f"batch string, exchange string, symbol string, minute_start timestamp, first {_ORDERED_PRICE_TYPE}, "
    f"last {_ORDERED_PRICE_TYPE}, high_price double, low_price double, volume double, turnover double, trade_count bigint"
)
_CANDLES_SCHEMA = (
    "exchange string, symbol string, minute_start timestamp, open_price double, high_price double, "
    "low_price double, close_price double, volume double, vwap double, trade_count bigint"
)


class Ticker(StreamJob):
    """Maintains the latest and previous price per venue and symbol.

    The table holds only those two events per market. Merging a batch into it is idempotent
    and independent of batch order.
    """

    name = "ticker"

    def __init__(self, spark: SparkSession, job_dir: str | None = None):
        super().__init__(spark, job_dir)
        self.quotes = SnapshotTable(
            spark, f"{self.folder}/quotes", f"{_QUOTES_SCHEMA}, recency int"
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return filter_valid_trades(rows).select(column_names(_QUOTES_SCHEMA))

    def write(self, batch_df: DataFrame, label: str) -> None:
        combined_df = batch_df.unionByName(
            self.quotes.read().drop("recency")
        ).distinct()
        self.quotes.replace(
            top_per_key(
                combined_df, MARKET_KEY, list(map(desc, EVENT_ORDER)), 2, "recency"
            ),
            label,
        )

    def read(self) -> DataFrame:
        latest_columns = [
            min_by(name, "recency").alias(name)
            for name in ("event_id", "trade_time", "price")
        ]
        previous_price = F.max(when(col("recency") == 2, col("price"))).alias(
            "previous_price"
        )
        return (
            self.quotes.read().groupBy(*MARKET_KEY).agg(*latest_columns, previous_price)
        )


class LiveCandles(StreamJob):
    """Maintains one-minute candles per venue and symbol. Late events update their candle, with no lateness limit.

    Each batch stores a partial aggregate for every candle it affects, and these are merged into full candles.
    """

    name = "live-candles"

    def __init__(self, spark: SparkSession, job_dir: str | None = None):
        super().__init__(spark, job_dir)
        keys = [*MARKET_KEY, "minute_start"]
        self.seen = SeenEvents(spark, f"{self.folder}/events", _FILL_SCHEMA)
        self.parts = DeduplicatedTable(
            spark,
            f"{self.folder}/parts",
            _PARTIAL_CANDLES_SCHEMA,
            [*keys, "batch"],
            "minute_start",
        )
        self.candles = KeyedTable(
            spark, f"{self.folder}/candles", _CANDLES_SCHEMA, keys
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return filter_valid_trades(rows).drop("side", "time_text")

    def write(self, batch_df: DataFrame, label: str) -> None:
        new_df = self.seen.admit(batch_df, label).withColumn(
            "minute_start", interval_start("trade_time", MINUTE)
        )
        with revising(
            self.parts,
            build_partial_candles(new_df, self.parts.keys, EVENT_ORDER),
            MARKET_KEY,
            MINUTE,
        ) as revision:
            self.candles.upsert(candles(revision.context(), self.candles.keys), label)

    def read(self) -> DataFrame:
        return self.candles.read()


class LiveSummary(StreamJob):
    """Incrementally updates the daily summary per symbol from the feed, without reading stored trades.

    Spark's state store holds the unrounded totals, one small row per symbol and day. There is no
    watermark, so a late record still updates the day it belongs to.
    """

    name = "live-summary"
    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str | None = None):
        super().__init__(spark, job_dir)
        self.summary = KeyedTable(
            spark,
            f"{self.folder}/summary",
            DAILY_SUMMARY_SCHEMA,
            ["symbol", "trade_date"],
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return build_daily_summary(as_stored_trades(decode_records(rows)))

    def write(self, batch_df: DataFrame, label: str) -> None:
        # Omit the label: a replayed batch must run again to restore the state store, and it writes the same totals.
        self.summary.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.summary.read()


def stream_latest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the ticker: the latest price of each symbol on each venue."""
    return Ticker(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "trade_events")
    )


def stream_minute_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain live one-minute candles per venue and symbol, updating them when late events arrive."""
    return LiveCandles(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "trade_events")
    )


def stream_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the daily summary per symbol up to date from the feed."""
    return LiveSummary(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "trade_feed")
    )
