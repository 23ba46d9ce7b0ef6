"""Schemas, keys and derived columns for the two streaming sink tables: trades and forecasts."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from marketfeed.functions.markets import (
    KEY_SEPARATOR,
    key_date,
    notional_value,
    partition_key,
    trade_key,
)
from marketfeed.functions.times import stored_time
from marketfeed.schemas import column_names
from marketfeed.sources.ledger import DeduplicatedTable
from marketfeed.sources.versions import KeyedTable

STORED_TRADES_SCHEMA = (
    "feed_partition int, feed_offset bigint, trade_partition string, trade_id string, exchange string, "
    "symbol string, side string, price double, quantity double, notional_value double, time_text string, "
    "produced_at timestamp"
)
TRADE_KEY = ("trade_partition", "trade_id")

LIVE_FORECASTS_SCHEMA = (
    "feed_partition int, feed_offset bigint, symbol string, exchange string, time_text string, current_price double, "
    "predicted_price double, predicted_in_minutes int, predicted_at timestamp, model_version int"
)


def as_stored_trades(decoded: DataFrame) -> DataFrame:
    """Convert decoded feed records to the trades table schema.

    Each trade ID ends with the record's feed partition and offset, so a replayed record gets the
    same ID while identical trades at different feed positions remain distinct.
    """
    feed_position = concat_ws("-", "feed_partition", "feed_offset")
    derived_columns = {
        "notional_value": notional_value(),
        "trade_partition": partition_key("symbol", "time_text"),
        "trade_id": trade_key("time_text", "exchange", feed_position),
    }
    normalized = decoded.withColumn("time_text", stored_time("time_text"))
    return normalized.withColumns(derived_columns).select(
        column_names(STORED_TRADES_SCHEMA)
    )


@dataclass(frozen=True)
class TradesTable(DeduplicatedTable):
    """Sink table for the trade feed, partitioned by the date in each trade's lookup key."""

    schema: str = STORED_TRADES_SCHEMA
    keys: Sequence[str] = TRADE_KEY
    time: str = "produced_at"

    def day(self) -> Column:
        """Return the partition date, or null if invalid, so malformed timestamps don't create extra partitions."""
        date = key_date("trade_partition")
        return when(date.try_cast("date").cast("string") == date, date.try_cast("date"))

    def under_date(self, date: str) -> DataFrame:
        """Read the only partition that can contain keys ending in `date`."""
        day = date.rpartition(KEY_SEPARATOR)[2]
        return self.read([day] if day in self.days() or _is_date(day) else [None])


@dataclass(frozen=True)
class PredictionsTable(KeyedTable):
    """One forecast per scored feed record. A null predicted price acts as a tombstone for that forecast."""

    schema: str = LIVE_FORECASTS_SCHEMA
    # Partition and offset are already unique. Including the symbol lets symbol filters be pushed down to the scan.
    keys: Sequence[str] = ("symbol", "feed_partition", "feed_offset")
    buckets: int = 16

    def read(self, first_key: str | None = None) -> DataFrame:
        return super().read(first_key).where(col("predicted_price").isNotNull())


def _is_date(text: str) -> bool:
    try:
        return datetime.date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False
