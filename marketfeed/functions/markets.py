"""Constants and column expressions for exchanges, trade sides, notional values and storage keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    left,
    length,
    lit,
    replace,
    substring_index,
    when,
)

from marketfeed.functions.columns import ColumnOrName, as_column
from marketfeed.functions.times import extract_date_string

# Exchange names as they appear in trade events, grouped by the type of fills in their feed.
LIQUIDATION_EXCHANGES = ("Binance", "bybit", "okx")
SPOT_EXCHANGES = ("kraken", "coinbase")
EXCHANGES = (*LIQUIDATION_EXCHANGES, *SPOT_EXCHANGES)

KEY_SEPARATOR = "#"


def is_liquidation() -> Column:
    return col("exchange").isin(*LIQUIDATION_EXCHANGES)


def is_spot() -> Column:
    return col("exchange").isin(*SPOT_EXCHANGES)


def normalized_side(side: ColumnOrName = "side") -> Column:
    """Normalize a side to 'buy' or 'sell', ignoring case and surrounding spaces. Other values return null."""
    side = as_column(side)
    return when(side.rlike(r"(?i)^ *buy *\z"), "buy").when(
        side.rlike(r"(?i)^ *sell *\z"), "sell"
    )


def side_sign(side: ColumnOrName = "side") -> Column:
    """Return 1 for 'buy', -1 for 'sell', else 0. Matching is exact; apply `normalized_side` first for raw values."""
    side = as_column(side)
    return when(side == "buy", 1.0).when(side == "sell", -1.0).otherwise(0.0)


def normalize_symbol(symbol: ColumnOrName) -> Column:
    """Convert a pair such as 'BTC/USD' to the trade event format, 'BTC-USD'."""
    return replace(symbol, lit("/"), lit("-"))


def notional_value(
    price: ColumnOrName = "price", quantity: ColumnOrName = "quantity"
) -> Column:
    """Return price times quantity, rounded to two decimal places with ties away from zero."""
    return F.round(as_column(price) * as_column(quantity), 2)


def partition_key(symbol: ColumnOrName, stored_time: ColumnOrName) -> Column:
    """Build the partition key for looking up trades by symbol and date, such as 'BTC-USD#2026-03-03'."""
    return concat_ws(KEY_SEPARATOR, symbol, extract_date_string(stored_time))


def key_date(key: ColumnOrName) -> Column:
    """Extract the date from a partition key (the text after the last separator)."""
    return substring_index(key, KEY_SEPARATOR, -1)


def key_symbol(key: ColumnOrName) -> Column:
    """Extract the symbol from a partition key (the text before the last separator)."""
    return left(key, length(key) - length(key_date(key)) - 1)


def trade_key(
    stored_time: ColumnOrName, exchange: ColumnOrName, suffix: Column
) -> Column:
    """Build a trade ID, prefixed with the timestamp so that IDs sort chronologically within a partition key."""
    return concat_ws(KEY_SEPARATOR, stored_time, exchange, suffix)


def venue_flag() -> Column:
    """Return the liquidation exchange's bit flag, so `bit_count(bit_or(...))` counts venues in constant space."""
    return coalesce(
        *[
            when(col("exchange") == name, 1 << bit)
            for bit, name in enumerate(LIQUIDATION_EXCHANGES)
        ]
    )
