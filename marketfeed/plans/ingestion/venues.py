"""Message parsers for the five venues.

Each parser returns two expressions over a message's JSON document: whether it is a fill message,
and the array of fills, which is null if the message is malformed. Liquidation venues send few fills
at a time, and one invalid amount invalidates the whole message. Spot venues send large batches, in
which invalid entries are skipped. To add a venue, write a parser here and register it in `VENUES`.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    flatten,
    forall,
    lit,
    transform,
    upper,
    when,
)

from marketfeed.functions.columns import once, build_struct
from marketfeed.functions.documents import (
    amount_at,
    has_paths,
    is_object,
    list_at,
    string_at,
    text_at,
)
from marketfeed.functions.markets import normalize_symbol


class ParseResult(NamedTuple):
    is_relevant: Column
    fills: Column


class Venue(NamedTuple):
    exchange: str
    read: Callable[[Column], ParseResult]


def _has_amounts(fill: Column) -> Column:
    return fill["price"].isNotNull() & fill["quantity"].isNotNull()


def _null_if_any_incomplete(fills: Column) -> Column:
    return once(
        fills, lambda fill_array: when(forall(fill_array, _has_amounts), fill_array)
    )


def _or_empty(entries: Column) -> Column:
    return coalesce(entries, array())


def _parse_binance(message: Column) -> ParseResult:
    """Parse a single liquidation order. No other message type is expected on this connection."""
    order = build_struct(
        symbol=string_at(message, "data.o.s"),
        side=text_at(message, "data.o.S"),
        price=amount_at(message, "data.o.p", if_missing=0.0),
        quantity=amount_at(message, "data.o.q", if_missing=0.0),
        time_text=text_at(message, "data.o.T"),
    )
    return ParseResult(
        lit(True),
        when(is_object(message, "data.o"), _null_if_any_incomplete(array(order))),
    )


def _parse_bybit(message: Column) -> ParseResult:
    """Parse a single liquidation. All five keys are required."""
    topic = string_at(message, "topic")
    liquidation = build_struct(
        symbol=string_at(message, "data.symbol"),
        side=text_at(message, "data.side"),
        price=amount_at(message, "data.price"),
        quantity=amount_at(message, "data.size"),
        time_text=text_at(message, "data.updatedTime"),
    )
    is_complete = topic.isNotNull() & has_paths(
        message, "data.symbol", "data.side", "data.updatedTime"
    )
    return ParseResult(
        has_paths(message, "topic", "data")
        & coalesce(topic.startswith("liquidation"), lit(True)),
        when(is_complete, _null_if_any_incomplete(array(liquidation))),
    )


def _parse_okx(message: Column) -> ParseResult:
    """Parse and flatten arrays of liquidations grouped by instrument."""

    def parse_liquidations(instrument: Column) -> Column:
        return transform(
            list_at(instrument, "details"),
            lambda detail: build_struct(
                symbol=string_at(instrument, "instId"),
                side=text_at(detail, "side"),
                price=amount_at(detail, "bkPx"),
                quantity=amount_at(detail, "sz"),
                time_text=text_at(detail, "ts"),
            ),
        )

    has_channel = has_paths(message, "arg.channel")
    is_other_channel = has_channel & ~text_at(message, "arg.channel").eqNullSafe(
        "liquidation-orders"
    )
    return ParseResult(
        ~is_other_channel
        & has_paths(message, "arg", "data")
        & ~has_paths(message, "event"),
        when(
            has_channel,
            _null_if_any_incomplete(
                flatten(transform(list_at(message, "data"), parse_liquidations))
            ),
        ),
    )


def _parse_spot_trades(
    entries: Column,
    get_symbol: Callable[[Column], Column],
    quantity_key: str,
    time_key: str,
) -> Column:
    trades = transform(
        entries,
        lambda entry: build_struct(
            symbol=get_symbol(entry),
            side=upper(string_at(entry, "side")),
            price=amount_at(entry, "price", if_missing=0.0),
            quantity=amount_at(entry, quantity_key, if_missing=0.0),
            time_text=text_at(entry, time_key),
        ),
    )
    return F.filter(
        trades, lambda trade: trade["side"].isNotNull() & _has_amounts(trade)
    )


def _parse_kraken(message: Column) -> ParseResult:
    """Parse an array of trades. Messages with a `method` key are responses to requests and are ignored."""
    entries = _or_empty(list_at(message, "data"))
    trades = _parse_spot_trades(
        entries,
        lambda entry: normalize_symbol(string_at(entry, "symbol")),
        "qty",
        "timestamp",
    )
    return ParseResult(
        (text_at(message, "channel") == "trade") & ~has_paths(message, "method"),
        F.filter(trades, lambda trade: trade["symbol"].isNotNull()),
    )


def _parse_coinbase(message: Column) -> ParseResult:
    """Parse update and snapshot events, each containing an array of trades."""

    def extract_trades(event: Column) -> Column:
        return coalesce(list_at(event, "trades"), when(is_object(event), array()))

    entries = flatten(transform(_or_empty(list_at(message, "events")), extract_trades))
    return ParseResult(
        text_at(message, "channel") == "market_trades",
        _parse_spot_trades(
            entries, lambda entry: string_at(entry, "product_id"), "size", "time"
        ),
    )


# Keyed by connection name, which may be spelled differently from the exchange name in its events.
VENUES = {
    "binance": Venue("Binance", _parse_binance),
    "bybit": Venue("bybit", _parse_bybit),
    "okx": Venue("okx", _parse_okx),
    "kraken": Venue("kraken", _parse_kraken),
    "coinbase": Venue("coinbase", _parse_coinbase),
}
