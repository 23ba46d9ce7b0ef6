"""Quote extraction from order-book messages, which are interleaved with fills and ignored by the trade parsers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    lit,
    posexplode,
    transform,
    try_variant_get,
    when,
)

from marketfeed.functions.columns import (
    alias_columns,
    build_struct,
    with_columns_no_pushdown,
)
from marketfeed.functions.documents import (
    has_paths,
    list_at,
    parse_document,
    string_at,
    text_at,
)
from marketfeed.functions.numbers import basis_points, is_positive, parse_number
from marketfeed.sources.tables import read_table


def quotes(messages_df: DataFrame) -> DataFrame:
    """Compute best prices, depths and spread for each order book with a symbol and a valid level on both sides.

    Books are processed independently, without a shuffle. A crossed book yields a negative spread.
    """
    message, venue = col("document"), col("venue")
    documents_df = with_columns_no_pushdown(
        messages_df.where(venue.isin("bybit", "okx")),
        document=parse_document("payload"),
    )
    books = when(venue == "bybit", _parse_bybit_books(message)).otherwise(
        _parse_okx_books(message)
    )
    exploded_df = documents_df.select(
        "msg_id", "venue", posexplode(books).alias("pos", "book")
    )
    quote_cols = alias_columns(
        best_bid=array_max("book.bids.price"),
        best_ask=array_min("book.asks.price"),
        bid_depth=aggregate(
            "book.bids.size", lit(0.0), lambda depth, size: depth + size
        ),
        ask_depth=aggregate(
            "book.asks.size", lit(0.0), lambda depth, size: depth + size
        ),
    )
    quotes_df = exploded_df.select(
        "msg_id",
        "pos",
        venue.alias("exchange"),
        "book.symbol",
        "book.time_text",
        *quote_cols,
    )
    valid_df = quotes_df.where(
        "symbol IS NOT NULL AND best_bid IS NOT NULL AND best_ask IS NOT NULL"
    )
    return valid_df.withColumn("spread_bps", basis_points("best_ask", "best_bid"))


def _parse_bybit_books(message: Column) -> Column:
    sides = {
        "bids": _parse_book_levels(message, "data.b"),
        "asks": _parse_book_levels(message, "data.a"),
    }
    book = build_struct(
        symbol=string_at(message, "data.s"), time_text=text_at(message, "ts"), **sides
    )
    return when(string_at(message, "topic").startswith("orderbook"), array(book))


def _parse_okx_books(message: Column) -> Column:
    def parse_book(entry: Column) -> Column:
        sides = {side: _parse_book_levels(entry, side) for side in ("bids", "asks")}
        return build_struct(
            symbol=string_at(message, "arg.instId"),
            time_text=text_at(entry, "ts"),
            **sides,
        )

    is_book_message = (string_at(message, "arg.channel") == "books") & ~has_paths(
        message, "event"
    )
    return when(is_book_message, transform(list_at(message, "data"), parse_book))


def _parse_book_levels(document: Column, path: str) -> Column:
    """Parse one side's [price, size, ...] entries, keeping levels where both values are finite and positive."""

    def parse_level(entry: Column) -> Column:
        price, size = (
            parse_number(try_variant_get(entry, f"$[{index}]", "string"))
            for index in (0, 1)
        )
        return build_struct(price=price, size=size)

    levels = transform(list_at(document, path), parse_level)
    return F.filter(
        levels, lambda level: is_positive(level["price"]) & is_positive(level["size"])
    )


def order_book_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract best bid, best ask, spread and depth from Bybit and OKX order-book messages."""
    return quotes(read_table(spark, data_dir, "venue_messages"))
