"""Parsing of raw venue messages into standard trade events, with a quarantine for rejected messages.

Parsing runs inside the JVM, message by message, without a shuffle. Malformed payloads never fail a job.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from marketfeed import schemas
from marketfeed.functions.columns import (
    alias_columns,
    build_struct,
    with_columns_no_pushdown,
)
from marketfeed.functions.documents import parse_document
from marketfeed.plans.ingestion.venues import VENUES
from marketfeed.sources.scratch import materialize, new_scratch_path
from marketfeed.sources.tables import read_table
from marketfeed.sources.versions import AppendTable

QUARANTINED_MESSAGES_SCHEMA = f"{schemas.VENUE_MESSAGES_SCHEMA}, reason string"


def parse_messages(
    messages_df: DataFrame, venues: Collection[str] = tuple(VENUES)
) -> DataFrame:
    """Parse each message into one row with its `exchange`, accepted `fills` and rejection `reason`, if any.

    A fill can't be published without a symbol, which is its record key. The first such fill and all
    later ones are rejected, so a rejected message may still have accepted fills. The payload is
    retained only for rejected messages.
    """
    documents_df = with_columns_no_pushdown(
        messages_df, document=parse_document("payload")
    )
    parsed_df = with_columns_no_pushdown(
        documents_df,
        content=coalesce(*[_parse_venue_payload(venue) for venue in venues]),
    )

    fills = col("content.fills")
    first_null_symbol_pos = array_position(
        transform(fills["symbol"], isnull), True
    ).cast("int")
    reason = (
        when(~col("venue").isin(*venues), "unknown venue")
        .when(col("document").isNull(), "not a JSON document")
        .when(col("content").isNotNull() & fills.isNull(), "malformed message")
        .when(first_null_symbol_pos > 0, "fill without a symbol")
    )
    accepted_fills = when(
        first_null_symbol_pos > 0, F.slice(fills, 1, first_null_symbol_pos - 1)
    ).otherwise(coalesce(fills, array()))
    validated_df = parsed_df.select(
        *messages_df.columns,
        "content.exchange",
        *alias_columns(fills=accepted_fills, reason=reason),
    )
    return validated_df.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def _parse_venue_payload(venue: str) -> Column:
    """Return a struct of exchange and fills, or null for other venues' messages and non-fill messages."""
    exchange, parser = VENUES[venue]
    is_fill_message, fills = parser(col("document"))
    return when(
        (col("venue") == venue) & is_fill_message,
        build_struct(exchange=lit(exchange), fills=fills),
    )


def extract_trade_events(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted fills into trade events. `pos` is the fill's index within its message."""
    fills_df = parsed_df.select(
        "msg_id", "received_at", "exchange", posexplode("fills").alias("pos", "fill")
    )
    return fills_df.select("msg_id", "pos", "exchange", "fill.*", "received_at")


def get_rejected_messages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(col("reason").isNotNull()).select(
        schemas.column_names(QUARANTINED_MESSAGES_SCHEMA)
    )


def get_parse_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Return each message's outcome ('parsed', 'ignored' or 'rejected') and event count."""
    event_count = size("fills")
    outcome = (
        when(col("reason").isNotNull(), "rejected")
        .when(event_count > 0, "parsed")
        .otherwise("ignored")
    )
    return parsed_df.select(
        "msg_id",
        "venue",
        *alias_columns(outcome=outcome, event_count=event_count),
        "reason",
    )


def deduplicate_fills(events_df: DataFrame) -> DataFrame:
    """Deduplicate fills in `extract_trade_events` output that are repeated by snapshots or redelivered messages.

    Identical fills within one message are separate trades, so `fill_count` is the maximum count in
    any single message. `message_count` is the number of messages that contained the fill.
    """
    fill_cols = schemas.column_names(schemas.EVENT_SCHEMA)
    per_message_df = events_df.groupBy(*fill_cols, "msg_id", "received_at").count()
    agg_exprs = alias_columns(
        fill_count=F.max("count"),
        message_count=count("*"),
        first_received_at=F.min("received_at"),
    )
    return per_message_df.groupBy(fill_cols).agg(*agg_exprs)


def parse_and_quarantine(
    messages_df: DataFrame,
    output_dir: str | None,
    venues: Collection[str] = tuple(VENUES),
    keep_ignored: bool = False,
) -> DataFrame:
    """Run `parse_messages` once, and append rejected messages to the `quarantine` table in `output_dir`.

    Messages with no fills and no rejection reason, such as heartbeats, are dropped unless `keep_ignored` is set.
    """
    spark = messages_df.sparkSession
    quarantine_table = AppendTable(
        spark,
        f"{output_dir or new_scratch_path(spark, 'parsing')}/quarantine",
        QUARANTINED_MESSAGES_SCHEMA,
    )
    should_keep = lit(keep_ignored) | (size("fills") > 0) | col("reason").isNotNull()
    parsed_df = materialize(
        parse_messages(messages_df, venues).where(should_keep), "parsed-messages"
    )
    quarantine_table.append(get_rejected_messages(parsed_df))
    return parsed_df


def _parse_venue_events(
    spark: SparkSession, data_dir: str, output_dir: str | None, venue: str
) -> DataFrame:
    messages_df = read_table(spark, data_dir, "venue_messages").where(
        col("venue") == venue
    )
    return extract_trade_events(
        parse_and_quarantine(messages_df, output_dir, [venue])
    ).drop("received_at")


def parse_venue_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse messages from all five venues into one table of trade events, in a single pass."""
    messages_df = read_table(spark, data_dir, "venue_messages")
    return extract_trade_events(parse_and_quarantine(messages_df, output_dir)).drop(
        "received_at"
    )


def parse_binance_liquidations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse Binance's forced-order messages into trade events."""
    return _parse_venue_events(spark, data_dir, output_dir, "binance")


def parse_bybit_liquidations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse Bybit's liquidation messages into trade events."""
    return _parse_venue_events(spark, data_dir, output_dir, "bybit")


def parse_okx_liquidations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten OKX's nested liquidation messages into trade events."""
    return _parse_venue_events(spark, data_dir, output_dir, "okx")


def parse_kraken_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten Kraken's trade messages into trade events, skipping invalid entries."""
    return _parse_venue_events(spark, data_dir, output_dir, "kraken")


def parse_coinbase_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten Coinbase's trade updates and snapshots into trade events, skipping invalid entries."""
    return _parse_venue_events(spark, data_dir, output_dir, "coinbase")


def quarantine_venue_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the parse outcome of every raw message, and quarantine the rejected ones for repair."""
    messages_df = read_table(spark, data_dir, "venue_messages")
    return get_parse_outcomes(
        parse_and_quarantine(messages_df, output_dir, keep_ignored=True)
    )


def distinct_venue_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fills so that snapshots and redelivered messages don't inflate the traded volume."""
    return deduplicate_fills(
        extract_trade_events(
            parse_messages(read_table(spark, data_dir, "venue_messages"))
        )
    )
