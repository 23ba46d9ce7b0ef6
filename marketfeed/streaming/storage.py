"""Streaming jobs that store trades, events and keyed records with exactly-once semantics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from marketfeed import schemas
from marketfeed.functions.columns import alias_columns, with_columns_no_pushdown
from marketfeed.functions.documents import identifier_at, parse_document, decode_utf8
from marketfeed.plans.ingestion.records import decode_records
from marketfeed.plans.store.layout import TradesTable, as_stored_trades
from marketfeed.sources.ledger import DeduplicatedTable
from marketfeed.sources.scratch import cached
from marketfeed.sources.tables import stream_table
from marketfeed.sources.versions import AppendTable, KeyedTable
from marketfeed.streaming.job import StreamJob

log = logging.getLogger(__name__)

IDENTIFIED_ITEMS_SCHEMA = "record_id string, feed_partition int, feed_offset bigint, item string, produced_at timestamp"


class TradesEtl(StreamJob):
    """Writes the feed's events to the `trades` table and rejected records to `quarantine`.

    Trade keys are derived deterministically from the source record, so replaying the feed from
    the start after losing the checkpoint does not create duplicate trades.
    """

    name = "trades-etl"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.trades = TradesTable(spark, f"{self.folder}/trades")
        self.quarantine = AppendTable(
            spark, f"{self.folder}/quarantine", schemas.TRADE_FEED_SCHEMA
        )
        self.trades.create()

    def prepare(self, df: DataFrame) -> DataFrame:
        # Only quarantined rows need the raw bytes, so null them out in other rows to avoid caching them.
        return decode_records(df).withColumn(
            "record_value", when(col("rejected"), col("record_value"))
        )

    def write(self, batch: DataFrame, batch_label: str) -> None:
        with cached(batch):
            record_count, rejected_count = batch.agg(
                count("*"), count_if("rejected")
            ).first()
            if rejected_count:
                self.quarantine.append(batch.where("rejected"), batch_label)
            if rejected_count < record_count:
                self.trades.insert(as_stored_trades(batch.where(~col("rejected"))))
        log.info(
            "%s: batch %s had %d records, of which %d were quarantined",
            self.name,
            batch_label,
            record_count,
            rejected_count,
        )

    def read(self) -> DataFrame:
        return self.trades.read()


class EventDeduplication(StreamJob):
    """Deduplicates an at-least-once event stream, regardless of how late a redelivery arrives."""

    name = "event-deduplication"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        path = f"{self.folder}/events"
        self.events = DeduplicatedTable(
            spark,
            path,
            schemas.TRADE_EVENTS_SCHEMA,
            ["event_id"],
            "received_at",
            repeats=True,
        )

    def write(self, batch: DataFrame, batch_label: str) -> None:
        self.events.insert(batch)

    def read(self) -> DataFrame:
        return self.events.read()


class RecordCopier(StreamJob):
    """Upserts feed values that have an `id` into a table keyed by it, keeping the latest record per ID."""

    name = "record-copier"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        feed_order = ["produced_at", "feed_partition", "feed_offset"]
        self.items = KeyedTable(
            spark,
            f"{self.folder}/items",
            IDENTIFIED_ITEMS_SCHEMA,
            ["record_id"],
            feed_order,
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        document = col("document")
        parsed = with_columns_no_pushdown(
            df.withColumn("item", decode_utf8("record_value")),
            document=parse_document("item"),
        )
        with_id = parsed.withColumn("record_id", identifier_at(document, "item", "id"))
        derived_cols = alias_columns(
            item=when(col("record_id").isNotNull(), col("item")),
            is_json=document.isNotNull(),
        )
        return with_id.select("record_id", *self.items.precedence, *derived_cols)

    def write(self, batch: DataFrame, batch_label: str) -> None:
        with cached(batch):
            record_count, json_count, copied_count = batch.agg(
                count("*"), count_if("is_json"), count("record_id")
            ).first()
            if copied_count:
                self.items.upsert(
                    batch.where(col("record_id").isNotNull()), batch_label
                )
        skip_summary = f"{record_count - json_count} for bad JSON and {json_count - copied_count} for lack of an id"
        log.info(
            "%s: batch %s copied %d records and skipped %s",
            self.name,
            batch_label,
            copied_count,
            skip_summary,
        )

    def read(self) -> DataFrame:
        return self.items.read().drop("produced_at")


def stream_trades_etl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into the trades table, adding notional value, normalized time and storage keys."""
    return (
        TradesEtl(spark, output_dir)
        .catch_up(stream_table(spark, data_dir, "trade_feed"))
        .drop("produced_at")
    )


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate an at-least-once event stream into a table that holds each event exactly once."""
    return EventDeduplication(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "trade_events")
    )


def copy_identified_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert feed records that have an ID into a keyed table unchanged, with last-write-wins semantics."""
    return RecordCopier(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "trade_feed")
    )
