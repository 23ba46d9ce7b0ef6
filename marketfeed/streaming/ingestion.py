"""Streaming pipeline from raw venue messages to the event feed and the daily summary."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketfeed import schemas
from marketfeed.plans.ingestion.messages import (
    QUARANTINED_MESSAGES_SCHEMA,
    extract_trade_events,
    parse_messages,
    get_rejected_messages,
)
from marketfeed.plans.ingestion.records import JSON_KEYS, decode_records, encode_events
from marketfeed.plans.store.summary import build_daily_summary
from marketfeed.sources.feed import Feed, FileFeed
from marketfeed.sources.scratch import cached, new_scratch_path
from marketfeed.sources.tables import stream_table
from marketfeed.sources.versions import AppendTable
from marketfeed.streaming.job import StreamJob
from marketfeed.streaming.storage import TradesEtl

log = logging.getLogger(__name__)

# In a file-based feed, each record also identifies its source message and fill position.
LINEAGE_SCHEMA = "msg_id bigint, pos int"
FEED_WITH_LINEAGE_SCHEMA = f"{schemas.TRADE_FEED_SCHEMA}, {LINEAGE_SCHEMA}"


class MessageIngestion(StreamJob):
    """Publishes fills from all venues to one `feed`, and writes rejected messages to `quarantine`."""

    name = "message-ingestion"

    def __init__(
        self, spark: SparkSession, job_dir: str | None = None, feed: Feed | None = None
    ):
        super().__init__(spark, job_dir)
        self.feed = feed or FileFeed(
            spark, f"{self.folder}/feed", FEED_WITH_LINEAGE_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, f"{self.folder}/quarantine", QUARANTINED_MESSAGES_SCHEMA
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return parse_messages(rows)

    def write(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            self.quarantine.append(get_rejected_messages(batch_df), label)
            self.feed.append(encode_events(extract_trade_events(batch_df)), label)
        log.info("%s: batch %s was published", self.name, label)

    def read(self) -> DataFrame:
        return self.feed.read()


def ingest_venue_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw messages from five venues into one feed of trade events, and return the decoded feed."""
    feed_df = MessageIngestion(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "venue_messages")
    )
    return decode_records(feed_df).select(
        "msg_id", "pos", col("record_key").cast("string"), *JSON_KEYS
    )


def messages_to_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: ingest raw messages into the feed, load the trades table, and build the summary."""
    base_dir = output_dir or new_scratch_path(spark, "messages-to-trades")
    ingestion_job = MessageIngestion(spark, f"{base_dir}/ingesting")
    ingestion_job.catch_up(stream_table(spark, data_dir, "venue_messages"))
    trades_df = TradesEtl(spark, f"{base_dir}/storing").catch_up(
        ingestion_job.feed.stream()
    )
    return build_daily_summary(trades_df.where(col("time_text").isNotNull()))
