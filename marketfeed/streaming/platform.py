"""End-to-end pipeline from raw venue messages to forecasts, run as a single service."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from marketfeed.plans.forecasting.model import DEFAULT_SETTINGS, ModelSettings
from marketfeed.sources.feed import Feed, FileFeed
from marketfeed.streaming.ingestion import (
    LINEAGE_SCHEMA,
    FEED_WITH_LINEAGE_SCHEMA,
    MessageIngestion,
)
from marketfeed.streaming.job import Streams, running_together
from marketfeed.streaming.service import Locations, Pace, Service


class Platform:
    """Publishes messages to a feed that a `Service` stores and scores. Defaults to a `FileFeed` under `home`."""

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        feed: Feed | None = None,
        history: DataFrame | None = None,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ):
        self.feed = feed or FileFeed(spark, f"{home}/feed", FEED_WITH_LINEAGE_SCHEMA)
        self.ingestion = MessageIngestion(spark, f"{home}/ingesting", self.feed)
        lineage_schema = (
            LINEAGE_SCHEMA
            if isinstance(self.feed, FileFeed)
            and self.feed.schema == FEED_WITH_LINEAGE_SCHEMA
            else ""
        )
        self.service = Service(
            spark, Locations.under(home), history, settings, lineage_schema
        )

    def catch_up(self, messages: DataFrame | None = None) -> None:
        """Publish, store and score all available data, then stop."""
        if messages is not None:
            self.ingestion.catch_up(messages)
        self.service.run(self.feed.stream())

    @contextmanager
    def running(self, messages: DataFrame | None, pace: Pace) -> Iterator[Streams]:
        """Publish and store the backlog, train on it if no model exists, and run until the context exits.

        Only records that arrive after the initial startup need a forecast, so scoring starts at the
        end of the feed. The streams are yielded in pipeline order, upstream first.
        """
        ingestion_jobs = {} if messages is None else {self.ingestion: messages}
        for job, backlog in (
            *ingestion_jobs.items(),
            (self.service.etl, self.feed.stream()),
        ):
            job.catch_up(backlog)
        live_stream = self.feed.stream_from_end(f"{self.service.scoring.folder}/start")
        with ExitStack() as stack:
            service_streams = stack.enter_context(
                self.service.running(self.feed.stream(), pace, live_stream)
            )
            yield stack.enter_context(
                running_together(ingestion_jobs, pace.batch_seconds)
            ) | service_streams

    def traced_trades(self) -> DataFrame:
        """Return each stored trade with its source message ID and its forecast, if any. Requires a file-based feed."""
        join_keys = ["feed_partition", "feed_offset"]
        trades = self.service.etl.read().join(
            self.feed.read().select(*join_keys, "msg_id", "pos"), join_keys
        )
        traced = trades.join(
            self.service.scoring.read().select(*join_keys, "predicted_price"),
            join_keys,
            "left",
        )
        is_scored = isnotnull("predicted_price").alias("scored")
        return traced.select(
            "msg_id", "pos", "exchange", "symbol", "price", is_scored, "predicted_price"
        )
