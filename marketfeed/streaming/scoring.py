"""Streaming jobs that forecast prices on the live feed and retrain the model concurrently."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit, when

from marketfeed import schemas
from marketfeed.plans.forecasting.features import (
    FEATURES,
    SCORING_INTERVAL,
    build_live_features,
)
from marketfeed.plans.forecasting.model import (
    DEFAULT_SETTINGS,
    ModelRegistry,
    ModelSettings,
    PublishedModel,
    forecasts,
)
from marketfeed.plans.forecasting.training import train_and_publish
from marketfeed.plans.ingestion.records import decode_records
from marketfeed.plans.store.layout import (
    LIVE_FORECASTS_SCHEMA,
    PredictionsTable,
    TradesTable,
)
from marketfeed.sources.ledger import DeduplicatedTable
from marketfeed.sources.scratch import cached, new_scratch_path
from marketfeed.sources.tables import read_table, stream_table
from marketfeed.sources.trades import AMOUNT_COLUMNS, cast_to_doubles
from marketfeed.streaming.job import StreamJob
from marketfeed.streaming.revisions import revising

log = logging.getLogger(__name__)

# The horizon reported with published forecasts. The model itself predicts five trades ahead.
NOMINAL_HORIZON_MINUTES = 5

_SEEN_RECORDS_SCHEMA = f"feed_partition int, feed_offset bigint, produced_at timestamp, {schemas.EVENT_SCHEMA}"


class PriceScoring(StreamJob):
    """Scores the feed with the registry's latest model and upserts the forecasts into `predictions`.

    A record's features are computed from records with the same symbol in the same 30-second interval.
    If a later batch adds records to that interval, it is rescored, so features never depend on batch
    boundaries. Records that arrive while no model is available are not scored.

    `lineage_schema` declares extra feed columns used as tiebreakers for records with the same timestamp.
    """

    name = "price-scoring"

    def __init__(
        self,
        spark: SparkSession,
        registry: ModelRegistry,
        folder: str | None = None,
        lineage_schema: str = "",
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self._origin = schemas.column_names(lineage_schema) if lineage_schema else []
        self._first: PublishedModel | None = None
        self._loaded: PublishedModel | None = None
        schema = ", ".join(filter(None, [_SEEN_RECORDS_SCHEMA, lineage_schema]))
        key_cols = ["feed_partition", "feed_offset"]
        self.records = DeduplicatedTable(
            spark, f"{self.folder}/records", schema, key_cols, "produced_at"
        )
        self.predictions = PredictionsTable(spark, f"{self.folder}/predictions")
        self.predictions.create()

    def start_with(self, model: PublishedModel | None) -> None:
        """Use an in-memory model as the initial model instead of loading it from the registry."""
        self._first = self._loaded = model

    def current_model(self) -> PublishedModel | None:
        """Return the latest model, loaded once per version, falling back to the initial model if loading fails.

        After a restart, the initial model is the latest version that loads successfully.
        """
        for version in self.registry.newest_first():
            try:
                if not (self._loaded and self._loaded.version == version.number):
                    self._loaded = self.registry.load(version)
                self._first = self._first or self._loaded
                return self._loaded
            except (
                PySparkException,
                Py4JJavaError,
                LookupError,
                TypeError,
                ValueError,
            ) as error:
                log.warning(
                    "%s: model %d can't be loaded, so an older is used: %s",
                    self.name,
                    version.number,
                    error,
                )
                if self._first:
                    break
        return self._first

    def write(self, batch: DataFrame, batch_label: str) -> None:
        # Decode here rather than on the stream, so the batch's timestamps can be read without parsing its JSON.
        decoded = decode_records(batch).where(col("symbol").isNotNull())
        records = decoded.select(schemas.column_names(self.records.schema))
        if records.isEmpty():
            log.info(
                "%s: batch %s has no records with a symbol", self.name, batch_label
            )
            return
        model = self.current_model()
        with revising(
            self.records, records, ["symbol"], SCORING_INTERVAL, times=batch
        ) as affected:
            if not model:
                log.warning(
                    "%s: batch %s was not scored, as there is no model yet",
                    self.name,
                    batch_label,
                )
                return
            with cached(
                _score_features(
                    build_live_features(affected.context(), self._origin), model
                )
            ) as scored:
                row_count, forecast_count = scored.agg(
                    count("*"), count("predicted_price")
                ).first()
                if row_count:
                    self.predictions.upsert(scored, batch_label)
        log.info(
            "%s: batch %s gave %d forecasts by model %d",
            self.name,
            batch_label,
            forecast_count,
            model.version,
        )

    def read(self) -> DataFrame:
        return self.predictions.read()


def _score_features(features: DataFrame, published_model: PublishedModel) -> DataFrame:
    """Score feature rows, returning a null forecast for unscorable rows.

    A late record can invalidate the features of subsequent records. Their null forecasts retract the earlier ones.
    """
    prediction_cols = {
        "predicted_price": when(col("is_scorable"), col("predicted_price")),
        "predicted_in_minutes": lit(NOMINAL_HORIZON_MINUTES),
        "predicted_at": current_timestamp(),
        "model_version": lit(published_model.version),
    }
    predictions = forecasts(published_model.model, features.fillna(0.0, list(FEATURES)))
    return predictions.withColumns(prediction_cols).select(
        schemas.column_names(LIVE_FORECASTS_SCHEMA)
    )


class Retraining(StreamJob):
    """Publishes a new model on each trigger if trades have been stored since the last training run.

    The job streams the trades table's files, so Spark handles scheduling and checkpointing.
    Every model is trained from scratch on `history` and the full table.
    """

    name = "retraining"

    def __init__(
        self,
        spark: SparkSession,
        registry: ModelRegistry,
        trades: TradesTable,
        history: DataFrame | None = None,
        settings: ModelSettings = DEFAULT_SETTINGS,
        folder: str | None = None,
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.trades = trades
        self.history = history
        self.settings = settings
        self._trades_learned: int | None = None

    def new_trades(self) -> DataFrame:
        """Return this job's source stream, which reads any backlog as a single batch."""
        return self.spark.readStream.schema("trade_id string").parquet(
            self.trades.path, recursiveFileLookup=True
        )

    def retrain(self, if_grown: bool = False) -> PublishedModel | None:
        """Train and publish a new model. On failure, log the error and keep the current model so no stream stops.

        With `if_grown`, skip training if this job's last model was already trained on all stored trades.
        """
        try:
            trade_count = self.trades.read().count()
            if if_grown and trade_count == self._trades_learned:
                return None
            published_model = train_and_publish(
                self.read(), self.registry, self.settings
            )
            self._trades_learned = trade_count
            return published_model
        except Exception:
            log.exception(
                "%s: training failed; the current model stays until the next turn",
                self.name,
            )
            return None

    def write(self, batch: DataFrame, batch_label: str) -> None:
        self.retrain(if_grown=True)

    def read(self) -> DataFrame:
        """Return the trades that the next model would be trained on."""
        columns = schemas.column_names(schemas.MARKET_TRADES_SCHEMA)
        stored_trades = self.trades.read().select(columns)
        if self.history is None:
            return stored_trades
        return (
            self.history.withColumns(cast_to_doubles(self.history, *AMOUNT_COLUMNS))
            .select(columns)
            .unionByName(stored_trades)
        )


def stream_score_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train an initial model, score the live feed with it, and return the predictions table."""
    base_dir = output_dir or new_scratch_path(spark, "forecasting")
    scoring = PriceScoring(
        spark, ModelRegistry(spark, f"{base_dir}/models"), f"{base_dir}/scoring"
    )
    scoring.start_with(
        train_and_publish(
            read_table(spark, data_dir, "market_trades"), scoring.registry, settings
        )
    )
    return scoring.catch_up(stream_table(spark, data_dir, "trade_feed")).drop(
        "model_version"
    )
