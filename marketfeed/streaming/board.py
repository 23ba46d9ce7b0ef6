"""Store a stream of forecasts and maintain serving tables, so dashboard queries avoid full scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, timestamp_seconds, xxhash64

from marketfeed import schemas
from marketfeed.functions.times import event_time
from marketfeed.plans.store.lookups import get_latest_forecasts
from marketfeed.plans.store.quality import build_health_report
from marketfeed.sources.ledger import DeduplicatedTable
from marketfeed.sources.versions import SnapshotTable
from marketfeed.streaming.job import StreamJob

_FORECAST_COLUMNS = schemas.column_names(schemas.PRICE_PREDICTIONS_SCHEMA)


class ForecastServingJob(StreamJob):
    """Stores forecasts deduplicated by symbol and `predicted_at`, and maintains two small serving tables.

    One holds the latest forecasts per symbol, the other the total row count. Lookups and the health
    check read only these, so their cost scales with the number of symbols, not the table's age.
    """

    name = "forecast-board"

    def __init__(self, spark: SparkSession, job_dir: str | None = None):
        super().__init__(spark, job_dir)
        schema = f"{schemas.PRICE_PREDICTIONS_SCHEMA}, filed_at timestamp, batch string"
        keys = ["symbol", "predicted_at"]
        self.forecasts = DeduplicatedTable(
            spark, f"{self.folder}/forecasts", schema, keys, "filed_at", repeats=True
        )
        self.board = SnapshotTable(
            spark, f"{self.folder}/newest", schemas.PRICE_PREDICTIONS_SCHEMA
        )
        self.total = SnapshotTable(spark, f"{self.folder}/total", "row_count bigint")

    def prepare(self, rows: DataFrame) -> DataFrame:
        # Hash unparseable timestamps across 1970-01-01 to avoid skewing a single slot partition.
        parsed_time = event_time(
            col("predicted_at").substr(1, len("yyyy-MM-ddTHH:mm:ss"))
        )
        fallback_time = timestamp_seconds(pmod(xxhash64("predicted_at"), lit(86_400)))
        return rows.withColumn("filed_at", coalesce(parsed_time, fallback_time))

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.forecasts.insert(batch_df.withColumn("batch", lit(label)))
        new_df = (
            self.forecasts.around(batch_df)
            .where(col("batch") == label)
            .select(_FORECAST_COLUMNS)
        )
        self.board.replace(
            get_latest_forecasts(new_df.unionByName(self.board.read())), label
        )
        counts_df = new_df.groupBy().count().union(self.total.read())
        self.total.replace(counts_df.agg(F.sum("count").alias("row_count")), label)

    def read(self) -> DataFrame:
        return self.forecasts.read().select(_FORECAST_COLUMNS)

    def newest(self, symbol: str | None = None) -> DataFrame:
        """Return the latest forecasts for all symbols, or for one. Raises `NotFound` if that symbol has none."""
        return get_latest_forecasts(self.board.read(), symbol, required=True).drop(
            "result_count"
        )

    def row_count(self) -> int:
        return sum(row.row_count for row in self.total.read().collect())

    def health(self) -> DataFrame:
        return build_health_report(self.spark, {"price_predictions": self.row_count})
