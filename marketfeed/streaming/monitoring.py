"""Feed monitoring jobs: throughput metrics and hot key detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    when,
)

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.times import SECOND, interval_start
from marketfeed.operators.frequent import merge_counts
from marketfeed.plans.ingestion.records import decode_records
from marketfeed.sources.ledger import DeduplicatedTable
from marketfeed.sources.tables import stream_table
from marketfeed.sources.versions import KeyedTable, SnapshotTable
from marketfeed.streaming.job import StreamJob
from marketfeed.streaming.revisions import revising

COUNTING_INTERVAL = 30 * SECOND

# A key is hot if it has at least this share of all records. The sketch undercounts by less than 0.1% of all records.
HOT_KEY_MIN_SHARE = 0.01
SKETCH_COUNTERS = 1000

_PARTIAL_COUNTS_SCHEMA = "batch string, batch_start timestamp, symbol string, record_count bigint, rejected_count bigint, value_bytes bigint"
_COUNTS_SCHEMA = (
    "batch_start timestamp, record_count bigint, rejected_count bigint, stored_count bigint, "
    "symbol_count bigint, value_bytes bigint"
)


class FeedCounts(StreamJob):
    """Counts the records, rejected records, distinct symbols and bytes produced in each 30-second interval.

    Distinct counts are not additive, so each batch stores partial counts per interval and symbol.
    Totals for the affected intervals are then recomputed from those partial counts.
    """

    name = "feed-counts"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        key_cols = ["batch_start", "symbol", "batch"]
        self.tallies = DeduplicatedTable(
            spark,
            f"{self.folder}/tallies",
            _PARTIAL_COUNTS_SCHEMA,
            key_cols,
            "batch_start",
        )
        self.counts = KeyedTable(
            spark, f"{self.folder}/counts", _COUNTS_SCHEMA, ["batch_start"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        value_bytes = coalesce(octet_length("record_value"), lit(0))
        derived_cols = alias_columns(
            batch_start=interval_start("produced_at", COUNTING_INTERVAL),
            size=value_bytes,
        )
        return decode_records(df).select("symbol", "rejected", *derived_cols)

    def write(self, batch: DataFrame, batch_label: str) -> None:
        partial_aggs = {
            "record_count": count("*"),
            "rejected_count": count_if("rejected"),
            "value_bytes": F.sum("size"),
        }
        partial_counts = batch.groupBy("batch_start", "symbol").agg(
            *alias_columns(**partial_aggs, batch=lit(batch_label))
        )
        final_aggs = alias_columns(
            **{name: F.sum(name) for name in partial_aggs},
            stored_count=F.sum("record_count") - F.sum("rejected_count"),
            symbol_count=count_distinct("symbol"),
        )
        with revising(self.tallies, partial_counts, [], COUNTING_INTERVAL) as affected:
            self.counts.upsert(
                affected.context().groupBy("batch_start").agg(*final_aggs), batch_label
            )

    def read(self) -> DataFrame:
        return self.counts.read()


class HotSymbols(StreamJob):
    """Finds record keys that account for at least `HOT_KEY_MIN_SHARE` of the feed, using a fixed-size sketch."""

    name = "hot-symbols"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        # The row with a null key holds the exact total of all counted records.
        self.summary = SnapshotTable(
            spark, f"{self.folder}/summary", "key binary, count bigint"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.where(col("record_key").isNotNull()).select(
            alias_columns(key="record_key", count=lit(1))
        )

    def write(self, batch: DataFrame, batch_label: str) -> None:
        summary = self.summary.read()
        is_total = col("key").isNull()
        counters = merge_counts(
            batch.unionByName(summary.where(~is_total)), SKETCH_COUNTERS
        )
        total = batch.unionByName(summary.where(is_total)).agg(
            F.sum("count").alias("count")
        )
        self.summary.replace(
            counters.unionByName(total, allowMissingColumns=True), batch_label
        )

    def read(self) -> DataFrame:
        """Return all hot keys, possibly with false positives within the sketch's error bound."""
        total = F.max(when(col("key").isNull(), col("count"))).over(
            Window.partitionBy()
        )
        counters = self.summary.read().select(
            alias_columns(record_key="key", estimated_count="count", total_count=total)
        )
        may_be_hot = col("estimated_count") >= col("total_count") * (
            HOT_KEY_MIN_SHARE - 1 / SKETCH_COUNTERS
        )
        return counters.where(col("record_key").isNotNull() & may_be_hot)


def stream_batch_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the feed's records, rejected records and distinct symbols per 30-second interval."""
    return FeedCounts(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "trade_feed")
    )


def approx_hot_symbols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the feed's heavy-hitter symbols using bounded memory."""
    return HotSymbols(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "trade_feed")
    )
