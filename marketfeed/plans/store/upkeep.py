"""History table maintenance: deduplication, backfills, clustering, upserts and exports."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from marketfeed import schemas
from marketfeed.functions.times import extract_date_string
from marketfeed.plans.ingestion.records import decode_records
from marketfeed.plans.store.layout import TRADE_KEY, as_stored_trades
from marketfeed.sources import files
from marketfeed.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_and_read_back,
)
from marketfeed.sources.tables import read_table
from marketfeed.sources.trades import (
    AMOUNT_COLUMNS,
    cast_to_doubles,
    filter_valid_trades,
)
from marketfeed.sources.versions import KeyedTable

TRADE_COLUMNS = schemas.column_names(schemas.MARKET_TRADES_SCHEMA)

# Backfilled trades record their source partition and offset. These columns read as null from older files.
BACKFILLED_TRADES_SCHEMA = (
    f"{schemas.MARKET_TRADES_SCHEMA}, feed_partition int, feed_offset bigint"
)


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only by ID, keeping the smallest ID and adding the row count as `copies`."""
    dedup_columns = [name for name in TRADE_COLUMNS if name != "trade_id"]
    deduplicated = trades.groupBy(dedup_columns).agg(
        F.min("trade_id").alias("trade_id"), count("*").alias("copies")
    )
    return deduplicated.select(*TRADE_COLUMNS, "copies")


def range_partition_by_key(trades: DataFrame) -> DataFrame:
    """Split trades into sorted, evenly sized range partitions. A hot `trade_partition` key can span several."""
    return trades.repartitionByRange(*TRADE_KEY).sortWithinPartitions(*TRADE_KEY)


def find_missing_trades(records: DataFrame, stored_trades: DataFrame) -> DataFrame:
    """Return valid, deduplicated feed trades missing from `stored_trades`, as `BACKFILLED_TRADES_SCHEMA` rows.

    Trades are matched on content because IDs in older tables are not derived from the feed position.
    """
    candidates = as_stored_trades(filter_valid_trades(decode_records(records)))
    existing_keys = stored_trades.select(_dedup_key(stored_trades)).distinct()
    first_record = F.min(
        struct(
            "feed_partition",
            "feed_offset",
            "trade_id",
            "trade_partition",
            "notional_value",
        )
    )
    deduplicated = candidates.groupBy(_dedup_key(candidates)).agg(
        first_record.alias("first")
    )
    missing = deduplicated.join(existing_keys, "identity", "left_anti").select(
        "identity.*", "first.*"
    )
    stringified = missing.withColumns(
        {name: col(name).cast("string") for name in AMOUNT_COLUMNS}
    )
    return stringified.select(schemas.column_names(BACKFILLED_TRADES_SCHEMA))


def _dedup_key(trades: DataFrame) -> Column:
    """Build the deduplication key. Using a struct makes the comparison null-safe for `side`."""
    amounts = [
        column.alias(name)
        for name, column in cast_to_doubles(trades, "price", "quantity").items()
    ]
    return struct("time_text", "symbol", "exchange", "side", *amounts).alias("identity")


def backfill(records: DataFrame, table_path: str) -> DataFrame:
    """Append missing trades from `records` to an all-string trades table and return the updated table.

    Existing rows are never rewritten. Reruns are idempotent and insert only what an interrupted run missed.
    """
    reader = records.sparkSession.read.schema(BACKFILLED_TRADES_SCHEMA)
    files.create_append_writer(
        find_missing_trades(records, reader.parquet(table_path))
    ).parquet(table_path)
    return reader.parquet(table_path)


def open_forecasts_by_trade_time(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table that keeps the latest forecast for each symbol and trade time."""
    return KeyedTable(
        spark,
        path,
        schemas.PRICE_PREDICTIONS_SCHEMA,
        ["symbol", "time_text"],
        precedence=["predicted_at"],
    )


def upsert_by_day(forecasts: DataFrame, table: KeyedTable) -> None:
    """Upsert forecasts in one batch per prediction date, skipping rows whose trade time key is null."""
    table.create()
    keyed = forecasts.where(col("time_text").isNotNull())
    # Partition the staged data by day so each batch reads only its own files. Unparseable dates share one batch.
    with scratch_scope():
        staged = materialize(
            keyed.withColumn(
                "day", extract_date_string("predicted_at").try_cast("date")
            ),
            "writes",
            "day",
        )
        for (day,) in (
            staged.select(col("day").cast("string")).distinct().orderBy("day").collect()
        ):
            table.upsert(staged.where(col("day").eqNullSafe(day)))


@dataclass(frozen=True)
class TradesExport:
    """A directory of JSON Lines files that downstream systems can read directly.

    Each export is written to a staging directory before it replaces the previous one, which is
    archived under `_exports`. Readers skip that directory because of its leading underscore.
    Replacing a directory that contains non-export files raises `ValueError`.
    """

    spark: SparkSession
    path: str

    def replace(self, trades: DataFrame) -> None:
        archive_dir = f"{self.path}/_exports"
        existing_files = files.list_names(self.spark, self.path)
        is_export = files.exists(self.spark, archive_dir) and all(
            name.startswith("part-") for name in existing_files
        )
        if existing_files and not is_export:
            raise ValueError(f"{self.path} holds files that are no export of trades")
        attempt_dir = f"{archive_dir}/{uuid.uuid4().hex}"
        stringified = trades.select(
            [col(name).cast("string") for name in TRADE_COLUMNS]
        )
        stringified.write.json(f"{attempt_dir}/new", ignoreNullFields=False)
        self._move(self.path, f"{attempt_dir}/replaced")
        self._move(f"{attempt_dir}/new", self.path)

    def read(self) -> DataFrame:
        return self.spark.read.json(
            self.path, schemas.MARKET_TRADES_SCHEMA, mode="FAILFAST"
        )

    def _move(self, source: str, target: str) -> None:
        files.make_directory(self.spark, target)
        for name in files.list_names(self.spark, source):
            files.rename(self.spark, f"{source}/{name}", f"{target}/{name}")


def dedupe_replayed_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the trades table without the duplicates that restarts replayed under new IDs."""
    deduplicated = deduplicate_trades(read_table(spark, data_dir, "market_trades"))
    return write_and_read_back(
        deduplicated, output_dir or new_scratch_path(spark, "trades")
    )


def cluster_stored_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the trades table clustered by key, enabling data skipping for symbol and key lookups."""
    clustered = range_partition_by_key(read_table(spark, data_dir, "market_trades"))
    return write_and_read_back(
        clustered, output_dir or new_scratch_path(spark, "trades")
    )


def merge_feed_into_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the trades table from the feed and count existing and inserted rows per partition key."""
    path = output_dir or new_scratch_path(spark, "trades")
    if not files.exists(spark, f"{path}/_SUCCESS"):
        read_table(spark, data_dir, "market_trades").write.parquet(path)
    merged = backfill(read_table(spark, data_dir, "trade_feed"), path)
    return merged.groupBy("trade_partition").agg(
        count_if(isnull("feed_offset")).alias("kept_count"),
        count("feed_offset").alias("inserted_count"),
        count("*").alias("trade_count"),
    )


def upsert_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert forecasts into a table keyed by symbol and trade time, keeping the latest per key."""
    table = open_forecasts_by_trade_time(
        spark, output_dir or new_scratch_path(spark, "forecasts")
    )
    upsert_by_day(read_table(spark, data_dir, "price_predictions"), table)
    value_columns = [
        name for name in schemas.column_names(table.schema) if name not in table.keys
    ]
    return table.read().select(*table.keys, *value_columns)


def export_market_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full trades table losslessly as JSON Lines and read the export back."""
    export = TradesExport(spark, output_dir or new_scratch_path(spark, "export"))
    export.replace(read_table(spark, data_dir, "market_trades"))
    return export.read()
