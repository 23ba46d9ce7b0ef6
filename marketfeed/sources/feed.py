"""The event feed: keyed records in a few partitions, backed by a directory or a Kafka topic.

Both backends return rows matching `schemas.TRADE_FEED_SCHEMA`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from marketfeed import schemas
from marketfeed.functions.columns import alias_columns
from marketfeed.sources.scratch import create_small_dataframe
from marketfeed.sources.tables import stream_files
from marketfeed.sources.versions import AppendTable, SnapshotTable, Version

FEED_PARTITIONS = 3
# Topics have few partitions and a hot symbol can skew one, so each partition is split into tasks of this size.
KAFKA_RECORDS_PER_TASK = 500_000
# Maximum micro-batch size when catching up on a backlog.
KAFKA_RECORDS_PER_BATCH = 200_000_000
# In milliseconds: discover new partitions and leaders within 30 s, and reconnect to brokers with a 1 to 5 s backoff.
KAFKA_CONNECTION = {
    "kafka.metadata.max.age.ms": "30000",
    "kafka.reconnect.backoff.ms": "1000",
    "kafka.reconnect.backoff.max.ms": "5000",
}

# `monotonically_increasing_id` stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def feed_partition(key: Column) -> Column:
    return pmod(F.hash(key), lit(FEED_PARTITIONS))


@dataclass(frozen=True)
class FileFeed(AppendTable):
    """A file-backed feed. `schema` may include extra lineage columns."""

    schema: str = schemas.TRADE_FEED_SCHEMA

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Assign offsets to the records and publish them atomically.

        Each task writes its own file per feed partition, which avoids a shuffle and keeps the low
        partition count from limiting parallelism. Within a batch, `produced_at` defines record order.
        """
        num_tasks = max(df.rdd.getNumPartitions(), 1)
        relative_offset = (
            monotonically_increasing_id() % _ROWS_PER_TASK * num_tasks
            + spark_partition_id()
        )

        def write_batch(staged_version: Version) -> None:
            records = df.withColumn(
                "feed_offset", relative_offset + self._next_offset()
            )
            output = records.select(
                *schemas.column_names(self.schema),
                col("feed_partition").alias("partition"),
            )
            output.write.partitionBy("partition").parquet(staged_version.path)

        self.publish(write_batch, label)

    def stream(self) -> DataFrame:
        self.create()
        return stream_files(self.spark, self.path, self.schema, nested=True)

    def stream_from_end(self, start_offset_dir: str) -> DataFrame:
        """Stream records starting from the latest offset.

        The first call saves the feed's end offset in `start_offset_dir` and later calls reuse it, so
        a restarted consumer doesn't miss records published while it was down.
        """
        offset_table = SnapshotTable(self.spark, start_offset_dir, "feed_offset bigint")
        if not offset_table.latest():
            offset_table.replace(
                create_small_dataframe(
                    self.spark,
                    offset_table.schema,
                    [{"feed_offset": self._next_offset()}],
                )
            )
        return self.stream().where(
            col("feed_offset") >= offset_table.read().first().feed_offset
        )

    def _next_offset(self) -> int:
        """Return the next offset. Offsets increase across batches, so the latest non-empty batch has the maximum."""
        reader = self.spark.read.schema("feed_offset bigint")
        for version in self.newest_first():
            (max_offset,) = (
                reader.parquet(version.path).agg(F.max("feed_offset")).first()
            )
            if max_offset is not None:
                return max_offset + 1
        return 0


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka-backed feed. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    topic: str
    # Starting offsets when there is no checkpoint: "earliest" or "latest".
    start: str = "earliest"
    # Additional connector options, such as authentication settings.
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Publish records with at-least-once delivery: Kafka can't deduplicate a replayed batch by its label."""
        as_kafka_records(df).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read(self) -> DataFrame:
        options = self.read_options() | {"startingOffsets": "earliest"}
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def stream_from_end(self, start_offset_dir: str) -> DataFrame:
        """Stream records starting from the latest offsets, which Spark saves in the query's checkpoint."""
        return replace(self, start="latest").stream()

    def read_options(self) -> dict[str, str]:
        # Records that expired before being read are unrecoverable, so warn on data loss instead of failing.
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.start,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(KAFKA_RECORDS_PER_TASK),
            "maxOffsetsPerTrigger": str(KAFKA_RECORDS_PER_BATCH),
            **KAFKA_CONNECTION,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.enable.idempotence": "true",
            **KAFKA_CONNECTION,
            **self.options,
        }


Feed = FileFeed | KafkaFeed


def as_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(alias_columns(key="record_key", value="record_value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select("offset", "partition", "timestamp", "key", "value").toDF(
        *schemas.column_names(schemas.TRADE_FEED_SCHEMA)
    )
