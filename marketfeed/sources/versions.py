"""Atomic writes using numbered version directories, and three table types built on them.

Each version is written to a hidden staging directory and then renamed, so readers never see a partial
write. As with streaming checkpoints, this requires atomic renames and a single writer per directory.
Nothing is ever deleted; superseded versions are left to the storage retention policy.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from marketfeed.operators.keyed import latest_by_key
from marketfeed.schemas import column_names
from marketfeed.sources import files
from marketfeed.sources.scratch import create_small_dataframe

# For each size N, a keyed table compacts the last N batches into one version every N batches.
COMPACTION_SIZES = (64, 4096)
# Versions per shard directory. Finding the latest version only lists the shards and the contents of one of them.
SHELF_SIZE = 512


class Version(NamedTuple):
    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionStore:
    """Immutable version directories under `path`, numbered from 1."""

    spark: SparkSession
    path: str

    def create(self) -> None:
        files.make_directory(self.spark, self.path)

    def newest_first(self) -> Iterator[Version]:
        for shard in reversed(files.list_names(self.spark, self.path)):
            yield from reversed(self._on_shelf(f"{self.path}/{shard}"))

    def published(self) -> list[Version]:
        return sorted(self.newest_first())

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def publish(
        self, write_fn: Callable[[Version], None], label: str | None = None
    ) -> Version:
        """Stage the next version with `write_fn` and commit it atomically.

        `label` is an idempotency key for a unit of work, such as a micro-batch. If the latest version
        already has that label, the call is treated as a replay and nothing is written.
        """
        latest = self.latest()
        if latest and latest.label == label:
            return latest
        attempt_id = uuid.uuid4().hex
        staged = Version(
            latest.number + 1 if latest else 1,
            label or attempt_id,
            f"{self.path}/_draft-{attempt_id}",
        )
        write_fn(staged)
        shard_dir = self._shelf_of(staged.number)
        committed = staged._replace(
            path=f"{shard_dir}/{staged.number:010d}-{staged.label}"
        )
        files.make_directory(self.spark, shard_dir)
        files.rename(self.spark, staged.path, committed.path)
        return committed

    def _shelf_of(self, number: int) -> str:
        return f"{self.path}/{number // SHELF_SIZE:07d}"

    def _on_shelf(self, shard_dir: str) -> list[Version]:
        entries = (
            (name, *name.split("-", 1))
            for name in files.list_names(self.spark, shard_dir)
        )
        return [
            Version(int(number), label, f"{shard_dir}/{name}")
            for name, number, label in entries
        ]


@dataclass(frozen=True)
class _Table(VersionStore):
    schema: str

    def _write(self, rows: DataFrame, label: str | None) -> None:
        self.publish(
            lambda staged: rows.select(column_names(self.schema)).write.parquet(
                staged.path
            ),
            label,
        )


class AppendTable(_Table):
    """An append-only table with one version per batch."""

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        self._write(rows, label)

    def read(self) -> DataFrame:
        if not self.latest():
            return create_small_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )


class SnapshotTable(_Table):
    """A small table that is fully replaced on each write."""

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        self._write(rows, label)

    def read(self) -> DataFrame:
        latest = self.latest()
        if not latest:
            return create_small_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(latest.path)


@dataclass(frozen=True)
class KeyedTable(_Table):
    """A merge-on-read table with one row per key. Upserts write only their own rows, and reads deduplicate.

    The row with the highest `precedence` values is kept, regardless of batch order. Without those
    columns the last write wins, and keys must be unique within a batch. Batches are compacted
    periodically, so reads scan few directories without the whole table having to be rewritten.

    With `buckets`, files are hash-partitioned on the first key column, and a lookup scans only its bucket.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = ()
    fold_sizes: Sequence[int] = COMPACTION_SIZES
    buckets: int = 0

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        def write_version(staged: Version) -> None:
            batch_df = rows.select(
                *column_names(self.schema), lit(staged.number).alias("_version")
            )
            paths_to_compact = self._paths(
                staged.number - 1, after=staged.number - self._batches_in(staged.number)
            )
            if paths_to_compact:
                batch_df = batch_df.unionByName(self._stored(paths_to_compact))
            if paths_to_compact or self.precedence:
                batch_df = self._winners(batch_df)
            if self.buckets:
                bucketed_df = batch_df.withColumn(
                    "bucket", self._bucket(col(self.keys[0]))
                ).hint("rebalance", "bucket")
                bucketed_df.sortWithinPartitions(
                    "bucket", *self.keys
                ).write.partitionBy("bucket").parquet(staged.path)
            else:
                batch_df.write.parquet(staged.path)

        self.publish(write_version, label)

    def read(self, first_key: str | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered on the first key column."""
        paths = self._current_paths()
        if first_key is not None and self.buckets:
            (bucket,) = self.spark.range(1).select(self._bucket(lit(first_key))).first()
            paths = files.filter_existing_paths(
                self.spark, [f"{path}/bucket={bucket}" for path in paths]
            )
        df = self._stored(paths)
        if first_key is not None:
            df = df.where(col(self.keys[0]) == first_key)
        return (self._winners(df) if len(paths) > 1 else df).drop("_version")

    def unmerged(self) -> DataFrame:
        """Return the stored rows, including superseded ones not yet compacted. Counting them reads only Parquet footers."""
        return self._stored(self._current_paths()).drop("_version")

    def _bucket(self, first_key: Column) -> Column:
        return pmod(xxhash64(first_key), lit(self.buckets))

    def _current_paths(self) -> list[str]:
        latest = self.latest()
        return self._paths(latest.number) if latest else []

    def _batches_in(self, number: int) -> int:
        return max((size for size in self.fold_sizes if number % size == 0), default=1)

    def _paths(self, number: int, after: int = 0) -> list[str]:
        """Return the minimal set of version paths covering the batches in (`after`, `number`]."""
        version_numbers = set()
        while number > after:
            version_numbers.add(number)
            number -= self._batches_in(number)
        shards = sorted(set(map(self._shelf_of, version_numbers)))
        return [
            version.path
            for shard in shards
            for version in self._on_shelf(shard)
            if version.number in version_numbers
        ]

    def _stored(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, _version int"
        if not paths:
            return create_small_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, self.keys, [*self.precedence, "_version"])
