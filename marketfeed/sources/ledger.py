"""A plain Parquet table, partitioned by day and hour, that deduplicates rows by key on insert."""

import operator
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from marketfeed.functions.times import DAY, HOUR, interval_start, utc_day
from marketfeed.schemas import column_names
from marketfeed.sources import files
from marketfeed.sources.scratch import create_small_dataframe

# A batch covering more hours of one day than this is a backfill. It uses one daily slot to avoid many small files.
MOST_LIVE_HOURS = 12

# Spark's directory name for a null partition value.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SLOT_DURATIONS = {"day": DAY, "hour": HOUR}


class _TimeRange(NamedTuple):
    """The min and max timestamp, in microseconds, of a batch's rows in one day partition and hour."""

    day: str
    first: int
    last: int


@dataclass(frozen=True)
class DeduplicatedTable:
    """An insert-only table. Rows with the same key must be identical, so they share a `time` and day partition.

    Each day has one `slot` subpartition per hour of `time`. An insert scans only the slots its batch
    touches, so its cost depends on the number of batches per hour, not on the age of the table.
    Late rows are always accepted. Inserts are idempotent, so a partially written batch can be retried.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    time: str
    # Whether a single batch may contain duplicate keys. Dropping them requires a shuffle.
    repeats: bool = False

    def day(self) -> Column:
        """Return the expression for the `day` partition column."""
        return utc_day(self.time)

    def create(self) -> None:
        files.make_directory(self.spark, self.path)

    def days(self) -> list[str]:
        """List the existing day partition values as strings."""
        return [
            name.removeprefix("day=")
            for name in files.list_names(self.spark, self.path)
        ]

    def is_empty(self) -> bool:
        return not self.days()

    def read(self, days: Collection[str | None] | None = None) -> DataFrame:
        """Read the given day partitions, or the whole table by default."""
        partitions = self.days()
        if days is not None:
            partitions = sorted(
                {day or _NULL_DAY_PARTITION for day in days}.intersection(partitions)
            )
        return self._scan(f"{self.path}/day={day}" for day in partitions)

    def around(self, df: DataFrame, reach: int = 0) -> DataFrame:
        """Return a superset of the stored rows whose time is within `reach` microseconds of any row in `df`."""
        if reach > HOUR:
            raise ValueError("the reach may be one hour at most")
        return self.read() if self.is_empty() else self._within(self._spans(df, reach))

    def insert(self, df: DataFrame, times_df: DataFrame | None = None) -> None:
        """Insert rows with new keys. `df` is evaluated twice, or once if `times_df` supplies all its times and days."""
        time_ranges, new_df = self._spans(
            df if times_df is None else times_df
        ), df.select(column_names(self.schema))
        if self.repeats:
            new_df = new_df.dropDuplicates(list(self.keys))
        if not self.is_empty():
            existing_df = self._within(time_ranges)
            new_df = new_df.join(
                existing_df,
                [new_df[key].eqNullSafe(existing_df[key]) for key in self.keys],
                "left_anti",
            )
        # Sorted files let lookups by key skip most row groups.
        output_df = new_df.withColumn("day", self.day()).withColumn(
            "slot", self._slot(time_ranges)
        )
        sorted_df = output_df.sortWithinPartitions("day", "slot", *self.keys)
        files.create_append_writer(sorted_df).partitionBy("day", "slot").parquet(
            self.path
        )

    def _number_of(self, duration: int) -> Column:
        """Return the index, counted from the epoch, of the hour or day containing each row's time."""
        return call_function(
            "div", unix_micros(interval_start(self.time, duration)), lit(duration)
        )

    def _spans(self, df: DataFrame, reach: int = 0) -> list[_TimeRange]:
        micros = col("_micros")
        hour_start = unix_micros(interval_start(self.time, HOUR))
        shifted_times = explode(
            array(
                *(
                    timestamp_micros(micros + offset)
                    for offset in sorted({-reach, 0, reach})
                )
            )
        )
        non_null_df = df.dropna(subset=self.time)
        exploded_df = non_null_df.withColumn(
            "_micros", unix_micros(self.time)
        ).withColumn(self.time, shifted_times)
        bounds = F.min(greatest(micros - reach, hour_start)), F.max(
            least(micros + reach, hour_start + (HOUR - 1))
        )
        ranges_df = (
            exploded_df.groupBy(hour_start, self.day().alias("day"))
            .agg(*bounds)
            .withColumn("day", _day_partition_value())
        )
        return [_TimeRange(*values) for _, *values in sorted(ranges_df.collect())]

    def _slot(self, time_ranges: Iterable[_TimeRange]) -> Column:
        """Return the expression for the `slot` partition column. Requires the `day` column."""
        hours_per_day = Counter(
            f"{time_range.day}/{time_range.first // DAY}" for time_range in time_ranges
        )
        backfill_days = [
            day for day, count in hours_per_day.items() if count > MOST_LIVE_HOURS
        ]
        is_backfill = concat_ws("/", _day_partition_value(), self._number_of(DAY)).isin(
            backfill_days
        )
        day_slot, hour_slot = (
            concat_ws("-", lit(unit), self._number_of(duration))
            for unit, duration in _SLOT_DURATIONS.items()
        )
        return when(is_backfill, day_slot).otherwise(hour_slot)

    def _within(self, time_ranges: Sequence[_TimeRange]) -> DataFrame:
        slot_paths = {
            f"{self.path}/day={time_range.day}/slot={unit}-{time_range.first // duration}"
            for time_range in time_ranges
            for unit, duration in _SLOT_DURATIONS.items()
        }
        timestamp_bounds = (
            [timestamp_micros(lit(bound)) for bound in bounds]
            for bounds in _merge_time_ranges(time_ranges)
        )
        is_in_range = reduce(
            operator.or_,
            (col(self.time).between(*bounds) for bounds in timestamp_bounds),
            lit(False),
        )
        return self._scan(
            files.filter_existing_paths(self.spark, sorted(slot_paths))
        ).where(is_in_range)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if paths := list(paths):
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return create_small_dataframe(self.spark, self.schema)


def _day_partition_value() -> Column:
    return coalesce(col("day").cast("string"), lit(_NULL_DAY_PARTITION))


def _merge_time_ranges(
    time_ranges: Sequence[_TimeRange], max_ranges: int = 16
) -> list[tuple[int, int]]:
    """Merge time ranges into at most `max_ranges` covering ranges, splitting at the largest gaps."""
    starts, ends = (
        sorted(getattr(time_range, field) for time_range in time_ranges)
        for field in ("first", "last")
    )
    gaps = [
        (prev_end, next_start)
        for prev_end, next_start in zip(ends, starts[1:])
        if prev_end < next_start
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [
        *starts[:1],
        *(bound for gap in largest_gaps for bound in gap),
        *ends[-1:],
    ]
    return list(zip(bounds[::2], bounds[1::2]))
