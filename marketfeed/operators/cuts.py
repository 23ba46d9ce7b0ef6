"""Range partitioning of long series into blocks, to balance rows across tasks.

Block boundaries (cuts) follow the data distribution, so a one-second burst is split as evenly as a
busy year. They are chosen from a sample, but only affect partitioning, never which rows are
processed. They are literals in the query plan, so task retries assign rows deterministically.

Each cut has three marks: the start of the overlap needed by the next block, the boundary itself,
and the end of the overlap needed by the previous block. A row's `PLACE` is the number of marks at
or before it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    from_json,
    get,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from marketfeed.functions.columns import ColumnOrName, with_columns_no_pushdown

BLOCK = "_block"
PLACE = "_place"

# Minimum target block size. On large inputs, blocks grow so there are only a few per shuffle partition.
BLOCK_ROWS_SETTING = "spark.marketfeed.blockRows"
DEFAULT_BLOCK_ROWS = 32_768
BLOCKS_PER_PARTITION = 8
MAX_BOUNDARIES = 16_384
SAMPLES_PER_BLOCK = 128

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Cuts:
    """Block boundaries for all series in a DataFrame. Falsy if there are none."""

    keys: Sequence[str]
    order: Sequence[str]
    # JSON-encoded key and order columns of each mark, in ascending order.
    marks: Sequence[str] = ()
    key_hashes: Sequence[int] = ()

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        before: int,
        after: int,
    ) -> "Cuts":
        """Sample rows uniformly and place a boundary at every nth sample of each key.

        Samples are distinct input rows, so an overlap that starts `before` samples ahead of a boundary
        always contains at least that many rows, regardless of which rows were sampled.
        """
        conf = df.sparkSession.conf
        block_rows = int(conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
        stride = max(min(SAMPLES_PER_BLOCK, block_rows), before + after + 1)
        max_boundaries = min(
            BLOCKS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
            MAX_BOUNDARIES,
        )
        samples = _sample_rows(
            df, [*keys, *order], share=stride / block_rows, most=max_boundaries * stride
        )

        key_fields = [col("probe")[key] for key in keys]
        window = Window.partitionBy(*key_fields).orderBy("probe")
        marks = array(
            lag("probe", before).over(window),
            "probe",
            lead("probe", after).over(window),
        )
        is_candidate = row_number().over(window) % stride == 0
        has_enough_remaining = (
            lead("probe", max(after, stride // 2)).over(window).isNotNull()
        )
        boundaries = samples.withColumns(
            {"marks": marks, "is_cut": is_candidate & has_enough_remaining}
        ).where("is_cut")

        sorted_marks = flatten(sort_array(collect_list("marks")))
        json_marks = transform(
            sorted_marks, lambda mark: to_json(mark, _LOSSLESS_JSON_OPTIONS)
        )
        return cls(
            keys,
            order,
            *boundaries.agg(json_marks, collect_set(_key_hash(key_fields))).first(),
        )

    def __bool__(self) -> bool:
        return bool(self.marks)

    def is_divided(self) -> Column:
        """Return whether a row belongs to a series that is split into multiple blocks."""
        return _key_hash(self.keys).isin(list(self.key_hashes))

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the `PLACE` and `BLOCK` columns. Both are 0 for every row of an unsplit series.

        The binary search is unrolled into one projection per step, which Spark can compile, unlike a loop.
        """
        search_key = when(self.is_divided(), struct(*self.keys, *self.order))
        search_df = df.withColumns({"_sought": search_key, PLACE: lit(0)})
        for power in reversed(range(len(self.marks).bit_length())):
            midpoints = self._as_array(self.marks[2**power - 1 :: 2 ** (power + 1)], df)
            in_upper_half = col("_sought") >= get(midpoints, PLACE)
            search_df = search_df.withColumn(
                PLACE, col(PLACE) * 2 + when(in_upper_half, 1).otherwise(0)
            )
        return with_columns_no_pushdown(
            search_df.drop("_sought"), **{PLACE: col(PLACE), BLOCK: primary_block()}
        )

    def blocks(self, df: DataFrame) -> DataFrame:
        """Return the keys and `BLOCK` on both sides of each boundary, without scanning `df`."""
        boundaries = df.sparkSession.tvf.posexplode(
            self._as_array(self.marks[1::3], df)
        )
        adjacent_blocks = explode(array("pos", col("pos") + 1))
        return boundaries.select(
            *[f"col.{key}" for key in self.keys], adjacent_blocks.alias(BLOCK)
        )

    def _as_array(self, marks: Sequence[str], df: DataFrame) -> Column:
        schema = ArrayType(
            StructType([df.schema[name] for name in (*self.keys, *self.order)])
        )
        return from_json(lit(f"[{','.join(marks)}]"), schema, _LOSSLESS_JSON_OPTIONS)


def primary_block() -> Column:
    """Return the block that a row belongs to, derived from its `PLACE`."""
    return ((col(PLACE) + 1) / 3).cast("int")


def primary_and_adjacent_blocks() -> Column:
    """Return a row's primary block, plus the adjacent block if the row is in a boundary overlap."""
    block, zone = primary_block(), col(PLACE) % 3
    return (
        when(zone == 1, array(block, block + 1))
        .when(zone == 2, array(block, block - 1))
        .otherwise(array(block))
    )


def _key_hash(keys: Sequence[ColumnOrName]) -> Column:
    """Hash the key columns. The leading literal keeps the call valid when `keys` is empty."""
    return xxhash64(lit(0), *keys)


def _sample_rows(
    df: DataFrame, columns: Sequence[str], share: float, most: int
) -> DataFrame:
    """Return a uniform, deterministic sample with approximate fraction `share`, capped at `most` rows."""
    # Hash only the last column so that Spark pushes the filter down to the scan, ahead of any parsing.
    uniform_hash = xxhash64(columns[-1]) / 2.0**64 + 0.5
    sample = struct(*columns)
    bucket = pmod(xxhash64(sample), lit(most))
    return (
        df.where(uniform_hash <= share)
        .groupBy(bucket)
        .agg(min_by(sample, uniform_hash).alias("probe"))
    )
