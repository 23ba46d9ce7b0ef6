"""Skew-tolerant window calculations over ordered series of any length.

`Window.partitionBy("symbol")` sends all rows of a symbol to one task, and one symbol can account for
a third of the market. `Series` splits long series into consecutive blocks, evaluates the window per
block, and handles frames that cross block boundaries:

* `sliding` frames get the few overlapping rows they need from adjacent blocks;
* `running` aggregates are merged with one partial aggregate of the other blocks.

Every row is processed, and the results match those of a regular window. Operations chained on one
`Series` share a single shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from marketfeed.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    build_struct,
)
from marketfeed.operators.cuts import (
    BLOCK,
    PLACE,
    Cuts,
    primary_and_adjacent_blocks,
    primary_block,
)
from marketfeed.sources.scratch import materialize


class WindowFrame(Enum):
    """The frame of a running aggregate, relative to the current row."""

    THROUGH = auto()
    BEFORE = auto()
    ONWARD = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class Running:
    """An aggregate over a `WindowFrame` whose partial results can be merged. Nulls are ignored."""

    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    span: WindowFrame

    @classmethod
    def sum(
        cls, value: ColumnOrName, span: WindowFrame = WindowFrame.THROUGH
    ) -> "Running":
        return cls(F.sum, lambda a, b: coalesce(a + b, a, b), as_column(value), span)

    @classmethod
    def count(cls, span: WindowFrame = WindowFrame.THROUGH) -> "Running":
        return cls.sum(lit(1), span)

    @classmethod
    def max(
        cls, value: ColumnOrName, span: WindowFrame = WindowFrame.THROUGH
    ) -> "Running":
        return cls(F.max, greatest, as_column(value), span)

    @classmethod
    def min(
        cls, value: ColumnOrName, span: WindowFrame = WindowFrame.THROUGH
    ) -> "Running":
        return cls(F.min, least, as_column(value), span)

    def within_block(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        frame_end = -1 if self.span is WindowFrame.BEFORE else Window.currentRow
        return self.aggregate(self.value).over(
            self._frame([*keys, BLOCK], order, frame_end)
        )

    def across_blocks(self, total_col: str, keys: Sequence[str]) -> Column:
        return self.aggregate(total_col).over(self._frame(keys, [BLOCK], -1))

    def combined(self, carry: Column, local: Column) -> Column:
        return (
            coalesce(carry, local)
            if self.span is WindowFrame.WHOLE
            else self.merge(carry, local)
        )

    def _frame(
        self, partition_cols: Sequence[str], order: Sequence[str], frame_end: int
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols)
        if self.span is WindowFrame.WHOLE:
            return window
        # Spark evaluates expanding frames in linear time, but shrinking frames in quadratic time,
        # so forward-looking frames are computed as expanding frames in reverse sort order.
        ordered_window = window.orderBy(
            *(map(desc, order) if self.span is WindowFrame.ONWARD else order)
        )
        return ordered_window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class Series:
    """A DataFrame with one ordered series per key. Create it with `Series.of` and read the result from `rows`."""

    blocks: DataFrame
    cuts: Cuts

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Split `df` into blocks, using one lightweight sampling pass to find the boundaries.

        `order` is ascending with nulls first, and its last column should be a unique tiebreaker, such
        as an ID. `before` and `after` are the maximum preceding and following rows in `sliding` frames.
        """
        cuts = Cuts.find(df, keys, order, before, after)
        return cls(cuts.placed(df) if cuts else df.withColumn(BLOCK, lit(0)), cuts)

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(BLOCK, PLACE)

    def with_columns(self, **columns: Column) -> "Series":
        return replace(self, blocks=self.blocks.withColumns(columns))

    def where(self, condition: ColumnOrName) -> "Series":
        """Filter the series. Apply this after `sliding`, whose block overlaps assume no rows were removed."""
        return replace(self, blocks=self.blocks.where(condition))

    def reordered(self, order: Sequence[str]) -> "Series":
        """Change the sort order. Unsplit series fit in one block in any order, so they are not resampled."""
        if not self.cuts:
            return replace(self, cuts=replace(self.cuts, order=order))
        return Series.of(materialize(self.rows, "series"), self.cuts.keys, order)

    def sliding(self, columns: Callable[[WindowSpec], dict[str, Column]]) -> "Series":
        """Add window expressions whose frames stay within `before` preceding and `after` following rows."""
        window_exprs = columns(
            Window.partitionBy(*self.cuts.keys, BLOCK).orderBy(*self.cuts.order)
        )
        if not self.cuts:
            return self.with_columns(**window_exprs)
        overlapping = self.blocks.withColumn(
            BLOCK, explode(primary_and_adjacent_blocks())
        )
        return replace(
            self,
            blocks=overlapping.withColumns(window_exprs).where(
                col(BLOCK) == primary_block()
            ),
        )

    def running(self, **aggregates: Running) -> "Series":
        """Add running aggregates. Their names must not collide with existing columns."""
        keys, order = self.cuts.keys, self.cuts.order
        local = self.with_columns(
            **{name: agg.within_block(keys, order) for name, agg in aggregates.items()}
        )
        if not self.cuts:
            return local
        # Safe to broadcast: at most two rows per boundary, and the number of boundaries is capped.
        carries = broadcast(self._carries(aggregates))
        joined = local.blocks.join(
            carries, struct(*keys, BLOCK) == col("_receiver"), "left"
        )
        merged = {
            name: agg.combined(col("_carry")[name], col(name))
            for name, agg in aggregates.items()
        }
        return replace(
            self, blocks=joined.withColumns(merged).drop("_receiver", "_carry")
        )

    def _carries(self, aggregates: dict[str, Running]) -> DataFrame:
        """Compute the carry for each block of a split series: the partial aggregates from its other blocks."""
        keys = self.cuts.keys
        values = alias_columns(**{name: agg.value for name, agg in aggregates.items()})
        split_df = self.blocks.where(self.cuts.is_divided()).select(
            *keys, BLOCK, *values
        )
        # Spark prunes inputs that this filter rules out. The union ensures that emptied blocks still get a carry.
        non_null_df = split_df.where(
            " OR ".join(f"{name} IS NOT NULL" for name in aggregates)
        )
        all_blocks = non_null_df.unionByName(
            self.cuts.blocks(self.blocks), allowMissingColumns=True
        )

        totals = alias_columns(
            **{name: agg.aggregate(name) for name, agg in aggregates.items()}
        )
        carry = build_struct(
            **{name: agg.across_blocks(name, keys) for name, agg in aggregates.items()}
        )
        block_totals = all_blocks.groupBy(*keys, BLOCK).agg(*totals)
        return block_totals.select(
            alias_columns(_receiver=struct(*keys, BLOCK), _carry=carry)
        )
