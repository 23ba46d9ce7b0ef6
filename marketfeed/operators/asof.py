"""As-of join: match each row to the nearest preceding or following candidate row.

Rows and candidates are sorted into a single series, and the nearest candidate is forward- or
backward-filled. No row pairs are generated, so the cost is one sort regardless of row density.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when, xxhash64

from marketfeed.functions.columns import ColumnOrName, as_column, alias_columns
from marketfeed.functions.times import micros_between
from marketfeed.operators.series import Running, Series, WindowFrame


@dataclass(frozen=True)
class AsOfJoin:
    """An as-of join on `keys` that adds `match`, a struct of the matched candidate's `order` and `details` columns.

    `order` names the candidates' timestamp and id columns. The match is the last candidate in that
    order at or before the lookup time, or the first at or after it if `forward` is set. It is null if
    there is no such candidate, or if it is more than `within` microseconds away.
    """

    keys: Sequence[str]
    order: tuple[str, str]
    details: Sequence[str]
    forward: bool = False
    within: int | None = None

    def join(
        self,
        left_df: DataFrame,
        candidates_df: DataFrame,
        at: ColumnOrName,
        row_id: str,
    ) -> DataFrame:
        """Join each row of `left_df` to its match in `candidates_df` as of the time `at`."""
        right_df = candidates_df.select(
            *self.keys, *self.order, *self.details, lit(False).alias("_asks")
        )
        combined_df = left_df.withColumn("_asks", lit(True)).unionByName(
            right_df, allowMissingColumns=True
        )
        return self._matched(
            combined_df,
            col("_asks"),
            at,
            left_df.columns,
            xxhash64(row_id, self.order[1]),
        )

    def among(self, df: DataFrame, asks: Column, at: ColumnOrName) -> DataFrame:
        """Match the rows where `asks` is true against the other rows of `df`, avoiding a second scan."""
        return self._matched(df, asks, at, df.columns, xxhash64(self.order[1]))

    def _matched(
        self,
        combined_df: DataFrame,
        asks: Column,
        at: ColumnOrName,
        output_cols: list[str],
        salt: Column,
    ) -> DataFrame:
        time_col = self.order[0]
        # At equal timestamps, candidates come first in the fill direction. The salt only allows
        # a skewed timestamp to be split; ties are broken by the ordering of the candidate structs.
        sort_cols = {
            "_at": when(asks, as_column(at)).otherwise(col(time_col)),
            "_turn": asks != self.forward,
            "_spread": salt,
        }
        left_cols = {
            name: when(asks, col(name)) for name in output_cols if name not in self.keys
        }
        candidate = when(~asks, struct(*self.order, *self.details))
        series_df = combined_df.select(
            *self.keys, *alias_columns(**sort_cols, **left_cols, _offer=candidate)
        )

        nearest = (
            Running.min("_offer", WindowFrame.ONWARD)
            if self.forward
            else Running.max("_offer")
        )
        matched_df = (
            Series.of(series_df, self.keys, list(sort_cols))
            .running(match=nearest)
            .rows.where(isnull("_offer"))
        )
        match = col("match")
        if self.within is not None:
            match = when(
                F.abs(micros_between("_at", match[time_col])) <= self.within, match
            )
        return matched_df.select(*output_cols, match.alias("match"))
