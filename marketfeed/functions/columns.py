"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    return [as_column(column).alias(name) for name, column in columns.items()]


def build_struct(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*alias_columns(**fields))


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like `withColumns`, but block predicate pushdown on them.

    Pushing a filter below a projection duplicates the projected expression for every reference.
    Wrapping the columns in a generator evaluates them once, while filters on other columns
    are still pushed down to the scan and avoid unnecessary parsing.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )
