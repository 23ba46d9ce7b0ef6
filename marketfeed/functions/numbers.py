"""Parsing and validation of numeric strings from venues and data stores."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log, when

from marketfeed.functions.columns import ColumnOrName, as_column

# Stricter than Spark's cast, which also accepts "1.5d" and hexadecimal strings.
NUMBER_TEXT = r"(?i)^ *[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity) *\z"

_MAX_SAFE_EXPONENT = 448


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null if it is invalid. NaN and infinities are accepted."""
    text = as_column(text)
    number = text.try_cast("double")
    is_plain_decimal = text.rlike(r"^[0-9.]*\z")
    # Fast path: plain decimals skip the full regex. A signed "nan" is the only valid input the cast rejects.
    return when(is_plain_decimal, number).when(
        text.rlike(NUMBER_TEXT), coalesce(number, lit(math.nan))
    )


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a number is finite, returning null for null input.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return F.abs(number) < math.inf


def all_finite(*numbers: ColumnOrName) -> Column:
    return reduce(operator.and_, map(is_finite, numbers))


def is_positive(number: ColumnOrName) -> Column:
    """Check whether a number is finite and greater than zero."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def safe_scale_factor(magnitude: float | None) -> float:
    """Return a scale factor that prevents overflow when summing the squares of values up to `magnitude`.

    The factor is a power of two, so scaling loses no precision. It is 1 except for extremely large values.
    """
    return math.ldexp(1.0, min(0, _MAX_SAFE_EXPONENT - math.frexp(magnitude or 0.0)[1]))


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    return as_column(new) / as_column(old) - 1


def basis_points(new: ColumnOrName, old: ColumnOrName) -> Column:
    return relative_change(new, old) * 10_000


def log_return(new: ColumnOrName, old: ColumnOrName) -> Column:
    return log(as_column(new) / as_column(old))
