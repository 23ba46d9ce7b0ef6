"""Data quality checks and trade cleaning for the stored tables."""

import logging
import operator
from collections.abc import Callable
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, when

from marketfeed.functions.columns import with_columns_no_pushdown
from marketfeed.functions.markets import partition_key
from marketfeed.functions.numbers import all_finite, is_finite
from marketfeed.functions.times import event_time
from marketfeed.sources.scratch import create_small_dataframe
from marketfeed.sources.tables import read_table
from marketfeed.sources.trades import AMOUNT_COLUMNS, cast_to_doubles

log = logging.getLogger(__name__)

# The stored notional value is rounded to cents.
NOTIONAL_TOLERANCE = 0.01

_REQUIRED_COLUMNS = ("symbol", "exchange", "side", "time_text")


def clean_trades(trades: DataFrame) -> DataFrame:
    """Cast amounts to double and drop trades with null required columns or non-numeric amounts."""
    complete = trades.dropna(subset=list(_REQUIRED_COLUMNS))
    typed = with_columns_no_pushdown(
        complete, **cast_to_doubles(trades, *AMOUNT_COLUMNS)
    )
    # Avoid `dropna` here because it also treats NaN as missing.
    numeric = typed.where(
        " AND ".join(f"{name} IS NOT NULL" for name in AMOUNT_COLUMNS)
    )
    return numeric.select(
        "trade_id", "symbol", "exchange", "side", *AMOUNT_COLUMNS, "time_text"
    )


def is_clean(trades: DataFrame) -> Column:
    """Return a predicate matching the rows that `clean_trades` keeps."""
    return reduce(
        operator.and_,
        map(
            isnotnull,
            [*_REQUIRED_COLUMNS, *cast_to_doubles(trades, *AMOUNT_COLUMNS).values()],
        ),
    )


def find_rule_violations(trades: DataFrame) -> DataFrame:
    """Return one row per trade and violated data quality rule."""
    typed = with_columns_no_pushdown(
        trades,
        has_time=event_time("time_text").isNotNull(),
        **cast_to_doubles(trades, *AMOUNT_COLUMNS),
    )
    price, quantity, notional = map(col, AMOUNT_COLUMNS)
    has_finite_amounts = all_finite(*AMOUNT_COLUMNS).eqNullSafe(True)
    has_key_parts = col("symbol").isNotNull() & col("has_time")
    rules = {
        "missing_text": isnull("exchange") | isnull("symbol") | isnull("side"),
        "bad_number": ~has_finite_amounts,
        "not_positive": (is_finite(price) & (price <= 0))
        | (is_finite(quantity) & (quantity <= 0)),
        "bad_time": ~col("has_time"),
        "wrong_notional": has_finite_amounts
        & (F.abs(notional - price * quantity) > NOTIONAL_TOLERANCE),
        "wrong_partition": has_key_parts
        & (col("trade_partition") != partition_key("symbol", "time_text")),
    }
    violations = explode(
        array(
            *[when(is_violated, rule_name) for rule_name, is_violated in rules.items()]
        )
    )
    return typed.select("trade_id", violations.alias("fault")).where(
        col("fault").isNotNull()
    )


def build_health_report(
    spark: SparkSession, row_counters: dict[str, Callable[[], int]]
) -> DataFrame:
    """Report each table as 'healthy', 'empty' or 'unavailable'. A read failure doesn't stop the other checks."""

    def check_table(name: str) -> dict:
        try:
            row_count = row_counters[name]()
        except (PySparkException, Py4JJavaError, OSError) as error:
            log.error("table %s cannot be read: %s", name, error)
            return {"table_name": name, "status": "unavailable"}
        return {
            "table_name": name,
            "row_count": row_count,
            "status": "healthy" if row_count else "empty",
        }

    return create_small_dataframe(
        spark,
        "table_name string, row_count bigint, status string",
        map(check_table, row_counters),
    )


def clean_stored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the all-string trades table to typed trade history, dropping malformed rows."""
    return clean_trades(read_table(spark, data_dir, "market_trades"))


def audit_stored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored trades against the table's data quality rules and list every violation."""
    return find_rule_violations(read_table(spark, data_dir, "market_trades"))


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the trades and forecasts tables are readable and non-empty."""

    def count_rows(name: str) -> int:
        return read_table(spark, data_dir, name).count()

    return build_health_report(
        spark,
        {
            name: partial(count_rows, name)
            for name in ("market_trades", "price_predictions")
        },
    )
