"""The consolidated trade tape, OHLC candles and turnover bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, inline, lit, struct, when

from marketfeed.functions.columns import ColumnOrName, alias_columns, build_struct
from marketfeed.functions.markets import is_liquidation, normalized_side
from marketfeed.functions.times import DAY, HOUR, MINUTE, interval_start
from marketfeed.operators.recurrence import run_recurrence
from marketfeed.operators.runs import ENDS_RUN, RUN_NO, SumRuns
from marketfeed.operators.series import Running, Series
from marketfeed.sources.scratch import new_scratch_path, write_and_read_back
from marketfeed.sources.trades import (
    TRADE_ORDER,
    read_listed_trades,
    read_valid_trades,
    read_spot_trades,
)

RESOLUTIONS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# Maps each partial candle column to the aggregate function that merges it.
_CANDLE_MERGE_FUNCTIONS = {
    "first": F.min,
    "last": F.max,
    "high_price": F.max,
    "low_price": F.min,
    "volume": F.sum,
    "turnover": F.sum,
    "trade_count": F.sum,
}


def opening_price() -> Column:
    """Return an aggregate expression for the price of a group's first trade."""
    return F.min(struct(*TRADE_ORDER, "price"))["price"]


def closing_price() -> Column:
    """Return an aggregate expression for the price of a group's last trade."""
    return F.max(struct(*TRADE_ORDER, "price"))["price"]


def get_closing_prices(
    trades: DataFrame, keys: Sequence[str], interval_length: int
) -> DataFrame:
    """Return the keys, `interval_start` and `close` for each tumbling window that has trades."""
    interval = interval_start("trade_time", interval_length).alias("interval_start")
    return trades.groupBy(*keys, interval).agg(closing_price().alias("close"))


def build_partial_candles(
    trades: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order_cols: Sequence[str] = TRADE_ORDER,
) -> DataFrame:
    """Aggregate each group of trades into a mergeable partial candle. `order_cols` determines its open and close."""
    price = col("price")
    sortable_trade = struct(*order_cols, "price")
    ohlc_inputs = {
        "first": sortable_trade,
        "last": sortable_trade,
        "high_price": price,
        "low_price": price,
    }
    return _merge_partial_candles(
        trades.withColumns(
            {**ohlc_inputs, "volume": col("quantity"), "trade_count": lit(1)}
        ),
        group_cols,
    )


def candles(partial_candles: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the output of `build_partial_candles` into one candle per group."""
    return _merge_partial_candles(partial_candles, group_cols).select(
        *group_cols,
        col("first.price").alias("open_price"),
        "high_price",
        "low_price",
        col("last.price").alias("close_price"),
        "volume",
        (col("turnover") / col("volume")).alias("vwap"),
        "trade_count",
    )


def _merge_partial_candles(
    partial_candles: DataFrame, group_cols: Sequence[ColumnOrName]
) -> DataFrame:
    return partial_candles.groupBy(*group_cols).agg(
        *[
            merge_fn(name).alias(name)
            for name, merge_fn in _CANDLE_MERGE_FUNCTIONS.items()
        ]
    )


def build_multi_resolution_candles(trades: DataFrame) -> DataFrame:
    """Build each symbol's candles at all `RESOLUTIONS`, rolling up minute candles so trades are scanned once."""
    minute_candles = build_partial_candles(
        trades, ["symbol", interval_start("trade_time", MINUTE).alias("minute")]
    )
    periods = [
        build_struct(
            resolution=lit(name), candle_start=interval_start("minute", interval_length)
        )
        for name, interval_length in RESOLUTIONS.items()
    ]
    return candles(
        minute_candles.select("*", inline(array(*periods))),
        ["symbol", "resolution", "candle_start"],
    )


def tape(trades: DataFrame) -> DataFrame:
    """Return listed trades from all venues with a time-ordered sequence number and running turnover per asset."""
    kind = when(is_liquidation(), "liquidation").otherwise("trade")
    entries = trades.withColumns({"kind": kind, "side": normalized_side()})
    running_totals = {
        "seq": Running.count(),
        "running_turnover": Running.sum("turnover"),
    }
    numbered = Series.of(entries, ["asset"], TRADE_ORDER).running(**running_totals).rows
    return numbered.select(
        "trade_id",
        "asset",
        "exchange",
        "kind",
        "side",
        "trade_time",
        "price",
        "quantity",
        *running_totals,
    )


def bars(trades: DataFrame, size: float = 50_000.0) -> DataFrame:
    """Aggregate each symbol's trades into bars. A bar closes on the trade at which its turnover reaches `size`."""
    projected = trades.select("symbol", *TRADE_ORDER, "price", "turnover")
    with_runs = run_recurrence(
        projected, "symbol", TRADE_ORDER, "turnover", SumRuns(size)
    )
    aggregates = alias_columns(
        start_time=F.min("trade_time"),
        end_time=F.max("trade_time"),
        open_price=opening_price(),
        close_price=closing_price(),
        trade_count=count("*"),
        turnover=F.max("total"),
        complete=bool_or(ENDS_RUN),
    )
    return with_runs.groupBy("symbol", col(RUN_NO).alias("bar_no")).agg(*aggregates)


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute, hour and day candles with volume and VWAP for each symbol."""
    return build_multi_resolution_candles(read_valid_trades(spark, data_dir))


def unified_trade_tape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the trades and liquidations of all venues into one stored, time-ordered tape per asset."""
    return write_and_read_back(
        tape(read_listed_trades(spark, data_dir)),
        output_dir or new_scratch_path(spark, "tape"),
    )


def turnover_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each spot symbol's trades into bars of roughly equal turnover, sampling by activity instead of time."""
    return bars(read_spot_trades(spark, data_dir))
