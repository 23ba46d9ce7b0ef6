"""Liquidation analytics for leveraged positions: totals, price levels, cascades and price impact."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.markets import (
    is_liquidation,
    is_spot,
    normalized_side,
    venue_flag,
)
from marketfeed.functions.numbers import basis_points, relative_change
from marketfeed.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    interval_start,
    add_micros,
    utc_day,
)
from marketfeed.operators.asof import AsOfJoin
from marketfeed.operators.clock import sessionize, apply_time_windows
from marketfeed.operators.keyed import top_per_key
from marketfeed.sources.trades import (
    TRADE_ORDER,
    read_listed_liquidations,
    read_listed_trades,
    read_valid_trades,
)


def aggregate_hourly_totals(liquidations: DataFrame) -> DataFrame:
    """Aggregate count and turnover per asset and hour. Sides other than buy and sell count only in the totals."""

    def sum_side_turnover(side: str) -> Column:
        return F.sum(when(col("side") == side, col("turnover")).otherwise(0.0))

    aggregates = alias_columns(
        liquidation_count=count("*"),
        venue_count=bit_count(bit_or(venue_flag())),
        total_turnover=F.sum("turnover"),
        sell_turnover=sum_side_turnover("sell"),
        buy_turnover=sum_side_turnover("buy"),
        largest_turnover=F.max("turnover"),
    )
    hour = interval_start("trade_time", HOUR).alias("hour_start")
    return (
        liquidations.withColumn("side", normalized_side())
        .groupBy("asset", hour)
        .agg(*aggregates)
    )


def get_largest_per_day(liquidations: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's `top_n` liquidations by turnover, breaking ties by lowest trade ID."""
    with_day = liquidations.withColumn("trade_day", utc_day("trade_time"))
    largest = top_per_key(
        with_day, ["trade_day"], [desc("turnover"), "trade_id"], top_n, "place"
    )
    return largest.select(
        "trade_day",
        "place",
        "trade_id",
        "exchange",
        "symbol",
        "side",
        "trade_time",
        "turnover",
    )


def detect_cascades(
    liquidations: DataFrame, gap: int = 30 * SECOND, min_count: int = 5
) -> DataFrame:
    """Sessionize each asset's liquidations across venues by `gap`, keeping sessions of at least `min_count`."""
    sortable_trade = struct(*TRADE_ORDER, "exchange", "price")
    agg_inputs = liquidations.withColumns(
        {
            "liquidation_count": lit(1),
            "venues": venue_flag(),
            "first": sortable_trade,
            "last": sortable_trade,
        }
    )
    agg_functions = {
        "liquidation_count": F.sum,
        "turnover": F.sum,
        "venues": bit_or,
        "first": F.min,
        "last": F.max,
    }
    sessions = sessionize(agg_inputs, ["asset"], "trade_time", gap, **agg_functions)
    return sessions.where(col("liquidation_count") >= min_count).select(
        "asset",
        "start_time",
        "end_time",
        "liquidation_count",
        bit_count("venues").alias("venue_count"),
        col("first.exchange").alias("first_exchange"),
        "turnover",
        relative_change("last.price", "first.price").alias("price_move"),
    )


def compute_price_impact(trades: DataFrame, horizon: int = MINUTE) -> DataFrame:
    """Compare the asset's last spot prices in the `horizon` before and after each liquidation in listed trades."""
    liquidation_cols = ["trade_id", "asset", "trade_time", "turnover"]
    # Each liquidation needs two as-of price lookups: one at its trade time and one a horizon later.
    lookup_offsets = when(is_liquidation(), lit([0, horizon])).when(
        is_spot(), lit([None])
    )
    exploded = trades.select(
        *liquidation_cols, "price", explode(lookup_offsets).alias("ahead")
    )
    asof_join = AsOfJoin(["asset"], TRADE_ORDER, ["price"], within=horizon)
    joined = asof_join.among(
        exploded, asks=isnotnull("ahead"), at=add_micros("trade_time", col("ahead"))
    )
    prices = alias_columns(
        price_before=F.max(when(col("ahead") == 0, col("match.price"))),
        price_after=F.max(
            when(col("match.trade_time") > col("trade_time"), col("match.price"))
        ),
    )
    impacts = joined.groupBy(liquidation_cols).agg(*prices)
    return impacts.withColumn("impact_bps", basis_points("price_after", "price_before"))


def aggregate_by_price_band(
    liquidations: DataFrame, band_ratio: float = 1.005
) -> DataFrame:
    """Aggregate liquidations per asset, day and price band. Band boundaries grow by a factor of `band_ratio`."""
    band = floor(log("price") / math.log(band_ratio)).cast("int")
    bands = liquidations.groupBy(
        "asset", *alias_columns(trade_day=utc_day("trade_time"), band=band)
    ).agg(*alias_columns(liquidation_count=count("*"), turnover=F.sum("turnover")))
    day_turnover = F.sum("turnover").over(Window.partitionBy("asset", "trade_day"))
    return bands.select(
        "asset",
        "trade_day",
        "band",
        F.pow(lit(band_ratio), "band").alias("band_low"),
        "liquidation_count",
        "turnover",
        try_divide("turnover", day_turnover).alias("day_share"),
    )


def detect_stress_minutes(
    liquidations: DataFrame, min_count: int = 5, factor: float = 5.0
) -> DataFrame:
    """Return minutes whose liquidation turnover exceeds `factor` times the preceding hour's per-minute mean."""

    def compute_baseline(window: WindowSpec) -> dict[str, Column]:
        trailing_turnover = F.sum("turnover").over(window.rangeBetween(-HOUR, -MINUTE))
        return {"baseline": coalesce(trailing_turnover, lit(0.0)) / (HOUR // MINUTE)}

    aggregates = alias_columns(
        liquidation_count=count("*"),
        symbol_count=count_distinct("symbol"),
        turnover=F.sum("turnover"),
    )
    minute_totals = liquidations.groupBy(
        interval_start("trade_time", MINUTE).alias("minute_start")
    ).agg(*aggregates)
    with_baseline = apply_time_windows(
        minute_totals, [], "minute_start", compute_baseline, before=HOUR
    )
    is_stressed = (col("liquidation_count") >= min_count) & (
        col("turnover") > factor * col("baseline")
    )
    return with_baseline.where(is_stressed).withColumn(
        "stress_ratio", try_divide("turnover", "baseline")
    )


def hourly_liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each asset's liquidations per hour across venues, split into forced sells and buys."""
    return aggregate_hourly_totals(read_listed_liquidations(spark, data_dir))


def largest_liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty largest liquidations of each day across all venues."""
    return get_largest_per_day(
        read_valid_trades(spark, data_dir).where(is_liquidation())
    )


def liquidation_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of liquidations per asset across venues."""
    return detect_cascades(read_listed_liquidations(spark, data_dir))


def liquidation_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how an asset's spot price moves in the minute after each liquidation."""
    return compute_price_impact(read_listed_trades(spark, data_dir))


def liquidation_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily heat map of the price levels at which an asset's positions were liquidated."""
    return aggregate_by_price_band(read_listed_liquidations(spark, data_dir))


def market_stress_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the minutes in which market-wide liquidations spike above the preceding hour's baseline."""
    return detect_stress_minutes(
        read_valid_trades(spark, data_dir).where(is_liquidation())
    )
