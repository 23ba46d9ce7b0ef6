"""Cross-venue analytics: aligned prices, spreads, lead-lag correlation and market share."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lag,
    lit,
    min_by,
    signum,
    struct,
    try_divide,
    when,
)

from marketfeed.functions.columns import alias_columns, build_struct
from marketfeed.functions.markets import EXCHANGES, SPOT_EXCHANGES
from marketfeed.functions.numbers import basis_points, log_return
from marketfeed.functions.times import (
    MINUTE,
    SECOND,
    interval_start,
    micros_between,
    add_micros,
    utc_day,
)
from marketfeed.operators.asof import AsOfJoin
from marketfeed.operators.clock import apply_time_windows
from marketfeed.operators.correlation import correlation
from marketfeed.plans.markets.prices import get_closing_prices, closing_price
from marketfeed.sources.trades import TRADE_ORDER, read_listed_trades, read_spot_trades


def build_price_grid(trades: DataFrame, max_age_minutes: int = 5) -> DataFrame:
    """Return each venue's latest price per asset and minute boundary, if less than `max_age_minutes` old."""
    minute_ceiling = interval_start(add_micros("trade_time", MINUTE - 1), MINUTE).alias(
        "quoted_at"
    )
    supported_trades = trades.where(col("exchange").isin(*EXCHANGES))
    quotes = supported_trades.groupBy("asset", "exchange", minute_ceiling).agg(
        closing_price().alias("price")
    )
    forward_filled = quotes.withColumn(
        "age", explode(lit(list(range(max_age_minutes))))
    )

    grid_time = add_micros("quoted_at", col("age").cast("bigint") * MINUTE).alias(
        "grid_time"
    )
    latest_prices = {
        f"{exchange.lower()}_price": min_by(
            "price", when(col("exchange") == exchange, col("age"))
        )
        for exchange in EXCHANGES
    }
    grid = forward_filled.groupBy("asset", grid_time).agg(
        *alias_columns(**latest_prices)
    )
    return grid.withColumn(
        "venue_count", sum(col(name).isNotNull().cast("int") for name in latest_prices)
    )


def compute_minute_spreads(trades: DataFrame) -> DataFrame:
    """Compute the spread between the lowest and highest close for each asset and minute with at least two venues."""
    quotes = get_closing_prices(trades, ["asset", "exchange"], MINUTE)
    aggregations = alias_columns(
        venue_count=count("*").cast("int"),
        low_exchange=F.min(struct("close", "exchange"))["exchange"],
        low_price=F.min("close"),
        high_exchange=F.min(struct(-col("close"), "exchange"))["exchange"],
        high_price=F.max("close"),
    )
    per_minute = quotes.groupBy(
        "asset", col("interval_start").alias("minute_start")
    ).agg(*aggregations)
    return per_minute.where(col("venue_count") >= 2).withColumn(
        "spread_bps", basis_points("high_price", "low_price")
    )


def detect_price_gaps(
    trades: DataFrame, tolerance: int = 5 * SECOND, min_gap_bps: float = 10.0
) -> DataFrame:
    """Return spot trades that differ from the other spot venue's latest price by at least `min_gap_bps`."""
    projected = trades.select("trade_id", "symbol", "exchange", "trade_time", "price")
    # Emit each trade once per venue: as an as-of match candidate for its own venue, and as a probe row for the other.
    exploded = projected.withColumn("venue", explode(lit(list(SPOT_EXCHANGES))))
    asof_join = AsOfJoin(["symbol", "venue"], TRADE_ORDER, ["price"], within=tolerance)
    paired = asof_join.among(
        exploded, asks=col("venue") != col("exchange"), at="trade_time"
    )
    gap_columns = alias_columns(
        other_trade_id="match.trade_id",
        other_price="match.price",
        gap_bps=basis_points("price", "match.price"),
        buy_exchange=expr("if(price < match.price, exchange, venue)"),
    )
    return paired.select(*projected.columns, *gap_columns).where(
        F.abs("gap_bps") >= min_gap_bps
    )


def compute_lagged_correlations(
    trades: DataFrame,
    leader: str = "coinbase",
    follower: str = "kraken",
    step: int = 10 * SECOND,
    max_lag: int = MINUTE,
    min_pairs: int = 3,
) -> DataFrame:
    """Correlate `leader` returns at time t with `follower` returns at t + lag, per symbol and lag."""

    def venue_close(exchange: str) -> Column:
        return F.max(when(col("exchange") == exchange, struct(*TRADE_ORDER, "price")))[
            "price"
        ]

    def compute_returns(window: WindowSpec) -> dict[str, Column]:
        is_consecutive = micros_between(lag("start").over(window), "start") == step
        return {
            f"{venue}_return": when(
                is_consecutive, log_return(venue, lag(venue).over(window))
            )
            for venue in ("leader", "follower")
        }

    def collect_follower_returns(window: WindowSpec) -> dict[str, Column]:
        return_struct = build_struct(
            follower_start="start", follower_return="follower_return"
        )
        non_null_return = when(col("follower_return").isNotNull(), return_struct)
        return {
            "nearby": collect_list(non_null_return).over(
                window.rangeBetween(-max_lag, max_lag)
            )
        }

    prices = alias_columns(leader=venue_close(leader), follower=venue_close(follower))
    intervals = trades.groupBy(
        "symbol", interval_start("trade_time", step).alias("start")
    ).agg(*prices)
    windowed = apply_time_windows(
        intervals,
        ["symbol"],
        "start",
        compute_returns,
        collect_follower_returns,
        before=max_lag + step,
        after=max_lag,
    )
    pairs = windowed.where(col("leader_return").isNotNull()).select(
        "symbol", "start", "leader_return", inline("nearby")
    )

    lag_seconds = (
        (micros_between("start", "follower_start") / SECOND)
        .cast("int")
        .alias("lag_seconds")
    )
    aggregations = alias_columns(
        pair_count=count("*"),
        correlation=correlation("leader_return", "follower_return"),
        agree_share=avg(
            (signum("leader_return") * signum("follower_return") > 0).cast("int")
        ),
    )
    return (
        pairs.groupBy("symbol", lag_seconds)
        .agg(*aggregations)
        .where(col("pair_count") >= min_pairs)
    )


def compute_turnover_shares(trades: DataFrame) -> DataFrame:
    """Compute each listing's daily turnover and its share of the asset and market totals."""
    totals = alias_columns(trade_count=count("*"), turnover=F.sum("turnover"))
    daily = trades.groupBy(
        utc_day("trade_time").alias("trade_day"), "asset", "exchange"
    ).agg(*totals)

    def turnover_share(*partition_columns: str) -> Column:
        # Window partitions stay small: at most one row per listing per day.
        return try_divide(
            "turnover", F.sum("turnover").over(Window.partitionBy(*partition_columns))
        )

    with_market_share = daily.withColumn("market_share", turnover_share("trade_day"))
    return with_market_share.select(
        *daily.columns,
        turnover_share("trade_day", "asset").alias("asset_share"),
        "market_share",
    )


def time_synced_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each asset's prices from the five venues on a one-minute grid, forward-filling short gaps."""
    return build_price_grid(read_listed_trades(spark, data_dir))


def cross_venue_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lowest- and highest-priced venues and their spread, per asset and minute."""
    return compute_minute_spreads(read_listed_trades(spark, data_dir))


def arbitrage_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spot trades that diverge from the other spot venue's latest price in the preceding five seconds."""
    return detect_price_gaps(read_spot_trades(spark, data_dir))


def venue_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lead-lag correlation between the spot venues. A peak at a positive lag means that Coinbase leads."""
    return compute_lagged_correlations(read_spot_trades(spark, data_dir))


def venue_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each venue's daily turnover per asset as a share of the asset and market totals."""
    return compute_turnover_shares(read_listed_trades(spark, data_dir))
