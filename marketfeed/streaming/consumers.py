"""Run the record copier, ticker, candle and alert jobs as one long-running service."""

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from marketfeed.functions.columns import alias_columns
from marketfeed.streaming.dashboard import MARKET_KEY, LiveCandles, Ticker
from marketfeed.streaming.job import Streams, running_together
from marketfeed.streaming.liquidations import LiquidationAlerts
from marketfeed.streaming.storage import RecordCopier

# The key columns and change detection columns of each job's output table.
MONITORED_JOB_COLUMNS = {
    "copy_identified_records": (["record_id"], ["feed_partition", "feed_offset"]),
    "stream_latest_prices": ([*MARKET_KEY], ["event_id"]),
    "stream_minute_candles": ([*MARKET_KEY, "minute_start"], ["trade_count"]),
    "stream_liquidation_alerts": (["asset", "window_start"], ["liquidation_count"]),
}

Tables = dict[str, DataFrame]


class ResumableConsumers:
    """Four streaming jobs that store their tables and checkpoints under `home` and resume from them."""

    def __init__(self, spark: SparkSession, home: str, instruments: DataFrame):
        self.copier = RecordCopier(spark, f"{home}/copier")
        self.ticker = Ticker(spark, f"{home}/ticker")
        self.candles = LiveCandles(spark, f"{home}/candles")
        self.alerts = LiquidationAlerts(spark, instruments, f"{home}/alerts")

    def running(
        self, feed: DataFrame, events: DataFrame, every_seconds: float | None = None
    ) -> AbstractContextManager[Streams]:
        """Run the queries until the block exits, with the given trigger interval or else `availableNow`."""
        inputs = {
            self.copier: feed,
            self.ticker: events,
            self.candles: events,
            self.alerts: events,
        }
        return running_together(inputs, every_seconds)

    def tables(self) -> Tables:
        """Return snapshots of the four tables. Later batches don't affect them, so lazy evaluation is safe."""
        return dict(
            zip(
                MONITORED_JOB_COLUMNS,
                (
                    job.read()
                    for job in (self.copier, self.ticker, self.candles, self.alerts)
                ),
            )
        )


def count_snapshot_changes(previous: Tables, current: Tables) -> DataFrame:
    """Return each job's current row count and the number of rows added or changed between two snapshots."""

    def count_job_changes(job_name: str) -> DataFrame:
        join_key, tracked_columns = (
            struct(*columns) for columns in MONITORED_JOB_COLUMNS[job_name]
        )
        current_df = current[job_name].select(
            alias_columns(key=join_key, now=tracked_columns)
        )
        joined_df = current_df.join(
            previous[job_name].select(
                alias_columns(key=join_key, before=tracked_columns)
            ),
            "key",
            "left",
        )
        count_exprs = alias_columns(
            job=lit(job_name),
            row_count=count("*"),
            added_count=count_if(isnull("before")),
            changed_count=count_if(col("before") != col("now")),
        )
        return joined_df.agg(*count_exprs)

    return reduce(DataFrame.union, map(count_job_changes, MONITORED_JOB_COLUMNS))
