"""Tests that streaming results are independent of input order, batching, interruptions, and replays."""

import logging
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from marketfeed.sources.ledger import DeduplicatedTable
from marketfeed.sources.tables import stream_table
from marketfeed.streaming.storage import TradesEtl
from tests.support import (
    assert_tables_equal,
    append_to_table,
    read_input_table,
    run_sql,
    settings,
    run_reference_sql,
)

STREAMED_TABLES = {
    "ingest_venue_messages": "venue_messages",
    "messages_to_daily_summary": "venue_messages",
    "stream_trades_etl": "trade_feed",
    "copy_identified_records": "trade_feed",
    "stream_batch_counts": "trade_feed",
    "stream_daily_summary": "trade_feed",
    "stream_dedupe_events": "trade_events",
    "stream_latest_prices": "trade_events",
    "stream_minute_candles": "trade_events",
    "stream_liquidation_alerts": "trade_events",
    "stream_liquidation_echoes": "trade_events",
    "stream_continuous_features": "trade_events",
}


def test_batch_fails_on_write_error_and_is_retried_on_restart(
    spark, odd_market, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "marketfeed")
    job = TradesEtl(spark, str(tmp_path))
    feed_df = stream_table(spark, odd_market, "trade_feed")
    with mock.patch.object(
        DeduplicatedTable, "insert", side_effect=OSError("disk full")
    ):
        with pytest.raises(StreamingQueryException, match="disk full"):
            job.catch_up(feed_df)

    assert_tables_equal(
        job.catch_up(feed_df).drop("produced_at"),
        run_reference_sql("stream_trades_etl", odd_market),
    )
    rejected_records = run_sql(
        "SELECT * FROM decoded_records WHERE rejected", odd_market
    ).select(feed_df.columns)
    assert_tables_equal(job.quarantine.read(), rejected_records)
    assert (
        f"had {len(read_input_table(odd_market, 'trade_feed'))} records, of which {len(rejected_records)}"
        in caplog.text
    )
