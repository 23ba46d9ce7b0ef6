"""Tests for long-running services: the full platform, the four consumers, and forecast serving."""

import json

import pytest

from marketfeed.cli import main
from marketfeed.plans.store.lookups import NotFound
from marketfeed.sources.tables import read_table, stream_table
from marketfeed.streaming.board import ForecastServingJob
from marketfeed.streaming.consumers import ResumableConsumers, count_snapshot_changes
from marketfeed.streaming.job import process_all_available
from tests.support import (
    at,
    append_to_table,
    make_feed_record,
    delete_last_commits,
    iso_timestamp,
    to_sorted_rows,
    write_tables,
)


def messages(ids: range, seconds: float) -> list[dict]:
    """Build one single-trade venue message per ID, all with the same timestamp."""

    def make_message(msg_id: int) -> dict:
        trade = {
            "symbol": "BTC/USD",
            "side": "buy",
            "price": 100 + msg_id % 7,
            "qty": 1,
            "timestamp": iso_timestamp(seconds),
        }
        payload = json.dumps({"channel": "trade", "data": [trade]})
        return {
            "msg_id": msg_id,
            "venue": "kraken",
            "received_at": at(seconds),
            "payload": payload,
        }

    return list(map(make_message, ids))


def event(event_id: int, seconds: float, symbol: str = "BTC-USD") -> dict:
    trade = {
        "exchange": "kraken",
        "symbol": symbol,
        "side": "BUY",
        "price": 100.0,
        "quantity": 1.0,
    }
    return {
        "event_id": event_id,
        **trade,
        "time_text": iso_timestamp(seconds),
        "received_at": at(event_id),
    }


def test_consumers_resume_and_process_new_data(spark, tmp_path):
    initial_tables = {
        "trade_feed": [make_feed_record(1, 0, 1.0, id=7)],
        "trade_events": [event(1, 0), event(2, 60)],
    }
    data_dir = write_tables(tmp_path / "data", **initial_tables)
    output_dir = f"{tmp_path}/home"
    assert main(["consumers", output_dir, data_dir, "--once"]) == 0

    consumers = ResumableConsumers(
        spark, output_dir, read_table(spark, data_dir, "instruments")
    )
    with consumers.running(
        *(stream_table(spark, data_dir, table) for table in initial_tables),
        every_seconds=0.1,
    ) as queries:
        initial_snapshot = consumers.tables()
        append_to_table(
            data_dir,
            "trade_feed",
            [
                make_feed_record(2, 1, 1.0, id="7"),
                make_feed_record(3, 1, 1.0, id=2**128 - 1),
            ],
        )
        append_to_table(
            data_dir,
            "trade_events",
            [event(2, 60), event(3, 59), event(4, 0, "ETH-USD")],
        )
        process_all_available(queries.values())
        assert to_sorted_rows(
            count_snapshot_changes(initial_snapshot, consumers.tables())
        ) == [
            ("copy_identified_records", 2, 1, 1),
            ("stream_latest_prices", 2, 1, 0),
            ("stream_liquidation_alerts", 0, 0, 0),
            ("stream_minute_candles", 3, 1, 1),
        ]


def test_forecast_serving_is_idempotent_and_avoids_scanning_history(spark, tmp_path):
    forecasts = [
        {"symbol": "BTC-USD", "predicted_at": at(minute * 60).isoformat()}
        for minute in range(70)
    ]
    invalid_time_row = {"symbol": "ETH-USD", "predicted_at": "soon"}
    data_dir = write_tables(tmp_path / "data")
    job = ForecastServingJob(spark, f"{tmp_path}/board")
    for batch in (
        [*forecasts[30:], invalid_time_row],
        [*forecasts[:40], invalid_time_row, forecasts[0]],
        [],
    ):
        append_to_table(data_dir, "price_predictions", batch)
        job.catch_up(stream_table(spark, data_dir, "price_predictions"))
        delete_last_commits(tmp_path / "board")

    latest_df = job.newest("BTC-USD")
    expected = [
        (recency, forecasts[-recency]["predicted_at"]) for recency in range(1, 51)
    ]
    assert to_sorted_rows(latest_df.select("recency", "predicted_at")) == expected
    assert not [file for file in latest_df.inputFiles() if "/forecasts/" in file]
    assert (
        to_sorted_rows(job.health()) == [("price_predictions", 71, "healthy")]
        and job.read().count() == 71
    )
    with pytest.raises(NotFound):
        job.newest("btc-usd")
