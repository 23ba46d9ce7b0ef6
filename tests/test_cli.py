"""Test the CLI using the shared test Spark session."""

import pytest

from marketfeed import catalog
from marketfeed.cli import main
from tests.support import assert_tables_equal, run_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert catalog.jobs().keys() <= set(capsys.readouterr().out.split())


def test_exit_codes(odd_market, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "trades_by_symbol",
                odd_market,
                "--symbol",
                "NO-SUCH-SYMBOL",
                "--required",
            ]
        )
        == 1
    )
    assert main(["lookup", f"{tmp_path}/no-such-home", "health"]) == 1
    assert main(["run", "list_trades", odd_market, "--limit", "1001"]) == 2
    assert "between 1 and 1000" in capsys.readouterr().err
    assert main(["run", "list_trades", f"{tmp_path}/no-such-data"]) == 2
    assert "no-such-data" in capsys.readouterr().err


def test_end_to_end_ingestion_and_lookup(spark, sample_market, tmp_path, capsys):
    service_dir = f"{tmp_path}/home"
    input_args = ["--messages", f"{sample_market}/venue_messages.parquet"]
    input_args += ["--history", f"{sample_market}/market_trades.parquet"]
    assert main(["service", service_dir, *input_args, "--trees", "1", "--once"]) == 0

    lookup_args = [
        "summary",
        "--symbol",
        "BTC-USD",
        "--date",
        "2026-03-03",
        "--save",
        f"{tmp_path}/answer",
    ]
    assert main(["lookup", service_dir, *lookup_args]) == 0
    query = "SELECT * FROM messages_to_daily_summary WHERE symbol = 'BTC-USD' AND trade_date = '2026-03-03'"
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/answer"), run_sql(query, sample_market)
    )
    assert main(["lookup", service_dir, "health"]) == 0
    assert capsys.readouterr().out.count("healthy") == 2
