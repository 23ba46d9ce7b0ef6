"""Tests for stored table lookups and maintenance."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from marketfeed.plans.store import lookups, upkeep
from marketfeed.plans.store.quality import table_health
from marketfeed.plans.store.summary import symbol_daily_summary
from marketfeed.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    append_to_table,
    to_sorted_rows,
    run_sql,
    settings,
    run_reference_sql,
    make_trade_row,
)


@pytest.mark.parametrize("limit", [0, 1001])
def test_list_trades_rejects_out_of_range_limit(spark, sample_market, limit):
    with pytest.raises(ValueError, match="between 1 and 1000"):
        lookups.list_trades(spark, sample_market, limit)


def test_single_symbol_results_match_filtered_full_results(spark, sample_market):
    query = "SELECT * FROM symbol_daily_summary WHERE symbol = 'ETH-USD' AND trade_date = '2026-03-04'"
    assert_tables_equal(
        symbol_daily_summary(spark, sample_market, "ETH-USD", "2026-03-04"),
        run_sql(query, sample_market),
    )
    query = "SELECT * FROM latest_predictions WHERE symbol = 'ETH-USD'"
    assert_tables_equal(
        lookups.latest_predictions(spark, sample_market, "ETH-USD"),
        run_sql(query, sample_market),
    )


def test_daily_summary_rejects_symbol_without_date(spark, sample_market):
    with pytest.raises(ValueError, match="both"):
        symbol_daily_summary(spark, sample_market, "ETH-USD")


def test_health_of_missing_empty_and_corrupt_tables(spark, tmp_path):
    data_dir = str(tmp_path)
    append_to_table(
        data_dir,
        "market_trades",
        [make_trade_row(1, 0, 1.0), make_trade_row(2, 0, 1.0, symbol=None)],
    )
    healthy_row = ("market_trades", 2, "healthy")
    assert to_sorted_rows(table_health(spark, data_dir)) == [
        healthy_row,
        ("price_predictions", None, "unavailable"),
    ]
    append_to_table(data_dir, "price_predictions", [])
    assert to_sorted_rows(table_health(spark, data_dir)) == [
        healthy_row,
        ("price_predictions", 0, "empty"),
    ]
    # Simulate a corrupt Parquet file.
    (tmp_path / "price_predictions.parquet" / "damaged.parquet").write_text(
        "this is not a Parquet file"
    )
    assert to_sorted_rows(table_health(spark, data_dir)) == [
        healthy_row,
        ("price_predictions", None, "unavailable"),
    ]


def test_trade_deduplication_is_idempotent(spark, odd_market):
    deduplicated_df = upkeep.dedupe_replayed_trades(spark, odd_market)
    assert_tables_equal(
        upkeep.deduplicate_trades(deduplicated_df),
        deduplicated_df.withColumn("copies", lit(1).cast("bigint")),
    )


def test_backfill_preserves_existing_rows_and_is_idempotent(
    spark, odd_market, tmp_path
):
    table_path = f"{tmp_path}/trades"
    for _ in range(2):
        counts_df = upkeep.merge_feed_into_trades(spark, odd_market, table_path)
        assert_tables_equal(
            counts_df, run_reference_sql("merge_feed_into_trades", odd_market)
        )
    merged_df = spark.read.schema(upkeep.BACKFILLED_TRADES_SCHEMA).parquet(table_path)
    existing_df = merged_df.where("feed_offset IS NULL").select(upkeep.TRADE_COLUMNS)
    assert_tables_equal(existing_df, read_table(spark, odd_market, "market_trades"))
    assert merged_df.select("trade_id").distinct().count() == merged_df.count()


def test_forecast_upserts_are_idempotent_and_order_independent(
    spark, odd_market, tmp_path
):
    forecasts_df = read_table(spark, odd_market, "price_predictions")
    table = upkeep.open_forecasts_by_trade_time(spark, str(tmp_path))
    for condition in (
        "predicted_at >= '2026-03-06'",
        "predicted_at < '2026-03-06'",
        "predicted_at < '2026-03-05'",
    ):
        upkeep.upsert_by_day(forecasts_df.where(condition), table)
    assert_tables_equal(
        table.read(),
        run_reference_sql("upsert_predictions", odd_market).select(
            forecasts_df.columns
        ),
    )


def test_export_writes_values_as_strings_and_overwrites_previous_export(
    spark, sample_market, odd_market, tmp_path
):
    upkeep.export_market_trades(spark, sample_market, str(tmp_path))
    exported_df = upkeep.export_market_trades(spark, odd_market, str(tmp_path))
    assert_tables_equal(exported_df, read_table(spark, odd_market, "market_trades"))

    for recursive in (False, True):
        assert_tables_equal(
            spark.read.json(str(tmp_path), recursiveFileLookup=recursive).select(
                exported_df.columns
            ),
            exported_df,
        )

    records = [
        json.loads(line)
        for file in tmp_path.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert {tuple(record) for record in records} == {tuple(upkeep.TRADE_COLUMNS)}
    assert {type(value) for record in records for value in record.values()} == {
        str,
        type(None),
    }


def test_export_rejects_directory_with_unrelated_files(spark, odd_market, tmp_path):
    (tmp_path / "part-0.json").write_text("{}")
    with pytest.raises(ValueError, match="no export"):
        upkeep.export_market_trades(spark, odd_market, str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["part-0.json"]


def test_clustered_files_have_disjoint_balanced_key_ranges(spark, odd_market, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        upkeep.cluster_stored_trades(spark, odd_market, f"{tmp_path}/trades")
    rows_by_file = [
        pq.read_table(file).to_pylist()
        for file in sorted(tmp_path.glob("trades/*.parquet"))
    ]
    keys = [
        (row["trade_partition"], row["trade_id"])
        for file_rows in rows_by_file
        for row in file_rows
    ]
    assert keys == sorted(keys)
    assert max(map(len, rows_by_file)) < len(keys) / 5
