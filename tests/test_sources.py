"""Tests for stream-maintained tables, trade feeds, and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from marketfeed import schemas
from marketfeed.plans.ingestion.records import decode_records
from marketfeed.plans.store.layout import TradesTable, as_stored_trades
from marketfeed.sources import files, versions
from marketfeed.sources.feed import (
    FileFeed,
    KafkaFeed,
    as_kafka_records,
    from_kafka_records,
)
from marketfeed.sources.ledger import DeduplicatedTable
from marketfeed.sources.scratch import materialize, scratch_scope, get_scratch_root
from marketfeed.sources.tables import read_files
from marketfeed.sources.versions import AppendTable, KeyedTable, SnapshotTable
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    at,
    make_feed_record,
    get_query_plan,
    to_sorted_rows,
)

KEY_VALUE_SCHEMA = "key string, value int"
KEY_TIME_SCHEMA = "key string, time timestamp"


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA)


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_scratch_root(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_cluster_session({}))


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    outer_df = materialize(make_key_value_df(spark, ("a", 1)), "outer")
    with scratch_scope():
        inner_dir = get_input_dir(materialize(outer_df, "inner"))
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert (
        to_sorted_rows(outer_df)
        == to_sorted_rows(materialize(outer_df, "later"))
        == [("a", 1)]
    )


def test_read_files_excludes_partition_columns(spark, tmp_path):
    make_key_value_df(spark, ("a", 1)).withColumn("day", lit(3)).write.partitionBy(
        "day"
    ).parquet(f"{tmp_path}/table")
    assert to_sorted_rows(read_files(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)) == [
        ("a", 1)
    ]


def test_replayed_batch_is_appended_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert to_sorted_rows(table.read()) == []
    for label in ("first", "second", "second"):
        table.append(make_key_value_df(spark, ("a", 1)), label)
    assert to_sorted_rows(table.read()) == [("a", 1)] * 2


@pytest.mark.parametrize(
    "kind, write",
    [(AppendTable, AppendTable.append), (SnapshotTable, SnapshotTable.replace)],
)
def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path, kind, write):
    def write_and_fail(staged_version):
        make_key_value_df(spark, ("b", 2)).write.parquet(staged_version.path)
        raise OSError("the writer was lost")

    table = kind(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    write(table, make_key_value_df(spark, ("a", 1)))
    with pytest.raises(OSError):
        table.publish(write_and_fail)
    assert to_sorted_rows(table.read()) == [("a", 1)]


@pytest.mark.parametrize("precedence, winner", [((), 2), (["value"], 9)])
def test_keyed_table_compacts_accumulated_upserts(spark, tmp_path, precedence, winner):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], precedence, fold_sizes=(2, 4)
    )
    for index, value in enumerate([1, 9, 5, 3, 8, 4, 2]):
        table.upsert(
            make_key_value_df(spark, ("a", value), (None, index), (str(index), None))
        )
    assert_tables_equal(
        table.read(),
        [("a", winner), (None, 6), *[(str(index), None) for index in range(7)]],
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_deduplicated_table_stores_each_key_once(spark, tmp_path):
    table = DeduplicatedTable(
        spark, str(tmp_path), KEY_TIME_SCHEMA, ["key"], "time", repeats=True
    )
    old_row = ("a", at(-900_000))
    new_row = ("b", at(1))
    null_key_row = (None, at(2))
    for batch in (
        [old_row, old_row, null_key_row],
        [new_row],
        [],
        [old_row, null_key_row, new_row],
    ):
        table.insert(spark.createDataFrame(batch, KEY_TIME_SCHEMA))
    assert_tables_equal(table.read(), [old_row, new_row, null_key_row])


def test_batch_lookup_prunes_partitions_outside_time_range(spark, tmp_path):
    table = DeduplicatedTable(spark, str(tmp_path), KEY_TIME_SCHEMA, ["key"], "time")
    rows = [("a", at(-900_000)), ("b", at(-3)), ("c", at(1)), ("d", at(9))]
    table.insert(spark.createDataFrame(rows, KEY_TIME_SCHEMA))
    in_range_df = table.around(
        spark.createDataFrame(rows[2:3], KEY_TIME_SCHEMA), reach=4_000_000
    )
    assert to_sorted_rows(in_range_df) == rows[1:3]
    assert {Path(file).parents[1].name for file in in_range_df.inputFiles()} == {
        "day=2026-03-03",
        "day=2026-03-04",
    }


def test_files_scanned_per_batch_stay_constant_as_table_grows(spark, tmp_path):
    table = TradesTable(spark, str(tmp_path))
    file_counts = []
    for hour in (20, 21, 22, 23, 24, 25, 26, 27):
        now = hour * 3600 + 5
        late_event_time = hour * 3600 - 100_000
        records = [
            make_feed_record(3 * hour, now, 1.0),
            make_feed_record(3 * hour + 1, now, 1.0, timestamp="no time"),
        ]
        records.append(
            make_feed_record(3 * hour + 2, late_event_time, 1.0)
            | {"produced_at": at(now)}
        )
        decoded_df = decode_records(
            spark.createDataFrame(make_arrow_table("trade_feed", records))
        )
        batch_df = materialize(as_stored_trades(decoded_df), "batch")
        table.insert(batch_df)
        file_counts.append(len(table.around(batch_df).inputFiles()))
    assert file_counts == [3] * 8
    assert [
        table.under_date(date).count()
        for date in ("2026-03-05", "no time", "2020-01-01")
    ] == [4, 8, 0]


def test_backfill_writes_daily_files_used_to_deduplicate_later_batches(spark, tmp_path):
    table = DeduplicatedTable(spark, str(tmp_path), KEY_TIME_SCHEMA, ["key"], "time")
    rows = [(str(hour), at(hour * 3600)) for hour in range(-24, 24)]
    for batch in (rows, [rows[0], rows[-1]]):
        table.insert(spark.createDataFrame(batch, KEY_TIME_SCHEMA).coalesce(1))
    assert_tables_equal(table.read(), rows)
    assert len(table.read().inputFiles()) == 2


def test_latest_version_is_found_without_listing_all_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "SHELF_SIZE", 4)
    store = versions.VersionStore(spark, str(tmp_path))
    for _ in range(18):
        store.publish(lambda staged_version: Path(staged_version.path).mkdir())
    assert [version.number for version in store.published()] == list(range(1, 19))
    with mock.patch.object(
        files, "list_names", side_effect=files.list_names
    ) as mock_list_names:
        assert store.latest().number == 18 and mock_list_names.call_count == 2


def test_key_lookup_prunes_other_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_sizes=(2,), buckets=8
    )
    for value in range(3):
        table.upsert(
            make_key_value_df(spark, *((key, value) for key in "abcdefghijkl"))
        )
    assert to_sorted_rows(table.read("c")) == [("c", 2)] and table.read().count() == 12
    assert len(table.read("c").inputFiles()) == 2 < len(table.read().inputFiles()) / 4
    assert "Exchange" not in get_query_plan(table.unmerged())


def test_append_ignores_files_staged_by_killed_application(spark, tmp_path):
    make_key_value_df(spark, ("stale", 1)).write.parquet(
        f"{tmp_path}/_temporary/0/task_1_0001_m_000000"
    )
    files.create_append_writer(make_key_value_df(spark, ("a", 1))).parquet(
        str(tmp_path)
    )
    assert to_sorted_rows(spark.read.parquet(str(tmp_path))) == [("a", 1)]


def test_feed_offsets_are_unique_and_increase_across_batches(spark, tmp_path):
    feed = FileFeed(spark, str(tmp_path))
    for seconds, count in enumerate([50, 0, 30]):
        records = make_arrow_table(
            "trade_feed", [make_feed_record(0, seconds, 1.0)] * count
        )
        feed.append(spark.createDataFrame(records).repartition(4))
    offsets, timestamps = zip(
        *to_sorted_rows(feed.read().select("feed_offset", "produced_at"))
    )
    assert len(set(offsets)) == 80
    assert list(timestamps) == sorted(timestamps)


def test_kafka_record_conversion_and_options(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = from_kafka_records(
        spark.createDataFrame([(b"k", b"v", "trades", 2, 7, at(0))], kafka_schema)
    )
    assert_tables_equal(
        records_df,
        spark.createDataFrame([(7, 2, at(0), b"k", b"v")], schemas.TRADE_FEED_SCHEMA),
    )
    assert as_kafka_records(records_df).first().asDict() == {"key": b"k", "value": b"v"}

    ssl_options = {"kafka.security.protocol": "SSL"}
    feed = KafkaFeed(
        spark, "example.invalid:9092", "trades", start="latest", options=ssl_options
    )
    assert {
        "subscribe": "trades",
        "startingOffsets": "latest",
        **ssl_options,
    }.items() <= feed.read_options().items()
    tuning_keys = {
        "maxOffsetsPerTrigger",
        "kafka.metadata.max.age.ms",
        "kafka.reconnect.backoff.ms",
    }
    assert tuning_keys < feed.read_options().keys()
    assert {
        "topic": "trades",
        "kafka.enable.idempotence": "true",
        **ssl_options,
    }.items() <= feed.write_options().items()
