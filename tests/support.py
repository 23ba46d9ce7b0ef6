"""Test helpers for building input tables, running reference SQL and comparing results."""

import datetime
import inspect
import io
import json
import math
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketfeed import catalog, schemas
from marketfeed.operators.cuts import BLOCK_ROWS_SETTING

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Floating-point sums depend on summation order, so a sum at a rounding midpoint may round either way.
ROUNDING_TOLERANCES = {"avg_price": 1e-4, "total_volume": 1e-4, "total_notional": 1e-2}

MIDNIGHT = datetime.datetime(2026, 3, 4, tzinfo=datetime.UTC)
# Split even a few dozen rows into multiple blocks so that small inputs exercise the large-input code path.
SMALL_BLOCK_CONF = {BLOCK_ROWS_SETTING: "8"}

_STDOUT_LOCK = threading.Lock()


def at(seconds: float) -> datetime.datetime:
    return MIDNIGHT + datetime.timedelta(seconds=seconds)


def iso_timestamp(seconds: float) -> str:
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def make_trade_row(
    index: int, seconds: float, price: float, **overrides: str | None
) -> dict:
    """Build a valid `market_trades` row, then apply `overrides`."""
    row = {
        "exchange": "kraken",
        "symbol": "BTC-USD",
        "side": "BUY",
        "quantity": "1.0",
        "time_text": iso_timestamp(seconds),
    }
    partition_key = f"{overrides.get('symbol', row['symbol'])}#{at(seconds).date()}"
    amounts = {"price": str(price), "notional_value": f"{price:.2f}"}
    return {
        "trade_id": f"t{index:06d}",
        "trade_partition": partition_key,
        **amounts,
        **row,
        **overrides,
    }


def make_feed_record(
    offset: int, seconds: float, price: float | None, **overrides: object
) -> dict:
    """Build a valid `trade_feed` row, applying `overrides` to its event payload."""
    event = {
        "exchange": "kraken",
        "symbol": "BTC-USD",
        "side": "buy",
        "price": price,
        "quantity": 1.0,
    }
    event |= {"timestamp": iso_timestamp(seconds), **overrides}
    metadata = {"feed_offset": offset, "feed_partition": 0, "produced_at": at(seconds)}
    return {
        **metadata,
        "record_key": str(event["symbol"]).encode(),
        "record_value": json.dumps(event).encode(),
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = [
        column.split() for column in schemas.TABLE_SCHEMAS[table_name].split(",")
    ]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in schemas.TABLE_SCHEMAS:
        append_to_table(str(data_dir), table_name, tables.get(table_name, []))
    return str(data_dir)


def append_to_table(
    data_dir: str, table_name: str, rows: Iterable[dict] | pa.Table
) -> None:
    """Atomically add a Parquet file to a table so that a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows),
        table_dir / "_arriving",
    )
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def delete_last_commits(checkpoint_root: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a failure between a batch's write and its commit."""
    for commits_dir in checkpoint_root.rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def read_input_table(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def get_query_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_reference_sql(job_name: str, data_dir: str) -> pa.Table:
    """Compute a job's expected output from its reference SQL."""
    return run_sql(f"SELECT * FROM {job_name}", data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` or the library's SQL definitions."""
    with duckdb.connect() as connection:
        for table_name in schemas.TABLE_SCHEMAS:
            connection.from_arrow(read_input_table(data_dir, table_name)).create(
                table_name
            )
        return connection.sql(catalog.build_standalone_sql(query)).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def normalize_types(table: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table with nullable fields, no schema metadata and UTC timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = [
        ARROW_TYPES["timestamp"] if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return _sort_rows(
        zip(*[column.to_pylist() for column in normalize_types(table).columns])
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding errors."""
    actual = normalize_types(actual)
    if not isinstance(expected, list):
        expected = normalize_types(expected)
        assert (
            actual.schema == expected.schema
        ), f"{actual.schema}\nshould be\n{expected.schema}"
        expected = to_sorted_rows(expected)
    assert actual.num_rows == len(
        expected
    ), f"{actual.num_rows} rows should be {len(expected)}"
    tolerances = [
        ROUNDING_TOLERANCES.get(name, 0) * 1.01 + 1e-11 for name in actual.column_names
    ]
    for actual_row, expected_row in zip(to_sorted_rows(actual), _sort_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row, tolerances)
        ), f"{actual_row} should be {expected_row}"


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first so that rounding errors can't change the order."""
    rows = list(rows)
    float_columns = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    column_order = (
        sorted(range(len(rows[0])), key=float_columns.__contains__) if rows else []
    )

    def sort_key(value: object) -> tuple:
        return (0,) if value is None else (2,) if value != value else (1, value)

    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def _is_close(got: object, wanted: object, slack: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=slack) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
