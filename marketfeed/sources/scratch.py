"""Intermediate results, stored in a scratch directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketfeed.sources import files

_OPEN_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marketfeed-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/marketfeed/{name}-{uuid.uuid4().hex}"


def write_and_read_back(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    plain: Iterable[str] = (),
) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back. Fails if `path` already exists.

    Dictionary encoding is disabled for the `plain` columns.
    """
    options = {f"parquet.enable.dictionary#{name}": "false" for name in plain}
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame,
    name: str,
    partition_by: str | None = None,
    plain: Iterable[str] = (),
) -> DataFrame:
    """Materialize `rows` to a scratch path, deleted when the `scratch_scope` (or otherwise the application) exits.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for deciding whether to broadcast the result.
    """
    scratch_path = new_scratch_path(rows.sparkSession, name)
    materialized_df = write_and_read_back(rows, scratch_path, partition_by, plain)
    file_system, hadoop_path = files.resolve_hadoop_path(
        rows.sparkSession, scratch_path
    )
    if scope := _OPEN_SCOPE.get():
        scope.callback(lambda: file_system.delete(hadoop_path, True))
    else:
        file_system.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running streams don't fill the scratch directory."""
    with ExitStack() as scope:
        scope.callback(_OPEN_SCOPE.reset, _OPEN_SCOPE.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[dict] = ()
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job report. Missing values become null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
