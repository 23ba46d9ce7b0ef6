"""Readers for input tables. Table `name` is the file or directory `name.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from marketfeed import schemas
from marketfeed.sources import files

BATCH_BYTES_SETTING = "spark.marketfeed.maxBatchBytes"
DEFAULT_BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory, selecting only the columns in `schema` regardless of partitioning."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*schemas.column_names(schema))
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, nested: bool = False
) -> DataFrame:
    """Stream a Parquet file or landing directory. A backlog is processed in size-limited micro-batches.

    `nested` enables recursive file lookup, which disables partition discovery.
    """
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path, recursiveFileLookup=nested).selectExpr(
        *schemas.column_names(schema)
    )
