"""File and directory operations for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import secrets
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths that exist. All paths must be on the same file system."""
    if not paths:
        return []
    file_system = resolve_hadoop_path(spark, paths[0])[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return [path for path in paths if file_system.exists(path_class(path))]


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Concatenate the paths in the JVM to avoid one Py4J call per entry.
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (entry.rpartition("/")[2] for entry in listing.splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that stages files under its own application attempt ID.

    With the shared default ID, the commit would also publish staged files left behind by a
    killed application, producing duplicate rows.
    """
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise `OSError` if `target` already exists or the rename fails."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        hadoop_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not rename {source} to {target}")
