"""Table access.  Every table is one Parquet dataset ``<base_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """The folder a file stream watches for a table, and a file-name filter
    when the table is a single file in ``base_dir``."""
    path = table_path(base_dir, name)
    if is_directory(spark, path):
        return path, None
    return base_dir.rstrip("/"), f"{name}.parquet"
