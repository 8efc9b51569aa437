"""Adding a part to a stored table in one step.

The part is written beside the table's other parts under a name that readers
skip, and renamed when it is complete.  So readers see all of it or nothing, a
job that fails half-way adds nothing, and one that runs again finds its part
in place.  Nothing that is stored is ever changed or removed.

The rename is one step on HDFS and local disks.  An object store that copies
instead needs a table format for this.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def publish(df: DataFrame, table: str, part: str, by: Sequence[str] = ()) -> bool:
    """Write ``df`` as ``<table>/<part>``, in folders of ``by``; False, and nothing
    written, where that part is stored already."""
    spark = df.sparkSession
    if exists(spark, f"{table}/{part}"):
        return False
    name = f"_staged-{uuid4().hex}"
    # One value of ``by`` goes to few tasks, so each folder gets few files; large ones are split again.
    spread = df.hint("rebalance", *by) if by else df
    spread.write.partitionBy(*by).parquet(f"{table}/{name}")
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staged, target = new_path(f"{table}/{name}"), new_path(f"{table}/{part}")
    files = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # If another job was faster, the folder lands inside its part, where readers skip it.
    return files.rename(staged, target) and not files.exists(new_path(target, name))
