"""Session helpers: a local session for development and the shared folder
used to cut lineage and keep streaming state."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "passbook", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present and point at shared storage.
    Only a local-mode session without the setting gets a fresh folder of
    its own, created once and recorded in the session.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder on shared storage "
                "that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="passbook-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below ``checkpoint_root`` for what one run of a job writes."""
    return f"{checkpoint_root(spark)}/{job}/{uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Jobs that read the same derived rows in several passes do not derive them
    again in each: every pass reads only the columns it needs, and a lost
    executor does not restart the chain."""
    path = run_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
