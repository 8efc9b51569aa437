"""Intermediate tables in the shared folder the cluster names."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then read only the columns they need, survive the loss of
    executors, and Spark knows the table's size when it picks a join.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, lengthened until ``df`` has no such columns."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name in taken:
            name += "_"
        free.append(name)
    return free


#: Tables of at most so many short rows are sent to every task.
FEW = 250_000


def sent_if_few(df: DataFrame) -> DataFrame:
    """A stored table for the smaller side of a join: broadcast when it has at most
    ``FEW`` rows, otherwise joined by key."""
    return F.broadcast(df) if df.count() <= FEW else df
