"""Load parsed transactions into the transactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from passbook.sinks.published import publish

LOAD = "load_id"


def effective_table_name(name: str, env: str | None) -> str:
    """The target table: ``<name>_dev`` when the environment, stripped and
    lower-cased, is ``dev``; otherwise ``name``."""
    return f"{name}_dev" if (env or "").strip().lower() == "dev" else name


def table_path(root: str, name: str, env: str | None = None) -> str:
    return f"{root.rstrip('/')}/{effective_table_name(name, env)}"


def write_transactions(txns: DataFrame, table: str, load_id: str) -> bool:
    """Append ``txns`` to ``table`` as the load ``load_id``, in folders by month.

    A load that is repeated under its id, for example after a failure, stores
    nothing twice and returns False.  Another load of the same statements does
    store their lines again (``operators.ledger.latest_per_line`` keeps one per line).
    """
    return publish(txns, table, f"{LOAD}={load_id}", ["month_year"])


def stored_transactions(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All loads of ``table``: the columns of ``schema``, and the load of each row."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])).parquet(table).select(*schema.names, LOAD)
