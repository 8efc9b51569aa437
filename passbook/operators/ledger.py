"""The stored ledger: repeated loads of a statement and merging new loads.

A statement can be loaded more than once; each load re-inserts all its
lines with new record ids and a later ``loaded_at``.  A line is identified
by (document_id, row_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE = ["document_id", "row_no"]


def latest_per_line(txns: DataFrame) -> DataFrame:
    """Keep each statement line once: the record with the greatest
    (loaded_at, record_id).  The result does not depend on input order.

    A ``row_number() == 1`` filter lets Spark keep one row per line and
    partition before the shuffle (a partial window group limit), so copies
    of a hot line never travel whole."""
    w = Window.partitionBy(*LINE).orderBy(F.desc("loaded_at"), F.desc("record_id"))
    return txns.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def duplicate_loads(txns: DataFrame) -> DataFrame:
    """Statements loaded two or more times: loads, first and last load time,
    records and surplus records (records beyond one per line)."""
    agg = txns.groupBy("document_id").agg(
        F.min("account_id").alias("account_id"),
        F.count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("row_no").alias("_lines"),
    )
    return agg.where(F.col("loads") >= 2).select(
        "document_id",
        "account_id",
        "loads",
        "first_loaded_at",
        "last_loaded_at",
        "records",
        (F.col("records") - F.col("_lines")).alias("surplus_records"),
    )
