"""Jobs over the stored ledger as loaded: repeated loads and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.operators import ledger as L
from passbook.plans.inputs import posted
from passbook.session import run_folder
from passbook.sinks.ledger import Ledger

LEDGER_COLUMNS = (
    "record_id",
    "account_id",
    "document_id",
    "row_no",
    "bank_name",
    "date",
    "description",
    "debit",
    "credit",
    "balance",
    "loaded_at",
)


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return posted(spark, base_dir).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


def upsert_transactions(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """All loaded records merged into the ledger ``table``, which keeps each statement line once.

    Without ``table`` a fresh one is made below ``spark.checkpoint.dir``."""
    incoming = _ledger(spark, base_dir).select(*LEDGER_COLUMNS)
    ledger = Ledger(spark, table or run_folder(spark, "upsert_transactions"), incoming.schema)
    ledger.merge(incoming)
    return ledger.records()


UPSERT_TRANSACTIONS_SQL = """
SELECT record_id, account_id, document_id, row_no, bank_name, date, description, debit, credit, balance, loaded_at
FROM posted_txns
QUALIFY row_number() OVER (PARTITION BY document_id, row_no ORDER BY loaded_at DESC, record_id DESC) = 1
"""


def duplicate_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements loaded more than once, with loads and surplus records."""
    return L.duplicate_loads(_ledger(spark, base_dir))


DUPLICATE_LOADS_SQL = """
SELECT document_id, min(account_id) AS account_id, count(DISTINCT loaded_at) AS loads,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS records,
  count(*) - count(DISTINCT row_no) AS surplus_records
FROM posted_txns GROUP BY document_id HAVING count(DISTINCT loaded_at) >= 2
"""
