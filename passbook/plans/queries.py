"""Ad hoc question jobs over the stored ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.operators import query as Q
from passbook.plans.enrichment import upi_details, with_enriched
from passbook.plans.inputs import enriched, posted


def find_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """GROCERY records of January to June 2025 with a debit over 500."""
    found = Q.find_transactions(
        enriched(spark, base_dir, "2025-01-01", "2025-06-30"),
        equals={"transaction_category": "GROCERY"},
        where=F.col("debit") > 500,
    )
    return found.select("record_id", "date", "description", "debit", "credit", "transaction_category")


def find_ignore_case(spark: SparkSession, base_dir: str, value: str = "café lumière") -> DataFrame:
    """UPI records whose payee name equals ``value`` ignoring letter case."""
    u = upi_details(spark, base_dir)
    return u.where(Q.equals_ignore_case(F.col("recipient_name"), value)).select("record_id", "recipient_name")


def aggregate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums and means of both sides per month and category."""
    return Q.aggregate_transactions(enriched(spark, base_dir), ["month_year", "transaction_category"])


def category_spend_in_month(
    spark: SparkSession, base_dir: str, category: str = "GROCERY", month: str = "2025-03"
) -> DataFrame:
    """Total debit of one category in one month: one row, 0.00 when none."""
    first = dt.date.fromisoformat(month + "-01")
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    rows = Q.find_transactions(
        enriched(spark, base_dir, first, nxt - dt.timedelta(days=1)),
        equals={"transaction_category": category},
    )
    agg = rows.agg(F.sum("debit").alias("_sum"), F.count(F.lit(1)).alias("transaction_count"))
    return agg.select(
        F.lit(month).alias("month_year"),
        F.lit(category).alias("transaction_category"),
        F.coalesce("_sum", F.lit(0).cast("decimal(28,2)")).alias("total_spent"),
        "transaction_count",
    )


def project_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected, renamed and computed fields for display."""
    return posted(spark, base_dir).select(
        "record_id",
        "date",
        F.col("description").alias("narration"),
        (F.col("debit") + F.col("credit")).alias("amount"),
        (F.col("credit") - F.col("debit")).alias("net"),
    )


PROJECT_TRANSACTIONS_SQL = """
SELECT record_id, date, description AS narration, CAST(debit + credit AS DECIMAL(19,2)) AS amount,
  CAST(credit - debit AS DECIMAL(19,2)) AS net FROM posted_txns
"""


def sort_limit_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 largest debits by debit desc, date, record id."""
    order = [F.desc("debit"), F.asc("date"), F.asc("record_id")]
    return Q.sort_limit(posted(spark, base_dir), order, 20, ["record_id", "date", "description", "debit"])


SORT_LIMIT_TRANSACTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY debit DESC, date, record_id) AS INTEGER) AS position,
  record_id, date, description, debit
FROM posted_txns ORDER BY debit DESC, date, record_id LIMIT 20
"""


def lookup_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with the other loads of its statement line."""
    p = posted(spark, base_dir).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    return Q.lookup_same_line(p)




FIND_TRANSACTIONS_SQL = with_enriched(
    "SELECT record_id, date, description, debit, credit, transaction_category FROM enriched "
    "WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND transaction_category = 'GROCERY' AND debit > 500"
)
FIND_IGNORE_CASE_SQL = with_enriched(
    "SELECT record_id, upi_name AS recipient_name FROM enriched WHERE is_upi AND lower(upi_name) = lower('café lumière')"
)
AGGREGATE_TRANSACTIONS_SQL = with_enriched(
    "SELECT month_year, transaction_category, CAST(sum(debit) AS DECIMAL(28,2)) AS debit_sum, "
    "CAST(sum(credit) AS DECIMAL(28,2)) AS credit_sum, CAST(sum(debit) + sum(credit) AS DECIMAL(28,2)) AS total_sum, "
    "CAST(sum(debit) AS DOUBLE) / count(*) AS debit_avg, CAST(sum(credit) AS DOUBLE) / count(*) AS credit_avg, "
    "count(*) AS transaction_count FROM enriched GROUP BY 1, 2"
)
CATEGORY_SPEND_IN_MONTH_SQL = with_enriched(
    "SELECT '2025-03' AS month_year, 'GROCERY' AS transaction_category, "
    "CAST(coalesce(sum(debit), 0) AS DECIMAL(28,2)) AS total_spent, count(*) AS transaction_count "
    "FROM enriched WHERE month_year = '2025-03' AND transaction_category = 'GROCERY'"
)

LOOKUP_TRANSACTIONS_SQL = """
SELECT t.record_id, t.document_id, t.row_no,
  coalesce(list(struct_pack(record_id := o.record_id, loaded_at := o.loaded_at) ORDER BY o.loaded_at, o.record_id)
    FILTER (WHERE o.record_id IS NOT NULL), []) AS other_loads
FROM posted_txns t LEFT JOIN posted_txns o
  ON o.document_id = t.document_id AND o.row_no = t.row_no AND o.record_id <> t.record_id
GROUP BY t.record_id, t.document_id, t.row_no
"""
