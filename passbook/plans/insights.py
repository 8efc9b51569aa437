"""Jobs that answer account holders' questions over the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook.operators import insights as I
from passbook.operators.ledger import latest_per_line
from passbook.plans.inputs import posted, settings


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_per_line(posted(spark, base_dir))


def missing_statement_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of months that an account's statements skip."""
    return I.missing_months(posted(spark, base_dir))


def reconcile_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breaks in every statement's running balance."""
    return I.reconcile_balances(_lines(spark, base_dir))


def recurring_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each recurring payment costs every account holder."""
    return I.recurring_costs(_lines(spark, base_dir), settings(spark, base_dir))


def real_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly income apart from transfers, and the savings rate on it."""
    return I.real_income(_lines(spark, base_dir), settings(spark, base_dir))


def merchant_net_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments less refunds per account and merchant, over all payment methods."""
    return I.merchant_net_spending(_lines(spark, base_dir), settings(spark, base_dir))


def unlisted_recurring_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly payments that no configured keyword marks."""
    return I.unlisted_recurring_payments(_lines(spark, base_dir), settings(spark, base_dir))


def keyword_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that stand for uncategorised spending."""
    return I.keyword_candidates(_lines(spark, base_dir), settings(spark, base_dir))
