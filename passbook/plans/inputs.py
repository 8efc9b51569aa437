"""Shared inputs of the jobs: the stored ledger, the settings and the
enriched ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook.config import Settings
from passbook.operators.enrich import enrich_transactions
from passbook.operators.query import within_dates
from passbook.session import written
from passbook.sources.tables import read_table


def posted(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posted_txns")


def settings(spark: SparkSession, base_dir: str, with_layouts: bool = False) -> Settings:
    return Settings.load(spark, base_dir, with_layouts=with_layouts)


def enriched(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Every stored record (repeated loads included) with its enrichment;
    with ``start``/``end``, only records dated in that inclusive range,
    selected before enrichment so the bounds reach the scan."""
    raw = posted(spark, base_dir)
    if start is not None or end is not None:
        raw = within_dates(raw, start, end)
    return enrich_transactions(raw, settings(spark, base_dir))


def materialize(df: DataFrame, columns: list[str]) -> DataFrame:
    """The projected rows, written once for jobs that read them in several passes."""
    return written(df.select(*columns))
