"""Streaming jobs run to completion over the stored tables.

Each run keeps its state, results and written files in a fresh folder
under the shared checkpoint folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook.plans.acquisition import STORE_ROOT
from passbook.session import run_folder
from passbook.sources.tables import read_table, stream_source
from passbook.streaming import attachments, monthly_totals


def stream_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals kept by a stream over the stored ledger."""
    run = run_folder(spark, "stream_monthly_totals")
    source, only = stream_source(spark, base_dir, "posted_txns")
    q = monthly_totals.start(spark, source, f"{run}/state", f"{run}/results", file_filter=only)
    q.awaitTermination()
    return monthly_totals.current_totals(spark, f"{run}/results")


def stream_new_attachments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement attachments saved by a stream over the mailbox export."""
    run = run_folder(spark, "stream_new_attachments")
    schema = read_table(spark, base_dir, "mail_messages").schema
    source, only = stream_source(spark, base_dir, "mail_messages")
    q = attachments.start(
        spark,
        source,
        schema,
        read_table(spark, base_dir, "mail_routes"),
        read_table(spark, base_dir, "statement_files"),
        STORE_ROOT,
        f"{run}/state",
        f"{run}/results",
        f"{run}/files",
        file_filter=only,
    )
    q.awaitTermination()
    return attachments.emitted(spark, f"{run}/results")
