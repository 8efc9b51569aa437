"""Statement files in the store: listing, canonical names and rename plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.functions.names import (
    canonical_statement_name,
    file_name,
    folder,
    legacy_statement_name,
    stem,
)


def scan_statement_files(files: DataFrame, root: str) -> DataFrame:
    """PDFs (name ending '.pdf' exactly) directly inside a mailbox folder
    ``<root><mailbox>/``, with their document id."""
    name = file_name(F.col("path"))
    direct = F.col("path").startswith(root) & (
        F.size(F.split(F.substring(F.col("path"), F.lit(len(root) + 1), F.lit(1 << 30)), "/")) == 2
    )
    return files.where(direct & name.endswith(".pdf")).select(
        "path",
        folder(F.col("path")).alias("folder"),
        name.alias("file_name"),
        stem(name).alias("document_id"),
        "length",
        "content",
    )


def canonical_statement_names(files: DataFrame) -> DataFrame:
    n = file_name(F.col("path"))
    return files.select("path", n.alias("file_name"), canonical_statement_name(n).alias("canonical"))


def rename_audit(files: DataFrame) -> DataFrame:
    n = file_name(F.col("path"))
    new = canonical_statement_name(n)
    return files.select(
        "path", n.alias("old"), new.alias("new"), F.when(new != n, F.lit("Y")).otherwise(F.lit("N")).alias("renamed")
    )


def latest_statement_per_name(files: DataFrame) -> DataFrame:
    """Per (folder, new name): the file with the greatest old name survives
    (names compare by code points), and how many files compete for it."""
    n = file_name(F.col("path"))
    pdfs = files.where(n.endswith(".pdf")).select(
        folder(F.col("path")).alias("folder"), canonical_statement_name(n).alias("new"), n.alias("old"), "path"
    )
    agg = pdfs.groupBy("folder", "new").agg(
        F.max(F.struct("old", "path")).alias("_last"), F.count(F.lit(1)).alias("candidates")
    )
    return agg.select("folder", "new", "_last.old", "_last.path", "candidates")


def rename_plan(scanned: DataFrame) -> DataFrame:
    """Per listed file: its new name, whether it changes, and whether it is
    the one kept under that name in its folder."""
    new = canonical_statement_name(F.col("file_name"))
    plan = scanned.select("folder", F.col("file_name").alias("old"), new.alias("new"), "path")
    winners = plan.groupBy("folder", "new").agg(F.max("old").alias("_winner"))
    return plan.join(winners, ["folder", "new"]).select(
        "folder",
        "old",
        "new",
        F.when(F.col("new") != F.col("old"), F.lit("Y")).otherwise(F.lit("N")).alias("renamed"),
        (F.col("old") == F.col("_winner")).alias("kept"),
        "path",
    )


def date_range_statement_names(files: DataFrame) -> DataFrame:
    n = file_name(F.col("path"))
    return files.select("path", n.alias("file_name"), legacy_statement_name(n).alias("legacy_name"))
