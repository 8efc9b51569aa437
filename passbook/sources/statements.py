"""Extracted statement tables: nested documents to numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest_statement_tables(docs: DataFrame) -> DataFrame:
    """Flatten pages -> tables -> rows into one row per table row, numbered
    in reading order within the document.

    Null pages, tables and rows are skipped (a skipped page still counts
    in ``page_no``); cells are kept as they are, nulls included.  The walk
    is a per-document array expression, so no shuffle is needed.
    """
    walk = F.flatten(
        F.flatten(
            F.transform(
                F.col("pages"),
                lambda page, p: F.transform(
                    F.coalesce(page, F.array()),
                    lambda table, t: F.transform(
                        F.filter(F.coalesce(table, F.array()), lambda r: r.isNotNull()),
                        lambda r: F.struct(p.alias("page_no"), t.alias("table_no"), r.alias("cells")),
                    ),
                ),
            )
        )
    )
    return docs.select("document_id", F.posexplode(walk).alias("row_no", "r")).select(
        "document_id",
        F.col("row_no").cast("long").alias("row_no"),
        F.col("r.page_no").cast("int").alias("page_no"),
        F.col("r.table_no").cast("int").alias("table_no"),
        F.col("r.cells").alias("cells"),
    )
