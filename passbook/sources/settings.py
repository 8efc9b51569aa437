"""The job settings and bank layouts, read from their configuration tables.

Settings are hand-written comma-separated lists; they become clean keyword
rows here.  Layouts map each bank's statement fields to header aliases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.functions.text import py_strip

#: Settings that hold a single value rather than a list.
SCALAR_SETTINGS = ("ENV", "COLLECTION_NAME", "DB_NAME")
#: The one list whose items keep their case (strftime codes are case-sensitive).
CASE_KEPT_SETTINGS = ("DATE_FORMAT",)


def keyword_rules(app_settings: DataFrame) -> DataFrame:
    """One row per kept list item: (setting, position, keyword).

    Each value is split on commas; items are stripped of Unicode white
    space, upper-cased (except date formats) and dropped when empty.
    ``position`` counts kept items from zero in text order.  A null value
    is an empty list.
    """
    items = F.filter(
        F.transform(F.split(F.coalesce(F.col("value"), F.lit("")), ","), py_strip),
        lambda x: x != "",
    )
    exploded = app_settings.where(~F.col("setting").isin(*SCALAR_SETTINGS)).select(
        "setting", F.posexplode(items).alias("position", "item")
    )
    return exploded.select(
        "setting",
        F.col("position").cast("int").alias("position"),
        F.when(F.col("setting").isin(*CASE_KEPT_SETTINGS), F.col("item"))
        .otherwise(F.upper(F.col("item")))
        .alias("keyword"),
    )


def load_bank_layouts(bank_layouts: DataFrame) -> DataFrame:
    """Header aliases per bank and field; other sections are ignored.

    ``alias_lower`` is the alias lower-cased and otherwise unchanged, the
    form a normalised header cell is compared with.
    """
    return (
        bank_layouts.where(F.col("section") == "header")
        .select("bank_key", "field", "alias", F.lower("alias").alias("alias_lower"))
        .distinct()
    )
