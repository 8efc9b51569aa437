"""Statement files read straight from storage.

``list_statement_files`` gives the same columns as the statements store
listing table, so the naming and scanning operators work on either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_statement_files(spark: SparkSession, folder: str, pattern: str = "*.pdf", recursive: bool = False) -> DataFrame:
    """Files directly inside ``folder`` (or below it when ``recursive``)
    whose name matches ``pattern``: path, modification_time, length, content.
    Contents are read lazily by Spark's binary-file source, one file per row."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def read_layouts_json(spark: SparkSession, path: str) -> DataFrame:
    """Bank layouts from a JSON document {bank: {section: {field: [alias, ...]}}}
    as rows (bank_key, section, field, alias).  Sections whose value is a
    plain list (such as date formats) give one row per item with field
    equal to the section name."""
    text = spark.read.text(path, wholetext=True)
    doc = F.from_json("value", "map<string, map<string, string>>")
    banks = text.select(F.explode(doc).alias("bank_key", "sections"))
    sections = banks.select("bank_key", F.explode("sections").alias("section", "raw"))
    as_map = F.from_json("raw", "map<string, array<string>>")
    as_list = F.from_json("raw", "array<string>")
    by_field = sections.where(as_map.isNotNull()).select(
        "bank_key", "section", F.explode(as_map).alias("field", "aliases")
    )
    listed = sections.where(as_map.isNull() & as_list.isNotNull()).select(
        "bank_key", "section", F.col("section").alias("field"), as_list.alias("aliases")
    )
    return by_field.unionByName(listed).select(
        F.upper("bank_key").alias("bank_key"), "section", "field", F.explode("aliases").alias("alias")
    )
