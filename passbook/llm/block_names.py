"""Exact duplicates by naming fixed-size blocks.

Every text is cut into blocks of equal size.  A block's name is its 64-bit
fingerprint and, among different blocks that share a fingerprint, its place in
sorted order; so equal names mean equal blocks, without exception.  Adjacent
names are then paired and the pairs named in the same way, until each document
has a single name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.llm.storage import sent_if_few, stored, unused
from passbook.sources.tables import read_table

BLOCK_BYTES = 4096


def _ranks(parts: DataFrame) -> DataFrame:
    """Parts (``mark``, ``part``) that share their mark with a different part, and
    their place in sorted order.  With 64-bit marks this is almost always empty."""
    sets = parts.groupBy("mark").agg(F.sort_array(F.collect_set("part")).alias("parts"))
    return stored(
        sets.where(F.size("parts") > 1).select(F.posexplode("parts").alias("place", "part")).select("part", "place")
    )


def _named(rows: DataFrame, fingerprint: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with ``names`` in place of ``parts``."""
    parts = rows.select(F.explode("parts").alias("part"))
    ranks = _ranks(parts.select(fingerprint(F.col("part")).alias("mark"), "part"))
    known = ranks.agg(F.map_from_entries(F.collect_list(F.struct("part", "place")))).scalar()
    names = F.transform(
        "parts",
        lambda p: F.struct(
            fingerprint(p).alias("mark"), F.coalesce(F.element_at("known", p), F.lit(0)).cast("int").alias("place")
        ),
    )
    return stored(rows.withColumn("known", known).withColumn("names", names).drop("parts", "known"))


def name_documents(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, fingerprint: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``text_sha256``, ``name`` and a number ``row`` of its own for
    each row: two rows have the same (``n_bytes``, ``name``) exactly when their texts are equal.

    Null text counts as empty.  ``fingerprint`` may be any function to a long:
    a weak one costs time, not correctness.
    """
    whole = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    last = F.greatest(F.lit(0), F.ceil(F.octet_length("whole") / block_bytes) - 1).cast("int")
    blocks = docs.select("doc_id", whole.alias("whole")).withColumn(
        "parts", F.transform(F.sequence(F.lit(0), last), lambda i: F.substring("whole", i * block_bytes + 1, F.lit(block_bytes)))
    )
    digest = F.sha2("whole", 256).alias("text_sha256")
    named = _named(blocks.select("doc_id", F.monotonically_increasing_id().alias("row"), F.octet_length("whole").cast("long").alias("n_bytes"), digest, "parts"), fingerprint)
    while (named.agg(F.max(F.size("names"))).first()[0] or 0) > 1:
        pairs = F.transform(
            F.sequence(F.lit(0), F.floor((F.size("names") - 1) / 2).cast("int")),
            lambda i: F.struct(F.get("names", 2 * i).alias("left"), F.get("names", 2 * i + 1).alias("right")),
        )
        named = _named(named.withColumn("parts", pairs).drop("names"), fingerprint)
    return named.select("doc_id", "row", "n_bytes", "text_sha256", F.get("names", F.lit(0)).alias("name"))


def exact_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest id among equal
    texts), ``group_size``, ``kept``, ``text_sha256``.

    Exactly one row of each group of equal texts is kept.  A null text equals
    an empty one, a null id sorts below all others, and of rows that repeat
    the kept id and text one stays.  An empty table gives an empty result.
    """
    named = name_documents(docs, **options)
    same = ["n_bytes", "mark", "place"]
    rows = named.select("doc_id", "row", "text_sha256", "n_bytes", "name.*")
    best = F.max(F.struct("doc_id", "row")).alias("best")
    groups = rows.groupBy(*same).agg(best, F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    # Only groups of several rows are looked up, and mostly they are few enough to go to every task.
    return rows.join(sent_if_few(stored(groups)), same, "left").select(
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        size.alias("group_size"),
        (F.col("best").isNull() | (F.col("best.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )


def one_of_each(docs: DataFrame, **options: object) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, that with the largest id.

    Null texts equal empty ones, a null id sorts below all others, and of rows
    that repeat the kept id and text one stays."""
    key = unused(docs, "copy_id", "copy_digest")
    names = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(key[0]), F.col("text_sha256").alias(key[1])]
    found = stored(exact_duplicates(docs, **options).select(*names, "kept"))
    rows = docs.withColumns({key[0]: F.coalesce(F.col("doc_id").cast("string"), F.lit("")), key[1]: F.sha2(F.coalesce("text", F.lit("")), 256)})
    gone = stored(found.groupBy(*key).agg(F.max("kept").alias("kept")).where(~F.col("kept")).select(*key))
    left = rows.join(sent_if_few(gone), key, "left_anti")
    if found.groupBy(*key).count().where("count > 1").take(1):  # rows that repeat an id and its text
        left = left.dropDuplicates(key)
    return left.select(docs.columns)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all ``documents``: which row of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))
