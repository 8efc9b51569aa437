"""Ad hoc questions over stored transactions: filter, aggregate, project,
sort with a limit, and look-up of related records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passbook.operators.summary import mean_of


def _as_date(value: str | dt.date) -> dt.date:
    """Typed date bounds: an impossible bound such as 2025-06-31 raises."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def find_transactions(
    txns: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    equals: Mapping[str, object] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Records within an inclusive date range, equal on the given fields
    (nested ones by dotted name) and meeting an extra condition; all
    conditions are ANDed.  Date bounds reach the Parquet scan."""
    out = txns
    if start is not None:
        out = out.where(F.col("date") >= F.lit(_as_date(start)))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(_as_date(end)))
    for name, value in (equals or {}).items():
        out = out.where(F.col(name) == F.lit(value))
    if where is not None:
        out = out.where(where)
    return out


def within_dates(txns: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """Rows dated ``start`` to ``end`` inclusive.  When the table carries a
    ``month_year`` column (a ledger stored partitioned by month) the same
    bound is added on it, so whole month folders are skipped at planning
    time; the date bound itself reaches the Parquet scan."""
    out = find_transactions(txns, start=start, end=end)
    if "month_year" in txns.columns:
        if start is not None:
            out = out.where(F.col("month_year") >= F.lit(_as_date(start).strftime("%Y-%m")))
        if end is not None:
            out = out.where(F.col("month_year") <= F.lit(_as_date(end).strftime("%Y-%m")))
    return out


def equals_ignore_case(c: Column, value: str) -> Column:
    """Text equality without regard to letter case; accents and every other
    character must match as written (no Unicode normalisation)."""
    return F.lower(F.upper(c)) == F.lower(F.upper(F.lit(value)))


def aggregate_transactions(txns: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sums and means of debit, credit and their total per group."""
    agg = txns.groupBy(*by).agg(
        F.sum("debit").alias("debit_sum"),
        F.sum("credit").alias("credit_sum"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    return agg.select(
        *by,
        "debit_sum",
        "credit_sum",
        (F.col("debit_sum") + F.col("credit_sum")).cast("decimal(28,2)").alias("total_sum"),
        mean_of(F.col("debit_sum"), F.col("transaction_count")).alias("debit_avg"),
        mean_of(F.col("credit_sum"), F.col("transaction_count")).alias("credit_avg"),
        "transaction_count",
    )


def sort_limit(txns: DataFrame, order: Sequence[Column], n: int, cols: Sequence[str]) -> DataFrame:
    """The first n rows in a multi-key order, numbered from 1."""
    top = txns.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *cols)


def lookup_same_line(txns: DataFrame) -> DataFrame:
    """Attach to each record the other records of its statement line as an
    array of (record_id, loaded_at) sorted by load time, empty when none.

    One shuffle by (document_id, row_no); the window sees one line's loads.
    """
    line = Window.partitionBy("document_id", "row_no")
    loads = F.collect_list(F.struct(F.col("loaded_at"), F.col("record_id"))).over(line)
    return txns.select("record_id", "document_id", "row_no", loads.alias("_loads")).select(
        "record_id",
        "document_id",
        "row_no",
        F.transform(
            F.array_sort(F.filter("_loads", lambda x: x["record_id"] != F.col("record_id"))),
            lambda x: F.struct(x["record_id"].alias("record_id"), x["loaded_at"].alias("loaded_at")),
        ).alias("other_loads"),
    )


def lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str, alias: str) -> DataFrame:
    """Attach to each left row every right row with an equal key, as an
    array named ``alias`` (empty, not null, when there is none).

    The right side is folded to one row per key before the join, so the
    join moves one row per key; the array itself holds all matches."""
    fields = [c for c in right.columns]
    matches = right.groupBy(F.col(right_key).alias("_lookup_key")).agg(
        F.collect_list(F.struct(*fields)).alias("_matches")
    )
    empty = F.array().cast(matches.schema["_matches"].dataType)
    joined = left.join(matches, left[left_key] == matches["_lookup_key"], "left")
    return joined.withColumn(alias, F.coalesce(F.col("_matches"), empty)).drop("_lookup_key", "_matches")
