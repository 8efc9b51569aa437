"""Period summaries and top-k over a ledger with ``date``, ``debit`` and
``credit``.  Every record counts on both sides: a credit record adds a 0
debit and the reverse, and negative amounts count as they are.

Sums stay exact decimals; means divide the exact sum by the count in double.
Every grouping takes extra keys ``by`` (for example ``account_id``) so one
job serves every account at once; empty ``by`` summarises all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passbook.functions.stats import exact_median
from passbook.operators.combine import side_by_side

SIDES = ("debit", "credit")


def mean_of(total: Column, count: Column) -> Column:
    return total.cast("double") / count


def side_measures(measures: Sequence[str]) -> list[Column]:
    """Aggregates named ``<side>_<measure>`` for both sides, side by side."""
    out: list[Column] = []
    for side in SIDES:
        c = F.col(side)
        for m in measures:
            if m == "sum":
                out.append(F.sum(c).alias(f"{side}_sum"))
            elif m == "mean":
                out.append(mean_of(F.sum(c), F.count(c)).alias(f"{side}_mean"))
            elif m == "max":
                out.append(F.max(c).alias(f"{side}_max"))
            elif m == "min":
                out.append(F.min(c).alias(f"{side}_min"))
            elif m == "count":
                out.append(F.count(c).alias(f"{side}_count"))
            elif m == "std":
                out.append(F.stddev_samp(c).alias(f"{side}_std"))
            else:
                raise ValueError(f"unknown measure {m}")
    return out


def summarize(txns: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]) -> DataFrame:
    """Side measures plus ``transaction_count`` per group of ``keys``."""
    return txns.groupBy(*keys).agg(*side_measures(measures), F.count(F.lit(1)).alias("transaction_count"))


def totals(txns: DataFrame, keys: Sequence[Column | str], means: bool = False) -> DataFrame:
    """Debit, credit and net = credit - debit per group."""
    aggs = [F.sum("debit").alias("debit"), F.sum("credit").alias("credit")]
    if means:
        aggs += [
            mean_of(F.sum("debit"), F.count("debit")).alias("debit_mean"),
            mean_of(F.sum("credit"), F.count("credit")).alias("credit_mean"),
        ]
    out = txns.groupBy(*keys).agg(*aggs).withColumn("net", F.col("credit") - F.col("debit"))
    return out


#: What period summaries group by; all of it follows from the date.
DAY = ("date", "month_year", "day_of_week", "is_weekend")


def days(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both sides of every date: all that summaries of longer periods need."""
    return summarize(txns, [*by, *DAY], ("sum", "max", "count"))


def summarize_days(per_day: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]) -> DataFrame:
    """``summarize`` of the rows behind ``per_day``, for sum, mean, max and count."""
    out: list[Column] = []
    for side in SIDES:
        total, n = F.sum(f"{side}_sum").cast("decimal(28,2)"), F.sum(f"{side}_count")
        of = {"sum": total, "mean": mean_of(total, n), "max": F.max(f"{side}_max"), "count": n}
        out += [of[m].alias(f"{side}_{m}") for m in measures]
    return per_day.groupBy(*keys).agg(*out, F.sum("transaction_count").alias("transaction_count"))


def time_period(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return txns.groupBy(*by).agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))


def side_medians(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact debit and credit medians per group, computed in one pass over
    the two sides stacked."""
    stacked = txns.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("debit").alias("side"), F.col("debit").alias("v")),
                F.struct(F.lit("credit").alias("side"), F.col("credit").alias("v")),
            )
        ).alias("s"),
    ).select(*by, "s.side", "s.v")
    med = exact_median(stacked, [*by, "side"], "v", out="m", few_groups=not by)
    out = med.groupBy(*by).agg(
        F.max(F.when(F.col("side") == "debit", F.col("m"))).alias("debit_median"),
        F.max(F.when(F.col("side") == "credit", F.col("m"))).alias("credit_median"),
    )
    return out


def overview_stats(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count, sum, mean, exact median, max, min and sample standard deviation
    of both sides, plus the first and last date."""
    base = txns.groupBy(*by).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        *side_measures(("sum", "mean", "max", "min", "std")),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    med = side_medians(txns, by)
    if by:
        return base.join(med, list(by), "left")
    return side_by_side([base, med])


def category_breakdown(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per category: debit total, record count, mean debit and rank by total
    (ties by name).  The category set is the fixed label list, so each
    ranking window holds at most that many rows."""
    agg = txns.groupBy(*by, "transaction_category").agg(
        F.sum("debit").alias("total_debit"), F.count(F.lit(1)).alias("transaction_count")
    )
    w = Window.partitionBy(*by).orderBy(F.desc("total_debit"), "transaction_category")
    return agg.select(
        *by,
        "transaction_category",
        "total_debit",
        "transaction_count",
        mean_of(F.col("total_debit"), F.col("transaction_count")).alias("mean_debit"),
        F.row_number().over(w).alias("rank"),
    )


def top_rows(df: DataFrame, order: Sequence[Column], k: int, cols: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k: a distributed top-k
    (each partition keeps k rows), then a window over k rows only."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *cols)


def top_expenses(txns: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The k largest debits outside PERSONAL; zero debits can fill the list.
    With ``by``, the k largest of each group: the ranking window keeps k rows
    per group and partition before the shuffle."""
    order = [F.desc("debit"), F.asc("document_id"), F.asc("row_no"), F.asc("record_id")]
    cols = ["record_id", "date", "description", "debit", "transaction_category"]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = txns.where(F.col("transaction_category") != "PERSONAL").withColumn("position", F.row_number().over(w))
        return ranked.where(F.col("position") <= k).select(*by, "position", *cols)
    return top_rows(
        txns.where(F.col("transaction_category") != "PERSONAL"),
        order,
        k,
        ["record_id", "date", "description", "debit", "transaction_category"],
    )
