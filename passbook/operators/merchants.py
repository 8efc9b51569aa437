"""Merchant analytics over UPI payments to merchants.

A merchant record is an enriched transaction whose counterparty type is
MERCHANT (so UPI rows only, credits such as refunds included); its merchant
is the payee name exactly as extracted.  Statistics aggregate map-side
first; medians use the skew-safe exact median; per-merchant reports cover
only the top merchants, which are found with a distributed top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passbook.functions.stats import exact_median, global_rank, round_half_even
from passbook.operators.combine import side_by_side
from passbook.session import checkpoint_root

NAME = "merchant_name"
MONTH = "month_year"

REGULAR_DAYS = 14
OCCASIONAL_DAYS = 30


def merchant_transactions(txns: DataFrame) -> DataFrame:
    details = F.col("recipient_bank_details")
    return txns.where(F.lower(details["sendTo"]) == "merchant").withColumn(
        NAME, F.coalesce(details["recipient_name"], F.lit("Unknown"))
    )


def merchant_stats(mtx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per merchant: debit sum, mean, count, max, min, sample std and exact
    median, each rounded to cents half to even (the count excepted)."""
    keys = [*by, NAME]
    agg = mtx.groupBy(*keys).agg(
        F.sum("debit").alias("_sum"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.max("debit").alias("_max"),
        F.min("debit").alias("_min"),
        F.stddev_samp("debit").alias("_std"),
    )
    med = exact_median(mtx, keys, "debit", out="_median")
    return agg.join(med, keys, "left").select(
        *keys,
        round_half_even(F.col("_sum"), 2).alias("total_spent"),
        round_half_even(F.col("_sum").cast("double") / F.col("transaction_count"), 2).alias("average_transaction"),
        "transaction_count",
        round_half_even(F.col("_max"), 2).alias("largest_transaction"),
        round_half_even(F.col("_min"), 2).alias("smallest_transaction"),
        round_half_even(F.col("_std"), 2).alias("transaction_volatility"),
        round_half_even(F.col("_median"), 2).alias("median_transaction"),
    )


def merchant_totals(mtx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per merchant the rounded debit sum, which is all that ranking needs."""
    return mtx.groupBy(*by, NAME).agg(round_half_even(F.sum("debit"), 2).alias("total_spent"))


def merchant_order() -> list:
    """Largest rounded total first, ties by merchant name."""
    return [F.desc("total_spent"), F.asc(NAME)]


def ranked_merchant_stats(mtx: DataFrame) -> DataFrame:
    """merchant_stats with a rank over all merchants (distributed ranking)."""
    return global_rank(merchant_stats(mtx), merchant_order(), "rank")


def top_merchants(stats: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The k merchants with the largest rounded totals (ties by name), per
    group of ``by``.  Globally a distributed top-k; per group a ranking
    window that keeps k rows per group and partition before the shuffle."""
    if not by:
        top = stats.orderBy(*merchant_order()).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*merchant_order())).cast("int"))
    w = Window.partitionBy(*by).orderBy(*merchant_order())
    return stats.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def profile_cells(mtx: DataFrame, top: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One pass over the merchant records: per (group, top merchant, month,
    category, method) the debit sum, count, first and last date and first
    appearance; rows of other merchants collapse to a null merchant per
    month, which keeps the set of months with any merchant record.  The
    result is small (top merchants x months x categories x methods) and is
    checkpointed so every profile section reads it instead of the ledger.
    The top list is joined by key; globally it has at most k rows and is
    broadcast."""
    marks = top.select(*by, NAME, F.lit(True).alias("_top"))
    if not by:
        marks = F.broadcast(marks)
    keep = F.coalesce(F.col("_top"), F.lit(False))
    cells = (
        mtx.join(marks, [*by, NAME], "left")
        .groupBy(
            *by,
            F.when(keep, F.col(NAME)).alias(NAME),
            MONTH,
            F.when(keep, F.col("transaction_category")).alias("transaction_category"),
            F.when(keep, F.col("payment_method")).alias("payment_method"),
        )
        .agg(
            F.sum("debit").alias("_debit"),
            F.count(F.lit(1)).alias("_n"),
            F.min("date").alias("_first"),
            F.max("date").alias("_last"),
            F.min(F.struct("document_id", "row_no", "record_id")).alias("_seen"),
        )
    )
    checkpoint_root(mtx.sparkSession)
    return cells.checkpoint(eager=True)


def monthly_from_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly debit per top merchant over every month of its group with any
    merchant record, zero-filled, with most and least active months
    (earliest on ties)."""
    axes = cells.groupBy(*by).agg(F.collect_set(NAME).alias("_names"), F.collect_set(MONTH).alias("_months"))
    per = (
        cells.where(F.col(NAME).isNotNull())
        .groupBy(*by, NAME, MONTH)
        .agg(F.sum("_debit").cast("decimal(28,2)").alias("_amount"))
    )
    grid = axes.select(*by, F.explode("_names").alias(NAME), "_months").select(
        *by, NAME, F.explode("_months").alias(MONTH)
    )
    filled = grid.join(per, [*by, NAME, MONTH], "left").withColumn(
        "amount", F.coalesce("_amount", F.lit(0).cast("decimal(28,2)"))
    )
    extremes = filled.groupBy(*by, NAME).agg(
        F.min(F.struct((-F.col("amount")).alias("a"), F.col(MONTH).alias("m")))["m"].alias("most_active_month"),
        F.min(F.struct(F.col("amount").alias("a"), F.col(MONTH).alias("m")))["m"].alias("least_active_month"),
    )
    return filled.join(extremes, [*by, NAME]).select(
        *by, NAME, MONTH, "amount", "most_active_month", "least_active_month"
    )


def merchant_monthly_spending(mtx: DataFrame, stats: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    return monthly_from_cells(profile_cells(mtx, top_merchants(stats, k, by), by), by)


def frequency_label(days):
    return (
        F.when(days < REGULAR_DAYS, F.lit("regular"))
        .when(days < OCCASIONAL_DAYS, F.lit("occasional"))
        .otherwise(F.lit("rare"))
    )


def cadence_from_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First and last date and the mean gap between consecutive records.
    The gaps telescope, so the mean is (last - first) / (count - 1)."""
    agg = (
        cells.where(F.col(NAME).isNotNull())
        .groupBy(*by, NAME)
        .agg(
            F.min("_first").alias("first_transaction"),
            F.max("_last").alias("last_transaction"),
            F.sum("_n").alias("_n"),
        )
    )
    days = F.when(
        F.col("_n") > 1,
        F.datediff("last_transaction", "first_transaction").cast("double") / (F.col("_n") - 1),
    ).otherwise(F.lit(0.0))
    return agg.select(
        *by,
        NAME,
        "first_transaction",
        "last_transaction",
        days.alias("avg_days_between_visits"),
        frequency_label(days).alias("visit_frequency"),
    )


def merchant_visit_cadence(mtx: DataFrame, stats: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    return cadence_from_cells(profile_cells(mtx, top_merchants(stats, k, by), by), by)


def first_seen_from_cells(cells: DataFrame, column: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values of ``column`` per merchant in order of first
    appearance by (document_id, row_no, record_id)."""
    first = cells.where(F.col(NAME).isNotNull()).groupBy(*by, NAME, column).agg(F.min("_seen").alias("_first"))
    return first.groupBy(*by, NAME).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_first", column))), lambda x: x[column]).alias(out)
    )


def merchant_profiles(mtx: DataFrame, stats: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The profile of each top merchant (per group of ``by``): totals,
    median, consistency, monthly spending, visit cadence and the categories
    and methods used."""
    top = top_merchants(stats, k, by)
    cells = profile_cells(mtx, top, by)
    keys = [*by, NAME]
    spending = monthly_from_cells(cells, by).groupBy(*keys).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(MONTH), F.col("amount").cast("double"))))).alias(
            "monthly_spending"
        ),
        F.first("most_active_month").alias("most_active_month"),
        F.first("least_active_month").alias("least_active_month"),
    )
    return (
        top.join(spending, keys, "left")
        .join(cadence_from_cells(cells, by), keys, "left")
        .join(first_seen_from_cells(cells, "transaction_category", "categories_used", by), keys, "left")
        .join(first_seen_from_cells(cells, "payment_method", "payment_methods_used", by), keys, "left")
        .select(
            *keys,
            "total_spent",
            "transaction_count",
            "average_transaction",
            "median_transaction",
            (F.lit(1.0) / (F.col("transaction_volatility") + 1)).alias("spending_consistency"),
            "monthly_spending",
            "most_active_month",
            "least_active_month",
            "avg_days_between_visits",
            "visit_frequency",
            "first_transaction",
            "last_transaction",
            "categories_used",
            "payment_methods_used",
        )
    )


def merchant_concentration(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct merchants, top-5 and top-10 shares of merchant spend and a
    diversity score 1 - largest / total; null shares when the total is 0."""
    overall = stats.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_unique_merchants"),
        F.sum("total_spent").alias("_sum"),
        F.max("total_spent").alias("_max"),
    )
    top = top_merchants(stats, 10, by)
    heads = top.groupBy(*by).agg(
        F.sum(F.when(F.col("rank") <= 5, F.col("total_spent"))).alias("_top5"),
        F.sum("total_spent").alias("_top10"),
    )
    s = F.col("_sum")
    ok = s.isNotNull() & (s != 0)
    return side_by_side([overall, heads], by).select(
        *by,
        "total_unique_merchants",
        F.when(ok, F.col("_top5") / s * 100).alias("top_5_share"),
        F.when(ok, F.col("_top10") / s * 100).alias("top_10_share"),
        F.when(ok, 1 - F.col("_max") / s).alias("merchant_diversity_score"),
    )


def top_merchants_per_account(mtx: DataFrame, k: int = 3) -> DataFrame:
    """Per account, its k merchants with the largest exact debit total.
    Totals are aggregated map-side; the ranking window keeps k rows per
    account before the final sort."""
    totals = mtx.groupBy("account_id", NAME).agg(
        F.sum("debit").alias("total_spent"), F.count(F.lit(1)).alias("transaction_count")
    )
    w = Window.partitionBy("account_id").orderBy(F.desc("total_spent"), F.asc(NAME))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("account_id", "rank", NAME, "total_spent", "transaction_count")
    )


def approx_merchant_medians(mtx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median debit per merchant from a bounded-size sketch
    (rank error at most count / accuracy)."""
    return mtx.groupBy(NAME).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.percentile_approx("debit", 0.5, accuracy).alias("approx_median_debit"),
    )


def approx_distinct_merchants(mtx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct merchants per account from an HLL sketch, which
    keeps a small exact list for low cardinalities.  The sketch skips empty
    strings, so every name gets a letter in front."""
    return mtx.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("merchant_records"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("n"), NAME), lg_config_k)).alias("approx_merchants"),
    )
