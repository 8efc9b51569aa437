"""The spending report: one nested JSON document over a date range with
summary, temporal, category-trend and merchant sections.

Every section is a small aggregate (per year, month, weekday, category or
top merchant), folded into one row per report with ``collect_list``; the
sections are stacked and folded by report key (``operators.combine``), so
the transactions never leave the executors and no join is needed.  With
``by`` keys (for example ``account_id``) one report is made per group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.operators import merchants as M
from passbook.operators.combine import side_by_side
from passbook.operators import summary as S
from passbook.operators import trends as T
from passbook.plans.inputs import enriched, materialize
from passbook.session import written

#: The report's default period: January to June 2025.
DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-06-30"



def _one(df: DataFrame, name: str, value: Column, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by).agg(value.alias(name))


def _row(df: DataFrame, by: Sequence[str] = ()) -> Column:
    """The group's single row as a struct of its non-key columns."""
    return F.first(F.struct(*[c for c in df.columns if c not in by]))


def _keyed_map(df: DataFrame, key: Column, cols: list[str]) -> Column:
    entries = F.collect_list(F.struct(key.cast("string").alias("k"), F.struct(*cols).alias("v")))
    by_key = F.array_sort(
        entries, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0)
    )
    return F.map_from_entries(by_key)


def _record_map(df: DataFrame, key: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    cols = [c for c in df.columns if c != key and c not in by]
    return _one(df, name, _keyed_map(df, F.col(key), cols), by)


def report_sections(txns: DataFrame, by: Sequence[str] = ()) -> list[DataFrame]:
    """Every section of the report, one row per group of ``by``."""
    side3 = ["debit_sum", "debit_mean", "debit_max", "credit_sum", "credit_mean", "credit_max", "transaction_count"]
    cnt3 = ["debit_sum", "debit_mean", "debit_count", "credit_sum", "credit_mean", "credit_count", "transaction_count"]
    year = F.year("date").alias("year")
    # One row per group and date feeds all sections about periods.
    days = written(S.days(txns, by))
    yearly = S.summarize_days(days, [*by, year], ("sum", "mean", "max"))
    monthly = S.summarize_days(days, [*by, "month_year"], ("sum", "mean", "max"))
    weekday = S.summarize_days(days, [*by, "day_of_week"], ("sum", "mean", "count"))
    weekend = S.summarize_days(days, [*by, "is_weekend"], ("sum", "mean", "count"))
    sums = days.withColumnsRenamed({"debit_sum": "debit", "credit_sum": "credit"})
    y_tot = S.totals(sums, [*by, year])
    m_tot = S.totals(sums, [*by, F.col("month_year").alias("month")])
    quarter = F.concat(F.year("date").cast("string"), F.lit("Q"), F.quarter("date").cast("string")).alias("period")
    q_tot = S.totals(sums, [*by, quarter])
    cats = S.category_breakdown(txns, by)
    top = S.top_expenses(txns, 10, by)
    series = T.category_series(txns, by, materialize=True)
    mtx = written(M.merchant_transactions(txns).drop("recipient_bank_details"))
    stats = M.merchant_stats(mtx, by)
    conc = M.merchant_concentration(stats, by)
    profiles = M.merchant_profiles(mtx, stats, 10, by)
    period = S.time_period(days, by)
    overview = S.overview_stats(txns, by)
    health = T.financial_overview_from(series, by)
    expense_line = F.struct("position", "date", "description", "debit", "transaction_category")
    category_line = F.struct("side", "rank", "transaction_category", "total")
    return [
        _one(period, "time_period", F.first(F.struct(F.col("start_date").alias("start"), F.col("end_date").alias("end"))), by),
        _one(overview, "overview_stats", _row(overview, by), by),
        _one(yearly, "yearly_summary", _keyed_map(yearly, F.col("year"), side3), by),
        _one(monthly, "monthly_summary", _keyed_map(monthly, F.col("month_year"), side3), by),
        _one(weekday, "weekday_analysis", _keyed_map(weekday, F.col("day_of_week"), cnt3), by),
        _one(weekend, "weekend_vs_weekday", _keyed_map(weekend, F.col("is_weekend"), cnt3), by),
        _record_map(y_tot, "year", "yearly_totals", by),
        _record_map(m_tot, "month", "monthly_totals", by),
        _record_map(q_tot, "period", "quarterly_totals", by),
        _record_map(cats.drop("rank"), "transaction_category", "categories", by),
        _one(top, "top_expenses", F.array_sort(F.collect_list(expense_line)), by),
        _record_map(T.side_trends(series, "debit", by), "transaction_category", "expense_trends", by),
        _record_map(T.side_trends(series, "credit", by), "transaction_category", "income_trends", by),
        _record_map(T.net_trends_from(series, by), "transaction_category", "net_trends", by),
        _record_map(T.category_summary_from(series, by), "transaction_category", "category_summary", by),
        _one(health, "financial_overview", _row(health, by), by),
        _one(T.top_categories_from(series, 3, by), "top_categories", F.array_sort(F.collect_list(category_line)), by),
        _record_map(profiles, "merchant_name", "top_merchants", by),
        _one(conc, "merchant_concentration", _row(conc, by), by),
    ]


def spending_report_of(txns: DataFrame, analysis_id: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``by`` (one in all when empty): the analysis id,
    the period and the nested JSON report."""
    joined = side_by_side(report_sections(txns, by), by)
    c = F.col
    report = F.struct(
        F.lit(analysis_id).alias("analysis_id"),
        c("time_period"),
        c("overview_stats"),
        F.struct(
            "yearly_summary",
            "monthly_summary",
            "weekday_analysis",
            "yearly_totals",
            "monthly_totals",
            "quarterly_totals",
            "weekend_vs_weekday",
        ).alias("temporal_analysis"),
        F.struct(
            c("categories"),
            c("top_expenses"),
            F.struct(
                "expense_trends", "income_trends", "net_trends", "category_summary", "financial_overview", "top_categories"
            ).alias("category_trends"),
            F.struct("top_merchants", "merchant_concentration").alias("merchant_trends"),
        ).alias("categorical_analysis"),
    )
    return joined.select(
        *by,
        F.lit(analysis_id).alias("analysis_id"),
        c("time_period.start").alias("start_date"),
        c("time_period.end").alias("end_date"),
        F.to_json(report).alias("report"),
    )


def spending_report(
    spark: SparkSession,
    base_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    analysis_id: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """The spending report over stored transactions dated ``start`` to ``end``
    (one report per group of ``by``, one in all when empty)."""
    needed = [
        "record_id", "account_id", "document_id", "row_no", "date", "description", "debit", "credit",
        "month_year", "day_of_week", "is_weekend", "transaction_category", "payment_method", "is_debit",
        "is_credit", "recipient_bank_details",
    ]
    txns = materialize(enriched(spark, base_dir, start, end), needed)
    aid = analysis_id or dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    return spending_report_of(txns, aid, by)


def account_spending_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spending report of every account holder, January to June 2025."""
    return spending_report(spark, base_dir, by=["account_id"])
