"""Summary jobs over the stored ledger: period summaries, totals, overview
statistics, category breakdown and the largest expenses.

Each job has a DuckDB statement beside it, stating the same result over the
same tables, which the tests compare with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.operators import summary as S
from passbook.plans.enrichment import with_enriched
from passbook.plans.inputs import enriched, posted


def time_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last transaction date."""
    return S.time_period(posted(spark, base_dir))


TIME_PERIOD_SQL = "SELECT min(date) AS start_date, max(date) AS end_date FROM posted_txns"


def overview_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and sum, mean, exact median, max, min, sample std of both sides."""
    o = S.overview_stats(posted(spark, base_dir))
    cols = ["transaction_count"]
    for side in S.SIDES:
        cols += [f"{side}_{m}" for m in ("sum", "mean", "median", "max", "min", "std")]
    return o.select(*cols)


def _side_sql(side: str, measures: tuple[str, ...]) -> str:
    parts = {
        "sum": f"CAST(sum({side}) AS DECIMAL(28,2)) AS {side}_sum",
        "mean": f"CAST(sum({side}) AS DOUBLE) / count(*) AS {side}_mean",
        "median": f"median(CAST({side} AS DOUBLE)) AS {side}_median",
        "max": f"max({side}) AS {side}_max",
        "min": f"min({side}) AS {side}_min",
        "std": f"stddev_samp(CAST({side} AS DOUBLE)) AS {side}_std",
        "count": f"count({side}) AS {side}_count",
    }
    return ", ".join(parts[m] for m in measures)


OVERVIEW_STATS_SQL = (
    "SELECT count(*) AS transaction_count, "
    + _side_sql("debit", ("sum", "mean", "median", "max", "min", "std"))
    + ", "
    + _side_sql("credit", ("sum", "mean", "median", "max", "min", "std"))
    + " FROM posted_txns"
)


def account_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The overview statistics of every account at once."""
    o = S.overview_stats(posted(spark, base_dir), by=["account_id"])
    return o.select(
        "account_id",
        "transaction_count",
        "debit_sum",
        "credit_sum",
        "debit_mean",
        "credit_mean",
        "debit_median",
        "credit_median",
        "debit_max",
        "debit_min",
        "credit_max",
        "credit_min",
        "debit_std",
        "credit_std",
        "first_date",
        "last_date",
    )


ACCOUNT_OVERVIEW_SQL = """
SELECT account_id, count(*) AS transaction_count,
  CAST(sum(debit) AS DECIMAL(28,2)) AS debit_sum, CAST(sum(credit) AS DECIMAL(28,2)) AS credit_sum,
  CAST(sum(debit) AS DOUBLE) / count(*) AS debit_mean, CAST(sum(credit) AS DOUBLE) / count(*) AS credit_mean,
  median(CAST(debit AS DOUBLE)) AS debit_median, median(CAST(credit AS DOUBLE)) AS credit_median,
  max(debit) AS debit_max, min(debit) AS debit_min, max(credit) AS credit_max, min(credit) AS credit_min,
  stddev_samp(CAST(debit AS DOUBLE)) AS debit_std, stddev_samp(CAST(credit AS DOUBLE)) AS credit_std,
  min(date) AS first_date, max(date) AS last_date
FROM posted_txns GROUP BY account_id
"""


def yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar year: sum, mean, max of both sides and the record count."""
    return S.summarize(posted(spark, base_dir), [F.year("date").alias("year")], ("sum", "mean", "max"))


YEARLY_SUMMARY_SQL = (
    "SELECT CAST(year(date) AS INTEGER) AS year, "
    + _side_sql("debit", ("sum", "mean", "max"))
    + ", "
    + _side_sql("credit", ("sum", "mean", "max"))
    + ", count(*) AS transaction_count FROM posted_txns GROUP BY 1"
)


def monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: sum, mean, max of both sides and the record count."""
    return S.summarize(
        posted(spark, base_dir), [F.date_format("date", "yyyy-MM").alias("month_year")], ("sum", "mean", "max")
    )


MONTHLY_SUMMARY_SQL = (
    "SELECT strftime(date, '%Y-%m') AS month_year, "
    + _side_sql("debit", ("sum", "mean", "max"))
    + ", "
    + _side_sql("credit", ("sum", "mean", "max"))
    + ", count(*) AS transaction_count FROM posted_txns GROUP BY 1"
)


def weekday_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per weekday name: sum, mean and count of both sides."""
    return S.summarize(
        posted(spark, base_dir), [F.date_format("date", "EEEE").alias("day_of_week")], ("sum", "mean", "count")
    )


WEEKDAY_ANALYSIS_SQL = (
    "SELECT dayname(date) AS day_of_week, "
    + _side_sql("debit", ("sum", "mean", "count"))
    + ", "
    + _side_sql("credit", ("sum", "mean", "count"))
    + ", count(*) AS transaction_count FROM posted_txns GROUP BY 1"
)


def weekend_vs_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend against weekday: sum, mean and count of both sides."""
    return S.summarize(
        posted(spark, base_dir), [F.dayofweek("date").isin(1, 7).alias("is_weekend")], ("sum", "mean", "count")
    )


WEEKEND_VS_WEEKDAY_SQL = (
    "SELECT dayofweek(date) IN (0, 6) AS is_weekend, "
    + _side_sql("debit", ("sum", "mean", "count"))
    + ", "
    + _side_sql("credit", ("sum", "mean", "count"))
    + ", count(*) AS transaction_count FROM posted_txns GROUP BY 1"
)


def _totals_sql(key: str, extra: str = "") -> str:
    return (
        f"SELECT {key}, CAST(sum(debit) AS DECIMAL(28,2)) AS debit, CAST(sum(credit) AS DECIMAL(28,2)) AS credit, "
        f"CAST(sum(credit) - sum(debit) AS DECIMAL(29,2)) AS net{extra} FROM posted_txns GROUP BY 1"
    )


def yearly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar year: debit, credit and net."""
    return S.totals(posted(spark, base_dir), [F.year("date").alias("year")])


YEARLY_TOTALS_SQL = _totals_sql("CAST(year(date) AS INTEGER) AS year")


def monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per observed month: debit, credit and net."""
    return S.totals(posted(spark, base_dir), [F.date_format("date", "yyyy-MM").alias("month")])


MONTHLY_TOTALS_SQL = _totals_sql("strftime(date, '%Y-%m') AS month")


def quarterly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year and calendar quarter (labelled like 2025Q2): debit, credit, net."""
    period = F.concat(F.year("date").cast("string"), F.lit("Q"), F.quarter("date").cast("string"))
    return S.totals(posted(spark, base_dir), [period.alias("period")])


QUARTERLY_TOTALS_SQL = _totals_sql("CAST(year(date) AS VARCHAR) || 'Q' || CAST(quarter(date) AS VARCHAR) AS period")


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day with records: debit, credit, net and the two means."""
    return S.totals(posted(spark, base_dir), ["date"], means=True).select(
        "date", "debit", "credit", "net", "debit_mean", "credit_mean"
    )


DAILY_TOTALS_SQL = """
SELECT date, CAST(sum(debit) AS DECIMAL(28,2)) AS debit, CAST(sum(credit) AS DECIMAL(28,2)) AS credit,
  CAST(sum(credit) - sum(debit) AS DECIMAL(29,2)) AS net,
  CAST(sum(debit) AS DOUBLE) / count(*) AS debit_mean, CAST(sum(credit) AS DOUBLE) / count(*) AS credit_mean
FROM posted_txns GROUP BY date
"""


def account_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and observed month: debit, credit, net and record count."""
    t = posted(spark, base_dir).groupBy("account_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.sum("debit").alias("debit"), F.sum("credit").alias("credit"), F.count(F.lit(1)).alias("transaction_count")
    )
    return t.select(
        "account_id", "month", "debit", "credit", (F.col("credit") - F.col("debit")).alias("net"), "transaction_count"
    )


ACCOUNT_MONTHLY_TOTALS_SQL = """
SELECT account_id, strftime(date, '%Y-%m') AS month, CAST(sum(debit) AS DECIMAL(28,2)) AS debit,
  CAST(sum(credit) AS DECIMAL(28,2)) AS credit, CAST(sum(credit) - sum(debit) AS DECIMAL(29,2)) AS net,
  count(*) AS transaction_count
FROM posted_txns GROUP BY 1, 2
"""


def category_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: debit total, record count, mean debit and rank."""
    return S.category_breakdown(enriched(spark, base_dir))


def top_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest debits outside PERSONAL."""
    return S.top_expenses(enriched(spark, base_dir), 10)


CATEGORY_BREAKDOWN_SQL = with_enriched(
    "SELECT transaction_category, CAST(sum(debit) AS DECIMAL(28,2)) AS total_debit, count(*) AS transaction_count, "
    "CAST(sum(debit) AS DOUBLE) / count(*) AS mean_debit, "
    "CAST(row_number() OVER (ORDER BY sum(debit) DESC, transaction_category) AS INTEGER) AS rank "
    "FROM enriched GROUP BY 1"
)
TOP_EXPENSES_SQL = with_enriched(
    "SELECT CAST(row_number() OVER (ORDER BY debit DESC, document_id, row_no, record_id) AS INTEGER) AS position, "
    "record_id, date, description, debit, transaction_category FROM enriched "
    "WHERE transaction_category <> 'PERSONAL' ORDER BY debit DESC, document_id, row_no, record_id LIMIT 10"
)


def account_top_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account holder's ten largest debits outside PERSONAL."""
    return S.top_expenses(enriched(spark, base_dir), 10, by=["account_id"])


ACCOUNT_TOP_EXPENSES_SQL = with_enriched(
    "SELECT account_id, position, record_id, date, description, debit, transaction_category FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY debit DESC, document_id, row_no, record_id) "
    "AS INTEGER) AS position FROM enriched WHERE transaction_category <> 'PERSONAL') WHERE position <= 10"
)
