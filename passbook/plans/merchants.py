"""Merchant analytics jobs over the enriched ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook.operators import merchants as M
from passbook.plans.enrichment import with_enriched
from passbook.plans.inputs import enriched, materialize


MERCHANT_COLUMNS = [
    "record_id",
    "account_id",
    "document_id",
    "row_no",
    "merchant_name",
    "date",
    "month_year",
    "debit",
    "credit",
    "transaction_category",
    "payment_method",
]


def _mtx(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.merchant_transactions(enriched(spark, base_dir))


def _mtx_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant records written once for jobs that read them in several passes."""
    return materialize(_mtx(spark, base_dir), MERCHANT_COLUMNS)


def merchant_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant records with the merchant's name."""
    return _mtx(spark, base_dir).select(
        "record_id",
        "merchant_name",
        "date",
        "month_year",
        "debit",
        "credit",
        "transaction_category",
        "payment_method",
    )


def merchant_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit statistics and rank per merchant."""
    return M.ranked_merchant_stats(_mtx_once(spark, base_dir))


def top_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten merchants with the largest total debit."""
    totals = M.merchant_totals(_mtx(spark, base_dir))
    return M.top_merchants(totals, 10).select("rank", "merchant_name", "total_spent")


def merchant_monthly_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled monthly debit per top merchant."""
    mtx = _mtx_once(spark, base_dir)
    return M.merchant_monthly_spending(mtx, M.merchant_stats(mtx), 10)


def merchant_visit_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit dates, mean gap and frequency label per top merchant."""
    mtx = _mtx_once(spark, base_dir)
    return M.merchant_visit_cadence(mtx, M.merchant_stats(mtx), 10)


def merchant_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full profile of each top merchant."""
    mtx = _mtx_once(spark, base_dir)
    return M.merchant_profiles(mtx, M.merchant_stats(mtx), 10)


def merchant_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How concentrated merchant spending is."""
    totals = M.merchant_totals(_mtx(spark, base_dir))
    return M.merchant_concentration(materialize(totals, totals.columns))


def account_merchant_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profiles of each account holder's ten largest merchants."""
    mtx = _mtx_once(spark, base_dir)
    return M.merchant_profiles(mtx, M.merchant_stats(mtx, by=["account_id"]), 10, by=["account_id"])


def top_merchants_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's three largest merchants."""
    return M.top_merchants_per_account(_mtx(spark, base_dir), 3)


def approx_merchant_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median debit per merchant."""
    return M.approx_merchant_medians(_mtx(spark, base_dir))


def approx_distinct_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct merchants per account."""
    return M.approx_distinct_merchants(_mtx(spark, base_dir))


# --- DuckDB statements over the same tables -----------------------------------

_MERCHANT_ROWS = (
    "merchant_rows AS (SELECT *, upi_name AS merchant_name FROM enriched WHERE lower(send_to) = 'merchant')"
)
_STATS = (
    "stats AS (SELECT merchant_name, round_even(CAST(sum(debit) AS DOUBLE), 2) AS total_spent, "
    "round_even(CAST(sum(debit) AS DOUBLE) / count(*), 2) AS average_transaction, count(*) AS transaction_count, "
    "round_even(CAST(max(debit) AS DOUBLE), 2) AS largest_transaction, "
    "round_even(CAST(min(debit) AS DOUBLE), 2) AS smallest_transaction, "
    "round_even(stddev_samp(CAST(debit AS DOUBLE)), 2) AS transaction_volatility, "
    "round_even(median(CAST(debit AS DOUBLE)), 2) AS median_transaction FROM merchant_rows GROUP BY 1), "
    "ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY total_spent DESC, merchant_name) AS INTEGER) AS rank FROM stats)"
)


def _merchant_sql(select: str) -> str:
    return with_enriched(f", {_MERCHANT_ROWS}, {_STATS} {select}")


MERCHANT_TRANSACTIONS_SQL = with_enriched(
    f", {_MERCHANT_ROWS} SELECT record_id, merchant_name, date, month_year, debit, credit, transaction_category, "
    "payment_method FROM merchant_rows"
)
MERCHANT_STATS_SQL = _merchant_sql("SELECT * FROM ranked")
TOP_MERCHANTS_SQL = _merchant_sql("SELECT rank, merchant_name, total_spent FROM ranked WHERE rank <= 10")
MERCHANT_VISIT_CADENCE_SQL = _merchant_sql(
    "SELECT merchant_name, first_transaction, last_transaction, d AS avg_days_between_visits, "
    "CASE WHEN d < 14 THEN 'regular' WHEN d < 30 THEN 'occasional' ELSE 'rare' END AS visit_frequency FROM ("
    "SELECT m.merchant_name, min(date) AS first_transaction, max(date) AS last_transaction, "
    "CASE WHEN count(*) > 1 THEN CAST(date_diff('day', min(date), max(date)) AS DOUBLE) / (count(*) - 1) ELSE 0.0 END AS d "
    "FROM merchant_rows m JOIN ranked r ON m.merchant_name = r.merchant_name AND r.rank <= 10 GROUP BY 1)"
)
MERCHANT_MONTHLY_SPENDING_SQL = _merchant_sql(
    ", months AS (SELECT DISTINCT month_year FROM merchant_rows), "
    "grid AS (SELECT r.merchant_name, mo.month_year, CAST(coalesce((SELECT sum(debit) FROM merchant_rows x "
    "WHERE x.merchant_name = r.merchant_name AND x.month_year = mo.month_year), 0) AS DECIMAL(28,2)) AS amount "
    "FROM ranked r, months mo WHERE r.rank <= 10) "
    "SELECT merchant_name, month_year, amount, "
    "first_value(month_year) OVER (PARTITION BY merchant_name ORDER BY amount DESC, month_year "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS most_active_month, "
    "first_value(month_year) OVER (PARTITION BY merchant_name ORDER BY amount, month_year "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS least_active_month FROM grid"
)
MERCHANT_CONCENTRATION_SQL = _merchant_sql(
    "SELECT count(*) AS total_unique_merchants, "
    "CASE WHEN sum(total_spent) <> 0 THEN 100 * sum(total_spent) FILTER (WHERE rank <= 5) / sum(total_spent) END AS top_5_share, "
    "CASE WHEN sum(total_spent) <> 0 THEN 100 * sum(total_spent) FILTER (WHERE rank <= 10) / sum(total_spent) END AS top_10_share, "
    "CASE WHEN sum(total_spent) <> 0 THEN 1 - max(total_spent) / sum(total_spent) END AS merchant_diversity_score "
    "FROM ranked"
)
TOP_MERCHANTS_PER_ACCOUNT_SQL = with_enriched(
    f", {_MERCHANT_ROWS} SELECT account_id, rank, merchant_name, total_spent, transaction_count FROM ("
    "SELECT account_id, merchant_name, CAST(sum(debit) AS DECIMAL(28,2)) AS total_spent, count(*) AS transaction_count, "
    "CAST(row_number() OVER (PARTITION BY account_id ORDER BY sum(debit) DESC, merchant_name) AS INTEGER) AS rank "
    "FROM merchant_rows GROUP BY 1, 2) WHERE rank <= 3"
)

def _profiles_sql(by: tuple[str, ...] = ()) -> str:
    """Merchant profiles of the top ten merchants, per group of ``by``."""
    g = "".join(f"{k}, " for k in by)
    part = f"PARTITION BY {', '.join(by)} " if by else ""

    def eq(a: str, b: str) -> str:
        return "".join(f"{a}.{k} = {b}.{k} AND " for k in by)

    using = ", ".join([*by, "merchant_name"])
    return with_enriched(
        f", {_MERCHANT_ROWS}, "
        f"stats AS (SELECT {g}merchant_name, round_even(CAST(sum(debit) AS DOUBLE), 2) AS total_spent, "
        "round_even(CAST(sum(debit) AS DOUBLE) / count(*), 2) AS average_transaction, count(*) AS transaction_count, "
        "round_even(stddev_samp(CAST(debit AS DOUBLE)), 2) AS transaction_volatility, "
        "round_even(median(CAST(debit AS DOUBLE)), 2) AS median_transaction FROM merchant_rows GROUP BY ALL), "
        f"top AS (SELECT * FROM (SELECT *, row_number() OVER ({part}ORDER BY total_spent DESC, merchant_name) AS rank "
        "FROM stats) WHERE rank <= 10), "
        f"months AS (SELECT DISTINCT {g}month_year FROM merchant_rows), "
        f"grid AS (SELECT {''.join(f't.{k}, ' for k in by)}t.merchant_name, mo.month_year, coalesce((SELECT sum(debit) "
        f"FROM merchant_rows x WHERE {eq('x', 't')}x.merchant_name = t.merchant_name AND x.month_year = mo.month_year), 0) "
        f"AS amount FROM top t JOIN months mo ON {eq('mo', 't')}TRUE), "
        f"spending AS (SELECT {g}merchant_name, "
        "map_from_entries(list(struct_pack(k := month_year, v := CAST(amount AS DOUBLE)) ORDER BY month_year)) AS monthly_spending, "
        "first(month_year ORDER BY amount DESC, month_year) AS most_active_month, "
        "first(month_year ORDER BY amount, month_year) AS least_active_month FROM grid GROUP BY ALL), "
        f"cadence AS (SELECT {g}merchant_name, min(date) AS first_transaction, max(date) AS last_transaction, "
        "CASE WHEN count(*) > 1 THEN CAST(date_diff('day', min(date), max(date)) AS DOUBLE) / (count(*) - 1) ELSE 0.0 END AS d "
        "FROM merchant_rows GROUP BY ALL), "
        f"cats AS (SELECT {g}merchant_name, list(transaction_category ORDER BY fk) AS categories_used FROM ("
        f"SELECT {g}merchant_name, transaction_category, min((document_id, row_no, record_id)) AS fk FROM merchant_rows "
        "GROUP BY ALL) GROUP BY ALL), "
        f"methods AS (SELECT {g}merchant_name, list(payment_method ORDER BY fk) AS payment_methods_used FROM ("
        f"SELECT {g}merchant_name, payment_method, min((document_id, row_no, record_id)) AS fk FROM merchant_rows "
        "GROUP BY ALL) GROUP BY ALL) "
        f"SELECT {''.join(f't.{k}, ' for k in by)}t.merchant_name, t.total_spent, t.transaction_count, t.average_transaction, "
        "t.median_transaction, 1.0 / (t.transaction_volatility + 1) AS spending_consistency, s.monthly_spending, "
        "s.most_active_month, s.least_active_month, c.d AS avg_days_between_visits, "
        "CASE WHEN c.d < 14 THEN 'regular' WHEN c.d < 30 THEN 'occasional' ELSE 'rare' END AS visit_frequency, "
        "c.first_transaction, c.last_transaction, k.categories_used, m.payment_methods_used "
        f"FROM top t JOIN spending s USING ({using}) JOIN cadence c USING ({using}) "
        f"JOIN cats k USING ({using}) JOIN methods m USING ({using})"
    )


MERCHANT_PROFILES_SQL = _profiles_sql()
ACCOUNT_MERCHANT_PROFILES_SQL = _profiles_sql(("account_id",))
