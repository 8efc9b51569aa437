"""Category trend jobs over the enriched ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook.operators import trends as T
from passbook.plans.enrichment import with_enriched
from passbook.plans.inputs import enriched


def category_month_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled month x category grid of debit sums and of credit sums."""
    return T.category_month_grid(enriched(spark, base_dir))


def monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month growth of every grid series."""
    g = T.with_growth(T.category_month_grid(enriched(spark, base_dir)))
    return g.select("side", "transaction_category", "month_year", "growth")


def trend_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last grid month against the one before, per series."""
    return T.last_two_direction(T.category_month_grid(enriched(spark, base_dir)))


def threshold_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-percent threshold trend over each series' last three months."""
    return T.threshold_trend(T.category_month_grid(enriched(spark, base_dir)))


def expense_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit trend record per category."""
    return T.expense_trends(enriched(spark, base_dir))


def income_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit trend record per category."""
    return T.income_trends(enriched(spark, base_dir))


def account_expense_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit trend record per category, computed separately for every account."""
    return T.expense_trends(enriched(spark, base_dir), by=["account_id"])


def net_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly income minus expense per category."""
    return T.net_trends(enriched(spark, base_dir))


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, counts, directions and main activity per category."""
    return T.category_summary(enriched(spark, base_dir))


def financial_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall income, expense, savings rate and health."""
    return T.financial_overview(enriched(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three largest income and expense categories."""
    return T.top_categories(enriched(spark, base_dir), 3)


# --- DuckDB statements over the same tables -----------------------------------


def _trend_ctes(by: tuple[str, ...] = ()) -> str:
    """CTEs over the enriched ledger: the zero-filled grid of both sides
    (``long``), per-series measures (``recs``) and kept trend rows (``kept``)."""
    g = "".join(f"{k}, " for k in by)
    on = "".join(f"c.{k} = x.{k} AND " for k in by)
    part = ", ".join([*by, "side", "transaction_category"])
    gate_part = ", ".join([*by, "side"])
    return f""", cells AS (
  SELECT {g}month_year, transaction_category, sum(debit) AS d, sum(credit) AS c,
    count(*) FILTER (WHERE debit > 0) AS nd, count(*) FILTER (WHERE credit > 0) AS nc
  FROM enriched GROUP BY ALL),
axes AS (SELECT DISTINCT {g}month_year FROM cells),
cats AS (SELECT DISTINCT {g}transaction_category FROM cells),
grid AS (
  SELECT {''.join(f'x.{k}, ' for k in by)}x.month_year, k.transaction_category,
    coalesce(c.d, 0) AS debit_amount, coalesce(c.c, 0) AS credit_amount, coalesce(c.nd, 0) AS nd, coalesce(c.nc, 0) AS nc
  FROM axes x JOIN cats k ON {''.join(f'x.{k} = k.{k} AND ' for k in by)}TRUE
  LEFT JOIN cells c ON {on}c.month_year = x.month_year AND c.transaction_category = k.transaction_category),
long AS (
  SELECT {g}'debit' AS side, transaction_category, month_year, debit_amount AS amount, nd AS n FROM grid
  UNION ALL SELECT {g}'credit', transaction_category, month_year, credit_amount, nc FROM grid),
series AS (
  SELECT *, lag(CAST(amount AS DOUBLE)) OVER (PARTITION BY {part} ORDER BY month_year) AS prev,
    row_number() OVER (PARTITION BY {part} ORDER BY month_year DESC) AS r
  FROM long),
recs AS (
  SELECT {g}side, transaction_category,
    map_from_entries(list(struct_pack(k := month_year, v := CAST(amount AS DOUBLE)) ORDER BY month_year)) AS monthly_amounts,
    CAST(sum(amount) AS DOUBLE) / count(*) AS average_monthly,
    first(month_year ORDER BY amount DESC, month_year) AS peak_month, CAST(max(amount) AS DOUBLE) AS peak_amount,
    first(month_year ORDER BY amount, month_year) AS lowest_month, CAST(min(amount) AS DOUBLE) AS lowest_amount,
    CASE WHEN count(*) = 1 THEN 'stable'
      WHEN max(amount) FILTER (WHERE r = 1) > max(amount) FILTER (WHERE r = 2) THEN 'increasing'
      WHEN max(amount) FILTER (WHERE r = 1) < max(amount) FILTER (WHERE r = 2) THEN 'decreasing'
      ELSE 'stable' END AS trend_direction,
    CASE WHEN count(*) > 1 THEN stddev_samp(CAST(amount AS DOUBLE)) ELSE 0.0 END AS volatility,
    avg(CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 ELSE round_even(CAST(amount AS DOUBLE) / prev - 1, 4) END) * 100 AS growth_rate,
    CAST(sum(amount) FILTER (WHERE r <= 3) AS DOUBLE) / least(count(*), 3) AS recent_3_month_avg,
    CAST(sum(amount) AS DOUBLE) AS total, sum(amount) AS total_exact, sum(n) AS positive_rows
  FROM series GROUP BY ALL),
kept AS (
  SELECT * FROM (
    SELECT *, max(CASE WHEN transaction_category <> 'PERSONAL' THEN positive_rows ELSE 0 END)
      OVER (PARTITION BY {gate_part}) AS gate FROM recs)
  WHERE gate > 0 AND total_exact <> 0),
flags AS (
  SELECT {g}transaction_category,
    bool_or(side = 'debit') AS in_expense, bool_or(side = 'credit') AS in_income,
    coalesce(max(total) FILTER (WHERE side = 'debit'), 0.0) AS total_spent,
    coalesce(max(total) FILTER (WHERE side = 'credit'), 0.0) AS total_received,
    coalesce(max(trend_direction) FILTER (WHERE side = 'debit'), 'N/A') AS expense_trend_direction,
    coalesce(max(trend_direction) FILTER (WHERE side = 'credit'), 'N/A') AS income_trend_direction
  FROM kept GROUP BY ALL)"""


_TREND_COLS = (
    "monthly_amounts, average_monthly, peak_month, peak_amount, lowest_month, lowest_amount, trend_direction, "
    "volatility, growth_rate, recent_3_month_avg"
)


def _trends_sql(select: str, by: tuple[str, ...] = ()) -> str:
    return with_enriched(_trend_ctes(by) + " " + select)


CATEGORY_MONTH_GRID_SQL = _trends_sql(
    "SELECT side, transaction_category, month_year, CAST(amount AS DECIMAL(28,2)) AS amount FROM long"
)
MONTHLY_GROWTH_SQL = _trends_sql(
    "SELECT side, transaction_category, month_year, CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 "
    "ELSE round_even(CAST(amount AS DOUBLE) / prev - 1, 4) END AS growth FROM series"
)
TREND_DIRECTION_SQL = _trends_sql("SELECT side, transaction_category, trend_direction FROM recs")
THRESHOLD_TREND_SQL = _trends_sql(
    "SELECT side, transaction_category, CASE WHEN l > f * 1.1 THEN 'increasing' WHEN l < f * 0.9 THEN 'decreasing' "
    "ELSE 'stable' END AS trend FROM (SELECT side, transaction_category, "
    "CAST(first(amount ORDER BY month_year DESC) AS DOUBLE) AS l, CAST(first(amount ORDER BY month_year) AS DOUBLE) AS f "
    "FROM series WHERE r <= 3 GROUP BY ALL)"
)
EXPENSE_TRENDS_SQL = _trends_sql(
    f"SELECT transaction_category, {_TREND_COLS}, total AS total_spent, 'expense' AS transaction_type "
    "FROM kept WHERE side = 'debit'"
)
INCOME_TRENDS_SQL = _trends_sql(
    f"SELECT transaction_category, {_TREND_COLS}, total AS total_received, 'income' AS transaction_type "
    "FROM kept WHERE side = 'credit'"
)
ACCOUNT_EXPENSE_TRENDS_SQL = _trends_sql(
    f"SELECT account_id, transaction_category, {_TREND_COLS}, total AS total_spent, 'expense' AS transaction_type "
    "FROM kept WHERE side = 'debit'",
    ("account_id",),
)
NET_TRENDS_SQL = _trends_sql(
    "SELECT transaction_category, "
    "map_from_entries(list(struct_pack(k := month_year, v := CAST(net AS DOUBLE)) ORDER BY month_year)) AS monthly_net, "
    "any_value(tr) - any_value(ts) AS total_net, CAST(sum(net) AS DOUBLE) / count(*) AS average_monthly_net, "
    "CASE WHEN count(*) > 1 THEN stddev_samp(CAST(net AS DOUBLE)) ELSE 0.0 END AS net_volatility, "
    "CASE WHEN any_value(tr) - any_value(ts) > 0 THEN 'income_generating' WHEN any_value(tr) - any_value(ts) < 0 "
    "THEN 'expense_category' ELSE 'balanced' END AS net_category_type FROM (SELECT g.transaction_category, g.month_year, "
    "CASE WHEN f.in_income THEN g.credit_amount ELSE 0 END - CASE WHEN f.in_expense THEN g.debit_amount ELSE 0 END AS net, "
    "f.total_received AS tr, f.total_spent AS ts FROM grid g JOIN flags f USING (transaction_category)) GROUP BY 1"
)
CATEGORY_SUMMARY_SQL = _trends_sql(
    "SELECT transaction_category, total_spent AS total_expense_amount, total_received AS total_income_amount, "
    "total_received - total_spent AS net_amount, CASE WHEN total_received - total_spent > 0 THEN 'income_generating' "
    "WHEN total_received - total_spent < 0 THEN 'expense_category' ELSE 'balanced' END AS category_type, "
    "e AS expense_transaction_count, i AS income_transaction_count, e + i AS total_transaction_count, "
    "e > 0 AS has_expense, i > 0 AS has_income, expense_trend_direction, income_trend_direction, "
    "CASE WHEN i > e THEN 'income' WHEN e > 0 THEN 'expense' ELSE 'inactive' END AS primary_activity "
    "FROM (SELECT f.*, CASE WHEN f.transaction_category = 'PERSONAL' THEN 0 ELSE "
    "(SELECT sum(nd) FROM grid g WHERE g.transaction_category = f.transaction_category) END AS e, "
    "CASE WHEN f.transaction_category = 'PERSONAL' THEN 0 ELSE "
    "(SELECT sum(nc) FROM grid g WHERE g.transaction_category = f.transaction_category) END AS i FROM flags f)"
)
FINANCIAL_OVERVIEW_SQL = _trends_sql(
    "SELECT inc AS total_income, exp AS total_expense, inc - exp AS net_balance, ni AS income_categories_count, "
    "ne AS expense_categories_count, CASE WHEN inc > 0 THEN (inc - exp) / inc * 100 ELSE 0.0 END AS savings_rate, "
    "CASE WHEN exp > 0 THEN inc / exp ELSE 0.0 END AS income_vs_expense_ratio, "
    "CASE WHEN inc > exp THEN 'positive' WHEN inc < exp THEN 'negative' ELSE 'balanced' END AS overall_financial_health "
    "FROM (SELECT coalesce(sum(total_received), 0.0) AS inc, coalesce(sum(total_spent), 0.0) AS exp, "
    "count(*) FILTER (WHERE in_income) AS ni, count(*) FILTER (WHERE in_expense) AS ne FROM flags)"
)
TOP_CATEGORIES_SQL = _trends_sql(
    "SELECT side, rank, transaction_category, total FROM (SELECT CASE WHEN side = 'debit' THEN 'expense' ELSE 'income' "
    "END AS side, transaction_category, total, CAST(row_number() OVER (PARTITION BY side ORDER BY total DESC, "
    "transaction_category) AS INTEGER) AS rank FROM kept) WHERE rank <= 3"
)


def account_financial_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income, expense, savings rate and health of every account holder."""
    return T.financial_overview(enriched(spark, base_dir), by=["account_id"])


def account_category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category totals, counts, directions and main activity per account holder."""
    return T.category_summary(enriched(spark, base_dir), by=["account_id"])


ACCOUNT_FINANCIAL_OVERVIEW_SQL = _trends_sql(
    "SELECT account_id, inc AS total_income, exp AS total_expense, inc - exp AS net_balance, "
    "ni AS income_categories_count, ne AS expense_categories_count, "
    "CASE WHEN inc > 0 THEN (inc - exp) / inc * 100 ELSE 0.0 END AS savings_rate, "
    "CASE WHEN exp > 0 THEN inc / exp ELSE 0.0 END AS income_vs_expense_ratio, "
    "CASE WHEN inc > exp THEN 'positive' WHEN inc < exp THEN 'negative' ELSE 'balanced' END AS overall_financial_health "
    "FROM (SELECT account_id, coalesce(sum(total_received), 0.0) AS inc, coalesce(sum(total_spent), 0.0) AS exp, "
    "count(*) FILTER (WHERE in_income) AS ni, count(*) FILTER (WHERE in_expense) AS ne FROM flags GROUP BY account_id)",
    ("account_id",),
)
ACCOUNT_CATEGORY_SUMMARY_SQL = _trends_sql(
    "SELECT account_id, transaction_category, total_spent AS total_expense_amount, total_received AS total_income_amount, "
    "total_received - total_spent AS net_amount, CASE WHEN total_received - total_spent > 0 THEN 'income_generating' "
    "WHEN total_received - total_spent < 0 THEN 'expense_category' ELSE 'balanced' END AS category_type, "
    "e AS expense_transaction_count, i AS income_transaction_count, e + i AS total_transaction_count, "
    "e > 0 AS has_expense, i > 0 AS has_income, expense_trend_direction, income_trend_direction, "
    "CASE WHEN i > e THEN 'income' WHEN e > 0 THEN 'expense' ELSE 'inactive' END AS primary_activity "
    "FROM (SELECT f.*, CASE WHEN f.transaction_category = 'PERSONAL' THEN 0 ELSE "
    "(SELECT sum(nd) FROM grid g WHERE g.account_id = f.account_id AND g.transaction_category = f.transaction_category) END AS e, "
    "CASE WHEN f.transaction_category = 'PERSONAL' THEN 0 ELSE "
    "(SELECT sum(nc) FROM grid g WHERE g.account_id = f.account_id AND g.transaction_category = f.transaction_category) END AS i "
    "FROM flags f)",
    ("account_id",),
)


def _ingested_trends_sql(select: str) -> str:
    from passbook.plans.ingestion import _INGESTED, INGEST_CTES

    return f"WITH {INGEST_CTES}{_INGESTED}{_trend_ctes()} {select}"


INGESTED_CATEGORY_SUMMARY_SQL = _ingested_trends_sql(CATEGORY_SUMMARY_SQL.split(_trend_ctes(), 1)[1])
