"""Whole jobs on a ledger of six made-up records, with results worked out by hand."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from passbook.operators.query import find_transactions
from passbook.plans import enrichment, merchants, queries, summary, trends
from passbook.plans.inputs import enriched

# Record 4 loads the line of record 3 again.
LEDGER = [
    (1, "d1", 1, "2024-12-31", "UPI/P2M/1/FRESHMART/Pay/Yes Bank", 100, 0),
    (2, "d1", 2, "2025-01-04", "NEFT SALARY JAN", 0, 1000),
    (3, "d2", 1, "2025-01-05", "UPI/P2P/2/ASHA RAO", 200, 0),
    (4, "d2", 1, "2025-01-05", "UPI/P2P/2/ASHA RAO", 200, 0),
    (5, "d3", 1, "2025-03-31", "UPI/P2M/3/FRESHMART/Pay", 300, 0),
    (6, "d3", 2, "2025-03-31", "UPI/P2M/4/CITYCAB/Refund", 0, 20),
]
LISTS = [("GROCERY", "freshmart"), ("TRANSPORT", "CityCab, "), ("PERSONAL_TYPE", "Asha Rao"), ("ENV", "dev")]


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="passbook-worked-")
    rows = spark.createDataFrame(LEDGER, "record_id long, document_id string, row_no long, day string, description string, d int, c int")
    money = {"debit": "d", "credit": "c", "balance": "d"}
    rows.select(
        "record_id", F.lit(7).cast("long").alias("account_id"), "document_id", "row_no", F.lit("TAMARIND BANK").alias("bank_name"),
        F.col("day").cast("date").alias("date"), "description", *[F.col(c).cast("decimal(18,2)").alias(n) for n, c in money.items()],
        F.timestamp_seconds("record_id").alias("loaded_at"),
    ).write.parquet(f"{folder}/posted_txns.parquet")
    spark.createDataFrame(LISTS, "setting string, value string").write.parquet(f"{folder}/app_settings.parquet")
    return folder


def _plain(v):
    if v is None or isinstance(v, (str, bool, int, dt.date)):
        return v
    return [_plain(x) for x in v] if isinstance(v, (list, tuple)) else round(float(v), 2)


def _rows(df, *columns):
    return sorted(tuple(_plain(v) for v in r) for r in df.select(*columns).collect())


SUMS = ("debit_sum", "debit_mean", "debit_max", "credit_sum", "credit_mean", "credit_max", "transaction_count")
COUNTS = ("debit_sum", "debit_mean", "debit_count", "credit_sum", "credit_mean", "credit_count", "transaction_count")


def test_summaries_by_period(spark, base):
    assert _rows(summary.time_period(spark, base), "start_date", "end_date") == [(dt.date(2024, 12, 31), dt.date(2025, 3, 31))]
    assert _rows(summary.yearly_summary(spark, base), "year", *SUMS) == [(2024, 100, 100, 100, 0, 0, 0, 1), (2025, 700, 140, 300, 1020, 204, 1000, 5)]
    assert _rows(summary.monthly_summary(spark, base), "month_year", *SUMS) == [
        ("2024-12", 100, 100, 100, 0, 0, 0, 1),
        ("2025-01", 400, 133.33, 200, 1000, 333.33, 1000, 3),
        ("2025-03", 300, 150, 300, 20, 10, 20, 2),
    ]
    assert _rows(summary.weekday_analysis(spark, base), "day_of_week", *COUNTS) == [
        ("Monday", 300, 150, 2, 20, 10, 2, 2),
        ("Saturday", 0, 0, 1, 1000, 1000, 1, 1),
        ("Sunday", 400, 200, 2, 0, 0, 2, 2),
        ("Tuesday", 100, 100, 1, 0, 0, 1, 1),
    ]
    assert _rows(summary.weekend_vs_weekday(spark, base), "is_weekend", *COUNTS) == [
        (False, 400, 133.33, 3, 20, 6.67, 3, 3),
        (True, 400, 133.33, 3, 1000, 333.33, 3, 3),
    ]


def test_totals_by_period(spark, base):
    sides = ("debit", "credit", "net")
    assert [r[1:] for r in _rows(summary.yearly_totals(spark, base), "year", *sides)] == [(100, 0, -100), (700, 1020, 320)]
    assert [r[1:] for r in _rows(summary.quarterly_totals(spark, base), "period", *sides)] == [(100, 0, -100), (700, 1020, 320)]
    monthly = summary.monthly_totals(spark, base)
    assert [r[1:] for r in _rows(monthly, monthly.columns[0], *sides)] == [(100, 0, -100), (400, 1000, 600), (300, 20, -280)]
    daily = summary.daily_totals(spark, base)
    assert [r[1:] for r in _rows(daily, "date", *sides, "debit_mean", "credit_mean")] == [
        (100, 0, -100, 100, 0), (0, 1000, 1000, 0, 1000), (400, 0, -400, 200, 0), (300, 20, -280, 150, 10)
    ]


def test_categories(spark, base):
    assert _rows(summary.category_breakdown(spark, base), "rank", "transaction_category", "total_debit", "transaction_count", "mean_debit") == [
        (1, "GROCERY", 400, 2, 200), (2, "PERSONAL", 400, 2, 200), (3, "SALARY", 0, 1, 0), (4, "TRANSPORT", 0, 1, 0)
    ]
    assert _rows(trends.top_categories(spark, base), "side", "rank", "transaction_category", "total") == [
        ("expense", 1, "GROCERY", 400), ("expense", 2, "PERSONAL", 400), ("income", 1, "SALARY", 1000), ("income", 2, "TRANSPORT", 20)
    ]
    moved = {(r[0], r[1]): r[2] for r in _rows(trends.trend_direction(spark, base), "side", "transaction_category", "trend_direction") if r[2] != "stable"}
    assert moved == {
        ("debit", "GROCERY"): "increasing", ("debit", "PERSONAL"): "decreasing", ("credit", "SALARY"): "decreasing", ("credit", "TRANSPORT"): "increasing"
    }
    beyond = [r for r in _rows(trends.threshold_trend(spark, base), "side", "transaction_category", "trend") if r[2] != "stable"]
    assert beyond == [("credit", "TRANSPORT", "increasing"), ("debit", "GROCERY", "increasing")]
    income = trends.income_trends(spark, base)
    assert _rows(income, "transaction_category", "total_received", "average_monthly", "peak_month", "peak_amount", "lowest_month", "trend_direction") == [
        ("SALARY", 1000, 333.33, "2025-01", 1000, "2024-12", "decreasing"), ("TRANSPORT", 20, 6.67, "2025-03", 20, "2024-12", "increasing")
    ]


def test_questions(spark, base):
    assert _rows(queries.aggregate_transactions(spark, base), "month_year", "transaction_category", "debit_sum", "credit_sum", "total_sum", "debit_avg", "credit_avg") == [
        ("2024-12", "GROCERY", 100, 0, 100, 100, 0), ("2025-01", "PERSONAL", 400, 0, 400, 200, 0), ("2025-01", "SALARY", 0, 1000, 1000, 0, 1000),
        ("2025-03", "GROCERY", 300, 0, 300, 300, 0), ("2025-03", "TRANSPORT", 0, 20, 20, 0, 20),
    ]
    assert _rows(queries.category_spend_in_month(spark, base), "total_spent", "transaction_count") == [(300, 1)]
    assert _rows(queries.find_ignore_case(spark, base, "fReshMart"), "record_id", "recipient_name") == [(1, "Freshmart"), (5, "Freshmart")]
    assert _rows(queries.find_ignore_case(spark, base, "frèshmart"), "record_id") == []
    assert _rows(queries.project_transactions(spark, base), "record_id", "amount", "net")[:3] == [(1, 100, -100), (2, 1000, 1000), (3, 200, -200)]
    assert _rows(queries.sort_limit_transactions(spark, base), "position", "record_id") == [(1, 5), (2, 3), (3, 4), (4, 1), (5, 2), (6, 6)]
    others = {r.record_id: [o.record_id for o in r.other_loads] for r in queries.lookup_transactions(spark, base).collect()}
    assert others == {1: [], 2: [], 3: [4], 4: [3], 5: [], 6: []}
    found = find_transactions(enriched(spark, base), "2025-01-05", "2025-03-31", {"recipient_bank_details.recipient_name": "Freshmart"}, F.col("debit") > 150)
    assert _rows(found, "record_id") == [(5,)]


def test_flags_and_merchants(spark, base):
    assert _rows(enrichment.direction_flags(spark, base), "record_id", "is_debit", "is_credit") == [
        (1, True, False), (2, False, True), (3, True, False), (4, True, False), (5, True, False), (6, False, True)
    ]
    top = merchants.top_merchants(spark, base)
    assert [r[1:] for r in _rows(top, "rank", "merchant_name", "total_spent")] == [("Freshmart", 400), ("Citycab", 0)]
