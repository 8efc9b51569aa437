"""Report formulas on a small ledger built by the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from passbook.operators import enrich as E
from passbook.operators import merchants as M
from passbook.operators import summary as S
from passbook.operators import trends as T

# A ledger made up for the tests: groceries and a cab via UPI, a salary, a
# personal transfer and a grocery refund.
LEDGER = [
    ("d1", 1, "2025-01-05", "UPI/P2M/1/FRESHMART/Pay/Yes Bank", 100, 0),
    ("d1", 2, "2025-01-31", "NEFT SALARY JAN", 0, 1000),
    ("d2", 1, "2025-02-10", "UPI/P2P/2/ASHA RAO", 200, 0),
    ("d3", 1, "2025-04-05", "UPI/P2M/3/FRESHMART/Pay", 300, 0),
    ("d3", 2, "2025-04-06", "UPI/P2M/4/CITYCAB/Pay", 50, 0),
    ("d3", 3, "2025-04-20", "UPI/P2M/5/FRESHMART/Refund", 0, 20),
]


@pytest.fixture(scope="module")
def txns(spark, test_settings):
    df = spark.createDataFrame(
        [(i + 1, 7, d, r, dt.date.fromisoformat(day), desc, deb, cred) for i, (d, r, day, desc, deb, cred) in enumerate(LEDGER)],
        "record_id long, account_id long, document_id string, row_no long, date date, description string, d int, c int",
    ).select("*", F.col("d").cast("decimal(18,2)").alias("debit"), F.col("c").cast("decimal(18,2)").alias("credit"))
    return E.enrich_transactions(df.drop("d", "c"), test_settings).cache()


def test_categories_of_the_ledger(txns):
    cats = [r.transaction_category for r in txns.orderBy("record_id").collect()]
    assert cats == ["GROCERY", "SALARY", "PERSONAL", "GROCERY", "TRANSPORT", "GROCERY"]


def test_overview(txns):
    o = S.overview_stats(txns).first()
    assert o.transaction_count == 6
    assert float(o.debit_sum) == 650 and float(o.credit_sum) == 1020
    assert o.debit_mean == pytest.approx(108.3333, abs=1e-4)
    assert o.debit_median == 75 and float(o.debit_min) == 0


def test_quarterly_net(txns):
    period = F.concat(F.year("date").cast("string"), F.lit("Q"), F.quarter("date").cast("string"))
    got = {r.period: float(r.net) for r in S.totals(txns, [period.alias("period")]).collect()}
    assert got == {"2025Q1": 700.0, "2025Q2": -330.0}


def test_top_expenses(txns):
    assert [float(r.debit) for r in S.top_expenses(txns, 10).orderBy("position").collect()] == [300, 100, 50, 0, 0]


def test_grid_skips_empty_months(txns):
    g = T.category_month_grid(txns).where("side = 'debit' AND transaction_category = 'GROCERY'")
    assert [(r.month_year, float(r.amount)) for r in g.orderBy("month_year").collect()] == [
        ("2025-01", 100.0), ("2025-02", 0.0), ("2025-04", 300.0)
    ]


def test_expense_trends(txns):
    e = {r.transaction_category: r for r in T.expense_trends(txns).collect()}
    assert set(e) == {"GROCERY", "PERSONAL", "TRANSPORT"}
    g = e["GROCERY"]
    assert g.average_monthly == pytest.approx(133.3333, abs=1e-4)
    assert g.volatility == pytest.approx(152.7525, abs=1e-4)
    assert g.growth_rate == pytest.approx(-33.3333, abs=1e-4)
    assert (g.peak_month, g.lowest_month, g.trend_direction) == ("2025-04", "2025-02", "increasing")
    t = e["TRANSPORT"]
    assert (t.growth_rate, t.lowest_month, t.trend_direction) == (0.0, "2025-01", "increasing")


def test_net_and_summary(txns):
    n = {r.transaction_category: r for r in T.net_trends(txns).collect()}["GROCERY"]
    assert [n.monthly_net[m] for m in ("2025-01", "2025-02", "2025-04")] == [-100.0, 0.0, -280.0]
    assert n.total_net == -380 and n.net_category_type == "expense_category"
    p = {r.transaction_category: r for r in T.category_summary(txns).collect()}["PERSONAL"]
    assert p.total_expense_amount == 200
    assert (p.expense_transaction_count, p.income_transaction_count, p.primary_activity) == (0, 0, "inactive")


def test_financial_overview(txns):
    f = T.financial_overview(txns).first()
    assert f.savings_rate == pytest.approx(36.2745, abs=1e-4)
    assert f.income_vs_expense_ratio == pytest.approx(1.5692, abs=1e-4)
    assert (f.overall_financial_health, f.expense_categories_count, f.income_categories_count) == ("positive", 3, 2)


def test_trends_gate_on_side_without_positive_rows(spark, txns):
    only_personal = txns.where("transaction_category = 'PERSONAL'")
    assert T.expense_trends(only_personal).count() == 0


def test_trends_per_account_match_single_account(txns):
    one = {r.transaction_category: r.asDict() for r in T.expense_trends(txns).collect()}
    per = {r.transaction_category: r.asDict() for r in T.expense_trends(txns, by=["account_id"]).collect()}
    for k in one:
        per[k].pop("account_id")
        assert per[k] == one[k]


def test_merchant_profiles(txns):
    mtx = M.merchant_transactions(txns)
    stats = M.merchant_stats(mtx)
    prof = {r.merchant_name: r for r in M.merchant_profiles(mtx, stats, 10).collect()}
    f, c = prof["Freshmart"], prof["Citycab"]
    assert (f.total_spent, f.transaction_count, f.average_transaction, f.median_transaction) == (400.0, 3, 133.33, 100.0)
    assert f.spending_consistency == pytest.approx(0.006504, abs=1e-6)
    assert (f.avg_days_between_visits, f.visit_frequency) == (52.5, "rare")
    assert c.spending_consistency is None
    assert (c.avg_days_between_visits, c.visit_frequency, c.least_active_month) == (0.0, "regular", "2025-01")
    assert f.categories_used == ["GROCERY"] and f.payment_methods_used == ["UPI"]


def test_merchant_concentration(txns):
    r = M.merchant_concentration(M.merchant_stats(M.merchant_transactions(txns))).first()
    assert r.total_unique_merchants == 2
    assert r.top_5_share == pytest.approx(100.0)
    assert r.merchant_diversity_score == pytest.approx(0.1111, abs=1e-4)


def test_cadence_labels(spark):
    base = dt.date(2025, 1, 1)
    rows = [("m14", base), ("m14", base + dt.timedelta(days=14)), ("m30", base), ("m30", base + dt.timedelta(days=30)),
            ("m13", base), ("m13", base + dt.timedelta(days=13))]
    mtx = spark.createDataFrame(rows, "merchant_name string, date date").select(
        "*",
        F.lit("2025-01").alias("month_year"),
        F.lit("OTHER").alias("transaction_category"),
        F.lit("UPI").alias("payment_method"),
        F.lit(1).cast("decimal(18,2)").alias("debit"),
        F.lit("d").alias("document_id"),
        F.lit(1).alias("row_no"),
        F.lit(1).alias("record_id"),
    )
    cells = M.profile_cells(mtx, mtx.select("merchant_name").distinct())
    got = {r.merchant_name: r.visit_frequency for r in M.cadence_from_cells(cells).collect()}
    assert got == {"m13": "regular", "m14": "occasional", "m30": "rare"}


def test_breakdown_and_top_expenses_per_group(txns):
    one = {r.transaction_category: tuple(r) for r in S.category_breakdown(txns).collect()}
    per = {r.transaction_category: tuple(r)[1:] for r in S.category_breakdown(txns, by=["account_id"]).collect()}
    assert per == one
    top = [(r.position, r.record_id) for r in S.top_expenses(txns, 3, by=["account_id"]).orderBy("position").collect()]
    assert top == [(r.position, r.record_id) for r in S.top_expenses(txns, 3).orderBy("position").collect()]


def test_command_line_lists_jobs(capsys):
    from passbook.__main__ import jobs, main

    main(["list"])
    listed = capsys.readouterr().out.split()
    assert "expense_trends" in listed and "spending_report" in listed
    assert "save_statement_mails" not in listed
    assert set(listed) == set(jobs())


def test_report_per_account_equals_report_of_one_account(txns):
    import json

    from passbook.plans.report import spending_report_of

    one = json.loads(spending_report_of(txns, "fixed").first().report)
    rows = spending_report_of(txns, "fixed", by=["account_id"]).collect()
    assert [r.account_id for r in rows] == [7]
    assert json.loads(rows[0].report) == one
    assert one["categorical_analysis"]["category_trends"]["financial_overview"]["overall_financial_health"] == "positive"
    assert set(one["categorical_analysis"]["merchant_trends"]["top_merchants"]) == {"Freshmart", "Citycab"}
