"""Answers to account holders' questions on ledgers worked out by hand.

All payees, banks and amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from passbook.config import Settings
from passbook.operators import insights as I
from passbook.operators.ledger import latest_per_line

SETTINGS = Settings(
    {"RECURRING_PAYMENTS": ("RENT", "TUNE", "STREAMTUNE"), "GROCERY": ("FRESHMART",), "INTEREST_INCOME": ("INT.PD",), "PERSONAL_TYPE": ("ASHA RAO",)}
)


def _ledger(spark, rows):
    """Rows of (account, document, row, date, description, debit, credit, balance)."""
    df = spark.createDataFrame(
        [(i, "TAMARIND BANK", a, doc, r, dt.date.fromisoformat(day), text, str(d), str(c), str(b)) for i, (a, doc, r, day, text, d, c, b) in enumerate(rows)],
        "record_id long, bank_name string, account_id long, document_id string, row_no long, date date, description string, d string, c string, b string",
    )
    money = {name: F.col(name[0]).cast("decimal(18,2)") for name in ("debit", "credit", "balance")}
    df = df.withColumns(money).withColumn("loaded_at", F.timestamp_seconds("record_id")).drop("d", "c", "b")
    return latest_per_line(df.union(df.withColumn("loaded_at", F.lit(0).cast("timestamp"))))


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _dated(account, *days):
    return [(account, f"d{account}", i, day, "", 1, 0, 0) for i, day in enumerate(days)]


def test_missing_months_run_across_a_year_end(spark):
    rows = _dated(1, "2023-10-31", "2024-02-01", "2024-02-29", "2024-03-01", "2024-05-09") + _dated(2, "2023-12-01", "2024-01-31") + _dated(3, "2022-01-01")
    found = _rows(I.missing_months(_ledger(spark, rows)), "first_missing")
    assert found == [(1, "TAMARIND BANK", "2023-11", "2024-01", 3), (1, "TAMARIND BANK", "2024-04", "2024-04", 1)]


def test_breaks_in_balances_can_cancel_out(spark):
    day = "2024-01-01"
    rows = [
        (1, "good", 10, day, "", 30, 0, 70), (1, "good", 12, day, "", 0, 5, 75), (1, "good", 13, day, "", -5, 0, 80),
        (1, "cancels", 1, day, "", 0, 10, 110), (1, "cancels", 2, day, "", 10, 0, 90), (1, "cancels", 3, day, "", 0, 0, 100),
        (2, "lost", 4, day, "", 0, 0, 50), (2, "lost", 5, day, "", 10, 0, 20), (2, "single", 1, day, "", 7, 0, 3),
    ]
    assert _rows(I.reconcile_balances(_ledger(spark, rows)), "document_id") == [
        ("cancels", 1, 3, 2, 2, D("100.00"), D("100.00"), D("0.00")),
        ("good", 1, 3, 0, None, D("100.00"), D("80.00"), D("0.00")),
        ("lost", 2, 2, 1, 5, D("50.00"), D("20.00"), D("-20.00")),
        ("single", 2, 1, 0, None, D("10.00"), D("3.00"), D("0.00")),
    ]


def test_recurring_costs_count_for_the_first_keyword(spark):
    rows = [
        (1, "a", 1, "2024-01-05", "House rent", 900, 0, 0), (1, "a", 2, "2024-01-09", "current a/c fee", 10, 0, 0), (1, "a", 3, "2024-03-05", "RENT", 950, 0, 0),
        (1, "a", 4, "2024-03-06", "streamtune rent", 5, 0, 0), (1, "a", 5, "2024-03-07", "StreamTune", 6, 0, 0), (1, "a", 6, "2024-03-08", "rent back", 0, 4, 0),
        (2, "b", 1, "2024-03-08", "groceries", 4, 0, 0),
    ]
    found = _rows(I.recurring_costs(_ledger(spark, rows), SETTINGS), "keyword")
    assert found == [
        (1, "RENT", 4, D("1865.00"), 2, 932.5, dt.date(2024, 1, 5), dt.date(2024, 3, 6)),
        (1, "TUNE", 1, D("6.00"), 1, 6.0, dt.date(2024, 3, 7), dt.date(2024, 3, 7)),
    ]
    assert I.recurring_costs(_ledger(spark, rows), Settings({}, ())).count() == 0


def test_real_income_leaves_out_transfers(spark):
    rows = [
        (1, "a", 1, "2024-01-31", "NEFT salary Jan", 0, 1000, 0), (1, "a", 2, "2024-01-31", "int.pd 2024", 0, 20, 0), (1, "a", 3, "2024-01-02", "dividend x", 0, 30, 0),
        (1, "a", 4, "2024-01-03", "UPI/P2P/1/ASHA RAO", 0, 500, 0), (1, "a", 5, "2024-01-04", "shoes", 210, 0, 0), (1, "a", 6, "2024-01-04", "shoes", -9, 0, 0),
        (1, "a", 7, "2024-02-04", "refund", 3, 8, 0),
    ]
    assert _rows(I.real_income(_ledger(spark, rows), SETTINGS), "month") == [
        (1, "2024-01", D("1050.00"), D("500.00"), D("210.00"), 80.0),
        (1, "2024-02", D("0.00"), D("8.00"), D("3.00"), 0.0),
    ]


def test_unlisted_recurring_payments_need_three_regular_months(spark):
    def upi(i, day, name, amount):
        return (1, "u", i, day, f"UPI/P2P/{i}/{name}/Pay/Yes Bank", amount, 0, 0)

    rows = [upi(i, day, "Mira Sen", 10 + i) for i, day in enumerate(["2023-11-30", "2023-12-01", "2024-01-15", "2024-03-01", "2024-04-01"])]
    rows += [upi(10 + i, f"2024-0{m}-01", "twice a month", 1) for i, m in enumerate([1, 2, 2, 3])]
    rows += [upi(20 + m, f"2024-0{m}-01", "the rent", 1) for m in range(1, 6)] + [upi(30 + m, f"2024-0{m}-01", "", 1) for m in range(1, 6)]
    found = _rows(I.unlisted_recurring_payments(_ledger(spark, rows), SETTINGS), "payee")
    assert found == [(1, "Mira Sen", "2023-11", "2024-01", 3, D("33.00"), D("10.00"), D("12.00"))]


def test_keyword_candidates_stand_for_uncategorised_spending_only(spark):
    rows = [
        (1, "a", 1, "2024-01-01", "Café Lumière café 12ab", 10, 0, 0), (2, "a", 2, "2024-01-01", "CAFÉ x", 5, 0, 0), (2, "a", 3, "2024-01-01", "cafe", 1, 0, 0),
        (1, "a", 4, "2024-01-01", "FRESHMART lumière", 0, 3, 0), (1, "a", 5, "2024-01-01", "gift", 0, 3, 0), (1, "a", 6, "2024-01-01", "two2words", 2, 0, 0),
    ]
    found = _rows(I.keyword_candidates(_ledger(spark, rows), SETTINGS), "word")
    assert found == [("CAFE", 1, 1, D("1.00")), ("CAFÉ", 2, 2, D("15.00")), ("TWO", 1, 1, D("2.00")), ("WORDS", 1, 1, D("2.00"))]


@pytest.mark.parametrize("extra", ["", " and more words that only make the line longer" * 9])
def test_merchant_net_spending_over_all_payment_methods(spark, extra):
    rows = [
        (1, "a", 1, "2024-01-01", "UPI/P2M/1/fresh mart/Pay", 100, 0, 0), (1, "a", 2, "2024-01-01", "UPI/P2M/1/FRESH MART/Refund", 0, 30, 0),
        (1, "a", 3, "2024-01-01", "UPI/P2M/1/Fresh/Pay", 1, 0, 0), (3, "a", 4, "2024-01-01", "UPI/P2M/1/dr. bean's (est. 9)/Pay", 2, 0, 0),
        (2, "b", 1, "2024-01-01", f"POS 5XX Fresh Mart PUNE{extra}", 50, 0, 0), (2, "b", 2, "2024-01-01", "POS FRESH MARTS", 7, 0, 0),
        (2, "b", 3, "2024-01-01", "POS refreshments", 9, 0, 0), (2, "b", 4, "2024-01-01", "POS DR. BEAN'S (EST. 9)", 11, 0, 0), (2, "b", 5, "2024-01-01", "DR. BEAN'S (EST. 9", 13, 0, 0),
        (2, "b", 6, "2024-01-01", "FRESH MART SALARY", 0, 999, 0), (2, "b", 7, "2024-01-01", "UPI/P2P/3/ASHA RAO/FRESH MART", 17, 0, 0), (2, "b", 8, "2024-01-01", "fresh mart", 0, 0, 0),
        (1, "b", 9, "2024-01-01", "UPI/P2M/1//Pay", 19, 0, 0), (2, "b", 10, "2024-01-01", "", 19, 0, 0),
    ]
    found = _rows(I.merchant_net_spending(_ledger(spark, rows), SETTINGS), "account_id", "merchant_name")
    assert found == [
        (1, "Fresh", 1, D("1.00"), 0, D("0.00"), D("1.00")),
        (1, "Fresh Mart", 1, D("100.00"), 1, D("30.00"), D("70.00")),
        (2, "Dr. Bean'S (Est. 9)", 1, D("11.00"), 0, D("0.00"), D("11.00")),
        (2, "Fresh", 1, D("7.00"), 0, D("0.00"), D("7.00")),
        (2, "Fresh Mart", 1, D("50.00"), 0, D("0.00"), D("50.00")),
        (3, "Dr. Bean'S (Est. 9)", 1, D("2.00"), 0, D("0.00"), D("2.00")),
    ]


def test_merchants_in_narrations_equal_trying_every_name(spark, sf0001):
    import re

    from passbook.operators.enrich import enrich_transactions
    from passbook.plans.inputs import posted, settings

    cfg, lines = settings(spark, sf0001), latest_per_line(posted(spark, sf0001))
    known, others, want = set(), [], {}

    def add(account, merchant, r):
        if merchant and (r.debit > 0 or r.credit > 0):
            paid, refunded = want.get((account, merchant), (0, 0))
            want[account, merchant] = paid + max(r.debit, 0), refunded + max(r.credit, 0)

    for r in enrich_transactions(lines, cfg).collect():
        to = r.recipient_bank_details or {"sendTo": None}
        if to["sendTo"] == "MERCHANT":
            known.add(to["recipient_name"])
            add(r.account_id, to["recipient_name"], r)
        elif to["sendTo"] != "PERSONAL" and "SALARY" not in r.description.upper():
            others.append(r)
    names = [(n, re.compile(rf"(?<![^\W_]){re.escape(n.upper())}(?![^\W_])")) for n in sorted(known - {""}, key=lambda n: (-len(n), n))]
    for r in others:
        add(r.account_id, next((n for n, p in names if p.search(r.description.upper())), None), r)
    found = I.merchant_net_spending(lines, cfg).collect()
    assert len(want) > 50 and {(r.account_id, r.merchant_name): (r.paid, r.refunded) for r in found} == want
