"""Narration rules: payment method, category and counterparty details."""

import pytest
from pyspark.sql import functions as F

from passbook.operators import enrich as E

# Narrations made up for the tests, with the expected method, category and details.
CASES = [
    ("UPI/P2M/512/FreshMart/Pay/Yes Bank", "UPI", "GROCERY",
     {"source": "UPI", "sendTo": "MERCHANT", "transaction_id": "512", "recipient_name": "Freshmart", "bank_name": "Yes Bank"}),
    ("UPI/P2A/513/ASHA RAO/x/SBI", "UPI", "PERSONAL",
     {"sendTo": "PERSONAL", "recipient_name": "Asha Rao", "bank_name": "Sbi"}),
    ("UPI/P2P/514", "UPI", "OTHER", {"sendTo": "PERSONAL", "recipient_name": "", "bank_name": ""}),
    ("REV/UPI/515/ACME", "UPI", "OTHER", {"source": "REV", "sendTo": "", "recipient_name": "Acme"}),
    ("NEFT/MB/N1/D'SOUZA BISTRO/HDFC BANK", "BANK_TRANSFER", "RESTAURANTS",
     {"banking_type": "Mobile Banking", "recipient_name": "D'Souza Bistro", "bank_name": "Hdfc Bank", "sendTo": None}),
    ("NEFT SALARY APR", "BANK_TRANSFER", "SALARY", None),
    ("ATM-CASH-AXIS/T1/R1/0101/PUNE", "ATM", "OTHER",
     {"ATM_Name": "", "Terminal_id": "T1", "Reference_id": "R1", "Location": "PUNE"}),
    ("ATM-CASH/SBI MAIN/MUMBAI", "ATM", "OTHER", {"ATM_Name": "SBI MAIN", "Location": "MUMBAI"}),
    ("CHQ 123 HDFC", "CHEQUE", "OTHER", {"cheque_number": "123", "bank": "Hdfc"}),
    ("CHEQUE 77 SBI", "CHEQUE", "OTHER", {"cheque_number": None, "bank": "Sbi"}),
    ("HDFC CHQ", "CHEQUE", "OTHER", {"cheque_number": None, "bank": None}),
    ("CASH DEPOSIT", "CARD_PAYMENT", "OTHER", None),
    ("CURRENT TRADERS", "OTHER", "RENT", None),
    ("FRESHMART QUICKBITE", "OTHER", "FOOD_DELIVERY", None),
    ("ACH-DR ACME", "OTHER", "LOAN_PAYMENT", None),
    ("X ACH-DR INTXPD", "OTHER", "OTHER", None),
]


@pytest.fixture(scope="module")
def enriched(spark, test_settings):
    rows = [(i, d) for i, (d, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, description string").withColumns(
        {"date": F.lit("2025-04-05").cast("date"), "debit": F.lit(1).cast("decimal(18,2)"),
         "credit": F.lit(0).cast("decimal(18,2)")}
    )
    return {r["i"]: r for r in E.enrich_transactions(df, test_settings).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_narration(enriched, i):
    _desc, method, category, details = CASES[i]
    row = enriched[i]
    assert row["payment_method"] == method
    assert row["transaction_category"] == category
    if details is None:
        assert row["recipient_bank_details"] is None
    else:
        got = row["recipient_bank_details"].asDict()
        for k, v in details.items():
            assert got[k] == v, (k, got)


def test_amount_bands(spark):
    df = spark.createDataFrame(
        [("0",), ("99.99",), ("100",), ("999.99",), ("1000",), ("9999.99",), ("10000",), ("-5",)], "d string"
    ).select(F.col("d").cast("decimal(18,2)").alias("debit"), F.lit(0).cast("decimal(18,2)").alias("credit"))
    got = [r[0] for r in df.select(E.amount_range(F.col("debit"), F.col("credit"))).collect()]
    assert got == ["SMALL", "SMALL", "MEDIUM", "MEDIUM", "LARGE", "LARGE", "VERY_LARGE", "SMALL"]


def test_amount_band_falls_back_to_credit(spark):
    df = spark.createDataFrame([("0", "5000")], "d string, c string").select(
        F.col("d").cast("decimal(18,2)").alias("debit"), F.col("c").cast("decimal(18,2)").alias("credit")
    )
    assert df.select(E.amount_range(F.col("debit"), F.col("credit"))).first()[0] == "LARGE"


def test_recurring_and_empty_lists(spark, test_settings):
    from passbook.config import Settings

    df = spark.createDataFrame([("NETFLIX STREAMFLIX",), ("CURRENT A/C",), ("GROCERY",)], "description string")
    got = [r[0] for r in df.select(E.is_recurring(F.upper("description"), test_settings)).collect()]
    assert got == [True, True, False]
    empty = Settings({}, ())
    assert [r[0] for r in df.select(E.is_recurring(F.upper("description"), empty)).collect()] == [False] * 3
    assert [r[0] for r in df.select(E.category(F.upper("description"), empty)).collect()] == ["OTHER"] * 3


def test_short_atm_has_no_details(spark, test_settings):
    df = spark.createDataFrame([("ATM-CASH",), ("ATM-CASH-AXIS/T1/R1",)], "description string").withColumns(
        {"date": F.lit("2025-04-05").cast("date"), "debit": F.lit(1).cast("decimal(18,2)"),
         "credit": F.lit(0).cast("decimal(18,2)")}
    )
    rows = E.enrich_transactions(df, test_settings).collect()
    assert [r["recipient_bank_details"] for r in rows] == [None, None]
    assert [r["payment_method"] for r in rows] == ["ATM", "ATM"]


def test_calendar_fields(spark):
    df = spark.createDataFrame([("2025-04-05",), ("2025-04-07",), ("2024-12-31",)], "d string").select(
        F.col("d").cast("date").alias("date")
    )
    rows = E.calendar_fields(df).collect()
    assert [(r.month_year, r.quarter, r.day_of_week, r.is_weekend) for r in rows] == [
        ("2025-04", "Q2", "Saturday", True),
        ("2025-04", "Q2", "Monday", False),
        ("2024-12", "Q4", "Tuesday", False),
    ]
