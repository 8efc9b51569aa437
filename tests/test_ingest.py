"""Statement rows to transactions: header detection, parsing and rejects."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from passbook.operators import ingest as I
from passbook.sources.statements import unnest_statement_tables

HEADER = ["Posted(cid:9)On", "Narrative\nText", "Paid Out", "Paid In", "Running Total*"]
# Statement rows made up for the tests: title, blank, header, two good rows, then bad rows.
ROWS = [
    (0, ["Account summary", None]),
    (1, [None, " ", ""]),
    (2, HEADER),
    (3, ["5-4-2025", " POS\nMEGASTORE ", "1,23,456.50", "", "900.00"]),
    (4, ["07/04/2025", "SALARY", None, "50.00", None]),
    (5, HEADER),
    (6, ["31-06-2025", "X", "1", "", "1"]),
    (7, ["08-04-2025", None, "1", "", "1"]),
    (8, ["08-04-2025", "X", " ", "", "1"]),
    (9, ["08-04-2025", "X", "1", "", "12.50 Cr"]),
    (10, ["08-04-2025", "X", "1"]),
    (11, ["08-04-2025", "ATM-CASH", "1", "", "1"]),
]
EXPECTED_REASONS = {5: "bad_date", 6: "bad_date", 7: "bad_description", 8: "bad_amount", 9: "bad_amount",
                    10: "short_row", 11: "short_atm"}


def _rows(spark, doc, rows=ROWS, duplicate=True):
    data = [(doc, 0, 0, n, cells) for n, cells in rows]
    if duplicate:
        data = data + data[3:5]
    return spark.createDataFrame(data, "document_id string, page_no int, table_no int, row_no bigint, cells array<string>")


def _run(spark, settings, raw):
    blank_free = I.drop_blank_rows(raw)
    parsed = I.parse_aligned(I.align_statement_rows(blank_free, settings), settings)
    txns = I.transactions_from(parsed, settings)
    rejected = I.rejected_rows(blank_free, parsed, settings)
    return txns, rejected


def test_raw_rows_golden(spark, test_settings):
    txns, rejected = _run(spark, test_settings, _rows(spark, "tamarindbank_statement_april_2025"))
    t = {r.row_no: r for r in txns.collect()}
    assert sorted(t) == [3, 4]
    r3, r4 = t[3], t[4]
    assert r3.bank_name == "TAMARIND BANK"
    assert (r3.date, r3.day_of_week, r3.is_weekend, r3.quarter) == (dt.date(2025, 4, 5), "Saturday", True, "Q2")
    assert r3.description == "POS MEGASTORE"
    assert (r3.debit, r3.credit, r3.balance) == (Decimal("123456.50"), Decimal("0.00"), Decimal("900.00"))
    assert (r3.payment_method, r3.transaction_category) == ("CARD_PAYMENT", "SHOPPING")
    assert (r4.debit, r4.credit, r4.balance) == (Decimal("0.00"), Decimal("50.00"), Decimal("0.00"))
    reasons = {r.row_no: r.reason for r in rejected.collect()}
    assert reasons == EXPECTED_REASONS


def test_every_aligned_row_is_accepted_or_rejected(spark, test_settings):
    raw = _rows(spark, "tamarindbank_statement_april_2025")
    blank_free = I.drop_blank_rows(raw)
    aligned = I.align_statement_rows(blank_free, test_settings)
    txns, rejected = _run(spark, test_settings, raw)
    assert aligned.count() == txns.count() + rejected.count()


def test_unknown_bank_gives_no_transactions(spark, test_settings):
    txns, rejected = _run(spark, test_settings, _rows(spark, "otherbank_x"))
    assert txns.count() == 0
    assert {r.reason for r in rejected.collect()} == {"no_layout"}
    assert rejected.count() == 11


def test_unmapped_amount_header_rejects_every_row(spark, test_settings):
    header = ["Posted(cid:9)On", "Narrative\nText", "Sent (Dr)", "Paid In", "Running Total*"]
    rows = [(n, header if n in (2, 5) else cells) for n, cells in ROWS]
    txns, rejected = _run(spark, test_settings, _rows(spark, "tamarindbank_statement_april_2025", rows))
    assert txns.count() == 0
    reasons = {r.row_no: r.reason for r in rejected.collect()}
    assert reasons[3] == "missing_amount_column" and reasons[4] == "missing_amount_column"


def test_no_header(spark, test_settings):
    rows = [(n, c) for n, c in ROWS if n not in (2, 5)]
    txns, rejected = _run(spark, test_settings, _rows(spark, "tamarindbank_statement_april_2025", rows, False))
    assert txns.count() == 0
    assert {r.reason for r in rejected.collect()} == {"no_header"}


def test_two_banks_in_name_last_wins(spark, test_settings):
    df = spark.createDataFrame([("tamarindpeacock_x",), ("Monsoon_2024",), ("zzz",)], "document_id string")
    got = {r.document_id: (r.bank_name, r.bank_key, r.has_layout) for r in I.identify_banks(df, test_settings).collect()}
    assert got == {
        "tamarindpeacock_x": ("PEACOCK BANK", "PEACOCK", True),
        "Monsoon_2024": ("MONSOON BANK", "MONSOON", True),
        "zzz": ("UnknownBank", "UNKNOWNBANK", False),
    }


def test_rightmost_alias_wins(spark, test_settings):
    rows = [(0, ["Day", "Remarks", "Running Total", "Out", "In", "Running Total"]), (1, ["01/02/2025", "X", "1", "2", "", "3"])]
    maps = I.detect_column_maps(_rows(spark, "tamarind_s", rows, False), test_settings).collect()
    header = [m for m in maps if m.row_no == 0][0]
    assert header.column_map == {"date": 0, "description": 1, "balance": 5, "debit": 3, "credit": 4}
    assert header.is_header


def test_date_formats(spark):
    from passbook.functions.dates import parse_txn_date

    df = spark.createDataFrame([(c,) for c in ["1-4-2025", "01/04/2025", " 7/4/2025 ", "31/06/2025", "05 Apr 2025", "1/4/25", None]], "c string")
    got = [r[0] for r in df.select(parse_txn_date(F.col("c"), ("%d/%m/%Y", "%d-%m-%Y"))).collect()]
    assert got == [dt.date(2025, 4, 1), dt.date(2025, 4, 1), dt.date(2025, 4, 7), None, None, None, None]


def test_amount_text(spark):
    from passbook.functions.money import parse_amount

    cells = ["1,23,456.50", "", None, " 7 ", "1.005", "-2", ".5", "5.", " ", "12.50 Cr", "1e3", "nan", "inf", "1_000"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_amount(F.col("c"))).collect()]
    assert got[:8] == [Decimal("123456.50"), Decimal("0.00"), Decimal("0.00"), Decimal("7.00"), Decimal("1.01"),
                       Decimal("-2.00"), Decimal("0.50"), Decimal("5.00")]
    assert got[8:] == [None] * 6


def test_unnest_walks_in_reading_order(spark):
    schema = "document_id string, pages array<array<array<array<string>>>>"
    # A nested document made up for the test: a null page, an empty page, a null table and a null row.
    pages = [None, [[["a"], None, ["b", None]], None], [], [[["c"]]]]
    rows = unnest_statement_tables(spark.createDataFrame([("d", pages)], schema)).collect()
    assert [(r.row_no, r.page_no, r.table_no, r.cells) for r in rows] == [
        (0, 1, 0, ["a"]),
        (1, 1, 0, ["b", None]),
        (2, 3, 0, ["c"]),
    ]


def test_header_without_rows_counts_as_processed(spark, test_settings):
    # Made-up documents: one with rows, one ending at its header, one of an unknown bank.
    rows = [("tamarind_a", 0, 0, 0, HEADER), ("tamarind_a", 0, 0, 1, ["07/04/2025", "SALARY", "", "5", "5"]),
            ("tamarind_b", 0, 0, 0, ["title"]), ("tamarind_b", 0, 0, 1, HEADER),
            ("other_c", 0, 0, 0, HEADER)]
    raw = spark.createDataFrame(rows, "document_id string, page_no int, table_no int, row_no bigint, cells array<string>")
    blank_free = I.drop_blank_rows(raw)
    found = {r.document_id for r in I.headers(I.detect_column_maps(blank_free, test_settings)).collect()}
    assert found == {"tamarind_a", "tamarind_b"}
    txns, rejected = _run(spark, test_settings, raw)
    assert [r.document_id for r in txns.collect()] == ["tamarind_a"]
    assert {(r.document_id, r.reason) for r in rejected.collect()} == {("other_c", "no_layout")}
