"""String helpers agree with Python's own string methods."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from passbook.functions.text import normalize_header, py_strip, title_case

ALPHABET = string.ascii_letters + string.digits + " '-/\t\n. éÉßçÇ"


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=30))
def test_strip_matches_python(spark, values):
    assert _apply(spark, py_strip, values) == [v.strip() for v in values]


def _letter_title(s: str) -> str:
    out, prev_letter = [], False
    for ch in s.lower():
        out.append(ch.upper() if ch.isalpha() and not prev_letter else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=string.ascii_letters + " '-/0123456789éÉ", max_size=12), min_size=1, max_size=30))
def test_title_case_rule(spark, values):
    assert _apply(spark, title_case, values) == [_letter_title(v) for v in values]


def test_title_case_examples(spark):
    # Names made up for the test.
    assert _apply(spark, title_case, ["D'SOUZA", "CAFÉ LUMIÈRE", "o'brien-smith", "", "3RD"]) == [
        "D'Souza", "Café Lumière", "O'Brien-Smith", "", "3Rd"
    ]


def test_normalize_header(spark):
    # Header cells made up for the test.
    values = ["Txn(cid:9)Date", "Transaction\nDetails", "Balance*", "  Withdrawal (Dr) ", None, "", "Café  Amt."]
    assert _apply(spark, normalize_header, values) == [
        "txn date", "transaction details", "balance", "withdrawal dr", "", "", "caf amt"
    ]


def test_normalize_header_keeps_the_spaces_around_removed_marks(spark):
    values = ["Tamarind Bank - Statement of Account", "A (cid:12) b", "x\ty"]
    assert _apply(spark, normalize_header, values) == ["tamarind bank  statement of account", "a b", "x y"]
