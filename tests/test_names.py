"""Statement file naming rules."""

import pytest
from pyspark.sql import functions as F

from passbook.functions.names import canonical_statement_name, legacy_statement_name, stem

# File names made up for the tests, with the canonical name each must get.
CANONICAL = [
    ("axis_Statement for April 2025_2025-05-02.pdf", "axisbank_statement_april_2025.pdf"),
    ("kotak_stmt sept-24.pdf", "kotakbank_statement_september_2024.pdf"),
    ("canara_estatement_2025-05-02.pdf", "canarabank_statement_may_2025.pdf"),
    ("axis_stmt 13-2025 04-2025.pdf", "axisbank_statement_april_2025.pdf"),
    ("axis_stmt 01-04-2025to30-04-2025.pdf", "axisbank_statement_january_2004.pdf"),
    ("axis_stmt april 30 2025.pdf", "axisbank_statement_april_2030.pdf"),
    ("axis_april_2025.pdf", "axis_april_2025.pdf"),
    ("statement.pdf", "statement.pdf"),
    ("Peacock_Jan 2022 statement.pdf", "Peacockbank_statement_january_2022.pdf"),
    ("harbour_e-Statement March   2024.PDF", "harbourbank_statement_march_2024.pdf"),
    ("monsoon_stmt 13-2024 02-2024.pdf", "monsoonbank_statement_february_2024.pdf"),
    ("x_1999-05 then 03/2024.pdf", "xbank_statement_march_2024.pdf"),
    ("x_2019-05 then 03/2024.pdf", "xbank_statement_may_2019.pdf"),
    ("x_report 2024/13 05-23.pdf", "xbank_statement_may_2023.pdf"),
    ("x_mar2024.pdf", "xbank_statement_march_2024.pdf"),
]


def _apply(spark, fn, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    return [r[0] for r in df.select(fn(F.col("n"))).collect()]


def test_canonical_names(spark):
    names = [n for n, _ in CANONICAL]
    assert _apply(spark, canonical_statement_name, names) == [c for _, c in CANONICAL]


def test_legacy_names(spark):
    names = [
        "axis_stmt 01-04-2025to30-04-2025.pdf",
        "axis_Statement for April 2025_2025-05-02.pdf",
        "axis_stmt 01-13-2025to30-04-2025.pdf",
        "axis_stmt sept 2024.pdf",
        "axis_april   20251.pdf",
    ]
    assert _apply(spark, legacy_statement_name, names) == [
        "axisbank_statement_april_2025.pdf",
        "axisbank_statement_april_2025.pdf",
        "axis_stmt 01-13-2025to30-04-2025.pdf",
        "axis_stmt sept 2024.pdf",
        "axisbank_statement_april_2025.pdf",
    ]


@pytest.mark.parametrize(
    "name,expected", [("a.b.pdf", "a.b"), ("x.pdf.bak", "x.pdf"), ("abc.", "abc."), (".pdf", ".pdf"), ("x", "x")]
)
def test_stem_follows_python(spark, name, expected):
    assert _apply(spark, stem, [name]) == [expected]
