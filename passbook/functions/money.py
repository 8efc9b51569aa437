"""Money parsing: statement amount cells to exact DECIMAL(18,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from passbook.functions.text import py_strip

MONEY_TYPE = "decimal(18,2)"
# An optional sign, then digits with an optional fraction, or a fraction alone.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def amount_text(cell: Column) -> Column:
    """The cell stripped of white space with its grouping commas removed."""
    return F.replace(py_strip(cell), F.lit(","), F.lit(""))


def amount_is_zero(cell: Column) -> Column:
    """Null and '' cells mean 0."""
    return cell.isNull() | (cell == "")


def amount_is_valid(cell: Column) -> Column:
    return amount_is_zero(cell) | F.regexp_like(amount_text(cell), F.lit(AMOUNT_PATTERN))


def parse_amount(cell: Column) -> Column:
    """Exact amount rounded half up to cents; 0 for null or ''; null when the
    text is not a plain decimal number (white space alone, ' Cr', exponents,
    'nan', 'inf', '_') or does not fit DECIMAL(18,2)."""
    text = amount_text(cell)
    return (
        F.when(amount_is_zero(cell), F.lit(0).cast(MONEY_TYPE))
        .when(F.regexp_like(text, F.lit(AMOUNT_PATTERN)), text.try_cast(MONEY_TYPE))
    )
