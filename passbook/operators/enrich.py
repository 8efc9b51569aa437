"""Transaction enrichment: payment method, spending category, direction,
amount band, recurring flag and counterparty details, all derived from the
narration and amounts with built-in expressions.

Every text test is a plain substring test on the upper-cased narration, so
keywords match inside words ("RENT" matches "CURRENT").  The narration is
upper-cased and split on '/' once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passbook.config import Settings
from passbook.functions.text import contains_any, piece, py_strip, starts_with_any, title_case
from passbook.schema import DETAIL_FIELDS

U = "_u"  # upper-cased narration
P = "_p"  # upper-cased narration split on '/'

# Payment methods: narration keywords tested in this order; the first hit wins.
PAYMENT_METHOD_RULES = (
    (("UPI",), "UPI"),
    (("POS",), "CARD_PAYMENT"),
    (("ATM",), "ATM"),
    (("NEFT", "IMPS", "RTGS"), "BANK_TRANSFER"),
    (("CHEQUE", "CHQ"), "CHEQUE"),
    (("NETBANKING", "IB FUND"), "ONLINE_BANKING"),
    (("CREDITCARD",), "CREDIT_CARD"),
)
OTHER = "OTHER"

# Spending categories in rule order, each with the setting that lists its
# keywords.  SALARY has a fixed keyword; LOAN_PAYMENT is a prefix test on
# EMI_LIST or a substring test on SPECIAL_EMI.  PERSONAL comes last.
CATEGORY_RULES = (
    ("FOOD_DELIVERY", "FOOD_DELIVERY"),
    ("GROCERY", "GROCERY"),
    ("SHOPPING", "SHOPPING"),
    ("TRANSPORT", "TRANSPORT"),
    ("HEALTHCARE", "HEALTHCARE"),
    ("RESTAURANTS", "RESTAURANTS"),
    ("FRUITS_VEGETABLES", "FRUITS_VEGETABLES_FISH"),
    ("INTEREST_INCOME", "INTEREST_INCOME"),
    ("RENT", "RENT"),
    ("SALARY", None),
    ("RECHARGE", "CARRIER_LIST"),
    ("LOAN_PAYMENT", None),
    ("CREDIT_CARD_PAYMENT", "CREDIT_CARD_PAYMENT"),
    ("SUBSCRIPTION_SERVICES", "SUBSCRIPTION_SERVICES"),
    ("UTILITY_BILLS", "UTILITY_BILLS"),
    ("FOODS_DRINKS", "FOODS_DRINKS"),
    ("ENTERTAINMENT", "ENTERTAINMENT"),
    ("EDUCATION", "EDUCATION"),
    ("PERSONAL", "PERSONAL_TYPE"),
)
SALARY_KEYWORDS = ("SALARY",)
PERSONAL = "PERSONAL"

# Amount bands: upper bounds (exclusive) and labels.
AMOUNT_BANDS = ((100, "SMALL"), (1000, "MEDIUM"), (10000, "LARGE"))
LARGEST_BAND = "VERY_LARGE"

TRANSFER_KEYWORDS = ("NEFT", "IMPS", "RTGS")
TRANSFER_CHANNELS = (("MB", "Mobile Banking"), ("IB", "Internet Banking"))
OTHER_CHANNEL = "Other Transfer"


def with_narration(df: DataFrame, description: str = "description") -> DataFrame:
    """Add the upper-cased narration and its '/' pieces once per row."""
    return df.withColumn(U, F.upper(F.col(description))).withColumn(P, F.split(F.col(U), "/", -1))


def payment_method(u: Column) -> Column:
    out = None
    for keywords, label in PAYMENT_METHOD_RULES:
        cond = contains_any(u, keywords)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(OTHER))


def category(u: Column, settings: Settings) -> Column:
    out = None
    for label, setting in CATEGORY_RULES:
        if label == "SALARY":
            cond = contains_any(u, SALARY_KEYWORDS)
        elif label == "LOAN_PAYMENT":
            cond = starts_with_any(u, settings.keywords("EMI_LIST")) | contains_any(
                u, settings.keywords("SPECIAL_EMI")
            )
        else:
            cond = contains_any(u, settings.keywords(setting))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(OTHER))


def is_recurring(u: Column, settings: Settings) -> Column:
    return contains_any(u, settings.keywords("RECURRING_PAYMENTS"))


def amount_range(debit: Column, credit: Column) -> Column:
    amount = F.when(debit > 0, debit).otherwise(credit)
    out = None
    for bound, label in AMOUNT_BANDS:
        cond = amount < F.lit(bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(LARGEST_BAND))


# --- counterparty details -------------------------------------------------


def _details(**values: Column) -> Column:
    return F.struct(*[values.get(f, F.lit(None).cast("string")).alias(f) for f in DETAIL_FIELDS])


def upi_applies(description: Column, u: Column) -> Column:
    return (description != "") & (u.contains("/UPI") | u.startswith("UPI/"))


def transfer_applies(description: Column, u: Column) -> Column:
    return ~upi_applies(description, u) & contains_any(u, TRANSFER_KEYWORDS) & u.contains("/")


def atm_applies(description: Column, u: Column) -> Column:
    return ~upi_applies(description, u) & ~transfer_applies(description, u) & u.contains("ATM-")


def atm_is_axis(p: Column) -> Column:
    return F.coalesce(F.get(p, 0), F.lit("")).contains("AXIS")


def atm_valid(p: Column) -> Column:
    """AXIS narrations need five pieces, others three."""
    return F.when(atm_is_axis(p), F.size(p) >= 5).otherwise(F.size(p) >= 3)


def cheque_applies(description: Column, u: Column) -> Column:
    return (
        ~upi_applies(description, u)
        & ~transfer_applies(description, u)
        & ~u.contains("ATM-")
        & (u.contains("CHQ") | u.contains("CHEQUE"))
    )


def recipient_type(p1: Column, name: Column, personal: tuple[str, ...]) -> Column:
    """PERSONAL for person-to-person payees, MERCHANT for P2M/P2A, else ''."""
    return (
        F.when(contains_any(name, personal) | p1.startswith("P2P") | contains_any(p1, personal), F.lit("PERSONAL"))
        .when(p1.startswith("P2M") | p1.startswith("P2A"), F.lit("MERCHANT"))
        .otherwise(F.lit(""))
    )


def upi_fields(p: Column, settings: Settings) -> dict[str, Column]:
    return {
        "source": piece(p, 0),
        "sendTo": recipient_type(piece(p, 1), piece(p, 3), settings.keywords("PERSONAL_TYPE")),
        "transaction_id": piece(p, 2),
        "recipient_name": title_case(py_strip(piece(p, 3))),
        "bank_name": title_case(py_strip(piece(p, 5))),
    }


def transfer_fields(p: Column) -> dict[str, Column]:
    channel = None
    p1 = piece(p, 1)
    for code, label in TRANSFER_CHANNELS:
        channel = F.when(p1 == code, F.lit(label)) if channel is None else channel.when(p1 == code, F.lit(label))
    return {
        "source": piece(p, 0),
        "banking_type": channel.otherwise(F.lit(OTHER_CHANNEL)),
        "transaction_id": piece(p, 2),
        "recipient_name": title_case(py_strip(piece(p, 3))),
        "bank_name": title_case(py_strip(piece(p, 4))),
    }


def atm_fields(p: Column) -> dict[str, Column]:
    """ATM pieces; null when the narration has too few pieces."""
    axis = atm_is_axis(p)
    valid = atm_valid(p)

    def pick(axis_value: Column, other_value: Column) -> Column:
        return F.when(valid, F.when(axis, axis_value).otherwise(other_value))

    return {
        "source": F.lit("ATM"),
        "ATM_Name": pick(F.lit(""), py_strip(piece(p, 1))),
        "Terminal_id": pick(py_strip(piece(p, 1)), F.lit("")),
        "Reference_id": pick(py_strip(piece(p, 2)), F.lit("")),
        "Location": pick(py_strip(piece(p, 4)), py_strip(piece(p, 2))),
    }


CHEQUE_NUMBER = r"(?U)CHQ\s*(\d+)"
CHEQUE_BANK_PATTERNS = (r"(?U)CHQ\s*\d+\s*([A-Z]+)", r"(?U)CHEQUE\s*\d+\s*([A-Z]+)")


def cheque_fields(u: Column) -> dict[str, Column]:
    bank = F.coalesce(*[F.nullif(F.regexp_extract(u, pat, 1), F.lit("")) for pat in CHEQUE_BANK_PATTERNS])
    return {
        "source": F.lit("CHEQUE"),
        "cheque_number": F.nullif(F.regexp_extract(u, CHEQUE_NUMBER, 1), F.lit("")),
        "bank": F.initcap(bank),
    }


def recipient_details(description: Column, u: Column, p: Column, settings: Settings) -> Column:
    """The details of the first shape that applies: UPI, transfer, ATM,
    cheque; null when none does or an ATM narration is too short."""
    return (
        F.when(upi_applies(description, u), _details(**upi_fields(p, settings)))
        .when(transfer_applies(description, u), _details(**transfer_fields(p)))
        .when(u.contains("ATM-"), F.when(atm_valid(p), _details(**atm_fields(p))))
        .when(u.contains("CHQ") | u.contains("CHEQUE"), _details(**cheque_fields(u)))
    )


# --- whole-row enrichment ---------------------------------------------------


def calendar_columns(date: Column) -> dict[str, Column]:
    return {
        "month_year": F.date_format(date, "yyyy-MM"),
        "quarter": F.concat(F.lit("Q"), F.quarter(date).cast("string")),
        "day_of_week": F.date_format(date, "EEEE"),
        "is_weekend": F.dayofweek(date).isin(1, 7),
    }


def calendar_fields(txns: DataFrame) -> DataFrame:
    return txns.withColumns(calendar_columns(F.col("date")))


def direction_flags(txns: DataFrame) -> DataFrame:
    return txns.withColumns({"is_debit": F.col("debit") > 0, "is_credit": F.col("credit") > 0})


ENRICHED_COLUMNS = (
    "month_year",
    "quarter",
    "day_of_week",
    "is_weekend",
    "payment_method",
    "transaction_category",
    "is_debit",
    "is_credit",
    "amount_range",
    "is_recurring",
    "recipient_bank_details",
)


def enrich_transactions(txns: DataFrame, settings: Settings) -> DataFrame:
    """Add calendar fields and every enrichment column to a ledger with
    ``date``, ``description``, ``debit`` and ``credit``."""
    n = with_narration(txns)
    u, p, d = F.col(U), F.col(P), F.col("description")
    cols = calendar_columns(F.col("date"))
    cols.update(
        {
            "payment_method": payment_method(u),
            "transaction_category": category(u, settings),
            "is_debit": F.col("debit") > 0,
            "is_credit": F.col("credit") > 0,
            "amount_range": amount_range(F.col("debit"), F.col("credit")),
            "is_recurring": is_recurring(u, settings),
            "recipient_bank_details": recipient_details(d, u, p, settings),
        }
    )
    return n.withColumns(cols).drop(U, P)
