"""Jobs that classify and split each stored transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.operators import enrich as E
from passbook.plans.inputs import enriched, posted, settings
from passbook.sources import settings as S
from passbook.sources.tables import read_table


def keyword_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean keyword lists from the hand-written settings."""
    return S.keyword_rules(read_table(spark, base_dir, "app_settings"))


def load_bank_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header aliases per bank and field."""
    return S.load_bank_layouts(read_table(spark, base_dir, "bank_layouts"))


def enrich_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored ledger with every enrichment column."""
    return enriched(spark, base_dir)


def calendar_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month, calendar quarter, weekday name and weekend flag per record."""
    return E.calendar_fields(posted(spark, base_dir)).select(
        "record_id", "month_year", "quarter", "day_of_week", "is_weekend"
    )


def payment_methods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment method per record from ordered narration keywords."""
    return posted(spark, base_dir).select(
        "record_id", E.payment_method(F.upper("description")).alias("payment_method")
    )


def categorize_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spending category per record from the ordered keyword lists."""
    cfg = settings(spark, base_dir)
    return posted(spark, base_dir).select(
        "record_id", E.category(F.upper("description"), cfg).alias("transaction_category")
    )


def direction_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit and credit flags per record."""
    return E.direction_flags(posted(spark, base_dir)).select("record_id", "is_debit", "is_credit")


def amount_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount band per record."""
    return posted(spark, base_dir).select(
        "record_id", E.amount_range(F.col("debit"), F.col("credit")).alias("amount_range")
    )


def recurring_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a record's narration names a recurring payment."""
    cfg = settings(spark, base_dir)
    return posted(spark, base_dir).select(
        "record_id", E.is_recurring(F.upper("description"), cfg).alias("is_recurring")
    )


def _narrated(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.with_narration(posted(spark, base_dir))


def upi_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source, payee type, reference, payee name and bank of UPI narrations."""
    cfg = settings(spark, base_dir)
    d, u, p = F.col("description"), F.col(E.U), F.col(E.P)
    f = E.upi_fields(p, cfg)
    return (
        _narrated(spark, base_dir)
        .where(E.upi_applies(d, u))
        .select(
            "record_id",
            *[f[k].alias(k) for k in ("source", "sendTo", "transaction_id", "recipient_name", "bank_name")],
        )
    )


def transfer_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source, channel, reference, payee name and bank of NEFT/IMPS/RTGS narrations."""
    d, u, p = F.col("description"), F.col(E.U), F.col(E.P)
    f = E.transfer_fields(p)
    return (
        _narrated(spark, base_dir)
        .where(E.transfer_applies(d, u))
        .select(
            "record_id",
            *[f[k].alias(k) for k in ("source", "banking_type", "transaction_id", "recipient_name", "bank_name")],
        )
    )


def atm_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """ATM name, terminal, reference and location of ATM narrations."""
    d, u, p = F.col("description"), F.col(E.U), F.col(E.P)
    f = E.atm_fields(p)
    return (
        _narrated(spark, base_dir)
        .where(E.atm_applies(d, u))
        .select(
            "record_id",
            *[f[k].alias(k) for k in ("source", "ATM_Name", "Terminal_id", "Reference_id", "Location")],
            E.atm_valid(p).alias("valid"),
        )
    )


def cheque_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheque number and drawee bank of cheque narrations."""
    d, u = F.col("description"), F.col(E.U)
    f = E.cheque_fields(u)
    return (
        _narrated(spark, base_dir)
        .where(E.cheque_applies(d, u))
        .select("record_id", *[f[k].alias(k) for k in ("source", "cheque_number", "bank")])
    )


# --- DuckDB statements over the same tables -----------------------------------

_SQL_WS = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]"


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def _sql_title(x: str) -> str:
    """Letter-based title case: upper after a non-letter or at the start."""
    return (
        f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: CASE WHEN i = 1 OR NOT "
        f"regexp_matches(substring({x}, i - 1, 1), '\\p{{L}}') THEN upper(substring({x}, i, 1)) "
        f"ELSE lower(substring({x}, i, 1)) END), '')"
    )


KEYWORD_RULES_SQL = f"""
SELECT setting, CAST(row_number() OVER (PARTITION BY setting ORDER BY pos) - 1 AS INTEGER) AS position,
  CASE WHEN setting = 'DATE_FORMAT' THEN item ELSE upper(item) END AS keyword
FROM (
  SELECT setting, pos, {_sql_strip('raw')} AS item
  FROM (
    SELECT setting, unnest(string_split(coalesce(value, ''), ',')) AS raw,
      generate_subscripts(string_split(coalesce(value, ''), ','), 1) AS pos
    FROM app_settings WHERE setting NOT IN ('ENV', 'COLLECTION_NAME', 'DB_NAME')
  )
) WHERE item <> ''
"""

LOAD_BANK_LAYOUTS_SQL = """
SELECT DISTINCT bank_key, field, alias, lower(alias) AS alias_lower FROM bank_layouts WHERE section = 'header'
"""


def _any(setting: str, target: str, test: str = "contains") -> str:
    fn = f"contains({target}, k.keyword)" if test == "contains" else f"starts_with({target}, k.keyword)"
    return f"EXISTS (SELECT 1 FROM keyword_list k WHERE k.setting = '{setting}' AND {fn})"


def _sql_payment_method() -> str:
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains(u, '{k}')" for k in keys) + f" THEN '{label}'"
        for keys, label in E.PAYMENT_METHOD_RULES
    )
    return f"CASE {whens} ELSE '{E.OTHER}' END"


def _sql_category() -> str:
    whens = []
    for label, setting in E.CATEGORY_RULES:
        if label == "SALARY":
            cond = " OR ".join(f"contains(u, '{k}')" for k in E.SALARY_KEYWORDS)
        elif label == "LOAN_PAYMENT":
            cond = f"{_any('EMI_LIST', 'u', 'prefix')} OR {_any('SPECIAL_EMI', 'u')}"
        else:
            cond = _any(setting, "u")
        whens.append(f"WHEN {cond} THEN '{label}'")
    return f"CASE {' '.join(whens)} ELSE '{E.OTHER}' END"


def _sql_band() -> str:
    amount = "(CASE WHEN debit > 0 THEN debit ELSE credit END)"
    whens = " ".join(f"WHEN {amount} < {bound} THEN '{label}'" for bound, label in E.AMOUNT_BANDS)
    return f"CASE {whens} ELSE '{E.LARGEST_BAND}' END"


def enriched_sql(source: str) -> str:
    """Rows of ``source`` with enrichment columns, and the UPI payee type and name."""
    return _ENRICHED_TEMPLATE.replace("__SOURCE__", source)


_ENRICHED_TEMPLATE = f"""
WITH keyword_list AS ({KEYWORD_RULES_SQL}),
narrated AS (
  SELECT t.*, upper(description) AS u, string_split(upper(description), '/') AS p FROM __SOURCE__ t
),
pieces AS (
  SELECT n.*, coalesce(p[1], '') AS p0, coalesce(p[2], '') AS p1, coalesce(p[3], '') AS p2,
    coalesce(p[4], '') AS p3, coalesce(p[5], '') AS p4, coalesce(p[6], '') AS p5,
    (description <> '' AND (contains(u, '/UPI') OR starts_with(u, 'UPI/'))) AS is_upi
  FROM narrated n
)
SELECT *,
  strftime(date, '%Y-%m') AS month_year,
  'Q' || CAST(quarter(date) AS VARCHAR) AS quarter,
  dayname(date) AS day_of_week,
  dayofweek(date) IN (0, 6) AS is_weekend,
  {_sql_payment_method()} AS payment_method,
  {_sql_category()} AS transaction_category,
  debit > 0 AS is_debit,
  credit > 0 AS is_credit,
  {_sql_band()} AS amount_range,
  {_any('RECURRING_PAYMENTS', 'u')} AS is_recurring,
  CASE WHEN is_upi THEN CASE
    WHEN {_any('PERSONAL_TYPE', 'p3')} OR starts_with(p1, 'P2P') OR {_any('PERSONAL_TYPE', 'p1')} THEN 'PERSONAL'
    WHEN starts_with(p1, 'P2M') OR starts_with(p1, 'P2A') THEN 'MERCHANT' ELSE '' END END AS send_to,
  CASE WHEN is_upi THEN {_sql_title(_sql_strip('p3'))} END AS upi_name,
  CASE WHEN is_upi THEN {_sql_title(_sql_strip('p5'))} END AS upi_bank
FROM pieces
"""

#: The stored ledger with enrichment columns, and the UPI payee type and name.
ENRICHED_SQL = enriched_sql("posted_txns")


def with_enriched(select: str) -> str:
    """A statement over the enriched ledger, available as ``enriched``."""
    return f"WITH enriched AS ({ENRICHED_SQL}) {select}"


CALENDAR_FIELDS_SQL = "SELECT record_id, strftime(date, '%Y-%m') AS month_year, 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter, dayname(date) AS day_of_week, dayofweek(date) IN (0, 6) AS is_weekend FROM posted_txns"
PAYMENT_METHODS_SQL = with_enriched("SELECT record_id, payment_method FROM enriched")
CATEGORIZE_TRANSACTIONS_SQL = with_enriched("SELECT record_id, transaction_category FROM enriched")
DIRECTION_FLAGS_SQL = "SELECT record_id, debit > 0 AS is_debit, credit > 0 AS is_credit FROM posted_txns"
AMOUNT_RANGES_SQL = f"SELECT record_id, {_sql_band()} AS amount_range FROM posted_txns"
RECURRING_FLAGS_SQL = with_enriched("SELECT record_id, is_recurring FROM enriched")
UPI_DETAILS_SQL = with_enriched(
    "SELECT record_id, p0 AS source, send_to AS sendTo, p2 AS transaction_id, upi_name AS recipient_name, "
    "upi_bank AS bank_name FROM enriched WHERE is_upi"
)
TRANSFER_DETAILS_SQL = with_enriched(
    "SELECT record_id, p0 AS source, CASE p1 WHEN 'MB' THEN 'Mobile Banking' WHEN 'IB' THEN 'Internet Banking' "
    f"ELSE 'Other Transfer' END AS banking_type, p2 AS transaction_id, {_sql_title(_sql_strip('p3'))} AS recipient_name, "
    f"{_sql_title(_sql_strip('p4'))} AS bank_name FROM enriched WHERE NOT is_upi "
    "AND (contains(u, 'NEFT') OR contains(u, 'IMPS') OR contains(u, 'RTGS')) AND contains(u, '/')"
)
ATM_DETAILS_SQL = with_enriched(
    "SELECT record_id, 'ATM' AS source, "
    "CASE WHEN NOT valid THEN NULL WHEN axis THEN '' ELSE " + _sql_strip("p1") + " END AS ATM_Name, "
    "CASE WHEN NOT valid THEN NULL WHEN axis THEN " + _sql_strip("p1") + " ELSE '' END AS Terminal_id, "
    "CASE WHEN NOT valid THEN NULL WHEN axis THEN " + _sql_strip("p2") + " ELSE '' END AS Reference_id, "
    "CASE WHEN NOT valid THEN NULL WHEN axis THEN " + _sql_strip("p4") + " ELSE " + _sql_strip("p2") + " END AS Location, "
    "valid FROM (SELECT *, contains(p0, 'AXIS') AS axis, "
    "CASE WHEN contains(p0, 'AXIS') THEN len(p) >= 5 ELSE len(p) >= 3 END AS valid FROM enriched "
    "WHERE NOT is_upi AND NOT ((contains(u, 'NEFT') OR contains(u, 'IMPS') OR contains(u, 'RTGS')) AND contains(u, '/')) "
    "AND contains(u, 'ATM-'))"
)
CHEQUE_DETAILS_SQL = with_enriched(
    "SELECT record_id, 'CHEQUE' AS source, nullif(regexp_extract(u, 'CHQ\\s*(\\d+)', 1), '') AS cheque_number, "
    "CASE WHEN b IS NULL THEN NULL ELSE upper(substring(b, 1, 1)) || lower(substring(b, 2)) END AS bank "
    "FROM (SELECT *, coalesce(nullif(regexp_extract(u, 'CHQ\\s*\\d+\\s*([A-Z]+)', 1), ''), "
    "nullif(regexp_extract(u, 'CHEQUE\\s*\\d+\\s*([A-Z]+)', 1), '')) AS b FROM enriched "
    "WHERE NOT is_upi AND NOT ((contains(u, 'NEFT') OR contains(u, 'IMPS') OR contains(u, 'RTGS')) AND contains(u, '/')) "
    "AND NOT contains(u, 'ATM-') AND (contains(u, 'CHQ') OR contains(u, 'CHEQUE')))"
)


def _sql_details(**values: str) -> str:
    from passbook.schema import DETAIL_FIELDS

    return "struct_pack(" + ", ".join(f"{f} := {values.get(f, 'CAST(NULL AS VARCHAR)')}" for f in DETAIL_FIELDS) + ")"


_TRANSFER = "(NOT is_upi AND (contains(u, 'NEFT') OR contains(u, 'IMPS') OR contains(u, 'RTGS')) AND contains(u, '/'))"
_AXIS = "contains(p0, 'AXIS')"
_ATM_VALID = f"(CASE WHEN {_AXIS} THEN len(p) >= 5 ELSE len(p) >= 3 END)"
_CHQ_BANK = (
    "coalesce(nullif(regexp_extract(u, 'CHQ\\s*\\d+\\s*([A-Z]+)', 1), ''), "
    "nullif(regexp_extract(u, 'CHEQUE\\s*\\d+\\s*([A-Z]+)', 1), ''))"
)

#: The counterparty details of an enriched row, the first shape that applies.
DETAILS_SQL = (
    "CASE "
    f"WHEN is_upi THEN {_sql_details(source='p0', sendTo='send_to', transaction_id='p2', recipient_name='upi_name', bank_name='upi_bank')} "
    f"WHEN {_TRANSFER} THEN "
    + _sql_details(
        source="p0",
        banking_type="CASE p1 WHEN 'MB' THEN 'Mobile Banking' WHEN 'IB' THEN 'Internet Banking' ELSE 'Other Transfer' END",
        transaction_id="p2",
        recipient_name=_sql_title(_sql_strip("p3")),
        bank_name=_sql_title(_sql_strip("p4")),
    )
    + f" WHEN contains(u, 'ATM-') THEN CASE WHEN {_ATM_VALID} THEN "
    + _sql_details(
        source="'ATM'",
        ATM_Name=f"CASE WHEN {_AXIS} THEN '' ELSE {_sql_strip('p1')} END",
        Terminal_id=f"CASE WHEN {_AXIS} THEN {_sql_strip('p1')} ELSE '' END",
        Reference_id=f"CASE WHEN {_AXIS} THEN {_sql_strip('p2')} ELSE '' END",
        Location=f"CASE WHEN {_AXIS} THEN {_sql_strip('p4')} ELSE {_sql_strip('p2')} END",
    )
    + " END WHEN contains(u, 'CHQ') OR contains(u, 'CHEQUE') THEN "
    + _sql_details(
        source="'CHEQUE'",
        bank=f"CASE WHEN {_CHQ_BANK} IS NULL THEN NULL ELSE upper(substring({_CHQ_BANK}, 1, 1)) || lower(substring({_CHQ_BANK}, 2)) END",
        cheque_number="nullif(regexp_extract(u, 'CHQ\\s*(\\d+)', 1), '')",
    )
    + " END"
)

ENRICH_TRANSACTIONS_SQL = with_enriched(
    "SELECT record_id, account_id, document_id, row_no, bank_name, date, description, debit, credit, balance, loaded_at, "
    "month_year, quarter, day_of_week, is_weekend, payment_method, transaction_category, is_debit, is_credit, "
    f"amount_range, is_recurring, {DETAILS_SQL} AS recipient_bank_details FROM enriched"
)
