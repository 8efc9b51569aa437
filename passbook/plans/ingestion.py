"""Statement ingest jobs: extracted table rows to transactions, with every
intermediate step available on its own."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.config import Settings
from passbook.functions.text import normalize_header
from passbook.operators import ingest as I
from passbook.operators.combine import side_by_side
from passbook.plans.enrichment import DETAILS_SQL, KEYWORD_RULES_SQL, enriched_sql
from passbook.session import run_folder
from passbook.sinks.transactions import stored_transactions, table_path, write_transactions
from passbook.sources.statements import unnest_statement_tables as unnest
from passbook.sources.tables import read_table


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "statement_rows")


def _settings(spark: SparkSession, base_dir: str) -> Settings:
    return Settings.load(spark, base_dir, with_layouts=True)


def unnest_statement_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested extracted documents to numbered rows in reading order."""
    return unnest(read_table(spark, base_dir, "statement_docs"))


def drop_blank_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extracted rows that carry text, copies once."""
    return I.drop_blank_rows(_rows(spark, base_dir)).select("document_id", "row_no", "page_no", "table_no", "cells")


def normalize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct cell text with its header-comparison form."""
    cells = _rows(spark, base_dir).select(F.explode("cells").alias("cell")).distinct()
    return cells.select("cell", normalize_header(F.col("cell")).alias("normalized"))


def identify_banks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bank, layout key and layout presence of every document."""
    return I.identify_banks(_rows(spark, base_dir), _settings(spark, base_dir))


def detect_column_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field -> cell position per non-blank row, and whether it is a header."""
    cfg = _settings(spark, base_dir)
    m = I.detect_column_maps(I.drop_blank_rows(_rows(spark, base_dir)), cfg)
    return m.select("document_id", "row_no", "column_map", "is_header")


def align_statement_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows after each document's header with the header's column map."""
    cfg = _settings(spark, base_dir)
    a = I.align_statement_rows(I.drop_blank_rows(_rows(spark, base_dir)), cfg)
    return a.select("document_id", "row_no", "header_row_no", "column_map", "cells")


def _parsed(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame, Settings]:
    cfg = _settings(spark, base_dir)
    blank_free = I.drop_blank_rows(_rows(spark, base_dir) if rows is None else rows)
    return blank_free, I.parse_aligned(I.align_statement_rows(blank_free, cfg), cfg), cfg


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date cell and parsed date of every aligned row."""
    return _parsed(spark, base_dir)[1].select("document_id", "row_no", "date_cell", "date")


def clean_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned narration of every aligned row."""
    return _parsed(spark, base_dir)[1].select("document_id", "row_no", "description")


def parse_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact debit, credit and balance of every aligned row, and the first error."""
    p = _parsed(spark, base_dir)[1]
    return p.select("document_id", "row_no", "debit", "credit", "balance", I.amount_error().alias("amount_error"))


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-blank row that yields no transaction, with the reason."""
    blank_free, parsed, cfg = _parsed(spark, base_dir)
    return I.rejected_rows(blank_free, parsed, cfg)


def ingest_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, enriched transactions from all extracted statement rows."""
    _, parsed, cfg = _parsed(spark, base_dir)
    return I.transactions_from(parsed, cfg)


def ingest_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, enriched transactions straight from the nested extracted documents."""
    _, parsed, cfg = _parsed(spark, base_dir, unnest_statement_tables(spark, base_dir))
    return I.transactions_from(parsed, cfg)


def load_statements(spark: SparkSession, base_dir: str, root: str | None = None, load_id: str | None = None) -> DataFrame:
    """Parse all extracted statement rows and append them to the transactions table; returns all that it holds.

    The settings COLLECTION_NAME and ENV name the table below ``root``, which is a
    fresh folder below ``spark.checkpoint.dir`` if not given.  A job that may be
    retried passes its own ``load_id``, under which lines are stored only once."""
    scalars = read_table(spark, base_dir, "app_settings").where(F.col("setting").isin("COLLECTION_NAME", "ENV"))
    named = {r["setting"]: (r["value"] or "").strip() for r in scalars.select("setting", "value").collect()}
    table = table_path(root or run_folder(spark, "load_statements"), named.get("COLLECTION_NAME") or "transactions", named.get("ENV"))
    txns = ingest_statements(spark, base_dir)
    write_transactions(txns, table, load_id or uuid4().hex)
    return stored_transactions(spark, table, txns.schema)


def ingest_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files seen, processed (a layout and a header row) and failed,
    transactions and rejected rows."""
    blank_free, parsed, cfg = _parsed(spark, base_dir)
    total = _rows(spark, base_dir).agg(F.count_distinct("document_id").alias("total_files"))
    found = I.headers(I.detect_column_maps(blank_free, cfg))
    processed = found.agg(F.count(F.lit(1)).alias("processed_files"))
    txns = parsed.agg(
        F.count_if(F.col("reason").isNull()).alias("total_transactions"),
        F.count_if(F.col("reason").isNotNull()).alias("_bad"),
    )
    unparsed = I.unparsed_documents(blank_free, cfg).agg(F.count(F.lit(1)).alias("_unparsed"))
    j = side_by_side([total, processed, txns, unparsed])
    return j.select(
        "total_files",
        "processed_files",
        (F.col("total_files") - F.col("processed_files")).alias("failed_files"),
        "total_transactions",
        (F.col("_bad") + F.col("_unparsed")).alias("rejected_rows"),
    )


DROP_BLANK_ROWS_SQL = """
SELECT DISTINCT document_id, row_no, page_no, table_no, cells FROM statement_rows
WHERE list_bool_or(list_transform(cells, lambda c: c IS NOT NULL AND NOT regexp_full_match(c, '[\\s\\p{Z}]*')))
"""

IDENTIFY_BANKS_SQL = f"""
WITH keyword_list AS ({KEYWORD_RULES_SQL}),
docs AS (SELECT DISTINCT document_id, upper(split_part(document_id, '_', 1)) AS prefix FROM statement_rows),
named AS (
  SELECT d.document_id, coalesce((SELECT k.keyword || ' BANK' FROM keyword_list k
    WHERE k.setting = 'MY_BANKS' AND contains(d.prefix, k.keyword) ORDER BY k.position DESC LIMIT 1), 'UnknownBank') AS bank_name
  FROM docs d)
SELECT document_id, bank_name, upper(split_part(bank_name, ' ', 1)) AS bank_key,
  upper(split_part(bank_name, ' ', 1)) IN (SELECT bank_key FROM bank_layouts WHERE section = 'header') AS has_layout
FROM named
"""


_WS = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _normalize_sql(x: str) -> str:
    s = _strip_sql(f"lower({x})")
    s = f"regexp_replace({s}, '\\(cid:[0-9]+\\)', ' ', 'g')"
    s = f"regexp_replace({s}, '{_WS}+', ' ', 'g')"
    s = f"regexp_replace({s}, '[^a-z0-9 ]', '', 'g')"
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN '' ELSE {_strip_sql(s)} END"


def _amount_sql(cell: str) -> str:
    text = f"replace({_strip_sql(cell)}, ',', '')"
    return (
        f"CASE WHEN {cell} IS NULL OR {cell} = '' THEN CAST(0 AS DECIMAL(18,2)) "
        f"WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(round(CAST({text} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END"
    )


def _date_sql(cell: str) -> str:
    """First DATE_FORMAT (in list order) that matches the stripped cell and
    gives a real date; %d and %m take one or two digits, %Y four."""
    fmt_re = (
        "'^' || replace(replace(replace(k.keyword, '%d', '([0-9]{1,2})'), '%m', '([0-9]{1,2})'), '%Y', '([0-9]{4})') || '$'"
    )
    grp = "list_position(list_sort([strpos(k.keyword, '%d'), strpos(k.keyword, '%m'), strpos(k.keyword, '%Y')]), strpos(k.keyword, '{d}'))"
    s = _strip_sql(cell)
    groups = f"[regexp_extract({s}, {fmt_re}, 1), regexp_extract({s}, {fmt_re}, 2), regexp_extract({s}, {fmt_re}, 3)]"

    def part(d: str) -> str:
        return f"{groups}[{grp.format(d=d)}]"

    iso = f"{part('%Y')} || '-' || {part('%m')} || '-' || {part('%d')}"
    return (
        f"(SELECT CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) FROM keyword_list k "
        f"WHERE k.setting = 'DATE_FORMAT' AND regexp_full_match({s}, {fmt_re}) "
        f"AND try_strptime({iso}, '%Y-%m-%d') IS NOT NULL ORDER BY k.position LIMIT 1)"
    )


def _cell_sql(field: str) -> str:
    return f"cells[column_map['{field}'] + 1]"


def _has_sql(field: str) -> str:
    return f"(column_map['{field}'] < len(cells))"


#: The ingest as CTEs: blank-free rows, banks, column maps, headers, aligned
#: and parsed rows with their reject reason.
INGEST_CTES = f"""
keyword_list AS ({KEYWORD_RULES_SQL}),
blank_free AS ({DROP_BLANK_ROWS_SQL}),
banks AS (
  SELECT document_id, bank_name, upper(split_part(bank_name, ' ', 1)) AS bank_key,
    upper(split_part(bank_name, ' ', 1)) IN (SELECT bank_key FROM bank_layouts WHERE section = 'header') AS has_layout
  FROM (SELECT d.document_id, coalesce((SELECT k.keyword || ' BANK' FROM keyword_list k
      WHERE k.setting = 'MY_BANKS' AND contains(upper(split_part(d.document_id, '_', 1)), k.keyword)
      ORDER BY k.position DESC LIMIT 1), 'UnknownBank') AS bank_name
    FROM (SELECT DISTINCT document_id FROM blank_free) d)),
layouts AS (SELECT DISTINCT bank_key, field, lower(alias) AS alias_lower FROM bank_layouts WHERE section = 'header'),
cell_hits AS (
  SELECT b.document_id, b.row_no, l.field, max(c.pos) AS pos
  FROM (SELECT document_id, row_no, unnest(cells) AS cell, unnest(range(len(cells))) AS pos FROM blank_free) c
  JOIN blank_free b USING (document_id, row_no)
  JOIN banks k ON k.document_id = b.document_id AND k.has_layout
  JOIN layouts l ON l.bank_key = k.bank_key AND l.alias_lower = {_normalize_sql('c.cell')}
  WHERE c.cell IS NOT NULL AND c.cell <> ''
  GROUP BY ALL),
maps AS (
  SELECT document_id, row_no, map_from_entries(list(struct_pack(k := field, v := CAST(pos AS INTEGER)))) AS column_map,
    bool_or(field = 'date') AND bool_or(field = 'description') AS is_header
  FROM cell_hits GROUP BY ALL),
headers AS (SELECT document_id, min(row_no) AS header_row_no, arg_min(column_map, row_no) AS column_map FROM maps WHERE is_header GROUP BY 1),
aligned AS (
  SELECT b.document_id, b.row_no, h.header_row_no, h.column_map, b.cells
  FROM blank_free b JOIN headers h ON b.document_id = h.document_id AND b.row_no > h.header_row_no),
parsed AS (
  SELECT a.*, {_cell_sql('date')} AS date_cell, {_date_sql(_cell_sql('date'))} AS date,
    CASE WHEN len(cells) <= 2 THEN '' ELSE replace({_strip_sql(_cell_sql('description'))}, chr(10), ' ') END AS description,
    CASE WHEN column_map['debit'] IS NOT NULL AND {_has_sql('debit')} THEN {_amount_sql(_cell_sql('debit'))} END AS debit,
    CASE WHEN column_map['credit'] IS NOT NULL AND {_has_sql('credit')} THEN {_amount_sql(_cell_sql('credit'))} END AS credit,
    CASE WHEN column_map['balance'] IS NOT NULL AND {_has_sql('balance')} THEN {_amount_sql(_cell_sql('balance'))} END AS balance
  FROM aligned a),
judged AS (
  SELECT *, CASE
    WHEN NOT {_has_sql('date')} THEN 'short_row'
    WHEN date IS NULL THEN 'bad_date'
    WHEN len(cells) > 2 AND NOT {_has_sql('description')} THEN 'short_row'
    WHEN description IS NULL THEN 'bad_description'
    WHEN column_map['debit'] IS NULL THEN 'missing_amount_column' WHEN NOT {_has_sql('debit')} THEN 'short_row'
    WHEN debit IS NULL THEN 'bad_amount'
    WHEN column_map['credit'] IS NULL THEN 'missing_amount_column' WHEN NOT {_has_sql('credit')} THEN 'short_row'
    WHEN credit IS NULL THEN 'bad_amount'
    WHEN column_map['balance'] IS NULL THEN 'missing_amount_column' WHEN NOT {_has_sql('balance')} THEN 'short_row'
    WHEN balance IS NULL THEN 'bad_amount'
    WHEN NOT (description <> '' AND (contains(upper(description), '/UPI') OR starts_with(upper(description), 'UPI/')))
      AND NOT ((contains(upper(description), 'NEFT') OR contains(upper(description), 'IMPS') OR contains(upper(description), 'RTGS'))
        AND contains(upper(description), '/'))
      AND contains(upper(description), 'ATM-')
      AND len(string_split(upper(description), '/')) <
        CASE WHEN contains(string_split(upper(description), '/')[1], 'AXIS') THEN 5 ELSE 3 END THEN 'short_atm'
    END AS reason
  FROM parsed)"""


def _ingest_sql(select: str) -> str:
    return f"WITH {INGEST_CTES} {select}"


DETECT_COLUMN_MAPS_SQL = _ingest_sql("SELECT document_id, row_no, column_map, is_header FROM maps")
ALIGN_STATEMENT_ROWS_SQL = _ingest_sql("SELECT document_id, row_no, header_row_no, column_map, cells FROM aligned")
PARSE_DATES_SQL = _ingest_sql("SELECT document_id, row_no, date_cell, date FROM parsed")
CLEAN_DESCRIPTIONS_SQL = _ingest_sql("SELECT document_id, row_no, description FROM parsed")
PARSE_AMOUNTS_SQL = _ingest_sql(
    "SELECT document_id, row_no, debit, credit, balance, CASE WHEN debit IS NULL THEN 'debit' "
    "WHEN credit IS NULL THEN 'credit' WHEN balance IS NULL THEN 'balance' END AS amount_error FROM parsed"
)
REJECTED_ROWS_SQL = _ingest_sql(
    "SELECT document_id, row_no, cells, reason FROM judged WHERE reason IS NOT NULL "
    "UNION ALL SELECT b.document_id, b.row_no, b.cells, CASE WHEN k.has_layout THEN 'no_header' ELSE 'no_layout' END "
    "FROM blank_free b JOIN banks k USING (document_id) "
    "WHERE NOT k.has_layout OR b.document_id NOT IN (SELECT document_id FROM headers)"
)
INGEST_STATS_SQL = _ingest_sql(
    "SELECT t.n AS total_files, p.n AS processed_files, t.n - p.n AS failed_files, x.good AS total_transactions, "
    "x.bad + u.n AS rejected_rows FROM (SELECT count(DISTINCT document_id) AS n FROM statement_rows) t, "
    "(SELECT count(*) AS n FROM headers) p, "
    "(SELECT count(*) FILTER (WHERE reason IS NULL) AS good, count(*) FILTER (WHERE reason IS NOT NULL) AS bad FROM judged) x, "
    "(SELECT count(*) AS n FROM blank_free b JOIN banks k USING (document_id) "
    "WHERE NOT k.has_layout OR b.document_id NOT IN (SELECT document_id FROM headers)) u"
)
NORMALIZE_HEADERS_SQL = f"SELECT DISTINCT cell, {_normalize_sql('cell')} AS normalized FROM (SELECT unnest(cells) AS cell FROM statement_rows)"


def ingested_category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category totals, counts, directions and main activity of the
    transactions parsed from the extracted statement rows: ingest and
    report in one plan."""
    from passbook.operators.trends import category_summary

    return category_summary(ingest_statements(spark, base_dir))

UNNEST_STATEMENT_TABLES_SQL = """
SELECT document_id, CAST(row_number() OVER (PARTITION BY document_id ORDER BY p, t, r) - 1 AS BIGINT) AS row_no,
  CAST(p - 1 AS INTEGER) AS page_no, CAST(t - 1 AS INTEGER) AS table_no, cells
FROM (
  SELECT document_id, p, t, generate_subscripts(tbl, 1) AS r, unnest(tbl) AS cells
  FROM (
    SELECT document_id, p, generate_subscripts(page, 1) AS t, unnest(page) AS tbl
    FROM (SELECT document_id, generate_subscripts(pages, 1) AS p, unnest(pages) AS page FROM statement_docs)
    WHERE page IS NOT NULL)
  WHERE tbl IS NOT NULL)
WHERE cells IS NOT NULL
"""


#: The parsed transactions of the ingest, enriched, as the CTE ``enriched``.
_INGESTED = (
    ", txn_rows AS (SELECT k.bank_name, j.document_id, j.row_no, j.date, j.description, j.debit, j.credit, j.balance "
    "FROM judged j JOIN banks k USING (document_id) WHERE j.reason IS NULL), "
    f"enriched AS ({enriched_sql('txn_rows')})"
)

INGEST_STATEMENTS_SQL = _ingest_sql(
    _INGESTED + " SELECT bank_name, document_id, row_no, date, month_year, quarter, day_of_week, is_weekend, description, "
    "debit, credit, balance, payment_method, transaction_category, is_debit, is_credit, amount_range, is_recurring, "
    f"{DETAILS_SQL} AS recipient_bank_details FROM enriched"
)
