"""Statement ingest: extracted table rows to typed, enriched transactions.

Per document: drop blank rows, name the bank from the file name, find the
header row by the bank's aliases, attach its column map to every later row,
then parse date, narration and amounts.  Rows that fail are quarantined
with a reason instead of failing the document.

Scale: copies are removed by (document_id, row_no), which spreads even a
very large document over many tasks.  Each row's column map comes from its
own cells, so only header rows are grouped by document.  Finding the headers
and parsing the rows below them start from the same shuffled rows, which
Spark reads and shuffles once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passbook.config import Settings
from passbook.functions.dates import parse_txn_date
from passbook.functions.money import parse_amount
from passbook.functions.text import is_blank, normalize_header, py_strip
from passbook.operators import enrich as E

UNKNOWN_BANK = "UnknownBank"
AMOUNT_FIELDS = ("debit", "credit", "balance")
KEY = ["document_id", "row_no"]


def drop_blank_rows(rows: DataFrame) -> DataFrame:
    """Rows with at least one cell holding text, each (document_id, row_no)
    once (copies are identical, so which one survives does not matter)."""
    # The cells joined up: without a lambda function Spark can tell that two uses of these rows are the same.
    kept = rows.where(~is_blank(F.array_join("cells", "")))
    # Hash by the line key first: copies meet in one task, a large document
    # spreads over all of them, and the de-duplication needs no other shuffle.
    return kept.repartition(*KEY).dropDuplicates(KEY)


# --- bank identification -----------------------------------------------------


def bank_name(document_id: Column, banks: tuple[str, ...]) -> Column:
    """``<KEY> BANK`` for the last configured bank that the upper-cased text
    before the first '_' contains; ``UnknownBank`` when none does."""
    prefix = F.upper(F.substring_index(document_id, "_", 1))
    out: Column = F.lit(UNKNOWN_BANK)
    for b in banks:
        out = F.when(prefix.contains(F.lit(b)), F.lit(f"{b} BANK")).otherwise(out)
    return out


def bank_key(name: Column) -> Column:
    return F.upper(F.split(name, " ")[0])


def with_bank(rows: DataFrame, settings: Settings) -> DataFrame:
    name = bank_name(F.col("document_id"), settings.banks)
    return rows.withColumn("bank_name", name).withColumns(
        {
            "bank_key": bank_key(F.col("bank_name")),
            "has_layout": bank_key(F.col("bank_name")).isin(*settings.layout_banks)
            if settings.layout_banks
            else F.lit(False),
        }
    )


def identify_banks(rows: DataFrame, settings: Settings) -> DataFrame:
    docs = rows.select("document_id").distinct()
    return with_bank(docs, settings).select("document_id", "bank_name", "bank_key", "has_layout")


# --- header detection ----------------------------------------------------------

_SEP = "\u0001"


def _alias_lookup(settings: Settings) -> Column:
    """A literal map from (bank key, alias) to the fields the alias names."""
    fields_by_key: dict[str, set[str]] = {}
    for bank, field, _alias, alias_lower in settings.layouts:
        fields_by_key.setdefault(f"{bank}{_SEP}{alias_lower}", set()).add(field)
    if not fields_by_key:
        return F.create_map().cast("map<string,array<string>>")
    entries = []
    for k, fs in sorted(fields_by_key.items()):
        entries += [F.lit(k), F.array(*[F.lit(f) for f in sorted(fs)])]
    return F.create_map(*entries)


def column_map(settings: Settings) -> Column:
    """Field -> position of the rightmost cell that names it, from the row's own cells."""
    lookup = _alias_lookup(settings)
    named = F.transform(
        "cells",
        lambda c: F.when(c != "", F.element_at(lookup, F.concat("bank_key", F.lit(_SEP), normalize_header(c)))),
    )
    fields = sorted({field for _, field, _, _ in settings.layouts})

    def positions(names: Column) -> Column:
        found = [
            F.struct(F.lit(f).alias("field"), F.array_max(F.transform(names, lambda n, i: F.when(F.array_contains(n, f), i))).alias("pos"))
            for f in fields
        ]
        return F.map_from_entries(F.filter(F.array(*found), lambda e: e["pos"].isNotNull()))

    # The names are an array of one element here, so that each cell is looked up once for all fields.
    return F.get(F.transform(F.array(named), positions), F.lit(0)) if fields else F.create_map().cast("map<string,int>")


def _is_header(found: Column) -> Column:
    return F.map_contains_key(found, "date") & F.map_contains_key(found, "description")


def _with_layout(rows: DataFrame, settings: Settings) -> DataFrame:
    return with_bank(rows, settings).where("has_layout")


def detect_column_maps(rows: DataFrame, settings: Settings) -> DataFrame:
    """Per non-blank row of a bank with a layout: its column map (rows with
    at least one mapped field) and whether it is a header (date and
    description both mapped)."""
    maps = _with_layout(rows, settings).select(*KEY, column_map(settings).alias("column_map"))
    return maps.where(F.size("column_map") > 0).withColumn("is_header", _is_header(F.col("column_map")))


def headers(maps: DataFrame) -> DataFrame:
    """Each document's header: its first row that maps date and description."""
    return (
        maps.where("is_header AND document_id IS NOT NULL AND row_no IS NOT NULL")
        .groupBy("document_id")
        .agg(F.min("row_no").alias("header_row_no"), F.min_by("column_map", "row_no").alias("column_map"))
    )


def align_statement_rows(blank_free: DataFrame, settings: Settings) -> DataFrame:
    """Every non-blank row after its document's header, with the header's
    column map.  Later header-like rows are ordinary rows."""
    h = headers(detect_column_maps(blank_free, settings))
    # Both sides of the join read the same columns of the same rows, so they share one scan and shuffle.
    return _with_layout(blank_free, settings).join(h, "document_id").where(F.col("row_no") > F.col("header_row_no"))


# --- parsing ------------------------------------------------------------------


def _cell(field: str) -> Column:
    return F.get(F.col("cells"), F.col("column_map")[field])


def _has_cell(field: str) -> Column:
    return F.col("column_map")[field] < F.size("cells")


def date_cell() -> Column:
    return _cell("date")


def description_cell() -> Column:
    """'' for rows of two cells or fewer; else the mapped cell stripped with
    line breaks folded into spaces (null when missing or null)."""
    raw = _cell("description")
    return F.when(F.size("cells") <= 2, F.lit("")).otherwise(F.replace(py_strip(raw), F.lit("\n"), F.lit(" ")))


def amount_value(field: str) -> Column:
    """The parsed amount, null when its column is unmapped, the row is too
    short for it or its text is not an amount."""
    return F.when(F.col("column_map")[field].isNotNull() & _has_cell(field), parse_amount(_cell(field)))


def amount_error() -> Column:
    """The first amount field (debit, credit, balance) that fails, or null."""
    out = None
    for f in AMOUNT_FIELDS:
        bad = F.col(f).isNull()
        out = F.when(bad, F.lit(f)) if out is None else out.when(bad, F.lit(f))
    return out


def reject_reason(settings: Settings) -> Column:
    """The first failing test of an aligned row, or null when it parses."""
    chain = (
        F.when(~_has_cell("date"), F.lit("short_row"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when((F.size("cells") > 2) & ~_has_cell("description"), F.lit("short_row"))
        .when(F.col("description").isNull(), F.lit("bad_description"))
    )
    for f in AMOUNT_FIELDS:
        chain = (
            chain.when(F.col("column_map")[f].isNull(), F.lit("missing_amount_column"))
            .when(~_has_cell(f), F.lit("short_row"))
            .when(F.col(f).isNull(), F.lit("bad_amount"))
        )
    u = F.upper(F.col("description"))
    p = F.split(u, "/", -1)
    short_atm = E.atm_applies(F.col("description"), u) & ~E.atm_valid(p)
    return chain.when(short_atm, F.lit("short_atm"))


def parse_aligned(aligned: DataFrame, settings: Settings) -> DataFrame:
    """Aligned rows with date, narration, amounts and the reject reason.

    The parsed fields are inlined from a struct: later steps, filters on the
    reason among them, then use the values instead of parsing the cells again."""
    fields = {
        "date_cell": date_cell(),
        "date": parse_txn_date(date_cell(), settings.date_formats),
        "description": description_cell(),
        **{f: amount_value(f) for f in AMOUNT_FIELDS},
    }
    parsed = aligned.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in fields.items()]))))
    return parsed.withColumn("reason", reject_reason(settings))


TRANSACTION_COLUMNS = (
    "bank_name",
    "document_id",
    "row_no",
    "date",
    "month_year",
    "quarter",
    "day_of_week",
    "is_weekend",
    "description",
    "debit",
    "credit",
    "balance",
    "payment_method",
    "transaction_category",
    "is_debit",
    "is_credit",
    "amount_range",
    "is_recurring",
    "recipient_bank_details",
)


def transactions_from(parsed: DataFrame, settings: Settings) -> DataFrame:
    good = parsed.where(F.col("reason").isNull())
    return E.enrich_transactions(good, settings).select(*TRANSACTION_COLUMNS)


def unparsed_documents(blank_free: DataFrame, settings: Settings) -> DataFrame:
    """Rows of documents that give no transactions at all: no layout for the
    bank, or a layout but no header row."""
    banked = with_bank(blank_free, settings)
    no_layout = banked.where(~F.col("has_layout")).withColumn("reason", F.lit("no_layout"))
    h = headers(detect_column_maps(blank_free, settings)).select("document_id")
    no_header = (
        banked.where("has_layout").join(h, "document_id", "left_anti").withColumn("reason", F.lit("no_header"))
    )
    return no_layout.unionByName(no_header).select(*KEY, "cells", "reason")


def rejected_rows(blank_free: DataFrame, parsed: DataFrame, settings: Settings) -> DataFrame:
    bad = parsed.where(F.col("reason").isNotNull()).select(*KEY, "cells", "reason")
    return bad.unionByName(unparsed_documents(blank_free, settings))
