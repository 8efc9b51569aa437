"""Statement file naming rules as Column expressions.

The canonical name of a statement is ``<prefix>bank_statement_<month>_<year>.pdf``
where the prefix is the text before the first '_' of the original name.
The month is found in the lower-cased name without its extension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January to December.
MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
SEPTEMBER_SHORT = "sept"


def _months_array() -> Column:
    return F.array(*[F.lit(m) for m in MONTHS])


def _month_word_alternatives() -> str:
    """Each month's full name then its first three letters, then 'sept'."""
    alts: list[str] = []
    for m in MONTHS:
        alts += [m, m[:3]]
    return "|".join(alts + [SEPTEMBER_SHORT])


# A month word, any run of hyphens or white space, then 2 to 4 digits.
MONTH_WORD = rf"(?U)({_month_word_alternatives()})[-\s]*(\d{{2,4}})"
# Year first: 4 digits, '-' or '/', 2 digits.
YEAR_MONTH = r"(\d{4})[-/](\d{2})"
# Month first: a word boundary, 2 digits, '-' or '/', 2 to 4 digits.
MONTH_YEAR = r"\b(\d{2})[-/](\d{2,4})"
# The older rule: a full month name, white space and 4 digits ...
LEGACY_MONTH_WORD = r"(?U)(" + "|".join(MONTHS) + r")\s+(\d{4})"
# ... else a day range DD-MM-YYYYtoDD-MM-YYYY.
LEGACY_DAY_RANGE = r"(?U)(\d{2})-(\d{2})-(\d{4})to(\d{2})-(\d{2})-(\d{4})"


def file_name(path: Column) -> Column:
    """The name after the last '/'."""
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """The path up to and including the last '/'."""
    return F.substring(path, F.lit(1), F.length(path) - F.length(file_name(path)))


def stem(name: Column) -> Column:
    """The name without its last extension; names whose only dot leads or
    ends them keep it."""
    dot = F.length(name) - F.length(F.substring_index(name, ".", -1)) - 1
    return F.when((dot > 0) & (dot < F.length(name) - 1), F.substring(name, F.lit(1), dot)).otherwise(name)


def name_prefix(name: Column) -> Column:
    """The text before the first '_' (all of it when there is none)."""
    return F.substring_index(name, "_", 1)


def _full_month(word: Column) -> Column:
    return F.element_at(F.filter(_months_array(), lambda m: m.startswith(word)), 1)


def _century(year: Column) -> Column:
    return F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)


def _all_matches(s: Column, core: str) -> Column:
    """Every non-overlapping match of ``core`` (two groups) scanning left to
    right, as structs of (start, g1, g2).  Each match is extracted together
    with the text before it, and starts are sums of those lengths."""
    pat = F.lit(f"(?Us)(.*?)({core})")
    pre = F.regexp_extract_all(s, pat, F.lit(1))
    whole = F.regexp_extract_all(s, pat, F.lit(2))
    g1 = F.regexp_extract_all(s, pat, F.lit(3))
    g2 = F.regexp_extract_all(s, pat, F.lit(4))
    lens = F.zip_with(pre, whole, lambda a, b: F.length(a) + F.length(b))

    def start(i: Column) -> Column:
        upto = F.aggregate(F.slice(lens, 1, i), F.lit(0), lambda acc, x: acc + x)
        return upto + F.length(F.get(pre, i))

    return F.transform(
        g1, lambda x, i: F.struct(start(i).alias("start"), x.alias("g1"), F.get(g2, i).alias("g2"))
    )


def _in_range(text: Column, lo: int, hi: int) -> Column:
    v = text.try_cast("int")
    return v.isNotNull() & (v >= lo) & (v <= hi)


def statement_month(name: Column) -> Column:
    """(month, year) found in a file name, or null: the first month word,
    else the earliest valid year-month or month-year match."""
    s = F.lower(stem(name))
    w_month = F.regexp_extract(s, MONTH_WORD, 1)
    w_year = F.regexp_extract(s, MONTH_WORD, 2)
    by_word = F.struct(_full_month(w_month).alias("month"), _century(w_year).alias("year"))

    ym = F.transform(
        F.filter(
            _all_matches(s, YEAR_MONTH),
            lambda m: _in_range(m["g2"], 1, 12) & _in_range(m["g1"], 2000, 2099),
        ),
        lambda m: F.struct(m["start"], F.get(_months_array(), m["g2"].cast("int") - 1).alias("month"), m["g1"].alias("year")),
    )
    my = F.transform(
        F.filter(
            _all_matches(s, MONTH_YEAR),
            lambda m: _in_range(m["g1"], 1, 12) & _in_range(_century(m["g2"]), 2000, 2099),
        ),
        lambda m: F.struct(
            m["start"], F.get(_months_array(), m["g1"].cast("int") - 1).alias("month"), _century(m["g2"]).alias("year")
        ),
    )
    first_numeric = F.array_min(F.concat(ym, my))
    by_number = F.struct(first_numeric["month"].alias("month"), first_numeric["year"].alias("year"))
    return F.when(w_month != "", by_word).when(first_numeric.isNotNull(), by_number)


def _statement_name(prefix: Column, month: Column, year: Column) -> Column:
    return F.concat(prefix, F.lit("bank_statement_"), month, F.lit("_"), year, F.lit(".pdf"))


def canonical_statement_name(name: Column) -> Column:
    """The canonical statement name, or the name unchanged without a month."""
    m = statement_month(name)
    return F.when(m.isNotNull(), _statement_name(name_prefix(name), m["month"], m["year"])).otherwise(name)


def legacy_statement_name(name: Column) -> Column:
    """The older naming rule: a full month name, white space and a 4-digit
    year; else the start month of a DD-MM-YYYYtoDD-MM-YYYY range (a month
    outside 01-12 keeps the name); else the name unchanged."""
    s = F.lower(stem(name))
    a_month = F.regexp_extract(s, LEGACY_MONTH_WORD, 1)
    a_year = F.regexp_extract(s, LEGACY_MONTH_WORD, 2)
    b_month = F.regexp_extract(s, LEGACY_DAY_RANGE, 2)
    b_year = F.regexp_extract(s, LEGACY_DAY_RANGE, 3)
    prefix = name_prefix(name)
    b_ok = (b_month != "") & _in_range(b_month, 1, 12)
    return (
        F.when(a_month != "", _statement_name(prefix, a_month, a_year))
        .when(b_ok, _statement_name(prefix, F.get(_months_array(), b_month.cast("int") - 1), b_year))
        .otherwise(name)
    )
