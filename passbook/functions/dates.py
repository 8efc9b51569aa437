"""Statement date parsing with strftime-style formats.

A format becomes an anchored regular expression with one group per field;
the groups are assembled into ISO form and parsed strictly, so impossible
dates such as 31/06/2025 give null rather than an error."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from passbook.functions.text import py_strip

# strftime directives understood here and the text each one matches.
_DIRECTIVES = {
    "d": ("day", "([0-9]{1,2})"),
    "m": ("month", "([0-9]{1,2})"),
    "Y": ("year", "([0-9]{4})"),
    "y": ("year2", "([0-9]{2})"),
}


def format_regex(fmt: str) -> tuple[str, list[str]]:
    """An anchored regex for a strftime format and the field of each group."""
    out, fields, i = ["^"], [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            code = fmt[i + 1]
            if code == "%":
                out.append("%")
            elif code in _DIRECTIVES:
                name, pat = _DIRECTIVES[code]
                fields.append(name)
                out.append(pat)
            else:
                raise ValueError(f"unsupported date directive %{code} in {fmt!r}")
            i += 2
        else:
            out.append(re.escape(ch))
            i += 1
    out.append("$")
    return "".join(out), fields


def parse_with_format(s: Column, fmt: str) -> Column:
    """The date ``s`` denotes under ``fmt``, or null."""
    pattern, fields = format_regex(fmt)
    parts = {name: F.regexp_extract(s, pattern, i + 1) for i, name in enumerate(fields)}
    if "year2" in parts:
        # Two-digit years follow strptime: 69-99 are 19xx, 00-68 are 20xx.
        yy = parts["year2"].cast("int")
        year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000).cast("string")
    else:
        year = parts.get("year", F.lit("1900"))
    iso = F.concat_ws("-", year, parts.get("month", F.lit("1")), parts.get("day", F.lit("1")))
    return F.when(F.regexp_like(s, F.lit(pattern)), F.try_to_date(iso, "y-M-d"))


def parse_txn_date(cell: Column, formats: Sequence[str]) -> Column:
    """Strip the cell, then try the formats in order; null when none fits."""
    s = py_strip(cell)
    if not formats:
        return F.lit(None).cast("date")
    return F.coalesce(*[parse_with_format(s, f) for f in formats])
