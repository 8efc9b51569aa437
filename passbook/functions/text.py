"""String helpers that reproduce Python's string semantics with built-in
Spark expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode white space, which also covers the
# four information separators U+001C..U+001F; Java's (?U)\s does not.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def py_strip(c: Column) -> Column:
    """Strip white space at both ends, Unicode and line breaks included."""
    return F.regexp_replace(c, _STRIP, "")


def is_blank(c: Column) -> Column:
    """True when the text is empty or only white space (null stays null)."""
    return F.regexp_like(c, F.lit(rf"(?U)^{_WS}*$"))


def title_case(c: Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter,
    lower-case every other letter: ``D'SOUZA`` gives ``D'Souza``."""
    pieces = F.split(F.lower(c), r"(?<=\P{L})(?=\p{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def contains_any(c: Column, keywords: Iterable[str]) -> Column:
    """Plain substring test against any keyword; an empty list never hits."""
    out = F.lit(False)
    for k in keywords:
        out = out | c.contains(F.lit(k))
    return out


def starts_with_any(c: Column, keywords: Iterable[str]) -> Column:
    out = F.lit(False)
    for k in keywords:
        out = out | c.startswith(F.lit(k))
    return out


def piece(parts: Column, i: int) -> Column:
    """The i-th piece (from zero) of a split, or '' when absent."""
    return F.coalesce(F.get(parts, i), F.lit(""))


def normalize_header(c: Column) -> Column:
    """Normalise a header cell for comparison with an alias: lower-case and
    strip; ``(cid:N)`` codes to a space; runs of white space to one space;
    drop everything but a-z, digits and space; strip again.  Null gives ''."""
    s = py_strip(F.lower(c))
    s = F.regexp_replace(s, r"\(cid:[0-9]+\)", " ")
    s = F.regexp_replace(s, rf"(?U){_WS}+", " ")
    s = F.regexp_replace(s, r"[^a-z0-9 ]", "")
    s = py_strip(s)
    return F.when(c.isNull() | (c == ""), F.lit("")).otherwise(s)
