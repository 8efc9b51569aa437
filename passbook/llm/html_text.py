"""Main text of web pages, by the container paths that a host's pages agree on.

Pages of one host share a template.  Each page scores its containers: prose and
headings count for all containers around them, links and scraps such as a
telephone number against them.  The page votes for the path of tags and classes
(numbers left out) of its best one.  Spark counts the votes per host, and every
page is then read again below its host's winning path.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.llm import spans
from passbook.llm.storage import stored
from passbook.sources.tables import read_table

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]*))?""")
_SENTENCE = re.compile(r"""[.!?:;…。！？]["'”’»)]*$""")

#: Elements whose content is not markup, without page text.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp", "noembed", "noframes"}
#: Elements without content.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run within a line of text.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Blocks that hold text of their container and don't count as containers.
_TEXT = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figure figcaption address table thead tbody tfoot tr td th caption hr".split())
#: Elements around the article, and class words that mark the same.
_AROUND = set("nav footer aside form button select dialog menu head svg canvas object audio video".split())
_AROUND_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo promoted promotion
    related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets
    complementary contentinfo alert""".split()
)
#: Class words behind one of these tell of a page's layout: "has-sidebar".
_TELLS = {"has", "no", "with", "without"}
#: Of the words above, those whose elements may well hold more text than the article.
_TALK = set("comment comments disqus reply replies respond".split())
#: Class words that drop an element within a line; others, such as those of highlighted code, are its author's.
_ADVERTS = set("ad ads advert adverts advertisement advertising promo promoted promotion sponsor sponsored".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Text in these is neither prose nor a scrap.
_NEUTRAL = {"pre", "code", "table", "figure"}
#: A line of so many characters is prose even if it doesn't end like a sentence.
PROSE = 80
#: Containers nested deeper than this count as part of the last one.
DEPTH = 100
#: An element that these open closes by itself.
_CLOSES = {t: {t} for t in ("li", "option", "tr")} | {"td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}


@dataclass
class _Aside:
    """An element that seems to stand beside the article, by its class words or as a form."""

    outer: int
    talk: bool
    #: Whether a ``main`` or ``article`` element opens in it.
    main: bool = False
    article: bool = False
    size: int = 0
    kept: bool = False


def _marks(words: list[str]) -> set[str]:
    """The parts of class words, without those that tell of other elements."""
    parts = (re.split(r"[-_\d]+", w) for w in words)
    return {p for own in parts for p in takewhile(lambda p: p not in _TELLS, own)}


def _hidden(attributes: str) -> bool:
    """Whether an element hides itself by an attribute of its own."""
    if not ("hidden" in attributes or "none" in attributes):
        return False
    own = {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(attributes)}
    return "hidden" in own or own.get("aria-hidden") == "true" or "display:none" in own.get("style", "").replace(" ", "")


def _worth(line: str, linked: int, inside: Counter[str]) -> float:
    """What a block says for the containers around it being the article's."""
    if any(inside[t] for t in _HEADINGS):
        return float(len(line))
    if any(inside[t] for t in _NEUTRAL):
        return 0.0
    if 2 * linked > len(line):
        return -2.0 * len(line)
    return float(len(line)) if len(line) >= PROSE or _SENTENCE.search(line) else -10.0 - len(line)


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Container path and text of each block of a page, without what stands around the article.

    Where no article is left, elements that were only taken for its surroundings
    are looked at again: one that holds it, or most of the page's text, is kept.
    """
    return [(path, line) for path, line, _ in _weighed(page)]


def _weighed(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """``blocks``, with what each is worth."""
    asides = [_Aside(0, False, kept=True)]
    found, skipped = [], 0
    for path, line, aside, worth in _parsed(page, asides):
        if aside < 0:
            skipped += len(line)
        else:
            found.append((path, line, aside, worth))
            asides[aside].size += len(line)
    framed = any(name.startswith(("article", "main")) for path, _, aside, _ in found if not aside for name in path)
    if len(asides) > 1 and not framed:
        own, total = asides[0].size, skipped + sum(a.size for a in asides)
        for a in reversed(asides[1:]):
            a.kept = a.main or a.article and a.size > own or 2 * a.size > total and not (a.talk and own)
            if a.kept and a.outer:
                outer = asides[a.outer]
                outer.size, outer.main, outer.article = outer.size + a.size, outer.main or a.main, outer.article or a.article
        for a in asides[1:]:
            a.kept &= asides[a.outer].kept
    return [(path, line, worth) for path, line, aside, worth in found if asides[aside].kept]


def _parsed(page: str, asides: list[_Aside]) -> Iterator[tuple[tuple[str, ...], str, int, float]]:
    """Path and text of each block, the number of the innermost of ``asides`` around it
    (0 for none, -1 for text that is never the article's), and its worth."""
    # Per open element: its tag, the path of containers, and the number as above.
    stack: list[tuple[str, tuple[str, ...], int]] = [("", (), 0)]
    inside: Counter[str] = Counter()  # the open elements by tag
    text: list[str] = []
    at, linked = 0, 0
    last = page.rfind(">") + 1  # no tag ends behind it

    def close(i: int) -> None:
        inside.subtract([name for name, _, _ in stack[i:]])
        del stack[i:]

    def flush() -> Iterator[tuple[tuple[str, ...], str, int, float]]:
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            # An inline element that is left out may still be open.
            yield stack[-1][1], line, next(out for _, _, out in reversed(stack) if out >= 0), _worth(line, linked, inside)
        text.clear()
        linked = 0

    while True:
        tag = _TAG.search(page, at, last) or (_TAG.search(page, last) if at <= last and "<!--" in page[last:] else None)
        piece = page[at : tag.start() if tag else len(page)]
        if stack[-1][2] >= 0:
            text.append(piece)
            linked += len(piece) if inside["a"] else 0
        elif piece and not piece.isspace():
            yield (), piece, -1, 0.0
        if not tag:
            yield from flush()
            return
        at = tag.end()
        closing, name, names = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if name == "br":
            text.append(" ")
            continue
        if name not in _INLINE:
            yield from flush()
        if closing:
            if inside[name]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
            continue
        if name in _RAW:
            end = re.compile(f"</{name}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _VOID or names.endswith("/") and name not in _INLINE | _TEXT:
            continue
        ends = _CLOSES.get(name, set()) | (set() if name in _INLINE else {"p"})
        if any(inside[e] for e in ends):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    close(i)
                    break
                if stack[i][0] not in _INLINE:
                    break
        _, path, out = stack[-1]
        if out >= 0:
            words = [w for _, v in _NAMES.findall(names) for w in v.strip("\"'").lower().split()] if "=" in names else []
            inner = any(p.startswith(("article", "main")) for p in path)
            if name in _INLINE:
                marks = set() if inner else _ADVERTS.intersection(words)
            elif name in ("html", "body", "article", "main"):
                marks = set()
            else:
                marks = _marks(words) & (_AROUND_WORDS if inner else _AROUND_WORDS | {"header"})
            if name in _AROUND - {"form"} or name == "header" and not inner or marks and name in _INLINE or names and _hidden(names):
                out = -1
            elif marks or name == "form":
                asides.append(_Aside(out, bool(marks & _TALK)))
                out = len(asides) - 1
            elif name == "main":
                asides[out].main = True
            elif name == "article" and not _marks(words) & _AROUND_WORDS:
                asides[out].article = True
            if name not in _INLINE and name not in _TEXT and len(path) < DEPTH:
                path = (*path, ".".join([name, *(re.sub(r"\d+", "#", w) for w in words)]))
        stack.append((name, path, out))
        inside[name] += 1


def best_path(page: str) -> str | None:
    """The path of the container that the page's text speaks for most.

    A container's score is the worth of all blocks in it, so it grows with every
    part of the article and shrinks with all that stands beside it.  Of equal
    scores the outermost container counts, or the one in it that holds all its text.  An ``article`` or ``main`` element
    around the best container is the article as its author marked it.
    """
    score: dict[tuple[str, ...], float] = defaultdict(float)
    found = _weighed(page)
    for path, _, worth in found:
        for size in range(len(path) + 1):
            score[path[:size]] += worth
    if not score:
        return None
    best = max(score, key=lambda p: (score[p], -len(p), p))
    best = tuple(commonprefix([path for path, _, _ in found if path[: len(best)] == best]))
    for kind in ("article", "main"):
        for i, name in enumerate(best):
            if name.split(".")[0] == kind:
                return _joined(best[: i + 1])
    return _joined(best)


def _joined(path: tuple[str, ...]) -> str:
    return "/" + "".join(f"{name}/" for name in path)


def text_below(page: str, path: str | None) -> str:
    """The blocks below ``path``, or below the page's own best path where it has none there."""
    found = [(_joined(p), line) for p, line in blocks(page)]
    for top in (path, best_path(page) if path is None or not any(p.startswith(path) for p, _ in found) else None):
        if top is not None and (own := [line for p, line in found if p.startswith(top)]):
            return "\n\n".join(own)
    return "\n\n".join(line for _, line in found)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    Null or empty html gives an empty text.  Pages without a url share the
    empty host.  Hosts that tie between paths take the first in sorted order.
    """

    def vote(batch: pa.RecordBatch):
        best = [best_path(p) if p else None for p in batch.column("html").to_pylist()]
        yield spans.batch(host=batch.column("host"), path=pa.array(best, pa.string()))

    def extract(batch: pa.RecordBatch):
        rows = zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)
        texts = [text_below(page, path) if page else "" for page, path in rows]
        yield spans.batch(
            page_id=batch.column("page_id"),
            url=batch.column("url"),
            text=pa.array(texts, pa.string()),
            n_chars=pa.array([len(t) for t in texts], pa.int64()),
        )

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#:]*)", 1))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    votes = spans.map_texts(rows.select("host", "html"), vote, "host string, path string", "html")
    counted = votes.where("path IS NOT NULL").groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    winners = counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("n"), F.col("path"))).alias("path"))
    # Written first, so Spark knows how large the table of hosts is and joins accordingly.
    return spans.map_texts(
        rows.join(stored(winners), "host", "left"), extract, "page_id long, url string, text string, n_chars long", "html"
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return main_text(read_table(spark, base_dir, "pages"))
