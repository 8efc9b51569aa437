"""Quality rules with thresholds that follow each language and source.

A fixed cutoff that suits one source throws away another's good pages.  Here
each text gets four measures, Spark merges quantile sketches of them per
language and source, and a text is rejected only where it lies far outside the
quartiles of its own group, and by more than chance moves a text of its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.llm import spans
from passbook.llm.storage import stored
from passbook.sources.tables import read_table

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: How far chance alone moves each measure, in a text of one word; it falls with the root of the number of words.
CHANCE = {"long_words": 4.0, "symbols": 1.5, "dup_lines": 1.5, "repeats": 5.0}
#: How many quartile distances beyond the outer quartile a group's threshold lies.
REACH = 3.0
#: Rank error of the sketches is one part in this many.
ACCURACY = 1000


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _owner(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The five counts of every text (all 0 for null)."""
    data, offsets = spans.utf8(column)
    hasher = spans.Hasher(data)
    start, end, first = spans.words(data, offsets)
    owner = _owner(first)

    # Three neighbouring words of one text, found twice or more in it.
    n = max(0, len(start) - 2)
    inner = np.flatnonzero(owner[:n] == owner[2:]) if n else np.zeros(0, np.int64)
    triples = spans.runs(hasher.spans(start, end), 3)[inner] ^ spans.mix(owner[inner].astype(np.uint64))
    _, group, size = np.unique(triples, return_inverse=True, return_counts=True)
    again = inner[size[group] > 1]
    repeated = np.zeros(len(start), bool)
    for i in range(3):
        repeated[again + i] = True

    # Lines, split at "\n" and at the ends of texts.
    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    stop = np.sort(np.concatenate([breaks, offsets[1:]]))
    worded = np.searchsorted(start, stop) > np.searchsorted(start, begin)
    begin, stop = begin[worded], stop[worded]
    text = np.searchsorted(offsets, begin, "right") - 1
    lines = hasher.spans(begin, stop) ^ spans.mix(text.astype(np.uint64))
    seen = np.ones(len(lines), bool)
    seen[np.unique(lines, return_index=True)[1]] = False

    return {
        "n_words": np.diff(first),
        "word_chars": _per_text(~spans.SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(text[seen], minlength=len(offsets) - 1),
        "n_repeat_words": _per_text(repeated, first),
    }


def measure(docs: DataFrame, carry: bool = False) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every whole text; with ``carry`` also the ``row`` they come from."""
    extra = ["row"] if carry else []

    def run(batch: pa.RecordBatch):
        own = {c: batch.column(c) for c in ["doc_id", "lang", "source", *extra]}
        yield spans.batch(**own, **count_texts(batch.column("text")))

    keys = docs.select(
        F.col("doc_id").cast("long"),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        *[F.struct("*").alias("row") for _ in extra],
        F.col("text").cast("string"),
    )
    row = "".join(f"row {docs.schema.simpleString()}, " for _ in extra)
    return spans.map_texts(keys, run, f"doc_id long, lang string, source string, {row}" + ", ".join(f"{c} long" for c in COUNTS))


def _rated(counted: DataFrame) -> DataFrame:
    """The four rates that thresholds apply to, and ``base_failed``."""
    words = F.greatest("n_words", F.lit(1))
    rates = {
        "long_words": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines") / words,
        "repeats": F.col("n_repeat_words") / words,
    }
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumns(rates).withColumn("base_failed", failed)


RATES = ["long_words", "symbols", "dup_lines", "repeats"]


def thresholds(counted: DataFrame, reach: float = REACH) -> DataFrame:
    """Per language and source the most (and for word length the least) that each rate may be.

    The outer quartile and ``reach`` quartile distances beyond it.  The
    quartiles come from sketches that Spark merges, so a source that holds most
    rows is no burden.  Texts that fail the base rule don't count.
    """
    quartiles = _rated(counted).where(~F.col("base_failed")).groupBy("lang", "source").agg(
        *[F.percentile_approx(c, [0.25, 0.75], ACCURACY).alias(f"q_{c}") for c in RATES]
    )

    def beyond(name: str, outer: int) -> Column:
        q = F.col(f"q_{name}")
        return q[outer] + reach * (q[outer] - q[1 - outer])

    # Written first, so Spark knows how small the table is and joins accordingly.
    return stored(
        quartiles.select(
            F.col("lang").alias("of_lang"),
            F.col("source").alias("of_source"),
            beyond("long_words", 0).alias("least_long_words"),
            *[beyond(c, 1).alias(f"most_{c}") for c in RATES],
        )
    )


def _judged(counted: DataFrame, limits: DataFrame) -> DataFrame:
    root = F.sqrt(F.greatest("n_words", F.lit(1)))
    within = F.col("long_words") >= F.col("least_long_words") - CHANCE["long_words"] / root
    for c in RATES:
        within &= F.col(c) <= F.col(f"most_{c}") + CHANCE[c] / root
    own = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(True))
    return _rated(counted).join(limits, own, "left").withColumn("kept", kept)


def judge(docs: DataFrame, reach: float = REACH) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the counts, ``base_failed`` and ``kept``.

    A text fails the base rule with under 50 words, or when over half of its
    words lie in repeated runs of three; the others are held to their group's
    ``thresholds``.  Null languages and sources form groups of their own; null
    and empty texts fail the base rule.
    """
    counted = stored(measure(docs))
    return _judged(counted, thresholds(counted, reach)).select("doc_id", *COUNTS, "base_failed", "kept")


def good_documents(docs: DataFrame, reach: float = REACH) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, unchanged; repeated rows are judged alike."""
    return _judged(measure(docs, carry=True), thresholds(measure(docs), reach)).where("kept").select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document under its group's thresholds."""
    return judge(read_table(spark, base_dir, "documents"))
