"""Token counts of whole texts, without their ids.

Each text becomes a table of its distinct pre-tokens (what stands between
single spaces, where no token crosses) and how often each occurs.  The pieces
of a pre-token are counted once per task and joined to those frequencies;
their products add up to the text's token count.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.llm import spans
from passbook.llm.vocabulary import ByteVocabulary, vocabulary_path
from passbook.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"

#: Pre-tokens that a task remembers before it starts afresh; this costs time only.
LIMIT = 1_000_000
#: Two white-space characters of which one is a space: such runs form tokens of
#: their own, so the text isn't taken apart there.
_WIDE = re.compile(r"\s | \s")


def count_tokens(docs: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) of every row, for the byte-level vocabulary file at ``path``.

    Special strings inside a text count as the library treats them.  Null text
    counts as empty; null ids and repeated rows are passed through.
    """
    vocabulary: list[ByteVocabulary] = []
    pieces: dict[str, int] = {}

    def count(text: str) -> int:
        if _WIDE.search(text):
            return len(vocabulary[0].ids(text))
        first, *rest = text.split(" ")
        table = Counter(rest)
        for token in table:
            if token not in pieces:
                pieces[token] = len(vocabulary[0].ids(" " + token))
        return len(vocabulary[0].ids(first)) + sum([pieces[t] * n for t, n in table.items()])

    def run(batch: pa.RecordBatch):
        if not vocabulary:
            vocabulary.append(ByteVocabulary(path))
        if len(pieces) > LIMIT:
            pieces.clear()
        counts = [count(t or "") for t in batch.column("text").to_pylist()]
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0)
        yield spans.batch(
            doc_id=batch.column("doc_id"),
            n_bytes=sizes.cast(pa.int64()),
            n_tokens=pa.array(counts, pa.int64()),
            over_limit=pa.array([n > limit for n in counts], pa.bool_()),
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return spans.map_texts(rows, run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(read_table(spark, base_dir, "documents"), vocabulary or vocabulary_path(VOCABULARY))
