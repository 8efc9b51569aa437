"""Packing token sequences into rows of fixed length by the sum of squares.

Texts longer than a row are cut into full rows and a remainder.  Remainders
are placed one by one: an open row with ``g`` free tokens counts towards
``N(g)``, and each piece goes where the sum of all ``N(g) ** 2`` becomes
smallest, which keeps many different gaps open for the pieces to come.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.llm import spans
from passbook.llm.storage import stored
from passbook.llm.token_counts import VOCABULARY
from passbook.llm.vocabulary import ByteVocabulary, vocabulary_path
from passbook.sources.tables import read_table

#: Pieces that one task packs; rows are never shared between groups.
GROUP = 100_000


def pieces(docs: DataFrame, path: str, row_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document's tokens and ``end_id``, cut into pieces of ``row_tokens`` of which
    the first may be shorter: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Null text counts as empty and gives one piece that holds ``end_id``.
    """
    vocabulary: list[ByteVocabulary] = []

    def run(batch: pa.RecordBatch):
        if not vocabulary:
            vocabulary.append(ByteVocabulary(path))
        out: list[tuple] = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = np.append(vocabulary[0].ids(text or ""), end_id).astype("<u4")
            start, stop, piece = 0, len(ids) % row_tokens or row_tokens, 0
            while start < len(ids):
                out.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                start, stop, piece = stop, stop + row_tokens, piece + 1
        columns = zip(*out, strict=True)
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield spans.batch(**{n: pa.array(c, k) for n, c, k in zip(_PIECE, columns, kinds, strict=True)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return spans.map_texts(rows, run, "doc_id long, piece int, start long, length long, ids_crc32 long")


_PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]


def place(lengths: np.ndarray, row_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and the offset of each length, taken in the given order.

    Of gaps that tie, the smallest is filled.
    """
    gaps = np.zeros(row_tokens + 1, np.int64)
    open_rows: list[list[int]] = [[] for _ in range(row_tokens + 1)]
    row, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rows = 0
    for i, n in enumerate(lengths.tolist()):
        # Change of the sum when a gap g becomes g - n; full rows are closed and count for nothing.
        after = gaps[: row_tokens - n + 1].copy()
        after[0] = 0
        change = 2 * (after - gaps[n:]) + 2
        change[0] -= 1
        change[gaps[n:] == 0] = 1 << 60
        best = int(np.argmin(change)) + n
        if gaps[best] == 0:
            best = row_tokens
            number, rows = rows, rows + 1
        else:
            number = open_rows[best].pop()
            gaps[best] -= 1
        row[i], offset[i] = number, row_tokens - best
        if best > n:
            gaps[best - n] += 1
            open_rows[best - n].append(number)
    return row, offset


def pack(cut: DataFrame, row_tokens: int = 1024, group: int = GROUP) -> DataFrame:
    """``cut`` with ``sequence_id`` and ``offset``: its place in rows of ``row_tokens``.

    Pieces are dealt over groups of about ``group`` by their hash, longest
    first within each, so tasks stay equal however the documents are spread.
    Full pieces fill a row each.
    """
    groups = max(1, -(-cut.count() // group))
    dealt = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        row, offset = place(part["length"].to_numpy(), row_tokens)
        return part.assign(sequence_id=row * groups + part["part"].to_numpy(), offset=offset).drop(columns="part")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return dealt.groupBy("part").applyInPandas(run, schema)


def packed_documents(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    docs = read_table(spark, base_dir, "documents")
    return pack(stored(pieces(docs, vocabulary or vocabulary_path(VOCABULARY))))
