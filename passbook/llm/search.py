"""Ranked lexical search, with the questions indexed instead of the documents.

A set of questions (``items``) is small beside the corpus.  Its terms form an
inverted index that every task gets, and documents stream past it: each one's
term counts are looked up, which scores it for all items at once.  A task keeps
one bounded heap per item, and Spark merges the heaps.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passbook.llm import spans
from passbook.llm.storage import stored
from passbook.sources.tables import read_table

#: Letters of any script and digits form terms; everything else in ASCII parts them.
_BETWEEN = np.ones(256, bool)
_BETWEEN[48:58] = _BETWEEN[65:91] = _BETWEEN[97:123] = _BETWEEN[128:] = False

#: Index entries that are sent to the tasks at once; with more, items are searched in several runs.
POSTINGS = 2_000_000
#: Scores that a task works out at once.
CELLS = 1 << 20


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of every term, and the number of terms per text."""
    data, offsets = spans.utf8(column)
    data = spans.LOWER[data]
    start, end, first = spans.words(data, offsets, _BETWEEN)
    size = np.diff(first)
    return np.repeat(np.arange(len(column)), size), spans.Hasher(data).spans(start, end).view(np.int64), size


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` (a 64-bit hash) and how many ``times`` the item says it.

    Repeated rows count once; different texts under one id are one item.
    """

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text, term, _ = _terms(batch.column("text"))
        yield spans.batch(item_id=batch.column("item_id").take(pa.array(text)), term=term)

    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    return spans.map_texts(rows, run, "item_id long, term long").groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times"))


class _Index:
    """Terms in sorted order, and per term the items that hold it."""

    def __init__(self, item: list[int | None], term: list[int], times: list[int]):
        self.items = sorted(set(item), key=lambda i: (i is None, i or 0))
        number = {i: n for n, i in enumerate(self.items)}
        order = np.argsort(np.array(term, np.int64), kind="stable")
        self.terms, self.first = np.unique(np.array(term, np.int64)[order], return_index=True)
        self.first = np.append(self.first, len(term))
        self.item = np.array([number[i] for i in item], np.int64)[order]
        self.times = np.array(times, np.int64)[order]


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text), and of the sorted ``terms`` those that
    it holds, by their place, with their counts."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text, term, size = _terms(batch.column("text"))
        at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
        hit = terms[at] == term
        pair, count = np.unique(text[hit] * len(terms) + at[hit], return_counts=True)
        cuts = pa.array(np.searchsorted(pair, np.arange(len(size) + 1) * len(terms)), pa.int32())
        yield spans.batch(
            doc_id=batch.column("doc_id"),
            n=size.astype(np.int64),
            terms=pa.ListArray.from_arrays(cuts, pa.array((pair % len(terms)).astype(np.int32))),
            counts=pa.ListArray.from_arrays(cuts, pa.array(count.astype(np.int32))),
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return spans.map_texts(rows, run, "doc_id long, n long, terms array<int>, counts array<int>")


class _Heaps:
    """The best documents of every item so far."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)

    def add(self, docs: list[int | None], scores: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item."""
        least = self.least
        if len(scores) > self.top:
            least = np.maximum(least, np.partition(scores, -self.top, axis=0)[-self.top])
        for row, item in zip(*np.nonzero(scores >= least), strict=True):
            # Of equal scores the smaller id is better; one without an id comes last.
            entry = (int(scores[row, item]), -docs[row] if docs[row] is not None else -(1 << 63))
            heap = self.heaps[item]
            if len(heap) < self.top:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.top:
                self.least[item] = heap[0][0]


def _best(counted: DataFrame, index: _Index, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Per task and item the best documents: ``item_id``, ``doc_id``, ``score``."""
    shared = counted.sparkSession.sparkContext.broadcast((index, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weight = shared.value
        items = len(own.items)
        heaps = _Heaps(items, top)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            size = np.array([len(t) for t in batch.column("terms")], np.int64)
            text, term = np.repeat(np.arange(len(batch)), size), batch.column("terms").flatten().to_numpy()
            count = batch.column("counts").flatten().to_numpy().astype(np.int64)
            length = batch.column("n").to_numpy()
            # Long texts in a very large corpus leave 64 bits.
            wide = length.astype(object) if 75 * int(length.max(initial=0)) * n_docs >= 1 << 63 else length
            damp = (100 - 75 + (75 * wide * n_docs) // n_terms).astype(np.int64)[text]
            value = weight[term] * ((1_000_000_000 * count) // (1000 * count + 8 * damp))
            postings = own.first[term + 1] - own.first[term]
            ends = np.cumsum(np.bincount(text, weights=postings, minlength=len(batch)).astype(np.int64))
            start = 0
            while start < len(batch):
                done = ends[start - 1] if start else 0
                stop = min(start + max(1, CELLS // items), max(start + 1, int(np.searchsorted(ends, done + CELLS, "right"))))
                low, high = np.searchsorted(text, [start, stop])
                fan = postings[low:high]
                entry = np.repeat(own.first[term[low:high]] - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())
                cell = np.repeat(text[low:high] - start, fan) * items + own.item[entry]
                gain = np.repeat(value[low:high], fan) * own.times[entry]
                # Doubles add whole numbers exactly below 2 ** 53, so both halves are added apart.
                halves = [np.bincount(cell, weights=h, minlength=(stop - start) * items).astype(np.int64) for h in (gain >> 24, gain & 0xFFFFFF)]
                heaps.add(ids[start:stop], ((halves[0] << 24) + halves[1]).reshape(-1, items))
                start = stop
        found = [(own.items[i], None if d == -(1 << 63) else -d, s) for i, heap in enumerate(heaps.heaps) for s, d in heap]
        yield spans.batch(**{c: pa.array([f[k] for f in found], pa.int64()) for k, c in enumerate(("item_id", "doc_id", "score"))})

    return counted.where("size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def _searched(docs: DataFrame, postings: DataFrame, top: int) -> DataFrame:
    rows = postings.toArrow()
    index = _Index(*(rows.column(c).to_pylist() for c in ("item_id", "term", "times")))
    counted = stored(term_counts(docs, index.terms))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(index.terms), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    return _best(counted, index, weights, n_docs, max(1, n_terms), top)


def search(docs: DataFrame, items: DataFrame, top: int = 10, postings: int = POSTINGS) -> DataFrame:
    """The ``top`` best documents of every item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents hold it, and counts less in a long
    document.  Only scores above 0 are ranked, and equal ones by rising id.
    Null and empty texts hold no terms: such items find nothing, and such
    documents are not found.  Rows that repeat a document are ranked each.
    """
    found = stored(item_terms(items))
    runs = max(1, -(-found.count() // postings))
    best = None
    for run in range(runs):
        some = found.where(F.pmod(F.xxhash64("item_id"), F.lit(runs)) == run)
        if some.take(1):
            own = _searched(docs, some, top)
            best = own if best is None else best.union(own)
    if best is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
