"""Removing passages that repeat anywhere in a corpus, to the byte.

A string of ``LENGTH`` bytes goes when the same string starts earlier.  The
corpus is handled by prefix-free parsing: rolling hashes set triggers, and the
strings that hang on one trigger form a phrase.  Equal phrases are found by
name (the dictionary) and ordered by where they stand (the parse), so of each
phrase the first place in corpus order stays.  Only suffixes of different
phrases with the same trigger can still be equal; those few are sorted out
string by string, in the same corpus order.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passbook.llm import packed, spans
from passbook.llm.storage import stored, unused
from passbook.sources.tables import read_table

LENGTH = 100
#: Bytes of a rolling hash.  Shorter ones repeat by chance, longer ones set more triggers.
GRAM = 24
#: A string holds its trigger and at least this much on one side of it.
BESIDE = (LENGTH - GRAM) // 2

#: A place is a text (its id, and a hash that tells texts with one id apart) and a start in it.
_PLACE = {"doc": np.int64, "tie": np.uint32, "start": np.uint32}
#: ``left`` and ``right`` tell what stands beside the trigger, over ``BESIDE`` bytes.
_PHRASE = {"trigger": np.uint32, "left": np.uint16, "right": np.uint16, "name": np.uint64, **_PLACE, "count": np.uint32}
_STRING = {"name": np.uint64, **_PLACE}
#: ``count`` strings from ``start`` on; ``open`` where they are still to be compared one by one.
_RANGE = {**_PLACE, "count": np.uint32, "open": np.uint8}


def _triggers(hasher: spans.Hasher, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every string that lies in one text, and the place of its trigger:
    the leftmost of its rolling hashes with the smallest upper half."""
    size = np.diff(offsets)
    long = np.flatnonzero(size >= LENGTH)
    n = size[long] - LENGTH + 1
    if not len(long):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = _expand(offsets[long], n)
    width = LENGTH - GRAM + 1
    keys = hasher.windows(GRAM)
    keys &= np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(len(keys), dtype=np.uint64)
    room = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    room[: len(keys)] = keys
    block = room.reshape(-1, width)
    before = np.minimum.accumulate(block, axis=1).ravel()
    after = np.minimum.accumulate(block[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[starts], before[starts + width - 1])
    return starts, (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _ids(column: pa.Array) -> np.ndarray:
    """Document ids; texts without one come last."""
    return column.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


_PRIME = 2147483647


def _home(low: np.ndarray | Column, parts: int) -> np.ndarray | Column:
    """The part that holds a document's text, from its id modulo ``_PRIME``; for arrays and columns alike."""
    return (low * low + 1103515245 * low) % _PRIME % parts


def _expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count[i]`` numbers from ``start[i]`` on, for every i."""
    count = count.astype(np.int64)
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _first(columns: list[np.ndarray], items: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Items sorted by ``columns`` and place, and which of them are the first with
    their values.  A row that repeats an id and its text is no other place."""
    order = np.lexsort((items["start"], items["tie"], items["doc"], *columns))

    def changes(values: list[np.ndarray]) -> np.ndarray:
        new = np.zeros(len(order), bool)
        new[:1] = True
        for v in values:
            new[1:] |= v[order][1:] != v[order][:-1]
        return new

    new = changes(columns)
    other = new | changes([items[k] for k in _PLACE])
    return order[other], new[other]


def _ranges(items: dict[str, np.ndarray], at: np.ndarray, is_open: np.ndarray, parts: int) -> pa.RecordBatch:
    out = {k: items[k][at] for k in _PLACE} | {"count": items["count"][at], "open": is_open}
    return packed.deal(_home(out["doc"] % _PRIME, parts), out, _RANGE)


def _phrases(rows: DataFrame, parts: int) -> DataFrame:
    """Every phrase of the corpus, dealt by trigger.  Of equal phrases in one run of
    texts only the first is dealt that way; the others are known to repeat."""

    def run(batch: pa.RecordBatch):
        data, offsets = spans.utf8(batch.column("text"))
        hasher = spans.Hasher(data)
        starts, trigger = _triggers(hasher, offsets)
        new = np.ones(len(starts), bool)
        new[1:] = (trigger[1:] != trigger[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(new)
        count = np.diff([*first, len(starts)])
        start, trigger = starts[first], trigger[first]
        text = np.searchsorted(offsets, start, "right") - 1
        items = {
            "trigger": hasher.spans(trigger, trigger + GRAM) & np.uint64(0xFFFFFFFF),
            "left": hasher.spans(np.maximum(trigger - BESIDE, offsets[text]), trigger) & np.uint64(0xFFFF),
            "right": hasher.spans(trigger + GRAM, np.minimum(trigger + GRAM + BESIDE, offsets[text + 1])) & np.uint64(0xFFFF),
            "name": hasher.spans(start, start + count + LENGTH - 1),
            "doc": _ids(batch.column("doc_id"))[text],
            "tie": batch.column("tie").to_numpy()[text],
            "start": start - offsets[text],
            "count": count,
        }
        order, new = _first([items["name"]], items)
        items = {k: v[order] for k, v in items.items()}
        part = np.where(new, items["trigger"] % parts, parts + _home(items["doc"] % _PRIME, parts)).astype(np.int64)
        yield packed.deal(part, items, _PHRASE)

    return spans.map_texts(rows, run, packed.schema(_PHRASE))


def _keys(doc: np.ndarray, tie: np.ndarray) -> np.ndarray:
    return spans.mix(doc.astype(np.uint64)) ^ tie.astype(np.uint64)


class _Ranges:
    """The ranges of one part, by text."""

    def __init__(self, rows: pa.Table):
        items = packed.unpack(rows, _RANGE)
        keys = _keys(items["doc"], items["tie"])
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], {k: v[order] for k, v in items.items()}

    def of(self, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of each text's ranges.  The last three columns are its id, tie and home."""
        own = _keys(_ids(texts.column(-3)), texts.column(-2).to_numpy())
        return np.searchsorted(self.keys, own), np.searchsorted(self.keys, own, "right")


def _compare(parts: int) -> object:
    def run(part: int, items: dict[str, np.ndarray]) -> pa.RecordBatch:
        """Which phrases repeat, and which share a trigger with a different phrase."""
        if part >= parts:
            return _ranges(items, np.arange(len(items["doc"])), np.zeros(len(items["doc"])), parts)
        order, new = _first([items["name"], items["trigger"]], items)
        # Different phrases can share a string only where they agree on one side of the trigger.
        trigger, several = items["trigger"][order][new].astype(np.int64), np.zeros(len(order), bool)
        for side in ("left", "right"):
            _, code, names = np.unique(trigger << 16 | items[side][order][new], return_inverse=True, return_counts=True)
            several[new] |= names[code] > 1
        wanted = ~new | several
        return _ranges(items, order[wanted], several[wanted], parts)

    return run


def _strings(parts: int) -> object:
    def run(texts: pa.Table, rows: pa.Table) -> pa.Table:
        """The single strings of all open ranges, dealt by name."""
        ranges = _Ranges(rows.filter(pa.array([1 in bytes(o) for o in rows.column("open").to_pylist()], pa.bool_())))
        found = [packed.deal(np.zeros(0, np.int64), dict.fromkeys(_STRING, np.zeros(0)), _STRING)]
        for whole in texts.combine_chunks().to_batches():
            for batch in spans.pieces(whole):
                low, high = ranges.of(batch)
                at, text = _expand(low, high - low), np.repeat(np.arange(len(batch)), high - low)
                is_open = ranges.items["open"][at] > 0
                at, text = at[is_open], text[is_open]
                if not len(at):
                    continue
                own = {k: v[at] for k, v in ranges.items.items()}
                data, offsets = spans.utf8(batch.column("text"))
                begin = _expand(own["start"] + offsets[text], own["count"])
                items = {k: np.repeat(own[k], own["count"]) for k in ("doc", "tie")}
                items["start"] = _expand(own["start"].astype(np.int64), own["count"])
                items["name"] = spans.Hasher(data).spans(begin, begin + LENGTH)
                found.append(packed.deal((items["name"] % np.uint64(parts)).astype(np.int64), items, _STRING))
        return pa.Table.from_batches(found)

    return run


def _again(parts: int) -> object:
    def run(part: int, items: dict[str, np.ndarray]) -> pa.RecordBatch:
        """The strings that start earlier elsewhere."""
        order, new = _first([items["name"]], items)
        again = order[~new]
        return _ranges(items | {"count": np.ones(len(items["doc"]), np.uint32)}, again, np.zeros(len(again)), parts)

    return run


def _cut(texts: pa.Table, ranges: _Ranges):
    """Runs of texts, each with the bytes that stay, the number removed, and the number of removed stretches."""
    for whole in texts.combine_chunks().to_batches():
        for batch in spans.pieces(whole):
            data, offsets = spans.utf8(batch.column("text"))
            kept, removed, stretches = [], [], []
            for i, (low, high) in enumerate(zip(*ranges.of(batch), strict=True)):
                own = data[offsets[i] : offsets[i + 1]]
                gone = np.zeros(len(own) + 1, np.int32)
                start, count = ranges.items["start"][low:high], ranges.items["count"][low:high]
                closed = ranges.items["open"][low:high] == 0
                np.add.at(gone, start[closed], 1)
                np.add.at(gone, (start + count)[closed] + (LENGTH - 1), -1)
                inside = np.cumsum(gone) > 0
                kept.append(own[~inside[:-1]].tobytes())
                removed.append(int(inside.sum()))
                stretches.append(int((inside[1:] > inside[:-1]).sum() + inside[0]))
            yield batch, kept, removed, stretches


def _without_repeats(docs: DataFrame, finish: object, schema: str | StructType) -> DataFrame:
    """``finish`` applied to every run of texts and what is left of them."""
    parts = packed.parts_of(docs)
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    tie = F.coalesce(F.xxhash64("text"), F.lit(0)).bitwiseAND(F.lit(0xFFFFFFFF))
    own_id, own_tie, home = unused(docs, "own_id", "own_tie", "home")
    rows = docs.select("*", F.col("doc_id").cast("long").alias(own_id), tie.alias(own_tie), _home(F.pmod(number, F.lit(_PRIME)), parts).alias(home))
    phrases = _phrases(rows.select(F.col(own_id).alias("doc_id"), "text", F.col(own_tie).alias("tie")), parts)
    known = stored(packed.each_part(phrases, _PHRASE, _compare(parts), packed.schema(_RANGE)))
    texts = rows.groupBy(home)
    strings = texts.cogroup(known.groupBy("part")).applyInArrow(_strings(parts), packed.schema(_STRING))
    every = known.union(packed.each_part(strings, _STRING, _again(parts), packed.schema(_RANGE)))

    def run(texts: pa.Table, ranges: pa.Table) -> pa.Table:
        own = _Ranges(ranges)
        return pa.Table.from_batches([finish(*cut) for cut in _cut(texts, own)] or [finish(texts.to_batches()[0].slice(0, 0), [], [], [])])

    return texts.cogroup(every.groupBy("part")).applyInArrow(run, schema)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, the digest of the bytes that stay.

    Earlier means in a smaller id, or before it in the same text; texts without
    an id come last.  Null text counts as empty, and rows that repeat an id and
    its text count as one text.
    """

    def finish(batch: pa.RecordBatch, kept: list[bytes], removed: list[int], stretches: list[int]) -> pa.RecordBatch:
        return spans.batch(
            doc_id=batch.column(-3),
            n_bytes=pa.array([len(k) + n for k, n in zip(kept, removed, strict=True)], pa.int64()),
            n_removed=pa.array(removed, pa.int64()),
            n_spans=pa.array(stretches, pa.int64()),
            kept_sha256=pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
        )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _without_repeats(docs.select("doc_id", F.col("text").cast("string")), finish, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with what stays of each ``text``; characters that a cut splits go too.

    Every row stays, null and empty texts as they are; of rows that repeat an id
    and its text each keeps the same."""
    names = docs.columns

    def finish(batch: pa.RecordBatch, kept: list[bytes], removed: list[int], stretches: list[int]) -> pa.RecordBatch:
        texts = [k.decode("utf-8", "ignore") if n else None for k, n in zip(kept, removed, strict=True)]
        left = pc.coalesce(pa.array(texts, pa.string()), batch.column("text").cast(pa.string()))
        return spans.batch(**{c: left if c == "text" else batch.column(c) for c in names})

    return _without_repeats(docs, finish, docs.schema)


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and what is left."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
