"""Byte-pair encoding and decoding for vocabularies that mark word ends.

Words are short, so their parts are held in one contiguous array: the part
boundaries, and beside each the rank of the merge with its neighbour.  The
smallest rank is found by a scan, its boundary deleted, and only the two ranks
next to it are worked out again.  Scans would take too long where thousands of
letters stand together, so such words keep their ranks in a heap.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.llm import spans
from passbook.llm.vocabulary import byte_letters, vocabulary_path
from passbook.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_NEVER = 1 << 60
#: Words of more bytes than this take the heap.
SHORT = 400
#: Units that a task remembers before it starts afresh; this costs time only.
LIMIT = 600_000


class WordBpe:
    """A vocabulary file of merges over byte letters with a word-end suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model = stated["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {(a, b): i for i, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"])}
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, tuple[bytes, str]] = {}

    def merge(self, word: str) -> list[str]:
        """The parts of one word, given as byte letters."""
        if len(word) > SHORT:
            return self._merge_long(word)
        parts = [*word[:-1], word[-1] + self.end]
        text = word + self.end
        bounds = [*range(len(word)), len(text)]
        rank = [self.ranks.get(pair, _NEVER) for pair in zip(parts, parts[1:], strict=False)]
        while rank and (least := min(rank)) < _NEVER:
            i = rank.index(least)
            del bounds[i + 1], rank[i]
            for j in (i - 1, i):
                if 0 <= j < len(rank):
                    a, b, c = bounds[j : j + 3]
                    rank[j] = self.ranks.get((text[a:b], text[b:c]), _NEVER)
        return [text[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def _merge_long(self, word: str) -> list[str]:
        text, n = word + self.end, len(word)
        #: Where the part that starts here ends, and where the part before it starts; 0 for parts that are gone.
        ends, before = [*range(1, n), len(text)], [*range(-1, n - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(start: int) -> None:
            middle = ends[start]
            if middle < n and (rank := self.ranks.get((text[start:middle], text[middle : ends[middle]]))) is not None:
                heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(n - 1):
            offer(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[start], ends[middle] = end, 0
            if end < n:
                before[end] = start
                offer(start)
            if start:
                offer(before[start])
        parts, start = [], 0
        while start < n:
            parts.append(text[start : ends[start]])
            start = ends[start]
        return parts

    def _unit(self, unit: str) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit integers, and their tokens, of text without spaces."""
        letters = byte_letters()
        ids = [
            self.ids[part]
            for word in _WORD.findall(unit)
            for part in self.merge("".join([letters[b] for b in word.encode()]))
            if part in self.ids
        ]
        return np.array(ids, "<u4").tobytes(), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """Every token followed by a space."""
        return "".join([self.tokens[i] + " " for i in ids])

    def encode(self, text: str) -> tuple[bytes, str]:
        """All ids of a text, and the text they decode to (tokens joined by spaces)."""
        found: list[tuple[bytes, str]] = []
        for section in self.cut.split(text) if self.cut and self.cut.search(text) else [text]:
            if section in self.special:
                ids = [self.special[section]]
                found.append((np.array(ids, "<u4").tobytes(), self.decode(ids)))
                continue
            # Each capital sigma becomes the inner small form, wherever it stands in a word.
            plain = unicodedata.normalize("NFC", section).replace("Σ", "σ").lower()
            for unit in plain.split(" "):
                known = self.known.get(unit)
                if known is None:
                    if len(self.known) > LIMIT:
                        self.known = {}
                    known = self.known[unit] = self._unit(unit)
                found.append(known)
        return b"".join([f[0] for f in found]), "".join([f[1] for f in found])[:-1]


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and the SHA-256 of the ids and of the decoded text of every row.

    Null text counts as empty: no tokens, and the digests of nothing.
    """
    state: dict[str, WordBpe] = {}

    def run(batch: pa.RecordBatch):
        if not state:
            state["bpe"] = WordBpe(path)
        done = [state["bpe"].encode(t or "") for t in batch.column("text").to_pylist()]
        yield spans.batch(
            doc_id=batch.column("doc_id"),
            n_tokens=pa.array([len(ids) // 4 for ids, _ in done], pa.int64()),
            ids_sha256=pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in done], pa.string()),
            decoded_sha256=pa.array([hashlib.sha256(text.encode()).hexdigest() for _, text in done], pa.string()),
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return spans.map_texts(rows, run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded with the word vocabulary."""
    return encode_texts(read_table(spark, base_dir, "documents"), vocabulary or vocabulary_path(VOCABULARY))
