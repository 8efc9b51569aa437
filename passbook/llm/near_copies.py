"""Near copies: documents whose five-word shingles overlap by three quarters.

Two sets with a Jaccard similarity of at least ``T`` share a shingle among the
first quarter of either one, in whatever order all shingles are taken.  The
join uses that several times:

1. A shingle that no other set has can't be shared.  Where the first 40% of a
   set hold too many of those, it has no partner; most documents end here.
2. Each remaining set is compared with the most typical set that shares a
   prefix shingle, which ties even very large groups together with few pairs.
3. A set may still belong to another group than its own.  It is held against
   that group's sets, in blocks, where it shares a prefix shingle with a set of
   fitting size under each of several orders, all with rare shingles first.

Shingles move as packed arrays, dealt by their hash, and equal sets count once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.llm import packed, spans
from passbook.llm.storage import sent_if_few, stored, unused
from passbook.sources.tables import read_table

WORDS = 5
#: Least similarity, as a fraction.
PART, WHOLE = 3, 4
#: Seeds of the shingle orders under which a set and a group must meet.
ORDERS = (0x0, 0xA5A5A5A5A5A5A5A5, 0x3C6EF372FE94F82B)
#: Sets of a group that are compared with another set at once.
BLOCK = 200


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct shingle, sorted by both."""
    data, offsets = spans.utf8(column)
    data = spans.LOWER[data]
    start, end, first = spans.words(data, offsets)
    hashes = spans.Hasher(data).spans(start, end)
    owner = np.repeat(np.arange(len(column)), np.diff(first))
    n = max(0, len(hashes) - WORDS + 1)
    inside = owner[:n] == owner[WORDS - 1 :] if n else np.zeros(0, bool)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < WORDS))
    whole = [spans.runs(hashes[first[i] : first[i + 1]], int(first[i + 1] - first[i]))[:1] for i in short]
    owner = np.concatenate([owner[:n][inside], short])
    token = np.concatenate([spans.runs(hashes, WORDS)[inside], *whole])
    order = np.lexsort((token, owner))
    owner, token = owner[order], token[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], token[new]


#: A shingle of a set (``mark``) and its place in it.
_SAMPLE = {"token": np.uint32, "mark": np.int64}
_PLACED = {**_SAMPLE, "at": np.uint32}
#: In how many sets the shingle at a place occurs.
_SPREAD = {"mark": np.int64, "at": np.uint32, "spread": np.uint32}
_ABOUT = {**_SAMPLE, "n": np.uint32, "shared": np.uint32}
_GROUPED = {**_ABOUT, "group": np.int64, "early": np.uint8}


def _deal(token: np.ndarray, about: dict[str, np.ndarray], kinds: dict[str, type], parts: int) -> pa.RecordBatch:
    """Shingles dealt by hash; 32 further bits tell those of one part apart."""
    part = (token % np.uint64(parts)).astype(np.int64)
    return packed.deal(part, {"token": token >> np.uint64(32), **about}, kinds)


def _spread(items: dict[str, np.ndarray]) -> np.ndarray:
    """In how many different sets each shingle occurs."""
    pairs = np.stack([items["token"].astype(np.int64), items["mark"]])
    token = np.unique(pairs, axis=1)[0]
    names, count = np.unique(token, return_counts=True)
    return count[np.searchsorted(names, items["token"])]


def _count_shared(part: int, items: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Per set the number of its shingles that another set has too."""
    pairs = np.unique(np.stack([items["mark"], items["token"].astype(np.int64)])[:, _spread(items) > 1], axis=1)
    mark, shared = np.unique(pairs[0], return_counts=True)
    return spans.batch(mark=mark, shared=shared.astype(np.int64))


def _fit(n_a: np.ndarray, n_b: np.ndarray, most_a: np.ndarray, most_b: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes can be similar when they share at most ``most``: overlap >= T * union."""
    most = np.minimum(np.minimum(most_a, most_b), np.minimum(n_a, n_b))
    return WHOLE * most >= PART * (n_a + n_b - most)


def _stars(part: int, items: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Pair each set with the most typical one of each shingle: the one with the smallest share of lone shingles."""
    n, shared = items["n"].astype(np.int64), items["shared"].astype(np.int64)
    order = np.lexsort((items["mark"], (n - shared) / n, items["token"]))
    token, mark, n, shared = items["token"][order], items["mark"][order], n[order], shared[order]
    first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    centre = np.repeat(first, np.diff([*first, len(token)]))
    good = (mark != mark[centre]) & _fit(n, n[centre], shared, shared[centre])
    pairs = np.unique(np.stack([mark[good], mark[centre][good]]), axis=1)
    return spans.batch(a=pairs[0], b=pairs[1])


def _across(part: int, items: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Sets and the other groups in which a set of fitting size shares a shingle with them.

    Groups are numbered by size.  Of two groups' sets those of the lower number
    look for partners, whatever shingle they meet at, so a pair has the same key
    under every order.
    """
    order = np.lexsort((items["group"], items["token"]))
    token, mark, group, early = (items[k][order] for k in ("token", "mark", "group", "early"))
    n, shared = (items[k][order].astype(np.int64) for k in ("n", "shared"))
    cuts = [*np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])), len(token)]
    found = [np.zeros((2, 0), np.int64)]
    for start, stop in zip(cuts, cuts[1:], strict=False):
        if group[start] == group[stop - 1]:
            continue
        at = slice(start, stop)
        m, k, s, g, e = mark[at], n[at], shared[at], group[at], early[at] > 0
        above = np.searchsorted(g, g, "right")
        for i in np.flatnonzero(above < len(g)):
            up = slice(above[i], None)
            # The first shingle that two similar sets share is among the first seventh of the smaller one.
            smaller = (k[up] < k[i]) | (k[up] == k[i]) & (m[up] < m[i])
            others = np.unique(g[up][np.where(smaller, e[up], e[i]) & _fit(k[i], k[up], s[i], s[up])])
            found.append(np.stack([np.full(len(others), m[i]), others]))
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    return spans.batch(a=pairs[0], group=pairs[1])


def _overlap(x: np.ndarray, y: np.ndarray) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return WHOLE * common >= PART * (len(x) + len(y) - common)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)
            keep = [_overlap(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in both]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("mark").alias("a"), F.col("set").alias("x"))
    right = sets.select(F.col("mark").alias("b"), F.col("set").alias("y"))
    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long"))


def _similar_in_group(pairs: DataFrame, grouped: DataFrame) -> DataFrame:
    """For each set ``a`` and each block of ``group`` one similar set ``b``, where there is any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, x, block in zip(*(batch.column(c).to_pylist() for c in ("a", "x", "block")), strict=True):
                x = np.sort(np.frombuffer(x, np.uint64))
                size = np.array([len(b["set"]) // 8 for b in block])
                every = np.frombuffer(b"".join([b["set"] for b in block]), np.uint64)
                hit = x[np.minimum(np.searchsorted(x, every), len(x) - 1)] == every
                common = np.add.reduceat(hit, np.cumsum(size) - size, dtype=np.int64)
                good = np.flatnonzero(WHOLE * common >= PART * (len(x) + size - common))
                found += [(a, block[good[0]]["mark"])] if len(good) else []
            yield spans.batch(a=pa.array([f[0] for f in found], pa.int64()), b=pa.array([f[1] for f in found], pa.int64()))

    # A large group has many blocks, so both sides go by block and not by group.
    size = grouped.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    wanted = sent_if_few(stored(size.join(pairs, "group", "left_semi")))
    blocks = (
        grouped.join(wanted, "group")
        .groupBy("group", F.pmod(F.xxhash64("mark"), F.col("blocks")).alias("number"))
        .agg(F.collect_list(F.struct("mark", "set")).alias("block"))
    )
    own = grouped.select(F.col("mark").alias("a"), F.col("set").alias("x"))
    asked = pairs.join(own, "a").join(wanted, "group").select("a", "x", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("number"))
    return stored(asked.join(blocks, ["group", "number"]).select("a", "x", "block").mapInArrow(run, "a long, b long"))


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``mark`` and ``group`` (the smallest mark that links reach) of every node.

    Each round takes the smallest group among a node's neighbours and then that
    group's own group, so long chains shrink by more than half.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    groups = nodes.select("mark", F.col("mark").alias("group"))
    while True:
        near = both.join(groups, both["b"] == groups["mark"]).groupBy("a").agg(F.min("group").alias("near"))
        least = F.least("group", "near")
        step = stored(groups.join(near, groups["mark"] == near["a"], "left").select("mark", least.alias("group"), (least < F.col("group")).alias("moved")))
        if not step.where("moved").take(1):
            return step.select("mark", "group")
        top = step.select(F.col("mark").alias("group"), F.col("group").alias("top"))
        groups = stored(step.join(top, "group").select("mark", F.col("top").alias("group")))


def _by_size(groups: DataFrame) -> DataFrame:
    """``groups`` with numbers for names, which rise with the size of the group."""
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size")).orderBy("size", "group")
    numbers = stored(sizes.select("group", F.monotonically_increasing_id().alias("number")))
    return groups.join(sent_if_few(numbers), "group").select("mark", F.col("number").alias("group"))


def _rare_first(sets: DataFrame, parts: int) -> DataFrame:
    """``sets`` with ``shared`` and ``spreads``: how many of a set's shingles others
    have too, and the number of sets each occurs in."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            owner, token, size = _unpacked(batch)
            at = np.arange(len(token)) - np.repeat(np.cumsum(size) - size, size)
            yield _deal(token, {"mark": batch.column("mark").to_numpy()[owner], "at": at}, _PLACED, parts)

    def spread(part: int, items: dict[str, np.ndarray]) -> pa.RecordBatch:
        return packed.deal(items["mark"] % parts, items | {"spread": _spread(items)}, _SPREAD)

    def write(own: pa.Table, found: pa.Table) -> pa.Table:
        items = packed.unpack(found, _SPREAD)
        order = np.lexsort((items["at"], items["mark"]))
        mark, spread = items["mark"][order], items["spread"][order]
        names = own.column("mark").to_numpy()
        bounds = zip(np.searchsorted(mark, names), np.searchsorted(mark, names, "right"), strict=True)
        spreads = [spread[a:b] for a, b in bounds]
        shared = pa.array([int((s > 1).sum()) for s in spreads], pa.int64())
        packed_spreads = pa.array([s.tobytes() for s in spreads], pa.binary())
        return own.select(["mark", "n", "set"]).append_column("shared", shared).append_column("spreads", packed_spreads)

    found = packed.each_part(sets.select("mark", "set").mapInArrow(deal, packed.schema(_PLACED)), _PLACED, spread, packed.schema(_SPREAD))
    homes = sets.withColumn("home", F.pmod("mark", F.lit(parts).cast("long"))).groupBy("home")
    return homes.cogroup(found.groupBy("part")).applyInArrow(write, "mark long, n long, set binary, shared long, spreads binary")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from spans.pieces(batch, "set")


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set number and hash of every shingle, and the size of every set."""
    sets = batch.column("set").to_pylist()
    size = np.array([len(s) // 8 for s in sets])
    return np.repeat(np.arange(len(sets)), size), np.frombuffer(b"".join(sets), np.uint64), size


def _prefixes(sets: DataFrame, kinds: dict[str, type], seed: int, parts: int) -> DataFrame:
    """The first quarter of each set, dealt by shingle: rare shingles first, and in
    the order of ``seed`` among equally rare ones.  Lone shingles take their place
    in the prefix but needn't be dealt."""
    about = [k for k in kinds if k not in ("token", "early")]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            owner, token, size = _unpacked(batch)
            spread = np.frombuffer(b"".join(batch.column("spreads").to_pylist()), np.uint32)
            order = np.lexsort((spans.mix(token ^ np.uint64(seed)), spread, owner))
            place = np.arange(len(token)) - np.repeat(np.cumsum(size) - size, size)
            dealt = (place < (size - -(-PART * size // WHOLE) + 1)[owner]) & (spread[order] > 1)
            at, early = order[dealt], (place < (size - -(-2 * PART * size // (PART + WHOLE)) + 1)[owner])[dealt]
            own = {k: batch.column(k).to_numpy()[owner[at]] for k in about}
            yield _deal(token[at], own | {"early": early}, kinds, parts)

    return sets.select("set", "spreads", *about).mapInArrow(deal, packed.schema(kinds))


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id that links reach) of every row.

    Texts with fewer than five words are one shingle.  Texts without words, and
    null texts, have none and are linked with nothing.  Rows with a null id are
    linked only to rows with the same shingles.
    """
    return _with_digests(docs).drop("digest")


def _with_digests(docs: DataFrame) -> DataFrame:
    """``near_copies``, and a ``digest`` that tells texts of one id apart."""
    parts = packed.parts_of(docs)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def identify(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Shingles with their text, and each text's number of shingles and name of its set."""
        owner, token = shingles(batch.column("text"))
        cuts = np.searchsorted(owner, np.arange(len(batch) + 1))
        digests = [hashlib.blake2b(token[a:b].tobytes(), digest_size=8).digest() for a, b in zip(cuts, cuts[1:], strict=False)]
        return owner, token, np.diff(cuts), np.frombuffer(b"".join(digests), np.int64)

    def describe(batch: pa.RecordBatch):
        _, _, n, mark = identify(batch)
        yield spans.batch(doc_id=batch.column("doc_id"), digest=batch.column("digest"), n_shingles=n.astype(np.int64), mark=pa.array(mark, mask=n == 0))

    def sample(batch: pa.RecordBatch):
        owner, token, n, mark = identify(batch)
        take = np.zeros(len(n), np.int64)
        once = np.unique(mark, return_index=True)[1]
        take[once] = _sampled(n[once])
        first = np.arange(len(token)) - np.searchsorted(owner, owner) < take[owner]
        yield _deal(token[first], {"mark": mark[owner[first]]}, _SAMPLE, parts)

    every = stored(spans.map_texts(rows.withColumn("digest", F.xxhash64("text")), describe, "doc_id long, digest long, n_shingles long, mark long"))
    kinds = every.where("mark IS NOT NULL").groupBy("mark").agg(F.min("doc_id").alias("least_id"), F.max("n_shingles").alias("n"), F.count(F.lit(1)).alias("rows"))

    sampled = packed.each_part(spans.map_texts(rows, sample, packed.schema(_SAMPLE)), _SAMPLE, _count_shared, "mark long, shared long")
    chosen = stored(
        kinds.join(sampled.groupBy("mark").agg(F.sum("shared").alias("shared")), "mark")
        .where((F.col("shared") >= _least_shared(F.col("n"))) & F.col("least_id").isNotNull())
        .select(F.col("least_id").alias("doc_id"), F.col("mark").alias("wanted"))
    )

    def gather(batch: pa.RecordBatch):
        _, token, n, mark = identify(batch)
        cuts = np.concatenate([[0], np.cumsum(n)])
        at = np.flatnonzero(mark == batch.column("wanted").to_numpy())
        sets = pa.array([token[cuts[i] : cuts[i + 1]].tobytes() for i in at], pa.binary())
        yield spans.batch(mark=mark[at], n=n[at].astype(np.int64), set=sets)

    sets = stored(spans.map_texts(rows.join(sent_if_few(chosen), "doc_id"), gather, "mark long, n long, set binary").dropDuplicates(["mark"]))
    sets = stored(_rare_first(sets, parts).where(WHOLE * F.col("shared") >= PART * F.col("n")))

    stars = packed.each_part(_prefixes(sets, _ABOUT, ORDERS[0], parts), _ABOUT, _stars, "a long, b long").distinct()
    links = _similar(stars, sets)
    groups = components(sets, links)

    grouped, passed = stored(sets.join(_by_size(groups), "mark")), None
    for seed in ORDERS:
        pairs = packed.each_part(_prefixes(grouped, _GROUPED, seed, parts), _GROUPED, _across, "a long, group long").distinct()
        passed = pairs if passed is None else passed.join(pairs, ["a", "group"])
    more = _similar_in_group(stored(passed), grouped)
    if more.take(1):
        groups = components(sets, links.union(more))

    # Only sets that several rows or links share have to be looked up, so these joins mostly
    # go to every task, and a large group isn't gathered in one.
    least = stored(groups.join(kinds, "mark").groupBy("group").agg(F.min("least_id").alias("component")))
    linked = groups.join(sent_if_few(least), "group").select("mark", "component")
    shared = kinds.join(linked, "mark", "left").select("mark", "rows", "least_id", F.coalesce("component", "least_id").alias("component_id"))
    of_kind = stored(shared.where("rows > 1 OR component_id <> least_id").select("mark", "component_id"))
    own = F.coalesce("component_id", "doc_id").alias("component_id")
    return every.join(sent_if_few(of_kind), "mark", "left").select("doc_id", "digest", "n_shingles", own)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest id.

    Texts without words and rows without an id all stay, and so do rows that
    repeat the id and text of one that stays."""
    key = unused(docs, "copy_id", "copy_digest")
    copies = _with_digests(docs).where("component_id IS NOT NULL AND doc_id <> component_id")
    found = copies.select(F.col("doc_id").alias(key[0]), F.col("digest").alias(key[1])).distinct()
    rows = docs.withColumns({key[0]: F.col("doc_id").cast("long"), key[1]: F.xxhash64(F.col("text").cast("string"))})
    return rows.join(sent_if_few(stored(found)), key, "left_anti").select(docs.columns)


def _sampled(n: np.ndarray) -> np.ndarray:
    """How many first shingles step 1 looks at."""
    return np.minimum(n, 2 * n // 5 + 3)


def _least_shared(n: Column) -> Column:
    """Of those, how many a set with a partner shares: all but a quarter of its size."""
    return F.least(n, F.floor(2 * n / 5) + 3) - F.floor((WHOLE - PART) * n / WHOLE)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(read_table(spark, base_dir, "documents"))
