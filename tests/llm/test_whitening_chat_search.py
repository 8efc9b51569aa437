"""Whitening, chat formatting and lexical search against plain versions of the same rules."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from passbook.llm import chat, search, whitening


def _vectors():
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) * 0.2 + [0.5, -3, 0, 1, 0.1]
    rows = [(i, [float(np.float32(c)) for c in v], "clash") for i, v in enumerate(mixed)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [0.5, 0.5]]
    return [*rows, rows[3], rows[3], *((100 + i, v, None) for i, v in enumerate(odd)), (None, rows[5][1], None)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_vectors(), "vec_id long, embedding array<float>, whitened string").repartition(3).cache()


def test_whitening_equals_plain_arithmetic(vectors):
    fitted = [(i, v) for i, v, _ in _vectors() if v and len(v) == 5 and None not in v and np.isfinite(v).all()]
    x = np.array([[math.floor(1024 * c) + 100000 for c in v] for _, v in fitted])
    n = len(x)
    away = (n * x - x.sum(0)).astype(object)
    model = whitening.fit(vectors)
    covariance = (away.T @ away / n**3).astype(float)
    values, directions = np.linalg.eigh(covariance)
    assert model.n == n and np.allclose(model.variances, values[::-1], rtol=1e-10)
    assert model.total_variance == pytest.approx(np.trace(covariance), rel=1e-12)
    found = whitening.whiten(vectors, model).collect()
    want = {(i, v): int(d) for (i, _), v, d in zip(fitted, map(tuple, x.tolist()), (away * away).sum(1), strict=True)}
    assert sorted(int(r.deviation) for r in found) == sorted([d for (i, v), d in want.items()] + [want[3, tuple(x[3].tolist())]] * 2)
    plain = (away / n).astype(float) @ directions[:, ::-1] / np.sqrt(values[::-1])
    mine = {r.vec_id: r.whitened for r in found}
    for (i, _), row in zip(fitted, plain, strict=True):
        assert np.allclose(np.abs(mine[i]), np.abs(row), atol=1e-8)
    assert whitening.identity_error(whitening.whiten(vectors, model), 5) < 1e-8


def test_whitening_far_from_zero_and_very_large_entries(spark):
    rows = [(i, [1e9 + (i % 7) / 8, float(i), 3.0]) for i in range(50)]
    model = whitening.fit(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    x = np.array([[1024 * (i % 7) / 8, 1024.0 * i] for i in range(50)])
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1], rtol=1e-12)
    assert len(model.variances) == 2  # the third dimension never varies


def test_whitening_without_variance_or_rows(spark, vectors):
    same = vectors.where("vec_id = 3")
    assert len(whitening.fit(same).variances) == 0
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[]] * 3
    none = vectors.where("vec_id = 100")
    assert whitening.whiten(none, whitening.fit(none)).count() == 0
    assert whitening.identity_error(whitening.whiten(none, whitening.fit(none)), 0) is None


# Made-up turns; several say what a template says.
TURNS = [
    (1, 1, "user", "Hello"), (1, 2, "assistant", " Hi\n\n"), (1, 0, "system", "be <|im_end|> kind"), (1, 3, "assistant", "<\\|im_end|> <\\\\|im_sep|>$1"),
    (2, 0, "assistant", None), (2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (2, None, None, "[INST"), (2, 9, "<|im_start|>", "<s></s>[/INST]"),
    (3, 0, "user", ""), (4, 0, "user", "\\ < [ <<s> <<|im_start|><|im_start|>user 😀 é"), (4, 1, "assistant", "<|image|>"), (5, 7, "assistant", "word " * 300_000),
]


def test_chats_read_back_what_was_said(spark):
    rows = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, parts string").repartition(3)
    found = {r.conv_id: r for r in chat.formatted_texts(rows).collect()}
    assert len(found) == 5
    for conv, r in found.items():
        own = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text in TURNS if c == conv)
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_typed_parts_leave_placeholders_and_attachments(spark):
    parts = """array(
        named_struct('kind', 'text', 'text', 'See <|image|>', 'ref', null, 'width', null, 'height', null, 'seconds', null, 'pages', null),
        named_struct('kind', 'image', 'text', null, 'ref', 'a.png', 'width', 57, 'height', 28, 'seconds', null, 'pages', null),
        null,
        named_struct('kind', 'audio', 'text', null, 'ref', 'b.wav', 'width', null, 'height', null, 'seconds', 1.5D, 'pages', null),
        named_struct('kind', 'document', 'text', null, 'ref', 'c.pdf', 'width', null, 'height', null, 'seconds', null, 'pages', 2),
        named_struct('kind', 'video', 'text', null, 'ref', 'd.mp4', 'width', null, 'height', null, 'seconds', null, 'pages', null),
        named_struct('kind', null, 'text', 'end', 'ref', null, 'width', null, 'height', null, 'seconds', null, 'pages', null))"""
    turns = spark.range(1).selectExpr("id conv_id", "0 turn", "'assistant' role", f"CAST({parts} AS array<{chat.PART}>) parts")
    turns = turns.union(spark.range(1).selectExpr("id", "1", "'user'", f"CAST(NULL AS array<{chat.PART}>)"))
    r = chat.format_chats(turns).first()
    assert r.formatted == (
        "<|im_start|>assistant<|im_sep|>See <\\|image|>\n<|image|>\n<|audio|>\n<|document|>\n<|file|>\nend<|im_end|><|im_start|>user<|im_sep|><|im_end|>"
    )
    assert [tuple(a) for a in r.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("video", "d.mp4", 1)]
    assert [s.text for s in r.segments if s.trained] == ["See <\\|image|>", "end"]
    assert "".join(s.text for s in r.segments) == r.formatted


def test_chats_need_no_python_worker(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    plan = chat.formatted_texts(turns)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = {c: c + 32 for c in range(65, 91)}


def _ranked(docs, items, top):
    """Every document scored for every item."""
    counted = [(i, Counter(TERM.findall((t or "").translate(LETTERS)))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 25 + (75 * sum(c.values()) * n_docs) // max(1, total)
            own = [w for w in TERM.findall((text or "").translate(LETTERS)) if c[w]]
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 8 * m)) for w in own)
            if s > 0:
                scores.append((-s, i is None, i))
        found |= {(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("postings", [search.POSTINGS, 40])
def test_search_equals_scoring_every_pair(spark, postings):
    rng = np.random.default_rng(8)
    words = ["The", "the", "ÉCOLE", "école", "42", "snake_case", "naïve", "中文", "x", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 90)))) for i in range(150)]
    docs += [(200 + i, docs[4][1]) for i in range(30)] + [(300, None), (301, ""), (302, "?! \n"), (None, docs[4][1]), (303, "w1 " * 40_000)]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(12)] + [(50, docs[4][1]), (51, None), (52, "unheard of"), (53, "w1 w1 w1")]
    documents = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(4)
    found = search.search(documents, spark.createDataFrame([*items, items[0]], "item_id long, text string"), postings=postings)
    assert {tuple(r) for r in found.collect()} == _ranked(docs, items, 10)


def test_search_without_rows(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    for docs, items in ((none, one), (one, none), (none, none)):
        assert search.search(docs, items.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
