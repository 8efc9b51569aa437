"""Text operations against plain versions of the same rules, on small rows that hold odd cases."""

import hashlib
import math
import random
import re
import textwrap
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from passbook.llm import block_names, html_text, licenses, near_copies, packing, quality, repeated_passages, toxicity, word_bpe
from passbook.llm.token_counts import VOCABULARY, count_tokens
from passbook.llm.vocabulary import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, kept string, group string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows():
    """Made-up prose with copies, near copies, shared passages, nulls and repeated rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(900)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    base, passage = prose(160), prose(40)
    texts = [base, base, passage, prose(3), "", None, " \n\t ", "x" * 5000, "ab " * 900, prose(9000), "A b C d E", "a B c D e"]
    for edits in (1, 2, 3, 3, 4, 4, 5, 6, 8):
        words = base.split(" ")
        for at in rng.sample(range(len(words)), edits):
            words[at] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [f"{prose(30)}\n{passage}  {prose(rng.randint(5, 60))}" for _ in range(12)] + [prose(70) + " 中文 😀" for _ in range(5)]
    rows = [(i * 7 % 101, t, "en" if i % 3 else None, "s1", "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, (None, "without an id", None, None, None, None), rows[0], rows[9]]


ROWS = _rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda c: F.pmod(F.xxhash64(c), F.lit(3))])
def test_exact_copies_with_good_and_colliding_fingerprints(docs, fingerprint):
    found = block_names.exact_duplicates(docs, block_bytes=512, fingerprint=fingerprint).collect()
    groups = {}
    for i, text, *_ in ROWS:
        groups.setdefault(text or "", []).append(i)
    assert len(found) == len(ROWS)
    digests = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = digests[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert Counter(r.text_sha256 for r in found if r.kept) == dict.fromkeys(digests, 1)
    left = block_names.one_of_each(docs).collect()
    assert sorted(r.text or "" for r in left) == sorted(groups)


def test_near_copies_equal_all_pairs(docs):
    sets = {}
    for i, text, *_ in ROWS:
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_copies.near_copies(docs).collect()
    assert len(found) == len(ROWS)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in found)
    assert len({g for g in group.values()}) < len(group) - 5


def test_short_texts_that_differ_by_a_word_are_near_copies(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(8)) for i in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t.split(" ", 1)[1] if i % 2 else t.rsplit(" ", 1)[0]) for i, t in enumerate(texts)]
    found = _by_id(near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(found[100 + i].component_id == i for i in range(20))


def test_another_text_under_the_id_of_a_near_copy_stays(spark):
    text, other = " ".join(f"a{j}" for j in range(60)), " ".join(f"b{j}" for j in range(60))
    rows = [(1, text), (2, text + " more"), (2, other), (3, None), (None, "without an id")]
    left = near_copies.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} == {rows[0], *rows[2:]}


def test_two_groups_meet_under_one_key_at_every_shingle():
    # Sets 1 and 2 are of group 10, sets 3 and 4 of group 20; 1 and 3 meet at both shingles.
    def meet(*marks):
        rows = {"token": [7] * 3, "mark": marks, "n": [40] * 3, "shared": [40] * 3, "group": [10 if m < 3 else 20 for m in marks], "early": [1] * 3}
        found = near_copies._across(0, {k: np.array(v) for k, v in rows.items()})
        return set(zip(*(found.column(c).to_pylist() for c in ("a", "group")), strict=True))

    assert (1, 20) in meet(1, 2, 3) & meet(1, 3, 4)


def test_a_set_meets_every_block_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 3)
    # Group 5 holds twenty sets that are far apart, group 6 one; each searching set is a copy of one of them but for a shingle.
    sets = {m: np.arange(100 * m, 100 * m + 20, dtype=np.uint64) for m in range(21)}
    searching = {100 + m: np.append(s[1:], np.uint64(9000 + m)) for m, s in sets.items()}
    rows = [(m, 5 if m < 20 else 6, s.tobytes()) for m, s in sets.items()] + [(m, m, s.tobytes()) for m, s in searching.items()]
    grouped = spark.createDataFrame(rows, "mark long, group long, set binary")
    pairs = spark.createDataFrame([(m, g) for m in searching for g in (5, 6)], "a long, group long")
    found = near_copies._similar_in_group(pairs, grouped).collect()
    assert sorted(map(tuple, found)) == [(m, m - 100) for m in searching]


def test_repeated_passages_to_the_byte(docs):
    seen, want = set(), {}
    for i, text in sorted({(i if i is not None else 1 << 40, t or "") for i, t, *_ in ROWS}):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        stretches = len([s for s in bytes(gone).split(b"\0") if s])
        want[i] = (len(data), sum(gone), stretches, hashlib.sha256(kept).hexdigest())
    found = repeated_passages.repeated_passages(docs).collect()
    assert len(found) == len(ROWS)
    assert all(tuple(r)[1:] == want[r.doc_id if r.doc_id is not None else 1 << 40] for r in found)
    left = repeated_passages.without_repeats(docs)
    assert left.columns == docs.columns and left.count() == len(ROWS)


def test_quality_counts_and_verdicts(docs):
    found = _by_id(quality.judge(docs))
    for i, text, *_ in ROWS:
        words = WORD.findall(text or "")
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {j + k for j in range(len(words) - 2) if triples[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        r = found[i]
        assert tuple(r)[1:6] == want
        assert r.base_failed == (len(words) < 50 or len(again) * 2 > len(words))
        assert r.kept == (not r.base_failed)
    assert quality.good_documents(docs).columns == docs.columns


def test_symbols_are_rejected_and_prose_is_kept(spark):
    prose = "plain words of a text that nobody would ever want to lose " * 1
    rows = [(i, " ".join(f"{w}{i}{j}" for j in range(8) for w in prose.split()), "en", "s") for i in range(20)]
    rows.append((99, " ".join(f"### w{j} $$$" for j in range(60)), "en", "s"))
    found = _by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [i for i, r in found.items() if not r.kept] == [99]


ODD_TEXTS = [
    "", "  a  b", "İstanbul ΟΔΥΣΣΕΥΣ Σ", "don't we'LL 'S <|endoftext|>x<|startoftext|> y", "a\x1cb\x85c d e", "１２ ²½ Ⅷ", "é ́x",
    "😀👍🏽 ﬁ", "\x00\x01 a", "a \n b\n\nc  d\te ", " ", "　x　　 y", "it''s 's's", "a  <|endoftext|>  b", "\n \t\n x\n\n",
]


def test_word_vocabulary_equals_the_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = vocabulary_path(word_bpe.VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, *(r[1] or "" for r in ROWS)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _by_id(word_bpe.encode_texts(df, path))
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        assert tuple(found[i])[1:] == want, text[:40]


def test_token_counts_and_packing_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = vocabulary_path(VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, *(r[1] for r in ROWS)]
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _by_id(count_tokens(df, path))
    assert all(tuple(found[i])[1:] == (len((t or "").encode()), len(ids[i]), len(ids[i]) > 512) for i, t in enumerate(texts))

    rows = packing.pack(packing.pieces(df, path), group=30).collect()
    for i, own in enumerate(ids):
        whole, at = [*own, 2], 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece):
            part = np.array(whole[at : at + r.length], "<u4")
            assert (r.start, r.ids_crc32, r.length == 1024 or r.piece == 0) == (at, zlib.crc32(part), True)
            at += r.length
        assert at == len(whole)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024


def test_packing_fills_sequences():
    lengths = np.sort(np.random.default_rng(3).integers(1, 1025, 20_000))[::-1]
    row, _ = packing.place(lengths, 1024)
    assert row.max() + 1 <= 1.01 * lengths.sum() / 1024


def test_page_text_follows_the_host_s_container(spark):
    page = """<html><body class="p-{n}"><div class="site-header">Site</div><ul class=menu><li>A<li>B</ul>
      <div class="post post-{n}"><h2>Title &amp; more</h2><p>One <b>two</b>,<br>three {n}.<p>Four.</div>
      <div class="comments"><p>A reader's comment that is longer than all of the article itself</div><footer>f</footer>"""
    rows = [(i, "https://a.example/x", page.format(n=i)) for i in range(5)]
    rows += [(7, None, None), (8, "x", ""), (9, "https://b.example", "no markup < at all"), (10, "https://b.example", "<script>x</script>")]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title & more\n\nOne two, three 3.\n\nFour."
    assert (found[7], found[8], found[9], found[10]) == ("", "", "no markup < at all", "")


def test_page_text_keeps_all_parts_of_an_article(spark):
    long, short = "The first part of it. " * 7, "The second part. " * 4
    parts = f"<div class=lead><p>{long}</div><div class=more><p>{short}</div>"
    deep = f"<div><div><div class=lead><p>{long}</div></div><div class=more><p>{short}</div></div>"
    bodies = [f"<div>{parts}</div>", f"<nav>Menu</nav><article>{deep}</article>", f"<div>Phone</div><main>{parts}</main>", f"{long}<div>{short}</div>"]
    rows = [(i, f"https://{i % 4}.example/", bodies[i % 4]) for i in range(8)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {f"{long.strip()}\n\n{short.strip()}"}


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'><p>{}</p><div class=sidebar>Aside</div></div>",
        "<div class='page-with-sidebar'><p>{}</p></div><div class='widget'>Aside</div>",
        "<div class='sidebar-layout'><nav>Menu</nav><article><p>{}</p></article><div class=ad>Buy</div></div><p></p>",
        "<div class=widgets><div class='banner-page'><main><p>{}</p></main></div></div>",
        "<form action=x><div class=menu>Menu</div><div><p>{}</p></div></form>",
        "<div><p>{}</p></div><div class=comments><article class=comment-body>A made-up comment that is longer than the text above it</article></div>",
        "<article><p>{}</p></article><div class=related><article>Another article, whose teaser is longer than the text</article></div>",
        "<div><p>{}<span class=ad>Buy<div class=ad>now</div></span></div>",
    ],
)
def test_page_text_tells_layout_from_surroundings(page):
    text = "All that this page has to say."
    assert [line for _, line in html_text.blocks(page.format(text))] == [text]


def test_licences_are_found_and_inherited(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c/code.py", "nothing here"),
        (3, "a/b/own.py", "Some text. Licensed under the Apache License, Version 2.0. More text."),
        (4, "a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (5, "other/x", "a licence to say anything at all about words"),
        (6, None, None),
        (6, None, None),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    got = sorted((r.doc_id, r.license, r.folder) for r in found if r.license)
    assert got == [(1, "MIT", None), (2, "GPL-3.0", "/a/b"), (3, "Apache-2.0", None), (4, "GPL-3.0", None)]
    assert len(found) == len(rows)


def test_standard_headers_and_licence_texts_are_found(spark):
    def commented(text):
        return "# Copyright (c) 2020 A. Writer\n#\n" + "\n".join(f"# {line}" for line in textwrap.wrap(text, 60)) + "\n\nimport os\nprint(os.name)\n"

    rows = [(i, f"{i}/code.py", commented(body)) for i, (_, body) in enumerate(licenses.BODIES)]
    rows += [(100 + i, f"x{i}/LICENSE", "Copyright (c) 2020 A. Writer\n\n" + textwrap.fill(body, 70)) for i, (_, body) in enumerate(licenses.BODIES)]
    rows += [(200 + i, f"x{i}/src/code.py", "print(1)") for i in range(len(licenses.BODIES))]
    rows.append((300, "y/a.txt", "With permission to use the hall, the redistribution of seats began."))
    found = _by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")))
    want = [name for name, _ in licenses.BODIES]
    for first in (0, 100, 200):
        assert [found[first + i].license for i in range(len(want))] == want
    assert found[300].license is None


def test_toxicity_on_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = toxicity.fit(docs, toxicity.grades_of(docs, labels.where(~held)))
    truth = labels.where(held).select("doc_id", F.col("toxic").alias("truth"))
    counts = {(r.truth, r.toxic): r["count"] for r in toxicity.rate(docs, model).join(truth, "doc_id").groupBy("truth", "toxic").count().collect()}
    assert counts[1, True] >= 0.85 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) <= 0.01 * counts[0, False]
    assert (np.diff(model.thresholds) > 0).all()


def test_empty_tables(spark, empty):
    for df in (
        block_names.exact_duplicates(empty), near_copies.near_copies(empty), repeated_passages.repeated_passages(empty), quality.judge(empty),
        word_bpe.encode_texts(empty, vocabulary_path(word_bpe.VOCABULARY)), count_tokens(empty, vocabulary_path(VOCABULARY)),
        packing.pack(packing.pieces(empty, vocabulary_path(VOCABULARY))), html_text.main_text(empty.selectExpr("doc_id page_id", "text url", "text html")),
        licenses.scan_licenses(empty.selectExpr("doc_id", "text path", "text")),
        toxicity.rate(empty, toxicity.fit(empty, toxicity.grades_of(empty, empty.selectExpr("doc_id", "1 toxic")))),
    ):
        assert df.count() == 0


def test_very_long_words_and_white_space(spark):
    tokenizers = pytest.importorskip("tokenizers")
    rng = random.Random(2)
    texts = ["a" + " " * 1_000_000 + "b", "x" + "\n" * 1_000_000 + "y", "ab" * 500_000, "".join(rng.choices("abcdeß中", k=100_000)), "a b " * 300]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = vocabulary_path(VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    found = _by_id(count_tokens(df, path))
    assert [found[i].n_tokens for i in range(len(texts))] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    pieces = packing.pieces(df, path).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n - 1 for r in pieces} == {i: r.n_tokens for i, r in found.items()}

    path = vocabulary_path(word_bpe.VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    for i, r in _by_id(word_bpe.encode_texts(df, path)).items():
        ids = library.encode(texts[i], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())


PROSE = "This is what the page has to say about its subject, at some length. " * 3


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div class=post>{}</div>"])
def test_page_text_loses_nothing_of_the_article(frame):
    own = (
        f"<h2>A heading</h2><p>{PROSE}</p><pre><span class='hljs-comment'>// made-up code</span> run()</pre>"
        "<p>See <a title='The hidden cost of it' href=x>this page</a> for more.</p><div class='mt-2 hidden lg:block'><p>And this.</p></div><p hidden>Not this</p>"
    )
    page = f"<body><div class=links><a href=1>Home</a> <a href=2>All the news</a></div>{frame.format(own)}<div>© 2020 A Firm</div><div>Call 555</div></body>"
    want = ["A heading", PROSE.strip(), "// made-up code run()", "See this page for more.", "And this."]
    assert html_text.text_below(page, html_text.best_path(page)) == "\n\n".join(want)


@pytest.mark.parametrize("page", ["<a " * 100_000, "<b>" * 100_000 + "</i>" * 100_000, "<div>x" * 20_000, "<b><p>" * 50_000, "<a \"'>" * 50_000, "<!-- " * 100_000])
def test_broken_markup_takes_no_longer(page):
    began = time.process_time()
    html_text.text_below(page, html_text.best_path(page))
    assert time.process_time() - began < 30


def test_thresholds_follow_each_group(spark):
    rng = np.random.default_rng(6)
    rows = []
    for g, size in (("short", 4), ("long", 12)):
        rows += [(len(rows) + i, " ".join("w" * int(n) + str(j) for j, n in enumerate(rng.integers(size - 2, size + 3, 300)))[: 2000 + i], "en", g) for i in range(60)]
    rows += [(900, rows[0][1], "en", "long"), (901, rows[60][1], "en", "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    limits = {r.of_source: r for r in quality.thresholds(quality.measure(docs)).collect()}
    for group in ("short", "long"):
        means = sorted(np.mean([len(w) for w in t.split()]) for _, t, _, g in rows if g == group)
        q1, q3 = (means[-(-len(means) * k // 4) - 1] for k in (1, 3))
        assert limits[group].most_long_words == pytest.approx(q3 + 3 * (q3 - q1), abs=0.02)
        assert limits[group].least_long_words == pytest.approx(q1 - 3 * (q3 - q1), abs=0.02)
    # Either text is ordinary in its own source and far out in the other.
    assert [i for i, r in _by_id(quality.judge(docs)).items() if not r.kept] == [900, 901]


def test_one_line_notices_license_no_other_file(spark):
    mit = dict(reversed(licenses.BODIES))["MIT"]
    rows = [(1, "a/1.txt", "Released under the MIT License."), (2, "a/2.txt", "nothing here"), (3, "b/3.txt", f"Copyright 2020 A. Writer\n\n{mit}"), (4, "b/c/4.txt", "nothing"), (5, "d/5.txt", mit + " But this goes on. " * 90), (6, "d/6.txt", "x")]
    found = _by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")))
    assert {i: (r.license, r.folder) for i, r in found.items()} == {1: ("MIT", None), 2: (None, None), 3: ("MIT", None), 4: ("MIT", "/b"), 5: ("MIT", None), 6: (None, None)}


def test_notice_scores_are_cosines(spark):
    texts = ["Released under the MIT License.", "Licensed under the ISC License, more or less.", "This licensed text is about something else entirely."]
    found = {r.notice: r for r in licenses.notices(spark.createDataFrame([(t,) for t in [*texts, texts[0]]], "text string")).collect()}
    terms = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
    said = [Counter(terms.findall(t.lower())) for t in texts]
    times = [2, 1, 1]

    def weights(counts):
        df = {t: sum(n for c, n in zip(said, times, strict=True) if t in c) for t in counts}
        return {t: n * (math.log((1 + sum(times)) / (1 + df[t])) + 1) for t, n in counts.items()}

    for text, counts in zip(texts, said, strict=True):
        a, scores = weights(counts), []
        for name, template in licenses.TEMPLATES + licenses.BODIES:
            b = weights(Counter(terms.findall(template.lower())))
            dot = sum(w * b.get(t, 0) for t, w in a.items())
            scores.append((-dot / math.sqrt(sum(w * w for w in a.values()) * sum(w * w for w in b.values())), name))
        best = min(scores)
        assert (text in found) == (-best[0] >= licenses.LEAST)
        if text in found:
            assert (found[text].license, found[text].score) == (best[1], pytest.approx(-best[0], abs=1e-5))
