"""The pipeline's stages on small made-up tables, each against a plain version of its rule."""

import random
import tempfile

import corpus_pipeline
import pytest

WORDS = [f"word{i}" for i in range(3000)]
#: Columns that a table may well have, and that stages might use inside.
EXTRA = ["_id", "_digest", "_tie", "_home", "copy_id", "copy_digest", "own_id", "own_tie", "home", "kept", "row"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


def _rows():
    rng = random.Random(11)

    def prose(n):
        return " ".join(rng.choices(WORDS, k=n)) + "."

    first, passage = prose(120), prose(60)
    near = first.split(" ")
    near[50] = "changed"
    texts = {1: first, 2: first, 3: " ".join(near), 4: f"{prose(100)} {passage}", 5: f"{prose(100)} {passage}", 6: None, 7: "", 8: "too short", 9: "again " * 200, 10: prose(3000)}
    rows = [(i, t, "en", "s", len(t or ""), *[f"{c}{i}" for c in EXTRA]) for i, t in texts.items()]
    return [*rows, rows[9], rows[9]], passage


ROWS, PASSAGE = _rows()


@pytest.fixture(scope="module")
def stages(spark):
    docs, found = spark.createDataFrame(ROWS, SCHEMA).repartition(3), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").cache()
        found[name] = docs
    return found


def _kept(stages, name):
    rows = stages[name].collect()
    assert stages[name].columns == [c.split(" ")[0] for c in SCHEMA.split(", ")]
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in EXTRA)
    return sorted(r.doc_id for r in rows), {r.doc_id: r.text for r in rows}


def test_each_stage_does_its_part(stages):
    texts = {r[0]: r[1] for r in ROWS}
    assert _kept(stages, "quality rules") == ([1, 2, 3, 4, 5, 10, 10, 10], {i: texts[i] for i in (1, 2, 3, 4, 5, 10)})
    assert _kept(stages, "exact copies")[0] == [2, 3, 4, 5, 10]
    assert _kept(stages, "near copies")[0] == [2, 4, 5, 10]
    ids, left = _kept(stages, "repeated passages")
    assert ids == [2, 4, 5, 10] and {i: left[i] for i in (2, 4, 10)} == {i: texts[i] for i in (2, 4, 10)}
    assert len(texts[5]) - len(left[5]) in (len(PASSAGE), len(PASSAGE) + 1, len(PASSAGE) + 2)
    packed = stages["packing"].collect()
    assert {r.doc_id for r in packed} == {2, 4, 5, 10}
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024


@pytest.mark.parametrize("rows", [[], ROWS])
def test_run_over_stored_documents(spark, rows):
    folder = tempfile.mkdtemp(prefix="passbook-corpus-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == ({2, 4, 5, 10} if rows else set())
