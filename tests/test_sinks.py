"""Writers: files are never overwritten; merging the ledger is idempotent."""

import os
import tempfile

from pyspark.sql import functions as F

from passbook.sinks.files import write_files
from passbook.sinks.ledger import Ledger


def test_write_files_never_overwrites(spark):
    root = tempfile.mkdtemp(prefix="passbook-files-")
    os.makedirs(f"{root}/mbx")
    with open(f"{root}/mbx/old.pdf", "wb") as f:
        f.write(b"kept")
    # File names and contents made up for the test.
    df = spark.createDataFrame(
        [("mbx", "old.pdf", b"new"), ("mbx", "fresh.pdf", b"%PDF made-up"), ("other", "x.pdf", b"x")],
        "mailbox string, file_name string, content binary",
    )
    report = {(r.folder, r.file_name): r.written for r in write_files(df, f"file://{root}", "mailbox", "file_name").collect()}
    assert report == {("mbx", "old.pdf"): False, ("mbx", "fresh.pdf"): True, ("other", "x.pdf"): True}
    assert open(f"{root}/mbx/old.pdf", "rb").read() == b"kept"
    assert open(f"{root}/mbx/fresh.pdf", "rb").read() == b"%PDF made-up"
    again = write_files(df, f"file://{root}", "mailbox", "file_name").collect()
    assert not any(r.written for r in again)


# Loads made up for the test: (record, document, row, load time, debit).
FIRST = [(1, "a", 1, 10, "5"), (2, "a", 2, 10, "6"), (3, "b", 1, 10, "7")]
SECOND = [(4, "a", 1, 20, "50"), (5, "a", 2, 5, "60"), (6, "c", 1, 20, "8"), (7, "b", 1, 10, "70")]


def test_merged_ledger_keeps_each_line_once(spark):
    def load(rows):
        df = spark.createDataFrame(rows, "record_id long, document_id string, row_no long, t long, d string")
        return df.select("record_id", "document_id", "row_no", F.timestamp_seconds("t").alias("loaded_at"), F.col("d").cast("decimal(18,2)").alias("debit"))

    def held():
        return [(r.document_id, r.row_no, r.record_id, int(r.debit)) for r in ledger.records().orderBy("document_id", "row_no").collect()]

    ledger = Ledger(spark, os.path.join(tempfile.mkdtemp(prefix="passbook-ledger-"), "txns"), load(FIRST).schema)
    ledger.merge(load(FIRST), buckets=8)
    assert held() == [("a", 1, 1, 5), ("a", 2, 2, 6), ("b", 1, 3, 7)]
    # A newer load replaces a line, an older one does not, and of equally old ones the later record counts.
    after = [("a", 1, 4, 50), ("a", 2, 2, 6), ("b", 1, 7, 70), ("c", 1, 6, 8)]
    ledger.merge(load(SECOND), buckets=3)
    assert held() == after
    ledger.merge(load(FIRST + SECOND), buckets=64)
    ledger.merge(load([]))
    assert held() == after
