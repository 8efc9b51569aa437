"""Readers and writers on folders made by the tests."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from passbook.operators.query import lookup
from passbook.operators.renaming import scan_statement_files
from passbook.sinks.transactions import effective_table_name, stored_transactions, table_path, write_transactions
from passbook.sources.files import list_statement_files, read_layouts_json


def test_list_statement_files_matches_scan(spark):
    root = tempfile.mkdtemp(prefix="passbook-store-")
    os.makedirs(f"{root}/mbx-1/archive")
    # Made-up statement files for the test.
    for name, data in [("a.pdf", b"%PDF a"), ("b.PDF", b"%PDF b"), ("c.pdf.bak", b"x"), ("archive/d.pdf", b"%PDF d")]:
        with open(f"{root}/mbx-1/{name}", "wb") as f:
            f.write(data)
    listed = list_statement_files(spark, f"file://{root}/mbx-1", pattern="*", recursive=True)
    scanned = scan_statement_files(listed, f"file:{root}/")
    assert [(r.file_name, bytes(r.content)) for r in scanned.collect()] == [("a.pdf", b"%PDF a")]
    direct = list_statement_files(spark, f"file://{root}/mbx-1")
    assert [os.path.basename(r.path) for r in direct.collect()] == ["a.pdf"]


def test_read_layouts_json(spark):
    # A layout document made up for the test.
    doc = {
        "TAMARIND": {"header": {"date": ["Day", "Posted On"], "debit": ["Paid Out"]}, "date_formats": ["%d/%m/%Y"]},
        "monsoon": {"header": {"description": ["Remarks"]}},
    }
    path = os.path.join(tempfile.mkdtemp(prefix="passbook-layout-"), "layouts.json")
    with open(path, "w") as f:
        json.dump(doc, f)
    rows = sorted(tuple(r) for r in read_layouts_json(spark, path).collect())
    assert rows == [
        ("MONSOON", "header", "description", "Remarks"),
        ("TAMARIND", "date_formats", "date_formats", "%d/%m/%Y"),
        ("TAMARIND", "header", "date", "Day"),
        ("TAMARIND", "header", "date", "Posted On"),
        ("TAMARIND", "header", "debit", "Paid Out"),
    ]


def test_a_load_is_stored_once_however_often_it_is_tried(spark):
    assert effective_table_name("transactions", " Dev ") == "transactions_dev"
    assert effective_table_name("transactions", "prod") == "transactions"
    assert effective_table_name("transactions", None) == "transactions"
    root = tempfile.mkdtemp(prefix="passbook-txns-")
    # Ledger lines made up for the test.
    df = spark.createDataFrame([("d", 1, "2025-04"), ("d", 2, "2025-05")], "document_id string, row_no int, month_year string")
    table = table_path(root, "transactions", " DEV")
    assert table == f"{root}/transactions_dev"
    assert write_transactions(df, table, "monday")
    assert not write_transactions(df, table, "monday")
    assert write_transactions(df, table, "tuesday")
    assert write_transactions(df.limit(0), table, "empty")
    # What a failed job leaves half-written is not part of the table.
    df.write.parquet(f"{table}/_staged-by-a-failed-job")
    rows = stored_transactions(spark, table, df.schema).orderBy("load_id", "row_no").collect()
    assert [tuple(r) for r in rows] == [("d", n, m, load) for load in ("monday", "tuesday") for n, m in ((1, "2025-04"), (2, "2025-05"))]


def test_load_statements_appends_to_the_configured_table(spark, sf0001):
    from passbook.plans import ingestion

    root = tempfile.mkdtemp(prefix="passbook-load-")
    parsed = ingestion.ingest_statements(spark, sf0001).select("document_id", "row_no", "debit")
    first = ingestion.load_statements(spark, sf0001, root, "first")
    assert os.listdir(root) == ["transactions_dev"]
    assert first.count() == parsed.count() > 0
    assert parsed.exceptAll(first.select(parsed.columns)).count() == 0
    assert ingestion.load_statements(spark, sf0001, root, "first").count() == parsed.count()
    assert ingestion.load_statements(spark, sf0001, root, "second").count() == 2 * parsed.count()


def test_lookup_attaches_all_matches(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, k string")
    right = spark.createDataFrame([("a", 10), ("a", 11), ("c", 12)], "k2 string, v int")
    got = {r.id: sorted(x.v for x in r.hits) for r in lookup(left, right, "k", "k2", "hits").collect()}
    assert got == {1: [10, 11], 2: [], 3: []}


def test_date_bounds_prune_month_partitions(spark):
    from passbook.operators.query import within_dates

    root = tempfile.mkdtemp(prefix="passbook-months-")
    # Ledger lines made up for the test, three months.
    df = spark.createDataFrame(
        [("d", 1, "2025-01-15", "2025-01"), ("d", 2, "2025-02-10", "2025-02"), ("d", 3, "2025-03-01", "2025-03")],
        "document_id string, row_no int, date string, month_year string",
    ).withColumn("date", F.col("date").cast("date"))
    table = table_path(root, "transactions")
    write_transactions(df, table, "only")
    bounded = within_dates(spark.read.parquet(table), "2025-02-01", "2025-02-28")
    assert [r.row_no for r in bounded.collect()] == [2]
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_year" in plan and "(month_year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_command_line_runs_a_job(spark, sf0001):
    from passbook.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="passbook-cli-"), "result")
    main(["time_period", "--tables", sf0001, "--out", out, "--format", "json"])
    rows = spark.read.json(out).collect()
    assert len(rows) == 1 and rows[0].start_date <= rows[0].end_date
