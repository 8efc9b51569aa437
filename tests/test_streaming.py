"""Streams survive restarts and end at the batch result."""

import os
import tempfile

from pyspark.sql import functions as F

from passbook.operators import summary as S
from passbook.streaming import monthly_totals


def _split_ledger(spark, sf_dir, folder, parts):
    ledger = spark.read.parquet(os.path.join(sf_dir, "posted_txns.parquet"))
    # Late loads first: arrival order is by load time, not by date.
    ordered = ledger.withColumn("_part", F.pmod(F.xxhash64("record_id"), F.lit(parts)))
    for p in range(parts):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part={p}")
    return ledger


def test_monthly_totals_stream_with_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="passbook-stream-")
    src = f"{work}/src"
    ledger = _split_ledger(spark, sf0001, src, 4)
    flat = f"{work}/flat"
    os.makedirs(flat)
    for p in range(4):
        d = f"{src}/part={p}"
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(flat, f"{p}-{f}"))
    ckpt, results = f"{work}/state", f"{work}/results"
    # First run reads one file, then stops; the restart picks up the rest.
    q = monthly_totals.start(spark, flat, ckpt, results, files_per_trigger=1, available_now=True)
    q.processAllAvailable()
    q.stop()
    q = monthly_totals.start(spark, flat, ckpt, results, files_per_trigger=1, available_now=True)
    q.awaitTermination()
    q = monthly_totals.start(spark, flat, ckpt, results, files_per_trigger=1, available_now=True)
    q.awaitTermination()
    got = {r.month: (r.debit, r.credit, r.net) for r in monthly_totals.current_totals(spark, results).collect()}
    want = {
        r.month: (r.debit, r.credit, r.net)
        for r in S.totals(ledger, [F.date_format("date", "yyyy-MM").alias("month")]).collect()
    }
    assert got == want
