"""Approximate answers within their bounds; the attachment stream ends at
the batch answer."""

import math

from pyspark.sql import functions as F

from passbook.operators.merchants import approx_distinct_merchants
from passbook.plans import merchants, streams


def test_approx_merchant_medians_rank_error(spark, sf001):
    approx = {r.merchant_name: (r.transaction_count, r.approx_median_debit) for r in merchants.approx_merchant_medians(spark, sf001).collect()}
    rows = merchants.merchant_transactions(spark, sf001).select("merchant_name", "debit").collect()
    debits = {}
    for r in rows:
        debits.setdefault(r.merchant_name, []).append(r.debit)
    assert set(approx) == set(debits)
    for name, values in debits.items():
        values.sort()
        n, got = approx[name]
        assert n == len(values)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks, name
        assert min(abs(r - target) for r in ranks) <= 0.001 * n + 1e-9, name


def test_an_empty_merchant_name_counts(spark):
    rows = [("a1", name) for name in ("", "x", "y", "x")]
    found = approx_distinct_merchants(spark.createDataFrame(rows, "account_id string, merchant_name string")).first()
    assert (found.merchant_records, found.approx_merchants) == (4, 3)


def test_approx_distinct_merchants_within_bounds(spark, sf001):
    approx = {r.account_id: (r.merchant_records, r.approx_merchants) for r in merchants.approx_distinct_merchants(spark, sf001).collect()}
    exact = {
        r.account_id: (r.n, r.d)
        for r in merchants.merchant_transactions(spark, sf001)
        .join(spark.read.parquet(f"{sf001}/posted_txns.parquet").select("record_id", "account_id"), "record_id")
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("merchant_name").alias("d"))
        .collect()
    }
    assert set(approx) == set(exact)
    for account, (n, d) in exact.items():
        records, estimate = approx[account]
        assert records == n
        if d < 10:
            assert estimate == d
        else:
            assert abs(estimate - d) <= 0.05 * d


def test_monthly_totals_stream_matches_batch(spark, sf0001):
    from passbook.plans import summary

    got = sorted(tuple(r) for r in streams.stream_monthly_totals(spark, sf0001).collect())
    want = sorted(tuple(r) for r in summary.monthly_totals(spark, sf0001).collect())
    assert got == want
