"""Order statistics against brute force, including a hot group."""

import random
import statistics

from pyspark.sql import functions as F

from passbook.functions.stats import exact_median, global_rank, round_half_even


def _data(spark):
    rnd = random.Random(7)
    rows = []
    # One hot key holding about a third of the rows, ties and odd counts.
    for i in range(3000):
        rows.append(("hot", rnd.randint(0, 400) / 4))
    for g in range(40):
        for i in range(rnd.randint(1, 120)):
            rows.append((f"g{g}", round(rnd.gauss(50, 30), 2)))
    rows.append(("nulls", None))
    return spark.createDataFrame(rows, "k string, v double").withColumn("v", F.col("v").cast("decimal(18,2)")), rows


def _expected(rows):
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(float(v))
    return {k: statistics.median(vs) for k, vs in groups.items()}


def test_exact_median_matches_brute_force(spark):
    df, rows = _data(spark)
    # A narrow bracket (small accuracy) makes the band logic do the work.
    got = {r.k: r.median for r in exact_median(df, ["k"], "v", accuracy=200, margin=2).collect()}
    assert got == _expected(rows)


def test_exact_median_global(spark):
    df, rows = _data(spark)
    got = exact_median(df, [], "v", accuracy=500, margin=2).collect()
    assert len(got) == 1
    assert got[0].median == statistics.median([float(v) for _, v in rows if v is not None])


def test_exact_median_equals_spark_median(spark):
    df, _ = _data(spark)
    ours = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    builtin = {r.k: r.m for r in df.groupBy("k").agg(F.median("v").alias("m")).where("m IS NOT NULL").collect()}
    assert ours == builtin


def test_global_rank_is_a_total_order(spark):
    rnd = random.Random(3)
    rows = [(f"n{i:04d}", float(rnd.randint(0, 50))) for i in range(2000)]
    df = spark.createDataFrame(rows, "name string, total double").repartition(7)
    got = global_rank(df, [F.desc("total"), F.asc("name")], "rank").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r["name"]) for r in got) == [(i + 1, n) for i, (n, _) in enumerate(expected)]


def test_round_half_even_like_pandas(spark):
    import numpy as np

    values = [1.015, 2.675, 0.125, -1.005, 133.335, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_array_stddev(spark):
    from passbook.functions.stats import array_stddev

    rows = [(1, [0.1, 0.1, 0.1]), (2, [7.0]), (3, [100.0, 0.0, 300.0])]
    df = spark.createDataFrame(rows, "k int, v array<double>")
    got = {r.k: r.s for r in df.select("k", array_stddev("v").alias("s")).collect()}
    assert got[1] == 0.0 and got[2] == 0.0
    assert abs(got[3] - 152.7525) < 1e-4
