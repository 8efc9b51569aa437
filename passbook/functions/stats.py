"""Order statistics that scale: an exact median that never gathers a group's
values into one task, and a global rank over a total order.

Spark's built-in ``median`` keeps every distinct value of a group in one
aggregation buffer, so a hot group (one account or merchant holding a third
of all rows) would land whole in a single task.  ``exact_median`` instead
brackets the middle rank with an approximate quantile sketch (bounded
memory, merged map-side), counts the rows below the bracket, and ranks only
the few distinct values inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passbook.session import checkpoint_root

_ALL = "_all"


def _group_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give a global aggregate a constant key so it joins by equality."""
    if keys:
        return df, list(keys)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str = "median",
    accuracy: int = 20_000,
    margin: float = 8.0,
    few_groups: bool = False,
) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (all rows when empty).

    The median of an even count is the mean of the two middle values, as a
    double.  Nulls are ignored; a group without values is absent.

    1. Values are counted per (group, value) map-side first, so a hot group
       shrinks to its distinct values before anything moves.
    2. Per group: the count ``n`` and two approximate quantiles just below
       and above one half (relative rank error ``1/accuracy``, widened by
       ``margin``), so the exact middle ranks lie between them.
    3. Distinct values are classed below / inside / above that bracket:
       a group becomes two counts plus the distinct values of a narrow band.
    4. A running count over that band finds the values at the middle ranks.

    ``few_groups`` declares that the number of groups is small and bounded
    (a global median, or one per side): the per-group bounds are then
    broadcast.  Otherwise they are joined by key, and adaptive execution
    splits a hot group's partition.
    """
    eps = margin / accuracy
    qs = [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)]
    src, gk = _group_keys(df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull()), keys)

    hist = src.groupBy(*gk, "_v").agg(F.count(F.lit(1)).alias("_c"))
    bounds = src.groupBy(*gk).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", qs, accuracy).alias("_q")
    )
    bounds = bounds.select(
        *gk,
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
        F.floor((F.col("_n") + 1) / 2).alias("_k1"),
        (F.floor(F.col("_n") / 2) + 1).alias("_k2"),
    )
    v = F.col("_v")
    if keys:
        joined = hist.join(F.broadcast(bounds) if few_groups else bounds, gk)
    else:
        # One group: its bracket is a single row, read as a scalar subquery.
        b = bounds.select(F.struct("_lo", "_hi", "_k1", "_k2").alias("b")).scalar()
        joined = hist.select("*", *[b[c].alias(c) for c in ("_lo", "_hi", "_k1", "_k2")])
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    band = (
        joined.select(
            *gk,
            "_k1",
            "_k2",
            "_c",
            F.when(v < F.col("_lo"), 0).when(v > F.col("_hi"), 2).otherwise(1).alias("_cls"),
            F.when(inside, v).alias("_bv"),
        )
        .groupBy(*gk, "_k1", "_k2", "_cls", "_bv")
        .agg(F.sum("_c").alias("_c"))
    )
    w = Window.partitionBy(*gk).orderBy("_cls", "_bv").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = band.withColumn("_cum", F.sum("_c").over(w)).withColumn("_prev", F.col("_cum") - F.col("_c"))

    def at(k: str) -> Column:
        hit = (F.col("_cls") == 1) & (F.col("_prev") < F.col(k)) & (F.col(k) <= F.col("_cum"))
        return F.max(F.when(hit, F.col("_bv")))

    picked = ranked.groupBy(*gk).agg(at("_k1").alias("_m1"), at("_k2").alias("_m2"))
    lost = F.raise_error(F.lit("the middle rank lies outside its quantile bracket; raise margin"))
    middle = [F.coalesce(F.col(m).cast("double"), lost) for m in ("_m1", "_m2")]
    result = picked.select(*gk, ((middle[0] + middle[1]) / 2).alias(out))
    return result if keys else result.drop(_ALL)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows 1..n in a total order without a single-task window.

    The rows are range-partitioned and sorted, tagged with their partition
    and position, and checkpointed to the shared checkpoint folder so the
    tags are stable; each partition's offset is the count of rows in the
    partitions before it (a table of one row per partition).
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_off") + local + 1).cast("int"))
        .drop("_mid", "_part", "_off")
    )


def round_half_even(c: Column, places: int) -> Column:
    """Round a double the way pandas does: ``rint(x * 10^p) / 10^p``."""
    scale = float(10**places)
    return F.rint(c.cast("double") * scale) / scale


def array_stddev(values: str | Column) -> Column:
    """Sample standard deviation of an array of doubles; 0 for a single value.

    The mean and the squared deviations are kept up value by value, so equal
    values give exactly 0."""
    start = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))

    def add(s: Column, v: Column) -> Column:
        n, off = s["n"] + 1, v - s["mean"]
        return F.struct(
            n.alias("n"),
            (s["mean"] + off / n).alias("mean"),
            (s["squares"] + off * (off - off / n)).alias("squares"),
        )

    return F.aggregate(
        values, start, add, lambda s: F.when(s["n"] > 1, F.sqrt(s["squares"] / (s["n"] - 1))).otherwise(F.lit(0.0))
    )
