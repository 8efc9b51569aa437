"""Whitening of embeddings, from exact variances alone.

For any two dimensions ``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  So the
tasks add up one kind of number only: squares of centred values, of every
dimension and of the sum of every two.  Entries count in whole steps, which
keeps all sums exact in any order and on any number of tasks.  The driver gets
one total per pair of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.llm import spans
from passbook.llm.storage import stored
from passbook.sources.tables import read_table

#: An entry c counts as floor(STEPS * c) + ZERO.
STEPS, ZERO = 1024, 100_000
#: Steps beyond this are taken for it; whole numbers are exact in doubles up to here.
MOST = 1 << 52
#: Entries that a task works on at once.
CELLS = 1 << 18
#: Centred values below this are squared and added as 64-bit integers, others as Python's.
_NARROW = 1 << 21


@dataclass(frozen=True)
class Whitener:
    """Means and principal components of the vectors it was fitted on."""

    n: int
    sums: list[int]
    #: One row per component, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def __post_init__(self) -> None:
        object.__setattr__(self, "centre", np.array([s // self.n for s in self.sums], np.int64) if self.n else np.zeros(0, np.int64))
        object.__setattr__(self, "rest", [s % self.n for s in self.sums] if self.n else [])


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows of ``vectors`` whose ``column`` holds finite numbers only, at least one."""
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def _matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows, and their vectors in steps."""
    width = len(batch.column(column)[0]) if len(batch) else 1
    rows = max(1, CELLS // width)
    for at in range(0, len(batch), rows):
        some = batch.slice(at, rows)
        entries = some.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        steps = np.clip(np.floor(STEPS * entries), -MOST, MOST).astype(np.int64) + ZERO
        yield some, steps.reshape(len(some), width)


def _totals(rows: DataFrame, column: str, sums: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """``sums`` of all vectors together; each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            for _, steps in _matrices(batch, column):
                total = total + sums(steps).astype(object)
        if not isinstance(total, int):
            yield spans.batch(place=np.arange(len(total)), total=pa.array(total.tolist(), pa.decimal128(38, 0)))

    found = rows.select(column).mapInArrow(run, "place long, total decimal(38,0)")
    return [int(r.total) for r in found.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of squares: for each dimension its own, then of its sum with each later one."""

    def sums(steps: np.ndarray) -> np.ndarray:
        away = steps - centre
        if len(away) and np.abs(away).max() >= _NARROW:
            away = away.astype(object)
        found = []
        for i in range(away.shape[1]):
            both = away[:, i:] + away[:, i : i + 1]
            both[:, 0] = away[:, i]
            found.append((both * both).sum(0))
        return np.concatenate(found)

    return sums


def fit(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitener:
    """The leading principal components of all ``usable`` vectors.

    Where lengths differ, the vectors of the most frequent length count (the
    greater one if two tie).  Components without variance can't be scaled and
    are left out, so equal vectors give none.
    """
    rows = usable(vectors, column)
    width = rows.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return Whitener(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    rows, n, d = rows.where(F.size(column) == width["width"]), width["count"], width["width"]
    sums = _totals(rows, column, lambda steps: steps.astype(object).sum(0) if np.abs(steps).max() >= 1 << 44 else steps.sum(0))

    centre = np.array([s // n for s in sums], np.int64)
    squares = _totals(rows, column, _squares(centre))
    # The centre is a whole number, so what it lacks to the mean is taken off: n * sum(y^2) - (sum y)^2.
    rest = [s % n for s in sums]
    spread = np.zeros((d, d), object)
    at = 0
    for i in range(d):
        for j in range(i, d):
            off = rest[i] if i == j else rest[i] + rest[j]
            spread[i, j] = n * squares[at] - off * off
            at += 1
    covariance = np.zeros((d, d))
    for i in range(d):
        covariance[i, i] = spread[i, i] / (n * n)
        for j in range(i + 1, d):
            covariance[i, j] = covariance[j, i] = (spread[i, j] - spread[i, i] - spread[j, j]) / (2 * n * n)
    variances, directions = np.linalg.eigh(covariance)
    varied = variances[::-1] > max(0.0, variances[-1]) * d * np.finfo(float).eps
    keep = np.flatnonzero(varied)[:components]
    return Whitener(n, sums, directions[:, ::-1][:, keep].T.copy(), variances[::-1][keep], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitener, column: str = "embedding") -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of every vector that ``fit`` would count.

    ``whitened`` has one number per component, with variance 1 over the fitted
    vectors.  ``deviation`` is the exact sum of ``(n * x - S) ** 2`` over the
    dimensions, where S is the sum of a dimension over the n fitted vectors.
    """
    n, offset = model.n, sum(r * r for r in model.rest)
    scaled = (model.components / np.sqrt(model.variances)[:, None]).T if n else np.zeros((0, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.array(model.rest, object if n >= 1 << 32 else np.int64)
        for batch in batches:
            for rows, steps in _matrices(batch, column):
                away = steps - model.centre
                exact = away.astype(object) if np.abs(away).max() >= _NARROW else away
                squares, shift = (exact * exact).sum(1).tolist(), (exact * rest).sum(1).tolist()
                deviation = [n * n * a - 2 * n * b + offset for a, b in zip(squares, shift, strict=True)]
                values = (away - rest.astype(float) / n) @ scaled
                cuts = pa.array(np.arange(len(rows) + 1) * values.shape[1], pa.int32())
                yield spans.batch(
                    vec_id=rows.column("vec_id"),
                    deviation=pa.array(deviation, pa.decimal128(38, 0)),
                    whitened=pa.ListArray.from_arrays(cuts, pa.array(values.ravel())),
                )

    rows = usable(vectors, column).where(F.size(column) == len(model.sums)).select(F.col("vec_id").cast("long"), column)
    return rows.mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """The largest entry of the covariance of ``whitened`` minus the identity; null without rows."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return None
    parts = [F.col("whitened")[i].alias(f"w{i}") for i in range(components)]
    errors = [F.abs(F.covar_pop(f"w{i}", f"w{j}") - float(i == j)) for i, j in pairs]
    return whitened.select(*parts).agg(F.array_max(F.array(*errors))).first()[0]


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first eight whitened components of every stored embedding, one row each.

    A deviation that a long can't hold is null; ``whiten`` gives it as a decimal.
    """
    vectors = read_table(spark, base_dir, "embeddings")
    model = fit(vectors)
    found = stored(whiten(vectors, model))
    error = identity_error(found, len(model.variances))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
