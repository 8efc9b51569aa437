"""Moving many small numbers: items are dealt to parts and travel as arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from passbook.llm import spans


#: Stored bytes of the input per part, at most: a task holds one part at a time.
PART_BYTES = 64 << 20


def parts_of(df: DataFrame) -> int:
    """Parts to deal items to: twice the shuffle partitions, and more where the input is
    too large for that, so memory does not depend on the setting."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    least = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark takes the size of a source that it knows nothing about for the largest possible one.
    return max(least, size // PART_BYTES) if size < 1 << 60 else least


def schema(kinds: dict[str, type]) -> str:
    return "part long, " + ", ".join(f"{k} binary" for k in kinds)


def deal(part: np.ndarray, columns: dict[str, np.ndarray], kinds: dict[str, type]) -> pa.RecordBatch:
    """One row per part, with its items' values packed per column."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)] if len(part) else [0]
    bounds = list(zip(cuts, cuts[1:], strict=False))
    packed = {}
    for k, kind in kinds.items():
        values = columns[k][order].astype(kind)
        packed[k] = pa.array([values[a:b].tobytes() for a, b in bounds], pa.binary())
    return spans.batch(part=pa.array([int(part[a]) for a, _ in bounds], pa.int64()), **packed)


def unpack(rows: pa.Table, kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """All items of some rows, as equally long arrays."""
    return {k: np.frombuffer(b"".join(rows.column(k).to_pylist()), kind) for k, kind in kinds.items()}


def each_part(dealt: DataFrame, kinds: dict[str, type], fn: Callable[[int, dict[str, np.ndarray]], pa.RecordBatch], out: str) -> DataFrame:
    """Apply ``fn(part, items)`` to the items of every part."""

    def run(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([fn(rows.column("part")[0].as_py(), unpack(rows, kinds))])

    return dealt.groupBy("part").applyInArrow(run, out)
