"""Put side by side the columns of results that share their grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(frames: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``by`` (one row in all when empty) holding the
    columns of every frame; each frame has at most one row per group.

    The frames are stacked and folded by group with ``first(ignorenulls)``,
    which needs no join (a join of one-row results would be a cross join)."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols += [c for c in f.columns if c not in by and c not in cols]
    return stacked.groupBy(*by).agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
