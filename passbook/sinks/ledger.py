"""The stored ledger table: merge new loads so each statement line is kept
once, a newer load replacing an older one.

Records lie in buckets by the hash of their ``document_id``.  A merge writes a
new version of only those buckets that incoming documents touch; of each bucket
the latest version counts.  Earlier versions stay as they are, so readers are
never disturbed and a failed merge can simply run again.  The number of buckets
is part of the stored paths, and so the same for every merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passbook.operators.ledger import latest_per_line
from passbook.sinks.published import exists, publish

VERSION, BUCKETS, BUCKET = "version", "buckets", "line_bucket"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("document_id"), F.lit(buckets)).cast("int")


class Ledger:
    """The table at ``path``, with records of the given schema."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _every(self) -> DataFrame:
        folders = [T.StructField(c, T.IntegerType()) for c in (VERSION, BUCKETS, BUCKET)]
        return self.spark.read.schema(T.StructType([*self.schema.fields, *folders])).parquet(self.path)

    def _latest(self) -> tuple[DataFrame, dict[int, int], int | None]:
        """All stored rows, the latest version of each bucket, and the number of buckets."""
        every = self._every()
        # One row per folder, from file listings and footers.
        found = every.select(VERSION, BUCKETS, BUCKET).distinct().collect()
        latest: dict[int, int] = {}
        for r in found:
            latest[r[BUCKET]] = max(r[VERSION], latest.get(r[BUCKET], 0))
        return every, latest, found[0][BUCKETS] if found else None

    def records(self) -> DataFrame:
        """Every statement line once, as merged so far."""
        every, latest, _ = self._latest()
        return self._current(every, latest).select(*self.schema.names)

    @staticmethod
    def _current(every: DataFrame, latest: dict[int, int]) -> DataFrame:
        of_version: dict[int, list[int]] = {}
        for bucket, version in latest.items():
            of_version.setdefault(version, []).append(bucket)
        counts = F.lit(False)
        for version, buckets in of_version.items():
            counts |= (F.col(VERSION) == version) & F.col(BUCKET).isin(buckets)
        return every.where(counts)

    def merge(self, incoming: DataFrame, buckets: int = 256) -> None:
        """Merge ``incoming`` records; ``buckets`` counts for a new table only."""
        new, version = incoming.select(*self.schema.names), 1
        if exists(self.spark, self.path):
            every, latest, known = self._latest()
            buckets, version = known or buckets, max(latest.values(), default=0) + 1
            touched = [r[0] for r in new.select(_bucket(buckets)).distinct().collect()]
            if not touched:
                return
            held = self._current(every, {b: v for b, v in latest.items() if b in set(touched)})
            new = held.select(*self.schema.names).unionByName(new)
        merged = latest_per_line(new).withColumns({BUCKETS: F.lit(buckets), BUCKET: _bucket(buckets)})
        if not publish(merged, self.path, f"{VERSION}={version}", [BUCKETS, BUCKET]):
            raise RuntimeError(f"another merge has written version {version} of {self.path}; merge again")
