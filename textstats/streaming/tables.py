"""Versioned tables for stream sinks and for state carried between batches.

What a batch adds once and for all is a version of its own. What it changes in
a growing table is stored as changes (:class:`KeptTable`).

A versioned table is a folder with one complete copy per version,
``<root>/v=<n>``, written by the executors; a version counts only once its
``_SUCCESS`` marker exists. A micro-batch ``n`` reads the newest version
below ``n`` and writes version ``n``, replacing any earlier attempt, so a
replay after a failure gives the same result (idempotent per batch id).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, ascending (a listing of folder names only)."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    vs = [v for v in versions(spark, root) if before is None or v < before]
    return vs[-1] if vs else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Newest complete version below ``before``, or an empty table of ``schema``."""
    v = latest_version(spark, root, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, root, v)


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))


class KeptTable:
    """A table that is changed often, a little each time: a base and the changes since.

    Version ``n`` writes only its own changes. Reading merges them with the
    base, and every ``every`` versions the merged rows become a new base. Both
    are written over those of long ago: there are two places for bases and
    twice ``every`` for changes, so storage stays bounded over any number of
    runs, and the state before the newest version can always be read, which a
    version that is written again starts from. Versions must follow each other.

    ``merge`` combines the rows of one key; rows have the columns of
    ``schema`` and ``version``, the version that wrote them. It must give the
    same result if some of the rows were merged before.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame], every: int = 16):
        self.spark, self.root, self.merge, self.every = spark, root.rstrip("/"), merge, every
        self.schema = f"{schema}, version bigint"

    def _stored(self) -> tuple[dict[int, str], dict[int, str]]:
        """Complete bases and changes: version to folder."""
        jvm, root, fs = _fs(self.spark, self.root)
        bases, changes = {}, {}
        if fs.exists(root):
            for place in fs.listStatus(root):
                path = place.getPath()
                if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                    for part in fs.listStatus(path):
                        if part.getPath().getName().startswith("of="):
                            kind = bases if path.getName().startswith("base") else changes
                            kind[int(part.getPath().getName()[3:])] = part.getPath().toString()
        return bases, changes

    def _write(self, df: DataFrame, place: str, version: int) -> None:
        # The folder inside the place tells which version it holds.
        df.withColumn("of", F.lit(version)).write.mode("overwrite").partitionBy("of").parquet(f"{self.root}/{place}")

    def _rows(self, base_before: float, before: float) -> tuple[DataFrame, int, list[int]]:
        bases, changes = self._stored()
        base = max((v for v in bases if v < base_before), default=-1)
        since = sorted(v for v in changes if base < v < before)
        paths = [bases[v] for v in bases if v == base] + [changes[v] for v in since]
        rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        return rows, base, since

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of the newest version, or the newest one below ``before``."""
        before = math.inf if before is None else before
        return self.merge(self._rows(before, before)[0]).drop("version")

    def write(self, changes: DataFrame, version: int) -> None:
        """Add what ``version`` changes, instead of what an earlier attempt at it wrote."""
        self._write(changes.withColumn("version", F.lit(version).cast("long")), f"changes-{version % (2 * self.every):04d}", version)
        # A base that an earlier attempt at this version wrote is written again.
        rows, base, since = self._rows(version, version + 1)
        if len(since) >= self.every:
            # Not over the base that is being read.
            place = "base-1" if "/base-0/" in self._stored()[0].get(base, "") else "base-0"
            self._write(self.merge(rows), place, version)


def summed(keys: list[str], *values: str) -> Callable[[DataFrame], DataFrame]:
    """Merge by adding up ``values`` of equal ``keys``."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(v).cast("long").alias(v) for v in values], F.max("version").alias("version"))


def newest(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge by keeping the row of the newest version of equal ``keys``."""

    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        # One by one: Spark sums up numbers in place, but would sort all rows to keep a struct.
        return rows.groupBy(*keys).agg(*[F.max_by(c, "version").alias(c) for c in rest])

    return merge
