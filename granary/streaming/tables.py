"""Parquet tables that jobs update while others read them.

A ``VersionedTable`` is written whole: each commit is a new version folder. A
``PartitionedTable`` rewrites only the partitions that a batch touches; which folder holds each
partition is itself a small versioned table, so readers see a batch wholly or not at all.

A version counts once its ``_SUCCESS`` marker exists, so a job stopped mid-write leaves
an incomplete folder that readers skip, and the retry writes the next version. Nothing
is deleted; old versions stay until an operator removes them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Most files that a stream reads at a time. Every batch rewrites the partitions it touches, so
#: files that are already waiting are taken together.
FILES_PER_BATCH = 1000

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = _VERSION.match(status.getPath().getName())
        if m:
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), bool(done)))
    return sorted(out)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def current_version(self) -> int | None:
        done = [v for v, ok in _versions(self.spark, self.path) if ok]
        return done[-1] if done else None

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={v}")

    def commit(self, df: DataFrame, partition_by: str | None = None) -> int:
        """Write ``df`` as the next version and return its number."""
        existing = _versions(self.spark, self.path)
        nxt = (existing[-1][0] + 1) if existing else 0
        target = os.path.join(self.path, f"version={nxt}")
        writer = (df.repartition(partition_by) if partition_by else df).write
        writer.mode("errorifexists").parquet(target)
        return nxt


class PartitionedTable:
    """A table with a whole-number key, cut into ranges of ``span`` keys.

    A partition holds at most ``span`` distinct keys, however large the table grows. One writer
    at a time; any number of readers.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, span: int = 1_000_000):
        self.spark, self.path, self.schema, self.key, self.span = spark, path.rstrip("/"), schema, key, span
        self.places = VersionedTable(spark, f"{self.path}/places", StructType().add("part", "long").add("folder", "string"))

    def part(self) -> F.Column:
        return F.floor(F.coalesce(F.col(self.key), F.lit(-1)) / self.span).cast("long")

    def folders(self) -> dict[int, str]:
        """The folder of every partition; one entry each, so small enough for the driver."""
        return {r["part"]: r["folder"] for r in self.places.read().collect()}

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The whole table, or some of its partitions."""
        places = self.folders()
        folders = [f for p, f in places.items() if parts is None or p in set(parts)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, parts: list[int] | None = None) -> None:
        """Put ``rows`` in place of the partitions ``parts`` (all, by default), also where none are left."""
        self.write(rows.repartition(self.part()), parts)

    def write(self, rows: DataFrame, parts: list[int] | None) -> None:
        """:meth:`replace` for rows that lie together by key already."""
        folder = f"{self.path}/rows/{uuid4().hex}"
        part = "_part"
        rows.select(*self.schema.names, self.part().alias(part)).write.partitionBy(part).parquet(folder)
        places = {} if parts is None else {p: f for p, f in self.folders().items() if p not in set(parts)}
        places |= {p: f"{folder}/{part}={p}" for p in written_parts(self.spark, folder, part)}
        self.places.commit(self.spark.createDataFrame(list(places.items()), self.places.schema).coalesce(1))

    def touched(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self.part()).distinct().collect()]

    def upsert(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame],
               news: Callable[[DataFrame, DataFrame], DataFrame] | None = None, compared: Sequence[str] = ()) -> list[int]:
        """Merge ``rows`` into the partitions they fall in, which are returned.

        ``merge`` reduces old and new rows to those that stay, by key. They are brought together by
        ranges of the key, which serves both the merge and the writing. ``news`` picks from (rows,
        table) the rows that change the table; partitions without any are not written again. Of
        ``rows`` it gets the key and the columns ``compared``.
        """
        if news:
            # a stream's batch is read with all its columns at every use, so these few are kept meanwhile
            keys = rows.select(self.key, *compared).persist(StorageLevel.DISK_ONLY)
            try:
                parts = self.touched(keys)
                changed = self.touched(news(keys, self.read(parts))) if parts else parts
            finally:
                keys.unpersist()
        else:
            parts = changed = self.touched(rows)
        if changed:
            if len(changed) < len(parts):
                rows = rows.where(self.part().isin(changed))
            self.write(merge(self.read(changed).unionByName(rows).repartitionByRange(self.key)), changed)
        return parts


def written_parts(spark: SparkSession, folder: str, column: str) -> list[int]:
    """The partitions that a write to ``folder``, partitioned by ``column``, left there; none if it had no rows."""
    fs, hpath, _ = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return [int(n.removeprefix(f"{column}=")) for n in names if n.startswith(f"{column}=")]
