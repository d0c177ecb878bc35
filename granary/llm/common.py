"""Shared steps of the corpus jobs: reading, folds, bounded samples, intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import checkpoint_dir

SAMPLE_RANGE = 1 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole ``text`` (null: empty); every other column is left behind."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def fold(key: Column, parts: int) -> Column:
    """crc32 of the key as text, modulo ``parts``; a null key counts as the empty text."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def hash_sample(rows: DataFrame, key: str, about: int) -> DataFrame:
    """About ``about`` rows (all, if there are fewer), chosen by a hash of ``key``.

    The choice depends on the keys alone, so a task that runs again chooses the same rows.
    """
    total = rows.count()
    if total <= about:
        return rows
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(SAMPLE_RANGE))
    return rows.where(drawn < int(SAMPLE_RANGE * about / total))


def saved(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """The rows as a Parquet table in the shared checkpoint folder.

    This cuts the lineage: what reads the table needs no executor that made it.
    """
    path = f"{checkpoint_dir(spark)}/{name}-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column is called so."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, column: str = "text", about: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``about`` bytes of text; a longer text is a piece of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + about, "right"))
        yield batch.slice(at, max(end - at, 1))
        at = max(end, at + 1)
