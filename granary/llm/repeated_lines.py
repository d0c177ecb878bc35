"""Lines that many documents share, kept in one document only.

Two Bloom filters, for lines met once and lines met at least twice, tell apart the lines that
may repeat. Only those are shuffled, as short digests, to count their documents exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_64_intdigest

from granary.llm.common import free_name, read_table, saved

WHITE = " \t\n\x0b\x0c\r"
HASHES = 4
BITS_PER_LINE = 12
BLOCK_BYTES = 1024
#: Largest filter, 128 MB. A fuller one lets more single lines through to the exact count.
MOST_BITS = 1 << 30


def line_keys(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Row, line number and key of every line whose key has at least ``least`` code points.

    The key is the line without white space at its ends, with A-Z in lower case.
    """
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    sizes = pc.list_value_length(lines).to_numpy(zero_copy_only=False)
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=WHITE))
    long = pc.greater_equal(pc.utf8_length(keys), least)
    at = np.flatnonzero(long.to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(sizes)), sizes)
    number = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return row[at], number[at], keys.filter(long).cast(pa.binary()).to_pylist()


def hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


class SeenTwice:
    """A Bloom filter of the hashes met once and one of those met again."""

    def __init__(self, bits: int):
        self.bits = np.uint64(bits)
        self.once, self.twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    def places(self, found: np.ndarray) -> np.ndarray:
        step = found >> np.uint64(32) | np.uint64(1)
        return (found[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) % self.bits

    @staticmethod
    def put(bits: np.ndarray, places: np.ndarray) -> None:
        np.bitwise_or.at(bits, places.ravel() >> np.uint64(3), np.uint8(1) << (places.ravel() & np.uint64(7)).astype(np.uint8))

    @staticmethod
    def has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
        return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & np.uint8(1)).all(axis=1)

    def add(self, found: np.ndarray) -> None:
        found, times = np.unique(found, return_counts=True)
        places = self.places(found)
        self.put(self.twice, places[(times > 1) | self.has(self.once, places)])
        self.put(self.once, places)


def seen_twice(spark: SparkSession, docs: DataFrame, least: int) -> SeenTwice:
    """The filters of the whole corpus; a key that two rows hold is always among the repeated ones.

    Every task fills its own pair. Their blocks are merged by number: what two tasks have met
    once each has been met twice.
    """
    lines = docs.select(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 1
    bits = min(MOST_BITS, max(BLOCK_BYTES * 8, 1 << (BITS_PER_LINE * lines - 1).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SeenTwice(bits)
        for batch in batches:
            rows, _, keys = line_keys(batch.column("text"), least)
            own.add(pd.DataFrame({"row": rows, "key": hashes(keys)}).drop_duplicates()["key"].to_numpy())
        once, twice = own.once.reshape(-1, BLOCK_BYTES), own.twice.reshape(-1, BLOCK_BYTES)
        used = np.flatnonzero(once.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array([x.tobytes() for x in bits_[used]], pa.binary()) for bits_ in (once, twice))],
                                         names=["block", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, *both in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = (np.frombuffer(x, np.uint8) for x in both)
                if block in known:
                    before = known[block]
                    once, twice = once | before[0], twice | before[1] | once & before[0]
                known[block] = once, twice
        yield pa.RecordBatch.from_arrays([pa.array(known.keys(), pa.int32()), pa.array([t.tobytes() for _, t in known.values()], pa.binary())],
                                         names=["block", "twice"])

    blocks = (docs.select("text").mapInArrow(fill, "block int, once binary, twice binary")
              .repartition("block").mapInArrow(merge, "block int, twice binary"))
    whole = SeenTwice(bits)
    for block, twice in blocks.collect():  # bounded by MOST_BITS
        whole.twice[block * BLOCK_BYTES:(block + 1) * BLOCK_BYTES] = np.frombuffer(twice, np.uint8)
    return whole


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def rest(text: str, numbers: np.ndarray | None) -> str:
        if numbers is None:
            return text
        gone = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(*x) for x in zip(texts, dropped, strict=True)], dtype=object)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, least: int = 20, documents: int = 3) -> DataFrame:
    """All columns of ``docs``, with shared lines taken out of ``text``, and ``n_lines`` (before) and ``n_dropped``.

    A line whose key (see ``line_keys``) has at least ``least`` code points and is found in at
    least ``documents`` documents stays only in the one with the largest ``doc_id``, wherever it
    occurs there. Rows with the same ``doc_id`` count as one document; rows without one count
    together as the smallest. A null text is an empty one, which has one empty line. Columns of
    ``docs`` that are called like the two new ones make way for them.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    mark = free_name(docs, "text_hash")
    repeated = spark.sparkContext.broadcast(seen_twice(spark, docs, least))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = repeated.value
        for batch in batches:
            rows, numbers, keys = line_keys(batch.column("text"), least)
            at = np.flatnonzero(filters.has(filters.twice, filters.places(hashes(keys))))
            row = pa.array(rows[at])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("mark").take(row), pa.array(numbers[at], pa.int32()),
                 pa.array([blake2b(keys[i], digest_size=16).digest() for i in at.tolist()], pa.binary())],
                names=["doc_id", "mark", "line", "key"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text").mapInArrow(
        suspects, f"doc_id {id_type}, mark long, line int, key binary")
    found = saved(spark, found, "repeated-lines")
    shared = saved(spark, found.select("doc_id", "key").distinct().groupBy("key")
                   .agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= documents), "shared-lines")
    dropped = (found.join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("last")))
               .groupBy("doc_id", "mark").agg(F.collect_set("line").alias("dropped")))
    marked = docs.withColumn(mark, F.xxhash64("text")).alias("d")
    joined = marked.join(dropped.alias("x"), F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.col(f"d.{mark}") == F.col("x.mark")), "left")
    return joined.select(
        *(without_lines("d.text", "x.dropped").alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns),
        F.size(F.split("d.text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce(F.size("x.dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines and of dropped lines per document, and the digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(spark, docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
