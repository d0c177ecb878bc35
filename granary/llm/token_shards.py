"""Token sequences in training order, as binary shards of fixed-length records.

Documents are tokenised, joined by an end token and cut into sequences. A keyed permutation
gives every sequence its slot in the training order; each shard holds one range of slots, so
a reader gets a random order by reading files front to back, and can resume at any record.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read_table, saved
from granary.llm.piece_codec import read_model
from granary.session import checkpoint_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary expects text to be split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = "\x00\x00"
ROUNDS = 4


def training_slots(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of sequences ``index`` in a keyed permutation of ``range(n)``.

    A Feistel network permutes the next power of four; numbers that land beyond ``n`` are
    permuted again until they fall inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            x = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def encoder(ranks: bytes):
    """The tokenizer and its end token, the first number that the vocabulary leaves free."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), len(table)


def token_streams(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's number and its tokens with the end token."""
    coder, end = encoder(ranks)
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            yield doc_id.as_py(), np.array([*coder.encode_ordinary(text.as_py()), end], dtype="<u2")


def write_training_order(spark: SparkSession, docs: DataFrame, path: str, ranks: bytes, length: int = 2048,
                         key: int = 11, records_per_shard: int = 4096) -> DataFrame:
    """Writes the shards below ``path`` and returns where each document's tokens lie.

    ``path/shard=K`` holds one file: the records of slots ``K * records_per_shard`` onwards,
    each ``length`` little-endian 16-bit tokens and a zero. Documents are packed end to end
    within an input partition; only its last sequence is filled up with end tokens. As with
    ``zipWithIndex``, a first pass counts per partition and a second one numbers, so ``docs``
    must come in the same partitions each time, as tables do; this is checked.

    Returns ``doc_id``, ``slot``, ``shard``, ``record``, ``start`` (token in the sequence) and
    ``n_tokens``, a row for each sequence that holds part of a document. Null and empty
    texts are one end token; repeated rows are written as often as they occur.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, rows = TaskContext.get().partitionId(), 0, []
        for doc_id, tokens in token_streams(batches, ranks):
            rows.append((part, doc_id, start, len(tokens)))
            start += len(tokens)
            if len(rows) == 10_000:
                yield as_batch(rows)
                rows = []
        yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          names=["part", "doc_id", "start", "n"])

    placed = saved(spark, texts.mapInArrow(count, "part int, doc_id long, start long, n long"), "token-counts")
    sizes = {r["part"]: -(-r["n"] // length) for r in placed.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    firsts, total = {}, 0
    for part in sorted(sizes):  # one number per input partition
        firsts[part], total = total, total + sizes[part]

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        _, end = encoder(ranks)
        held, n, done = [], 0, 0

        def cut(tokens: np.ndarray) -> pa.RecordBatch:
            rows = tokens.reshape(-1, length)
            slots = training_slots(firsts[part] + done + np.arange(len(rows)), total, key)
            return pa.RecordBatch.from_arrays([pa.array(slots), pa.array([r.tobytes() for r in rows], pa.binary())],
                                              names=["slot", "value"])

        for _, tokens in token_streams(batches, ranks):
            held.append(tokens)
            n += len(tokens)
            if n >= 256 * length:
                whole = np.concatenate(held)
                full = n // length * length
                yield cut(whole[:full])
                done, held, n = done + full // length, [whole[full:]], n - full
        if n:
            yield cut(np.append(np.concatenate(held), np.full(-n % length, end, "<u2")))
            done += -(-n // length)
        if done != sizes.get(part, 0):
            raise ValueError(f"partition {part} gave {done} sequences after {sizes.get(part, 0)}: save the documents first")

    shards = max(1, -(-total // records_per_shard))
    shard = F.floor(F.col("slot") / records_per_shard).cast("int")
    (texts.mapInArrow(sequences, "slot long, value binary").withColumn("shard", shard)
     .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot")
     .select("shard", F.col("value").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", SEPARATOR).text(path))

    def slots(batches):
        for batch in batches:
            index = batch["part"].map(firsts).to_numpy(np.int64) + batch["sequence"].to_numpy()
            yield batch.assign(slot=training_slots(index, total, key))[["doc_id", "slot", "start", "n_tokens"]]

    first, last = F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("n") - 1) / length)
    begin = F.greatest("start", F.col("sequence") * length)
    return (placed.withColumn("sequence", F.explode(F.sequence(first, last)))
            .select("part", "doc_id", "sequence", (begin - F.col("sequence") * length).cast("int").alias("start"),
                    (F.least(F.col("start") + F.col("n"), (F.col("sequence") + 1) * length) - begin).cast("int").alias("n_tokens"))
            .mapInPandas(slots, "doc_id long, slot long, start int, n_tokens int")
            .select("doc_id", "slot", shard.alias("shard"), F.pmod("slot", F.lit(records_per_shard)).cast("int").alias("record"),
                    "start", "n_tokens"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the whole corpus in training order to the shared folder; returns the documents' places."""
    path = f"{checkpoint_dir(spark)}/training-order-{uuid4().hex}"
    return write_training_order(spark, read_table(spark, folder, "documents"), path, read_model(name=RANKS_FILE))
