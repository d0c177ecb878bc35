"""Benchmark passages in training documents, found by spaced seeds and checked word by word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read_table, saved

WORD = re.compile(r"[^\W_]+")
#: Word positions that count (1) and that may differ (0) in a window.
MASKS = ("11111", "1101011", "11001101", "101100011")
FILTER_BITS = 27
FILTER_SHIFTS = (0, 18, 37)
#: Words hashed in one go: few enough for the processor's cache.
GROUP_WORDS = 1 << 16


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of the text, in lower case and without punctuation."""
    import xxhash

    return np.array([xxhash.xxh64_intdigest(w) for w in WORD.findall(text.lower())], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def seed_hashes(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes of all windows under each mask; masked positions take no part."""
    for number, mask in enumerate(MASKS, 1):
        n = len(words) - len(mask) + 1
        if n > 0:
            total = np.full(n, number, dtype=np.uint64)
            for at in (i for i, bit in enumerate(mask) if bit == "1"):
                total = mixed(total + words[at:at + n])
            yield np.arange(n), total


def filter_place(hashes: np.ndarray, shift: int) -> np.ndarray:
    """One of the bits of the fixed-size filter that belong to each hash."""
    return (hashes >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)


def grouped_words(batch: pd.DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word hashes of neighbouring documents, about ``GROUP_WORDS`` words at a time."""
    ids, parts, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
        ids.append(doc_id)
        parts.append(word_hashes(text))
        size += len(parts[-1])
        if size >= GROUP_WORDS:
            yield ids, parts
            ids, parts, size = [], [], 0
    if ids:
        yield ids, parts


def benchmark_seeds(items: DataFrame) -> DataFrame:
    """``item_id``, ``words`` (hashes) and ``seeds`` (position, hash) of every benchmark item."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_hashes(t) for t in batch["text"]]
            seeds = [[{"q": int(p), "seed": int(h)} for at, hs in seed_hashes(w)
                      for p, h in zip(at, hs.view(np.int64), strict=True)] for w in words]
            yield pd.DataFrame({"item_id": batch["item_id"], "item": [w.view(np.int64) for w in words], "seeds": seeds})

    return (items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
            .mapInPandas(run, "item_id long, item array<long>, seeds array<struct<q:int,seed:long>>"))


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of all seeds: 16 MB, whatever the size of the benchmark."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = batch["seed"].to_numpy().view(np.uint64)
            places = np.concatenate([filter_place(hashes, shift) for shift in FILTER_SHIFTS])
            yield pd.DataFrame({"byte": (places >> np.uint64(3)).astype(np.int64),
                                "bit": (1 << (places & np.uint64(7)).astype(np.int64)).astype(np.int32)})

    found = seeds.select("seed").mapInPandas(run, "byte long, bit int").groupBy("byte").agg(F.bit_or("bit").alias("bit"))
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    rows = found.toPandas()
    bits[rows["byte"]] = rows["bit"]
    return bits


def suspect_regions(docs: DataFrame, bits, longest: int) -> DataFrame:
    """Stretches of documents around windows that the filter lets pass.

    Each row holds the stretch as word hashes, widened by ``longest`` words on both sides,
    and its windows (position, hash). Overlapping stretches are one row.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, key = bits.value, TaskContext.get().partitionId() << 36
        for batch in batches:
            out = []
            for ids, parts in grouped_words(batch):
                words = np.concatenate(parts)
                ends = np.cumsum([len(p) for p in parts])
                at, seeds = [], []
                for mask, (places, hashes) in zip(MASKS, seed_hashes(words), strict=False):
                    for shift in FILTER_SHIFTS:
                        p = filter_place(hashes, shift)
                        hit = (known[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1 > 0
                        places, hashes = places[hit], hashes[hit]
                    owner = np.searchsorted(ends, places, "right")
                    within = places + len(mask) <= ends[owner]
                    at.append(places[within])
                    seeds.append(hashes[within])
                if not sum(map(len, at)):
                    continue
                at, seeds = np.concatenate(at), np.concatenate(seeds).view(np.int64)
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order]
                owner = np.searchsorted(ends, at, "right")
                apart = (np.diff(at) > 2 * longest) | (np.diff(owner) > 0)
                for part in np.split(np.arange(len(at)), np.flatnonzero(apart) + 1):
                    doc = owner[part[0]]
                    first = int(ends[doc]) - len(parts[doc])
                    places = at[part] - first
                    start = max(0, int(places[0]) - longest)
                    key += 1
                    out.append((key, ids[doc], start, parts[doc][start:places[-1] + longest + 1].view(np.int64),
                                [{"p": int(p), "seed": int(s)} for p, s in zip(places, seeds[part], strict=True)]))
            yield pd.DataFrame(out, columns=["region", "doc_id", "start", "words", "hits"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, "region long, doc_id long, start int, words array<long>, hits array<struct<p:int,seed:long>>")


def best_overlap(same: np.ndarray, similarity: float) -> tuple[int, int]:
    """The stretch [start, end) with the most agreeing words beyond what ``similarity`` asks for."""
    gains = np.append(0.0, np.cumsum(np.where(same, 1 - similarity, -similarity)))
    lowest = np.minimum.accumulate(gains)
    end = int(np.argmax(gains - lowest))
    return int(np.argmin(gains[:end + 1])), end


def find_overlaps(spark: SparkSession, docs: DataFrame, items: DataFrame, similarity: float = 0.8,
                  enough_words: int = 13) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    Windows of both sides are joined on their seeds. Around each hit, document and item are
    laid over each other and compared word by word; the best stretch in which at least
    ``similarity`` of the words agree counts if ``enough_words`` of them agree, or that share
    of a shorter item. Columns: ``doc_id``, ``item_id``, ``start_word`` and ``end_word`` in
    the document, ``matched_words``, ``item_words``. Null and empty texts match nothing;
    items of under five words cannot be found; repeated rows give one row.
    """
    bench = saved(spark, benchmark_seeds(items), "benchmark-seeds")
    seeds = bench.select("item_id", F.inline("seeds"))
    longest = bench.agg(F.max(F.size("item"))).first()[0] or 0
    bits = spark.sparkContext.broadcast(seed_filter(seeds))
    regions = saved(spark, suspect_regions(docs, bits, longest), "suspect-regions")
    laid = (regions.select("region", "start", F.inline("hits")).join(seeds, "seed")
            .select("region", "item_id", (F.col("p") - F.col("q") - F.col("start")).alias("at")).distinct())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                low, high = max(0, -r.at), min(len(r.item), len(r.words) - r.at)
                same = r.item[low:high] == r.words[r.at + low:r.at + high]
                a, b = best_overlap(same, similarity)
                matched = int(same[a:b].sum())
                if matched >= min(enough_words, similarity * len(r.item)) and matched >= similarity * (b - a) > 0:
                    first = r.start + r.at + low
                    out.append((r.doc_id, r.item_id, first + a, first + b, matched, len(r.item)))
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "start_word", "end_word", "matched_words", "item_words"])

    found = (laid.join(regions.select("region", "doc_id", "start", "words"), "region")
             .join(bench.select("item_id", "item"), "item_id")
             .mapInPandas(compare, "doc_id long, item_id long, start_word int, end_word int, matched_words int, item_words int"))
    best = F.max_by(F.struct("start_word", "end_word", "matched_words", "item_words"),
                    F.struct("matched_words", -F.col("start_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def clean_documents(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    found = saved(spark, find_overlaps(spark, docs, items).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the whole corpus (see ``find_overlaps``)."""
    return find_overlaps(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
