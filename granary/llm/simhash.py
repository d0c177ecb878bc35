"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read_table, saved
from granary.llm.components import connected_components

SEED = 42
FANOUT = 8
PAIRS_AT_ONCE = 500_000


def fingerprint(raw: bytes, width: int) -> int:
    """SimHash of the UTF-8 text: bit i is set if over half of the shingle hashes have it.

    Shingles are ``width`` words (ASCII letters lowered, split at ASCII white space) joined
    by single spaces; a shorter text is one shingle, and a text without words gives 0.
    """
    import xxhash

    words = raw.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, ends = np.append(0, ends[:-1]), ends - 1
    total = max(1, len(words) - width + 1)
    ends = ends[min(width, len(words)) - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, total, 8192):
        spans = zip(starts[at:min(at + 8192, total)].tolist(), ends[at:at + 8192].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``fp``, the 64 bits as a signed long; a null text counts as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, width) for t in batch["raw"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": found.view(np.int64)})

    raw = F.coalesce("text", F.lit("")).cast("binary").alias("raw")
    return docs.select("doc_id", raw).mapInPandas(run, "doc_id long, fp long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayForest:
    """One hierarchical index per group over codes sorted by (group, Gray rank).

    A node covers up to ``FANOUT`` consecutive nodes below it and keeps the bit pattern that
    all its codes share. Two nodes are at least as far apart as their shared patterns
    differ; going down, more bits are shared and differences accumulate, until a pair of
    whole nodes is pruned or two codes remain.
    """

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        self.every, self.some, self.first = [codes], [codes], [np.arange(len(codes) + 1)]
        while len(groups) > 1 and (groups[1:] == groups[:-1]).any():
            new = np.append(True, groups[1:] != groups[:-1])
            place = np.arange(len(groups)) - np.flatnonzero(new)[np.cumsum(new) - 1]
            starts = np.flatnonzero(place % FANOUT == 0)
            self.first.append(np.append(starts, len(groups)))
            self.every.append(np.bitwise_and.reduceat(self.every[-1], starts))
            self.some.append(np.bitwise_or.reduceat(self.some[-1], starts))
            groups = groups[starts]
        self.labels = np.arange(len(codes))

    def distance(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        every, some = self.every[level], self.some[level]
        open_bits = (every[a] ^ some[a]) | (every[b] ^ some[b])
        return np.bitwise_count((every[a] ^ every[b]) & ~open_bits)

    def below(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of children of the given node pairs, each pair once."""
        first = self.first[level]
        wide, deep = first[b + 1] - first[b], first[a + 1] - first[a]
        sizes = wide * deep
        k = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        wide = np.repeat(wide, sizes)
        i, j = np.repeat(first[a], sizes) + k // wide, np.repeat(first[b], sizes) + k % wide
        keep = i <= j
        return i[keep], j[keep]

    def unite(self, a: np.ndarray, b: np.ndarray) -> bool:
        changed = False
        while (differ := self.labels[a] != self.labels[b]).any():
            a, b, changed = a[differ], b[differ], True
            x, y = self.labels[a], self.labels[b]
            np.minimum.at(self.labels, np.maximum(x, y), np.minimum(x, y))
            while (self.labels != (up := self.labels[self.labels])).any():
                self.labels = up
        return changed

    def spans(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Smallest and largest component label in each node, by level."""
        low, high = [self.labels], [self.labels]
        for first in self.first[1:]:
            low.append(np.minimum.reduceat(low[-1], first[:-1]))
            high.append(np.maximum.reduceat(high[-1], first[:-1]))
        return low, high

    def link(self, distance: int) -> np.ndarray:
        """Component label (a row number) of each code, linking codes within ``distance`` bits.

        Pairs of nodes whose codes are all in one component already are passed over, so a
        dense family costs far less than its pairs. At most ``PAIRS_AT_ONCE`` node pairs
        are opened together.
        """
        top = len(self.first) - 1
        roots = np.arange(len(self.every[top]))
        stack, (low, high) = [(top, roots, roots)], self.spans()
        while stack:
            level, a, b = stack.pop()
            if level == 0:
                if self.unite(a, b):
                    low, high = self.spans()
                continue
            todo = (low[level][a] != high[level][b]) | (high[level][a] != low[level][b])
            a, b = self.below(level, a[todo], b[todo])
            near = self.distance(level - 1, a, b) <= distance
            a, b = a[near], b[near]
            step = PAIRS_AT_ONCE // (FANOUT * FANOUT if level > 1 else 1)
            for part in (a != b, a == b) if level > 1 else (a != b,):  # within a node first, then across
                x, y = a[part], b[part]
                stack += [(level - 1, x[i:i + step], y[i:i + step]) for i in range(0, len(x), step)]
        return self.labels


def near_links(codes: DataFrame, distance: int, group_rows: int = 200_000) -> DataFrame:
    """Links (a, b) that connect the distinct codes ``fp`` as all pairs within ``distance`` bits would.

    The bits are cut into ``distance + 1`` blocks. Two near codes agree in a block at least,
    so codes are grouped by each block's value, the top level of the index. A group of over
    ``group_rows`` codes is dealt into parts by hash, and each pair of parts becomes a group
    of its own: no task holds more than two parts, and no pair is missed.
    """
    cuts = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    blocks = [F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) + F.lit(i << 32)
              for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    keyed = codes.select("fp", F.explode(F.array(*blocks)).alias("block"))
    # At most (distance + 1) * 2 ** (bits of a block) rows, whatever the number of codes.
    large = (keyed.groupBy("block").count().where(F.col("count") > group_rows)
             .select("block", F.ceil(F.col("count") / group_rows).alias("parts")))
    own = F.pmod(F.xxhash64(F.lit("part"), "fp"), F.col("parts"))
    cells = (keyed.join(F.broadcast(large), "block", "left").fillna(1, ["parts"])
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("fp", F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))

    def stars(groups: np.ndarray, found: np.ndarray) -> pd.DataFrame:
        bits = found.view(np.uint64)
        order = np.lexsort((gray_rank(bits), groups))
        groups, bits = groups[order], bits[order]
        labels = GrayForest(groups, bits).link(distance)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pd.DataFrame({"a": bits[linked].view(np.int64), "b": bits[labels[linked]].view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, n = [], 0
        for batch in batches:
            kept.append(batch)
            n += len(batch)
            if n >= group_rows:
                rows = pd.concat(kept)
                cell = rows["cell"].to_numpy()
                cut = int(np.searchsorted(cell, cell[-1]))  # the last group may go on
                if cut:
                    yield stars(cell[:cut], rows["fp"].to_numpy()[:cut])
                kept = [rows.iloc[cut:]]
                n = len(kept[0])
        if n:
            rows = pd.concat(kept)
            yield stars(rows["cell"].to_numpy(), rows["fp"].to_numpy())

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, "a long, b long")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Documents within ``distance`` bits are linked; the component is the smallest ``doc_id``
    that links reach. Only distinct fingerprints are compared, so copies cost nothing. Texts
    without words share fingerprint 0 and are linked like any other; repeated rows stay.
    """
    rows = saved(spark, fingerprints(docs, width), "fingerprints")
    first = saved(spark, rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(spark, near_links(first.select("fp"), distance))
    members = found.join(first, F.col("node") == F.col("fp"))
    lowest = members.groupBy("root").agg(F.min("first").alias("component"))
    groups = (first.join(members.join(lowest, "root").select("fp", "component"), "fp", "left")
              .select("fp", F.coalesce("component", "first").alias("component_id")))
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group; of rows that share it, one."""
    kept = near_duplicate_groups(spark, docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents of the whole corpus (see ``near_duplicate_groups``)."""
    return near_duplicate_groups(spark, read_table(spark, folder, "documents"))
