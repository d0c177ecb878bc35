"""Which tokens of two tokenizers cover the same bytes.

Both token sequences of a text are cut where their tokens end at the same byte. Over most of a
text the tokens match one to one, at a constant difference of their indexes; such stretches are
skipped in growing steps, and only the groups between them are walked through token by token.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read_table, saved, slices
from granary.llm.piece_codec import MODEL_FILE, SPACE, read_model
from granary.llm.token_shards import PATTERN, RANKS_FILE

#: The same vocabulary as RANKS_FILE, for texts that its library can't read.
BYTE_TOKENIZER = "byte_bpe_50k.json"
ENDLESS_GAP = re.compile(r"\s{100000}")
#: Pairs whose counts are sent to every task, about 10 MB; the others are joined.
COMMON_PAIRS = 1 << 18
REMEMBERED = 1 << 20


class ByteTokens:
    """Byte-level BPE; special tokens are plain text."""

    def __init__(self, folder: str):
        import tiktoken

        lines = (Path(folder) / RANKS_FILE).read_bytes().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.raw = sorted(ranks, key=ranks.get)
        self.folder = folder

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Tokens of a space and each text."""
        return [self.patient(" " + t) if len(t) >= 100_000 and ENDLESS_GAP.search(t) else self.coder.encode_ordinary(" " + t) for t in texts]

    def patient(self, text: str) -> list[int]:
        from tokenizers import Tokenizer

        slow = Tokenizer.from_file(str(Path(self.folder) / BYTE_TOKENIZER))
        slow.encode_special_tokens = True
        return slow.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """SentencePiece BPE with byte fallback, which adds the leading space itself."""

    def __init__(self, folder: str):
        import sentencepiece

        self.coder = sentencepiece.SentencePieceProcessor(model_proto=read_model(folder, MODEL_FILE))
        piece = self.coder.id_to_piece
        self.raw = [bytes([int(piece(i)[3:-1], 16)]) if self.coder.is_byte(i) else piece(i).replace(SPACE, " ").encode()
                    for i in range(self.coder.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)


def diagonal_stretches(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-to-one stretches and the groups between them, for two rising sequences with the same last end.

    Stretches: first index in a, first index in b, length. Groups: first and last index in a, then in b.
    The ends are compared at the present difference of the indexes, in steps that double until
    they differ and then halve. A group is walked through until both ends meet again, which gives
    the new difference.
    """
    a, b = (x.astype(np.int64).tobytes() for x in (ends_a, ends_b))
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    stretches, groups = [], []
    i = shift = 0
    n = len(list_a)
    while i < n:
        first, step, ahead = i, 8, 8 * shift
        at = 8 * i
        while at < 8 * n and a[at:at + step] == b[at + ahead:at + ahead + step]:
            at += step
            step *= 2
        while step > 8:
            step //= 2
            if a[at:at + step] == b[at + ahead:at + ahead + step]:
                at += step
        i = min(at // 8, n)
        if i > first:
            stretches.append((first, first + shift, i - first))
        if i == n:
            break
        j = i + shift
        first, second, x, y = i, j, list_a[i], list_b[j]
        while x != y:
            if x < y:
                i += 1
                x = list_a[i]
            else:
                j += 1
                y = list_b[j]
        groups.append((first, i, second, j))
        i += 1
        shift = j + 1 - i
    return np.array(stretches, np.int64).reshape(-1, 3), np.array(groups, np.int64).reshape(-1, 4)


class Names(dict):
    """Printed form of a one-to-one group, by its pair code."""

    def __init__(self, codes_b: int):
        super().__init__()
        self.codes_b = codes_b

    def __missing__(self, code: int) -> str:
        if len(self) >= REMEMBERED:
            self.clear()
        a, b = divmod(code, self.codes_b)
        self[code] = text = f"{a}|{b}"
        return text


class Aligner:
    """Aligns the tokens of two tokenizers, which have ``encode`` for texts and ``raw``, the bytes of each token."""

    def __init__(self, first, second):
        self.coders = first, second
        self.sizes = [np.fromiter(map(len, c.raw), np.int64, len(c.raw)) for c in self.coders]
        self.codes_b = len(second.raw)
        self.names = Names(self.codes_b)

    def tokens(self, texts: list[str]) -> list[list[list[int]]]:
        """Both token lists of every text; none where their bytes are not those of a space and the text."""
        both = [c.encode(texts) for c in self.coders]
        whole = [(" " + t).encode() if t else b"" for t in texts]
        same = [all(b"".join(map(c.raw.__getitem__, ids[k])) == whole[k] for c, ids in zip(self.coders, both, strict=True)) for k in range(len(texts))]
        return [[ids if ok else [] for ids, ok in zip(own, same, strict=True)] for own in both]

    def align(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """For each text: numbers of its tokens and groups, printed groups, and pair codes with their links and the end of its own."""
        lists = self.tokens(texts)
        counts = [np.fromiter(map(len, own), np.int64, len(texts)) for own in lists]
        a, b = (np.fromiter((i for ids in own for i in ids), np.int64, n.sum()) for own, n in zip(lists, counts, strict=True))
        # One after the other, the texts are like a single one: both sequences end together at each text's end.
        stretches, groups = diagonal_stretches(*(np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b), strict=True)))
        turn = np.arange(stretches[:, 2].sum()) - np.repeat(np.cumsum(stretches[:, 2]) - stretches[:, 2], stretches[:, 2])
        at_a, at_b = (np.repeat(stretches[:, k], stretches[:, 2]) + turn for k in (0, 1))
        single = a[at_a] * self.codes_b + b[at_b]
        link_a, link_b = self.links(a, b, groups)
        text_ends = np.cumsum(counts[0])
        # Printed groups, in the order of their first token.
        order = np.argsort(np.concatenate([at_a, groups[:, 0]]), kind="stable")
        names = np.empty(len(order), object)
        names[:len(single)] = list(map(self.names.__getitem__, single.tolist()))
        print_ids = lambda ids: ",".join(map(str, ids.tolist()))
        names[len(single):] = [f"{print_ids(a[i:j + 1])}|{print_ids(b[k:m + 1])}" for i, j, k, m in groups.tolist()]
        names = names[order].tolist()
        group_ends = np.searchsorted(np.concatenate([at_a, groups[:, 0]])[order], text_ends)
        starts = np.append(0, group_ends[:-1])
        printed = [";".join(names[i:j]) for i, j in zip(starts.tolist(), group_ends.tolist(), strict=True)]
        text = np.searchsorted(text_ends, np.concatenate([at_a, link_a]), "right")
        codes = np.concatenate([single, a[link_a] * self.codes_b + b[link_b]])
        span = len(self.sizes[0]) * self.codes_b
        keys, times = np.unique(text * span + codes, return_counts=True)
        ends = np.searchsorted(keys, np.arange(1, len(texts) + 1) * span)
        return *counts, group_ends - starts, printed, keys % span, times, ends

    def links(self, a: np.ndarray, b: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of overlapping tokens inside the groups: one for each stretch of bytes that no token end cuts."""
        inside = [np.repeat(groups[:, k], n := groups[:, k + 1] - groups[:, k] + 1) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) for k in (0, 2)]
        ends = [np.cumsum(size[ids[at]]) for size, ids, at in zip(self.sizes, (a, b), inside, strict=True)]
        cuts = np.union1d(*ends)
        return tuple(at[np.searchsorted(own, cuts)] for at, own in zip(inside, ends, strict=True))


_aligners: dict[str, Aligner] = {}


def aligner_for(folder: str) -> Aligner:
    """The worker's own aligner, kept between tasks."""
    if folder not in _aligners:
        _aligners[folder] = Aligner(ByteTokens(folder), PieceTokens(folder))
    return _aligners[folder]


def align_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` for every row.

    ``groups`` prints the token ids as ``a1,a2|b1;a3|b2``; ``links`` has each pair of ids whose
    tokens overlap, as ``a``, ``b`` and the ``times`` it does. Texts that are null or empty, or
    that a tokenizer changes, have no tokens. ``tokenizers`` is the folder of both vocabularies,
    found under the same path on every machine (default: TOKENIZER_DIR). Repeated rows are
    aligned alike; other columns are left behind.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(folder)
        for batch in batches:
            for part in slices(batch, about=1 << 20):
                n_a, n_b, n_groups, printed, codes, times, ends = aligner.align([t or "" for t in part.column("text").to_pylist()])
                pairs = pa.StructArray.from_arrays(
                    [pa.array(codes // aligner.codes_b, pa.int32()), pa.array(codes % aligner.codes_b, pa.int32()), pa.array(times, pa.int32())], ["a", "b", "times"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, (n_a, n_b, n_groups, printed)), pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pairs)],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, times: int>>")


def link_statistics(spark: SparkSession, aligned: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """Adds ``n_links``, ``n_best`` and ``count_sum`` to the rows of ``aligned`` (from ``align_documents``, saved), in place of ``links``.

    A pair of ids counts the rows that hold it linked. ``count_sum`` adds the counts of a row's
    links; ``n_best`` counts those whose count is the highest of their first id. The ``common``
    most frequent pairs are broadcast, so that almost all links find their counts without a
    shuffle; the others are joined.
    """
    rows = aligned.withColumn("row", F.monotonically_increasing_id())
    links = rows.select("row", F.inline("links"))
    counts = saved(spark, links.groupBy("a", "b").agg(F.count("*").alias("n")), "link-counts")
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = saved(spark, counts.join(best, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")), "link-counts")
    near = links.join(F.broadcast(counts.orderBy(F.desc("n"), "a", "b").limit(common)), ["a", "b"], "left")
    far = near.where("n is null").drop("n", "best").join(counts, ["a", "b"])
    sums = (near.where("n is not null").unionByName(far).groupBy("row")
            .agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return rows.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the numbers of tokens, groups and links, how common its links are, and a digest of its groups."""
    aligned = align_documents(read_table(spark, folder, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256")
    kept = saved(spark, aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned")
    return link_statistics(spark, kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
