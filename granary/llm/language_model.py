"""Log-probabilities of documents, by word counts and by a causal self-attention model.

Word counts of the whole corpus give the base score. The model's score comes from attention
over subwords, mixed with the frequencies of words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.attention import FREQUENT, KNOWN, STRIDE, AttentionModel, company, places
from granary.llm.common import fold, read_table, saved
from granary.llm.piece_codec import read_model
from granary.llm.token_shards import encoder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END = b""  # stands for the end of a text among its words, which are never empty
HELD_WORDS = 300_000
CACHED_WORDS = 400_000
#: Every training text has one of so many turns; a round of training takes those from one number to the next.
TURNS = 4096
ROUNDS = (0, 256, 512, 1024, 2048, TURNS)
#: Corpora with fewer windows are gone through again until they reach this number, at most so many times.
LEAST_VISITS, EPOCHS = 240_000, 4


def words_of(raw: bytes) -> list[bytes]:
    """Words of a UTF-8 text, ASCII letters lowered, split at ASCII white space, and the end."""
    return [*raw.lower().split(), END]


class Cutter:
    """Cuts words into subword numbers, remembering words it has seen."""

    def __init__(self, ranks: bytes):
        self.coder, self.end = encoder(ranks)
        self.known: dict[bytes, bytes] = {}
        #: Subwords that begin a word or end the text; no others start with a space.
        self.begins = np.array([i == self.end or self.coder.decode_single_token_bytes(i)[:1] == b" " for i in range(self.end + 1)])

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The subwords of each word as the bytes of 16-bit numbers."""
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        known[END] = np.uint16(self.end).tobytes()
        for word in set(words).difference(known):
            known[word] = np.array(self.coder.encode_ordinary(" " + word.decode("utf-8", "replace")), np.uint16).tobytes()
        return [known[word] for word in words]


def count_words(raw: DataFrame) -> DataFrame:
    """``word`` and its count ``c`` over all texts (binary column ``raw``), ends included."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["raw"]:
                counts.update(words_of(text))
                if len(counts) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})

    return raw.select("raw").mapInPandas(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def subword_counts(counts: DataFrame, ranks: bytes) -> np.ndarray:
    """Corpus count of each subword; the driver receives one row per subword at most."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = Cutter(ranks)
        total = np.zeros(cutter.end + 1)
        for batch in batches:
            cut = cutter(batch["word"].tolist())
            sizes = np.fromiter(map(len, cut), np.int64, len(cut)) // 2
            total += np.bincount(np.frombuffer(b"".join(cut), np.uint16), np.repeat(batch["c"], sizes), len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"subword": seen, "c": total[seen]})

    rows = counts.mapInPandas(run, "subword int, c double").groupBy("subword").agg(F.sum("c").alias("c")).toPandas()
    out = np.zeros(encoder(ranks)[1] + 1)
    out[rows["subword"]] = rows["c"]
    return out


def cut_texts(texts: DataFrame, ranks: bytes) -> DataFrame:
    """``turn`` and, for the binary column ``raw``, the ``pieces`` as the bytes of 16-bit numbers, in order of turns."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = Cutter(ranks)
        for batch in batches:
            yield pd.DataFrame({"turn": batch["turn"], "pieces": [b"".join(cutter(words_of(raw))) for raw in batch["raw"]]})

    return texts.select("turn", "raw").mapInPandas(run, "turn int, pieces binary").sortWithinPartitions("turn")


def parts_of(batches: Iterable[pd.DataFrame], texts: int = 250) -> Iterator[tuple[float, list[np.ndarray]]]:
    """Cut texts, some at a time, each time with the share of all turns that is still to come."""
    for whole in batches:
        for at in range(0, len(whole), texts):
            some = whole.iloc[at:at + texts]
            yield 1 - some["turn"].iloc[0] / TURNS, [np.frombuffer(p, np.uint16) for p in some["pieces"]]


def cell_sums(rows: DataFrame, cells: int) -> np.ndarray:
    """Sums of ``x`` by ``cell``, a number below ``cells``; they reach the driver as packed arrays."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"cells": [batch["cell"].to_numpy(np.int32).tobytes()], "sums": [batch["x"].to_numpy(float).tobytes()]})

    out = np.zeros(cells)
    for r in rows.groupBy("cell").agg(F.sum("x").alias("x")).mapInPandas(pack, "cells binary, sums binary").collect():
        out[np.frombuffer(r["cells"], np.int32)] = np.frombuffer(r["sums"])
    return out


def fitted_attention(cut: DataFrame, by_subword: np.ndarray) -> tuple[AttentionModel, int]:
    """The attention model after learning from every window of all ``cut`` texts, and the number of those windows.

    The texts take part in order of their turns, in rounds that double in size. In a round
    every task trains the model on its own texts; the next round starts from the mean of
    their weights, by number of windows. Small corpora are gone through up to ``EPOCHS`` times.
    """
    place = places(by_subword)

    def count_company(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(KNOWN * 2 * FREQUENT, np.float32)
        for _, texts in parts_of(batches):
            np.add.at(total, company(place, texts), np.float32(1))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"cell": seen, "x": total[seen]})

    beside = cell_sums(cut.mapInPandas(count_company, "cell int, x float"), KNOWN * 2 * FREQUENT)
    model = AttentionModel.untrained(by_subword, beside.astype(np.float32).reshape(KNOWN, -1))
    epochs = int(np.clip(np.ceil(LEAST_VISITS * STRIDE / max(1, by_subword.sum())), 1, EPOCHS))
    sizes, learnt = {k: w.size for k, w in model.weights.items()}, 0
    cells = sum(sizes.values())

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = replace(model, weights=dict(model.weights))
        n, _ = own.fit(parts_of(batches), epochs)
        if n:
            flat = np.concatenate([own.weights[k].ravel() for k in sizes]).astype(float)
            yield pd.DataFrame({"cell": np.arange(cells + 1), "x": np.append(flat * n, n)})

    for start, end in pairwise(ROUNDS):
        sums = cell_sums(cut.where(F.col("turn").between(start, end - 1)).mapInPandas(train, "cell int, x double"), cells + 1)
        if sums[-1]:
            learnt += int(sums[-1])
            each = np.split(sums[:-1] / sums[-1], np.cumsum(list(sizes.values()))[:-1])
            model.weights = {k: w.reshape(model.weights[k].shape).astype(np.float32) for k, w in zip(sizes, each, strict=True)}
    return model, learnt


def common_words(counts: DataFrame, most: int) -> tuple[dict[bytes, int], int]:
    """All words counted at least as often as a threshold, at most ``most`` of them, and the threshold."""
    by_count = counts.groupBy("c").count().orderBy(F.desc("c"))
    threshold, held = None, 0
    for r in by_count.toLocalIterator():
        held += r["count"]
        if held > most:
            break
        threshold = r["c"]
    if threshold is None:
        return {}, 2**62
    return {bytes(r["word"]): r["c"] for r in counts.where(F.col("c") >= threshold).collect()}, threshold


def score_documents(spark: SparkSession, docs: DataFrame, training: DataFrame, ranks: bytes,
                    most_common: int = 150_000, attention_share: float = 0.8) -> DataFrame:
    """Base and model log10 probability of every row of ``docs``; both tables have ``doc_id`` and ``text``.

    With ``c`` a token's count in the training texts, ``N`` all tokens there and ``V`` the
    distinct ones, the base score adds up ``log10((c + 1) / (N + V + 1))``. Counts of up to
    ``most_common`` words go to the tasks; rarer words are joined by Spark. The attention model
    learns from all training texts; every task of a round trains its own copy, so scores depend a
    little on how the table is partitioned. A word's probability is a mixture: ``attention_share``
    from the model, which spells the word and ends it, the rest from its frequency in the training
    texts. The probabilities of all texts add up to at most 1.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``. Null and
    empty texts consist of their end; repeated rows are scored each on their own.
    """
    binary = F.coalesce("text", F.lit("")).cast("binary").alias("raw")
    counts = saved(spark, count_words(training.select(binary)), "word-counts")
    n, v = (int(x or 0) for x in counts.agg(F.sum("c"), F.count("*")).first())
    common, threshold = common_words(counts, most_common)
    cut = saved(spark, cut_texts(training.select(fold(F.col("doc_id"), TURNS).alias("turn"), binary), ranks), "cut-texts")
    model, _ = fitted_attention(cut, subword_counts(counts, ranks))
    held = spark.sparkContext.broadcast((common, model))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (known, attention), cutter, row = held.value, Cutter(ranks), TaskContext.get().partitionId() << 40
        for whole in batches:
            for at in range(0, len(whole), 50):
                batch = whole.iloc[at:at + 50]
                texts = [words_of(raw) for raw in batch["raw"]]
                words = [w for text in texts for w in text]
                starts = np.cumsum([0, *map(len, texts)])[:-1]
                c = np.array([known.get(w, 0) for w in words], dtype=float)
                cut = cutter(words)
                sizes = np.fromiter(map(len, cut), np.int64, len(cut)) // 2
                pieces = np.frombuffer(b"".join(cut), np.uint16)
                places = np.append(0, np.cumsum(sizes))
                spelled, new_word = attention.spelled(np.split(pieces, places[starts[1:]]), cutter.begins)
                # The next subword begins a word: that ends this one, and is given for the next.
                new_word = new_word[places[:-1]]
                ends = np.append(new_word[1:], 0.0)
                ends[np.append(starts[1:], len(words)) - 1] = 0.0  # nothing follows a text's end
                spelled = np.add.reduceat(spelled, places[:-1]) - new_word + ends + np.log(attention_share)
                with np.errstate(divide="ignore"):
                    mixed = np.where(c > 0, np.logaddexp(spelled, np.log((1 - attention_share) * c / max(1, n))), 0)
                rare = np.split(c == 0, starts[1:])
                yield pd.DataFrame({
                    "row": row + np.arange(len(batch)), "doc_id": batch["doc_id"], "n_tokens": [len(t) for t in texts],
                    "n_common": np.add.reduceat((c > 0).astype(np.int64), starts), "common": np.add.reduceat(np.log10(c + 1), starts),
                    "score": np.add.reduceat(mixed, starts) / np.log(10),
                    "rare": [[text[i] for i in np.flatnonzero(r)] for text, r in zip(texts, rare, strict=True)],
                    "spelled": [x[r] for x, r in zip(np.split(spelled, starts[1:]), rare, strict=True)]})
                row += len(batch)

    scored = saved(spark, docs.select("doc_id", binary).mapInPandas(
        run, "row long, doc_id long, n_tokens long, n_common long, common double, score double, rare array<binary>, spelled array<double>"),
        "scored-texts")
    by_count = F.log((1 - attention_share) * F.col("c") / max(1, n))
    mixed = F.greatest("spelled", by_count) + F.log1p(F.exp(-F.abs(F.col("spelled") - by_count)))
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("x")).select("row", F.col("x.rare").alias("word"), "x.spelled")
            .join(counts.where(F.col("c") < threshold), "word", "left")
            .groupBy("row").agg(F.count("c").alias("n_rare"), F.sum(F.log10(F.col("c") + 1)).alias("rare_sum"),
                                F.sum(F.coalesce(mixed, "spelled")).alias("rare_score")))
    zero = lambda name: F.coalesce(name, F.lit(0))
    base = F.col("common") + zero("rare_sum") - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))
    return (scored.drop("rare", "spelled").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_common") + zero("n_rare")).alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (F.col("score") + zero("rare_score") / math.log(10)).alias("score")))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole corpus, learnt from the documents outside the held-out seventh."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 7) == 2
    found = score_documents(spark, docs, docs.where(~held_out), read_model(name=RANKS_FILE))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
