"""Quality scores: a Gaussian-kernel ridge fit over document statistics, calibrated.

Random Fourier features stand in for the kernel, so the fit is one sum of small matrices
over the partitions. An isotonic map turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import fold, id_and_text, read_table, saved

STATISTICS = ["log_bytes", "log_words", "word_length", "distinct_words", "top_word", "repeated_lines",
              "line_length", "upper", "digits", "stops", "symbols", "pipes", "accents", "loud_words"]

BYTES = np.arange(256)
KINDS = np.stack([
    (BYTES >= 65) & (BYTES <= 90),                       # upper case
    (BYTES >= 97) & (BYTES <= 122),                      # lower case
    (BYTES >= 48) & (BYTES <= 57),                       # digits
    np.isin(BYTES, list(b".,;:!?'\"-()")),               # ordinary punctuation
    np.isin(BYTES, list(b"#$%&*+/<=>@[\\]^_`{}~")),      # symbols
    BYTES == ord("|"),
    BYTES >= 128,
], axis=1).astype(float)


def statistics(text: str) -> list[float]:
    """The numbers of ``STATISTICS`` for one whole text; all zero where there is nothing to count."""
    raw = text.encode("utf-8", "replace")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    upper, lower, digits, stops, symbols, pipes, accents = (
        np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ KINDS)
    n, size, letters = max(1, len(words)), max(1, len(raw)), max(1.0, upper + lower + accents)
    counts = Counter(words)
    inked = sum(map(len, counts.elements())) if words else 0
    unique_lines = sum(map(len, set(lines)))
    return [np.log1p(len(raw)), np.log1p(len(words)), inked / n, len(counts) / n**0.9,
            max(counts.values(), default=0) / n, 1 - unique_lines / max(1, sum(map(len, lines))) if lines else 0.0,
            np.log1p(size / max(1, len(lines))), upper / letters, digits / size, stops / n, symbols / n,
            pipes / n, accents / letters, raw.count(b"!!") / n]


@dataclass
class QualityModel:
    """Everything a task needs to score statistics: scaling, feature map, weights, calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -5, 5)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(x))])

    def raw_score(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw_score(x), self.knots, self.levels), 0, 1)


def pooled(values: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of ``sums / sizes`` on increasing ``values``: block centres and levels."""
    blocks: list[list[float]] = []
    for v, s, n in zip(values, sums, sizes, strict=True):
        blocks.append([v * n, s, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    found = np.array(blocks)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``x`` of its text's statistics."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [statistics(t) for t in batch["text"]]})

    return id_and_text(docs).mapInPandas(run, "doc_id long, x array<double>")


def train_quality(labelled: DataFrame, n_features: int = 256, width: float = 3.0, ridge: float = 1e-3,
                  seed: int = 7, bins: int = 1000) -> QualityModel | None:
    """A model from rows of statistics ``x`` and ``label`` (0 or 1); None without any row.

    All labelled rows take part. The driver receives sums only: the moments of the
    statistics, one ``n_features`` squared matrix, and label counts per score bin.
    """
    d = len(STATISTICS)
    moments = labelled.agg(F.count("*").alias("n"),
                           *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(d)],
                           *[F.stddev_pop(F.col("x")[i]).alias(f"s{i}") for i in range(d)]).first()
    if not moments["n"]:
        return None
    random = np.random.default_rng(seed)
    model = QualityModel(np.array([moments[f"m{i}"] for i in range(d)]),
                         np.array([max(moments[f"s{i}"], 1e-6) for i in range(d)]),
                         random.normal(size=(d, n_features)) / width, random.uniform(0, 2 * np.pi, n_features),
                         np.zeros(n_features + 1), np.zeros(1), np.zeros(1))
    size = n_features + 2

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                z = np.column_stack([model.features(np.stack(batch["x"])), batch["label"].astype(float)])
                total += z.T @ z
        yield pd.DataFrame({"cell": np.arange(size * size), "v": total.ravel()})

    cells = labelled.mapInPandas(products, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v")).toPandas()
    gram = np.zeros(size * size)
    gram[cells["cell"]] = cells["v"]
    gram = gram.reshape(size, size)
    model.weights = np.linalg.solve(gram[:-1, :-1] + ridge * moments["n"] / n_features * np.eye(size - 1), gram[:-1, -1])

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"bin": np.round(np.clip(model.raw_score(np.stack(batch["x"])), -1, 2) * bins)
                                    .astype("int32"), "label": batch["label"]})

    at = (labelled.mapInPandas(binned, "bin int, label int").groupBy("bin")
          .agg(F.sum("label").alias("s"), F.count("*").alias("n")).toPandas().sort_values("bin"))
    model.knots, model.levels = pooled(at["bin"].to_numpy() / bins, at["s"].to_numpy(float), at["n"].to_numpy(float))
    return model


def score_statistics(rows: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted``; without a model every text scores 0.5."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = model is not None and len(batch)
            score = model.score(np.stack(batch["x"])) if known else np.full(len(batch), 0.5)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score,
                                "predicted": (score >= 0.5).astype("int32")})

    return rows.mapInPandas(run, "doc_id long, score double, predicted int")


def learn_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> tuple[QualityModel | None, DataFrame]:
    """The model learnt from labelled documents outside the held-out third, and all documents' statistics.

    Contradicting labels of one document count as the lower one.
    """
    rows = saved(spark, document_statistics(docs), "quality-statistics")
    known = (labels.where((fold(F.col("doc_id"), 3) != 1) & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")))
    return train_quality(rows.join(known, "doc_id").select("x", "label")), rows


def good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores 0.5 or more."""
    model, _ = learn_quality(spark, docs, labels)
    if model is None:
        return docs

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))))

    return docs.where(score(F.coalesce("text", F.lit(""))) >= 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the corpus.

    The texts are read once: their statistics are saved, then fitted and scored. Repeated
    rows are scored each on their own, null and empty texts from zero statistics.
    """
    model, rows = learn_quality(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    held_out = (fold(F.col("doc_id"), 3) == 1).alias("held_out")
    return score_statistics(rows, model).select("doc_id", held_out, "score", "predicted")
