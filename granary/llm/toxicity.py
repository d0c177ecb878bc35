"""Toxicity scores from confirmed toxic examples and unlabelled text.

The classifier is linear over the presence of words and word beginnings. It minimises the non-negative
positive-unlabelled risk: the loss of calling unlabelled text clean, corrected by the share
of toxic text that the unlabelled sample must hold, and never allowed below zero.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import fold, hash_sample, id_and_text, read_table, saved

WORD = re.compile(r"[^\W\d_]+")
STEM = 5
MAX_CONFIRMED = 8000


def terms(text: str) -> set[str]:
    """Distinct words of the text, and each beginning that several longer words share (``"begin-2"``, ``"begin-3"`` for three or more)."""
    words = set(WORD.findall(text.lower()))
    stems = Counter([w[:STEM] for w in words if len(w) > STEM])
    return words.union([f"{stem}-{min(n, 3)}" for stem, n in stems.items() if n > 1])


@dataclass
class ToxicityModel:
    """``score = sigmoid(bias + sum of the weights of the distinct known terms)``."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str) -> float:
        known = self.weights.keys() & terms(text)
        return 1 / (1 + math.exp(-(self.bias + math.fsum(self.weights[w] for w in known))))


def _word_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Terms of each text, and its three smallest term hashes as a copy signature."""
    import xxhash

    for batch in batches:
        words = [sorted(terms(t)) for t in batch["text"]]
        lowest = [sorted(xxhash.xxh64_intdigest(w) for w in ws)[:3] for ws in words]
        yield pd.DataFrame({"positive": batch["positive"], "words": words,
                            "copies": [" ".join(map(str, x)) for x in lowest]})


def non_negative_fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], n_words: int,
                     prior: float, steps: int = 400, rate: float = 0.1,
                     penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Word weights and bias that minimise the non-negative risk, by Adam on all rows.

    Rows are arrays of word numbers. With ``l`` the logistic loss the risk is
    ``prior * P[l(f)] + max(0, U[l(-f)] - prior * P[l(-f)])``. Where the second part falls
    below zero (the unlabelled sample is being memorised), the step climbs it instead.
    """
    def flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
        words = np.concatenate(rows).astype(np.int64) if sizes.sum() else np.zeros(0, np.int64)
        return np.repeat(np.arange(len(rows)), sizes), words

    sides = [(flat(rows), len(rows)) for rows in (positive, unlabelled)]
    theta = np.zeros(n_words + 1)
    theta[-1] = math.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def margin(side) -> np.ndarray:
        (owner, words), n = side
        return theta[-1] + np.bincount(owner, theta[words], minlength=n)

    def gradient(side, slope: np.ndarray) -> np.ndarray:
        (owner, words), n = side
        return np.append(np.bincount(words, slope[owner], minlength=n_words), slope.sum()) / n

    for step in range(1, steps + 1):
        fp, fu = margin(sides[0]), margin(sides[1])
        sp, su = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        rest = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        clean = gradient(sides[1], su) - prior * gradient(sides[0], sp)
        slope = prior * gradient(sides[0], sp - 1) + clean if rest >= 0 else -clean
        slope[:-1] += penalty * theta[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train_toxicity(spark: SparkSession, confirmed: DataFrame, unlabelled: DataFrame, prior: float,
                   max_confirmed: int = MAX_CONFIRMED, max_unlabelled: int = 16000,
                   max_words: int = 5000, min_texts: int = 3, min_z: float = 4.0) -> ToxicityModel:
    """A model from toxic texts and texts of unknown kind (columns ``doc_id``, ``text``).

    Both sides are bounded hash samples, counted once per group of near copies, so one text
    that was copied a thousand times teaches no more than any other. A word enters the model
    if at least ``min_texts`` toxic texts hold it, ``min_z`` standard deviations over what the
    unlabelled share leads to expect. Without toxic examples every text scores the prior.
    """
    prior = min(max(prior, 1e-4), 0.5)
    both = (hash_sample(confirmed, "doc_id", max_confirmed).withColumn("positive", F.lit(True))
            .unionByName(hash_sample(unlabelled, "doc_id", max_unlabelled)
                         .withColumn("positive", F.lit(False))))
    texts = saved(spark, both.mapInPandas(_word_sets, "positive boolean, words array<string>, copies string")
                  .dropDuplicates(["positive", "copies"]), "toxicity-sample")
    n = {r["positive"]: r["count"] for r in texts.groupBy("positive").count().collect()}
    start = math.log(prior / (1 - prior))
    if not n.get(True) or not n.get(False):
        return ToxicityModel(start)
    counts = (texts.select("positive", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("u")))
    expected = (F.col("u") + 1) * F.lit(n[True] / n[False])
    z = (F.col("p") - expected) / F.sqrt(expected)
    chosen = [r["word"] for r in counts.where((F.col("p") >= min_texts) & (z >= min_z))
              .orderBy(z.desc(), "word").limit(max_words).collect()]
    if not chosen:
        return ToxicityModel(start)
    number = {w: i for i, w in enumerate(chosen)}

    def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"positive": batch["positive"],
                                "found": [[number[w] for w in ws if w in number] for ws in batch["words"]]})

    rows = texts.select("positive", "words").mapInPandas(known, "positive boolean, found array<int>").toPandas()
    sides = [[np.asarray(x, dtype=np.int64) for x in rows.loc[rows["positive"] == side, "found"]]
             for side in (True, False)]
    weights, bias = non_negative_fit(sides[0], sides[1], len(chosen), prior)
    return ToxicityModel(bias, dict(zip(chosen, weights.tolist(), strict=True)))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` for every row.

    Repeated rows are scored each on their own; null and empty texts get the model's bias.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = np.fromiter(map(model.score, batch["text"]), dtype=float, count=len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score,
                                "predicted": (score >= 0.5).astype("int32")})

    return id_and_text(docs).mapInPandas(run, "doc_id long, score double, predicted int")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside the held-out fifth.

    The share of toxic text is the labelled share; the unlabelled sample comes from the
    documents outside the held-out fifth, whatever their labels.
    """
    docs = id_and_text(read_table(spark, folder, "documents"))
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = (read_table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    known = hash_sample(labels.where("toxic = 1").select("doc_id"), "doc_id", MAX_CONFIRMED)
    confirmed = docs.join(F.broadcast(known), "doc_id", "left_semi")  # about MAX_CONFIRMED rows at most
    model = train_toxicity(spark, confirmed, docs.where(~held_out), prior)
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
