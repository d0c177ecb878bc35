"""Language-model scores and neighbour search against plain versions."""

import itertools
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from granary.llm import graph_neighbours, language_model
from granary.llm.attention import FREQUENT, KNOWN, AttentionModel
from granary.llm.piece_codec import read_model


def test_base_score_and_counts(spark):
    texts = [(1, "The cat sat"), (2, "the dog\n sat on THE cat"), (3, None), (4, ""), (5, "unseen words here"), (5, "unseen words here")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for training, common in ((docs.where("doc_id < 4"), 1000), (docs.where("doc_id < 4"), 2), (docs.limit(0), 10)):
        counts = Counter(w for r in training.collect() for w in language_model.words_of((r["text"] or "").encode()))
        n, v = sum(counts.values()), len(counts)
        rows = language_model.score_documents(spark, docs, training, read_model(name=language_model.RANKS_FILE), most_common=common).collect()
        assert len(rows) == len(texts)
        for r in rows:
            tokens = language_model.words_of((dict(texts)[r["doc_id"]] or "").encode())
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), n)
            assert abs(r["base_score"] - sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens)) < 1e-9
            assert r["score"] < 0


def test_rare_words_are_scored_like_common_ones(spark, monkeypatch):
    untrained = lambda cut, counts: (AttentionModel.untrained(counts, np.zeros((KNOWN, 2 * FREQUENT), np.float32)), 0)
    monkeypatch.setattr(language_model, "fitted_attention", untrained)
    docs = spark.createDataFrame([(1, "one two two three three three"), (2, "two three four"), (3, "five one")], "doc_id long, text string").coalesce(1)
    ranks = read_model(name=language_model.RANKS_FILE)
    all_common, few = ({r["doc_id"]: r["score"] for r in language_model.score_documents(spark, docs, docs.where("doc_id < 3"), ranks, most_common=m).collect()}
                       for m in (1000, 1))
    assert all(abs(all_common[i] - few[i]) < 1e-4 for i in (1, 2, 3))


def test_probabilities_of_all_texts_add_up_to_at_most_one(spark):
    words = ["a", "ab", "abc", "b"]  # some begin like others
    texts = [" ".join(t) for n in range(5) for t in itertools.product(words, repeat=n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    training = spark.createDataFrame([(i, "a" if i % 3 else "ab a") for i in range(600)], "doc_id long, text string").coalesce(1)
    for common in (1000, 1):
        scores = [r["score"] for r in language_model.score_documents(spark, docs, training, read_model(name=language_model.RANKS_FILE), most_common=common).collect()]
        assert 0.1 < sum(10**s for s in scores) <= 1.0


def test_attention_learns_from_every_text(spark):
    ranks = read_model(name=language_model.RANKS_FILE)
    texts = spark.range(4000).select((F.col("id") % 4096).cast("int").alias("turn"), F.concat(F.lit("text "), "id").cast("binary").alias("raw"))
    model, learnt = language_model.fitted_attention(
        language_model.cut_texts(texts, ranks), language_model.subword_counts(language_model.count_words(texts), ranks))
    assert learnt == 4000  # each text fits into one window
    cut = language_model.Cutter(ranks)
    likely, unlikely = (np.frombuffer(b"".join(cut([w, b"7", language_model.END])), np.uint16) for w in (b"text", b"7"))
    assert model.log_probabilities([likely])[0] > -0.5 > model.log_probabilities([unlikely])[0]


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(600, 12))
    x[100:160] = x[3]  # many copies of one vector
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1004, [1.0, 2.0]), (1005, [])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = graph_neighbours.nearest(spark, rows, rows.where("vec_id % 20 = 0"), shard_rows=200).orderBy("query_id", "rank").collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 20):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(600), -np.round(score, 12)))[:5].tolist()
        own = [r for r in found if r["query_id"] == q]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - score[r["vec_id"]]) < 1e-12 for r in own)
        hits += len(set(best) & {r["vec_id"] for r in own})
    assert hits >= 0.95 * 150
    assert not [r for r in found if r["query_id"] >= 1000 or r["vec_id"] >= 1000]
    assert graph_neighbours.nearest(spark, rows.limit(0), rows.limit(0)).count() == 0


def test_rescaled_copies_are_ties(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(900, 12))
    x[400:460] = x[0] * 2.0 ** draw.integers(-9, 9, 60)[:, None]
    x[500], x[501] = x[20] * 2.0**660, x[20] * 2.0**-660  # squares of these leave the range of numbers
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for shard in (300, 5000):
        found = graph_neighbours.nearest(spark, rows.withColumn("members", F.lit(1)), rows.where("vec_id IN (0, 20)"), shard_rows=shard).orderBy("query_id", "rank").collect()
        assert [r["vec_id"] for r in found[:5]] == [400, 401, 402, 403, 404]
        assert [r["vec_id"] for r in found[5:7]] == [500, 501]
        assert all(abs(r["score"] - 1) < 1e-15 for r in found[:7])
