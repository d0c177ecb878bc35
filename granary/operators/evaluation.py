"""Evaluation of probability scores against a binary outcome, per model.

Input rows are ``(model, menage, score, y)``. Every rank-based measure (AUROC, DeLong
placements, ROC points) is computed from one row per (model, distinct score) holding
the positive and negative counts, with cumulative counts from the distributed prefix
sums of :mod:`granary.operators.ranking`; no model's rows are ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.distributions import chi2_sf, norm_two_sided
from granary.operators.ranking import exact_quantiles, prefix_sums


def score_counts(scored: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """One row per (model, score): positives, negatives, and the counts below and in
    total, plus each score's DeLong placements ``v1`` (share of negatives below a
    positive, ties ½) and ``v0`` (share of positives above a negative, ties ½)."""
    counts = scored.groupBy(*by, "score").agg(
        F.sum(F.col("y")).cast("double").alias("n_pos"),
        F.sum(1 - F.col("y")).cast("double").alias("n_neg"))
    pre = prefix_sums(counts, list(by), "score", ["n_pos", "n_neg"])
    return pre.select(
        *by, "score", "n_pos", "n_neg", "n_pos_below", "n_neg_below", "n_pos_total",
        "n_neg_total",
        F.try_divide(F.col("n_neg_below") + 0.5 * F.col("n_neg"), "n_neg_total").alias("v1"),
        F.try_divide(F.col("n_pos_total") - F.col("n_pos_below") - 0.5 * F.col("n_pos"),
                     "n_pos_total").alias("v0"))


def auroc_delong(counts: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """AUROC with the DeLong standard error and a 95 % interval clipped to [0, 1]."""
    auc = counts.groupBy(*by).agg(
        F.try_divide(F.sum(F.col("n_pos") * F.col("v1")), F.first("n_pos_total")).alias("auroc"),
        F.first("n_pos_total").alias("m"), F.first("n_neg_total").alias("n"))
    spread = counts.join(F.broadcast(auc), on=list(by)).groupBy(*by).agg(
        F.first("auroc").alias("auroc"), F.first("m").alias("m"), F.first("n").alias("n"),
        F.sum(F.col("n_pos") * (F.col("v1") - F.col("auroc")) ** 2).alias("_s1"),
        F.sum(F.col("n_neg") * (F.col("v0") - F.col("auroc")) ** 2).alias("_s0"))
    se = F.sqrt(F.try_divide("_s1", (F.col("m") - 1) * F.col("m"))
                + F.try_divide("_s0", (F.col("n") - 1) * F.col("n")))
    return spread.select(*by, "auroc", se.alias("se")).select(
        *by, "auroc", "se",
        F.greatest(F.lit(0.0), F.col("auroc") - 1.96 * F.col("se")).alias("ci_low"),
        F.least(F.lit(1.0), F.col("auroc") + 1.96 * F.col("se")).alias("ci_high"))


def roc_points(counts: DataFrame) -> DataFrame:
    """(fpr, tpr) of predicting positive at score ≥ s for each distinct s, plus the
    origin with a NULL threshold."""
    pts = counts.select(
        "model", F.col("score").alias("threshold"),
        F.try_divide(F.col("n_neg_total") - F.col("n_neg_below"), "n_neg_total").alias("fpr"),
        F.try_divide(F.col("n_pos_total") - F.col("n_pos_below"), "n_pos_total").alias("tpr"))
    origin = counts.select("model").distinct().select(
        "model", F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def delong_paired(scored: DataFrame) -> DataFrame:
    """Paired DeLong test for each pair of models a < b over households scored by both.

    Placements are those of each model within the pair's common households; each
    household's placement is looked up by (pair, model, score), an equi-join that
    adaptive execution broadcasts when the placement table is small.
    """
    a = scored.select("menage", "y", F.col("model").alias("model_a"),
                      F.col("score").alias("score_a"))
    b = scored.select("menage", F.col("model").alias("model_b"),
                      F.col("score").alias("score_b"))
    pairs = a.join(b, "menage").filter(F.col("model_a") < F.col("model_b"))
    sides = pairs.select("model_a", "model_b", "menage", "y",
                         F.explode(F.array(
                             F.struct(F.lit("a").alias("side"), F.col("score_a").alias("score")),
                             F.struct(F.lit("b").alias("side"), F.col("score_b").alias("score"))
                         )).alias("_s")).select("model_a", "model_b", "menage", "y", "_s.*")
    keys = ("model_a", "model_b", "side")
    place = score_counts(sides, keys).select(*keys, "score", "v1", "v0", "n_pos_total",
                                             "n_neg_total")
    looked = sides.join(place, on=list(keys) + ["score"])
    sign = F.when(F.col("side") == "a", F.lit(1.0)).otherwise(F.lit(-1.0))
    per_hh = looked.groupBy("model_a", "model_b", "menage").agg(
        F.first("y").alias("y"), F.sum(sign * F.col("v1")).alias("_d1"),
        F.sum(sign * F.col("v0")).alias("_d0"))
    stats = per_hh.groupBy("model_a", "model_b").agg(
        F.avg(F.when(F.col("y") == 1, F.col("_d1"))).alias("diff"),
        F.var_samp(F.when(F.col("y") == 1, F.col("_d1"))).alias("_var1"),
        F.var_samp(F.when(F.col("y") == 0, F.col("_d0"))).alias("_var0"),
        F.sum(F.col("y")).alias("m"), F.sum(1 - F.col("y")).alias("n"))
    var = F.try_divide("_var1", "m") + F.try_divide("_var0", "n")
    z = F.when(var <= 0, F.lit(0.0)).otherwise(F.col("diff") / F.sqrt(var))
    return stats.select("model_a", "model_b", "diff", z.alias("z")).withColumn(
        "p_value", norm_two_sided(F.col("z")))


def threshold_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    pred = F.col("score") >= F.lit(threshold)
    pos = F.col("y") == 1
    agg = scored.groupBy("model").agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(~pred & pos).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    out = agg.select("model", "tp", "fp", "tn", "fn",
                     ((tp + tn) / (tp + fp + tn + fn)).alias("accuracy"),
                     recall.alias("recall"), precision.alias("precision"))
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0))


def brier(scored: DataFrame) -> DataFrame:
    return scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("score") - F.col("y")) ** 2).alias("brier"))


def pseudo_r2(scored: DataFrame, eps: float = 1e-6) -> DataFrame:
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    agg = scored.groupBy("model").agg(
        F.sum(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p)).alias("ll"),
        F.avg("y").alias("ybar"), F.count(F.lit(1)).alias("n"))
    ll0 = F.col("n") * (F.col("ybar") * F.log(F.col("ybar"))
                        + (1 - F.col("ybar")) * F.log(1 - F.col("ybar")))
    out = agg.withColumn("ll0", ll0)
    cs = 1 - F.exp(2 * (F.col("ll0") - F.col("ll")) / F.col("n"))
    return out.select("model", (1 - F.try_divide("ll", "ll0")).alias("mcfadden"),
                      cs.alias("cox_snell"),
                      F.try_divide(cs, 1 - F.exp(2 * F.col("ll0") / F.col("n"))).alias("nagelkerke"))


def quantile_bins(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Rows with ``bin``: quantile bins of score per model (linear-interpolation edges,
    duplicates merged, right-closed, the lowest closed on the left), numbered from 0."""
    probs = [i / groups for i in range(groups + 1)]
    q = exact_quantiles(scored, ["model"], "score", probs)
    edges = q.select("model", F.array_distinct(F.array(*[F.col(f"q{i}") for i in
                                                         range(len(probs))])).alias("_e"))
    inner = F.slice(F.col("_e"), 2, F.greatest(F.size("_e") - 2, F.lit(0)))
    return (scored.join(F.broadcast(edges), on="model")
            .withColumn("bin", F.size(F.filter(inner, lambda e: e < F.col("score")))
                        .cast("int")).drop("_e"))


def calibration_table(scored: DataFrame, groups: int = 10) -> DataFrame:
    return quantile_bins(scored, groups).groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg("y").alias("observed"))


def hosmer_lemeshow(scored: DataFrame, groups: int = 10) -> DataFrame:
    cells = quantile_bins(scored, groups).groupBy("model", "bin").agg(
        F.sum("y").alias("o"), F.sum("score").alias("e"), F.count(F.lit(1)).alias("nb"))
    term = F.try_divide((F.col("o") - F.col("e")) ** 2, F.col("e") * (1 - F.col("e") / F.col("nb")))
    out = cells.groupBy("model").agg(F.sum(term).alias("hl"),
                                      (F.count(F.lit(1)) - 2).cast("int").alias("df"))
    return out.withColumn("p_value", chi2_sf(F.col("hl"), F.col("df").cast("double")))
