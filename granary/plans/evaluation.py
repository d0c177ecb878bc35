"""Evaluation of the candidate models' out-of-sample scores and the model choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions import derive as d
from granary.operators import evaluation as ev
from granary.operators.isotonic import apply_isotonic, fit_isotonic
from granary.sources.households import current_households, with_current
from granary.sources.tables import read_table


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate scores, one row per (menage, model).

    Repeated rows are copies; repartitioning on ``menage`` first lets the de-duplication
    and the join with the household table share one exchange.
    """
    scores = read_table(spark, folder, "model_scores").select("menage", "model", "score")
    return scores.repartition("menage").dropDuplicates(["menage", "model"])


def scored_households(spark: SparkSession, folder: str) -> DataFrame:
    """(model, menage, score, y) for scored current households with a known outcome."""
    hh = current_households(spark, folder, ["severity"]).select(
        "menage", d.outcome_flag(F.col("severity"), (3, 4)).alias("y")).filter(
        F.col("y").isNotNull())
    return model_scores(spark, folder).join(hh, "menage").select("model", "menage",
                                                                  "score", "y")


def classification_metrics(spark: SparkSession, folder: str,
                           threshold: float = 0.5) -> DataFrame:
    return ev.threshold_metrics(scored_households(spark, folder), threshold)


def brier_score(spark: SparkSession, folder: str) -> DataFrame:
    return ev.brier(scored_households(spark, folder))


def auroc_delong(spark: SparkSession, folder: str) -> DataFrame:
    return ev.auroc_delong(ev.score_counts(scored_households(spark, folder)))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_points(ev.score_counts(scored_households(spark, folder)))


def delong_test(spark: SparkSession, folder: str) -> DataFrame:
    return ev.delong_paired(scored_households(spark, folder))


def pseudo_r2(spark: SparkSession, folder: str) -> DataFrame:
    return ev.pseudo_r2(scored_households(spark, folder))


def calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.calibration_table(scored_households(spark, folder))


def hosmer_lemeshow(spark: SparkSession, folder: str) -> DataFrame:
    return ev.hosmer_lemeshow(scored_households(spark, folder))


def isotonic_calibration(spark: SparkSession, folder: str,
                         model: str = "boosting") -> DataFrame:
    """Monotone calibration map fitted on households with an even number and applied
    to every scored household of the model."""
    rows = scored_households(spark, folder).filter(F.col("model") == model)
    fit = rows.filter(F.col("menage") % 2 == 0)
    intervals = fit_isotonic(fit, "score", "y")
    return apply_isotonic(rows.select("menage", "score"), intervals, "score", "calibrated")


def model_comparison(scored: DataFrame) -> DataFrame:
    """Per model: AUROC with interval, recall and F1 at 0.5, Brier, and the choice.

    Best AUROC wins unless the runner-up is not significantly worse (DeLong p ≥ 0.05)
    and has strictly higher recall, both compared at 4 decimals. The table has one row
    per model, so ranking it in one window is bounded by the number of models.
    """
    auc = ev.auroc_delong(ev.score_counts(scored)).select("model", "auroc", "ci_low",
                                                          "ci_high")
    thr = ev.threshold_metrics(scored).select("model", "recall", "f1")
    table = (auc.join(thr, "model").join(ev.brier(scored).select("model", "brier"), "model")
             .withColumn("_k", F.lit(1)))
    order = Window.partitionBy("_k").orderBy(F.round("auroc", 4).desc(), F.col("model"))
    ranked = table.withColumn("_pos", F.row_number().over(order))
    top = ranked.filter(F.col("_pos") <= 2).groupBy("_k").agg(
        F.max(F.when(F.col("_pos") == 1, F.col("model"))).alias("_best"),
        F.max(F.when(F.col("_pos") == 1, F.round("recall", 4))).alias("_best_rec"),
        F.max(F.when(F.col("_pos") == 2, F.col("model"))).alias("_second"),
        F.max(F.when(F.col("_pos") == 2, F.round("recall", 4))).alias("_second_rec"))
    pairs = ev.delong_paired(scored).select("model_a", "model_b", "p_value")
    duel = top.join(
        pairs,
        on=(F.least("_best", "_second") == F.col("model_a"))
        & (F.greatest("_best", "_second") == F.col("model_b")), how="left")
    switch = ((F.round("p_value", 4) >= 0.05) & (F.col("_second_rec") > F.col("_best_rec")))
    winner = duel.select("_k", F.when(F.coalesce(switch, F.lit(False)), F.col("_second"))
                         .otherwise(F.col("_best")).alias("_winner"))
    return table.join(winner, "_k").select(
        "model", "auroc", "ci_low", "ci_high", "recall", "f1", "brier",
        (F.col("model") == F.col("_winner")).alias("chosen"))


def select_model(spark: SparkSession, folder: str) -> DataFrame:
    return model_comparison(scored_households(spark, folder))


# Reference SQL (DuckDB dialect) of the evaluation queries.
_SCORED_CTE = """, s AS (
  SELECT DISTINCT m.menage, m.model, m.score,
         CASE WHEN cur.severity IN (3, 4) THEN 1 WHEN cur.severity IN (1, 2) THEN 0 END AS y
  FROM model_scores m JOIN cur USING (menage)
), sc AS (SELECT * FROM s WHERE y IS NOT NULL)"""

CLASSIFICATION_METRICS_SQL = with_current(_SCORED_CTE + """
, c AS (
  SELECT model, count_if(score >= 0.5 AND y = 1) AS tp, count_if(score >= 0.5 AND y = 0) AS fp,
         count_if(score < 0.5 AND y = 0) AS tn, count_if(score < 0.5 AND y = 1) AS fn
  FROM sc GROUP BY model
), r AS (
  SELECT *, (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy,
         CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall,
         CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision FROM c
)
SELECT *, CASE WHEN precision + recall > 0
               THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM r""")

BRIER_SCORE_SQL = with_current(_SCORED_CTE + """
SELECT model, count(*) AS n, avg((score - y) * (score - y)) AS brier FROM sc GROUP BY model""")

_PLACEMENTS_CTE = """
, v AS (
  SELECT model, score, sum(y) AS n_pos, sum(1 - y) AS n_neg FROM sc GROUP BY model, score
), w AS (
  SELECT *, coalesce(sum(n_pos) OVER (PARTITION BY model ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
         coalesce(sum(n_neg) OVER (PARTITION BY model ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
         sum(n_pos) OVER (PARTITION BY model) AS m, sum(n_neg) OVER (PARTITION BY model) AS n
  FROM v
), p AS (
  SELECT *, (neg_below + 0.5 * n_neg) / n AS v1, (m - pos_below - 0.5 * n_pos) / m AS v0 FROM w
)"""

ROC_CURVE_SQL = with_current(_SCORED_CTE + _PLACEMENTS_CTE + """
SELECT model, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
FROM (SELECT DISTINCT model FROM sc)
UNION ALL
SELECT model, score, (n - neg_below)::DOUBLE / n, (m - pos_below)::DOUBLE / m FROM p""")

AUROC_DELONG_SQL = with_current(_SCORED_CTE + _PLACEMENTS_CTE + """
, a AS (SELECT model, sum(n_pos * v1) / any_value(m) AS auroc, any_value(m) AS m,
               any_value(n) AS n FROM p GROUP BY model)
, e AS (
  SELECT a.model, a.auroc,
         sqrt(sum(p.n_pos * (p.v1 - a.auroc) ^ 2) / (a.m - 1) / a.m
              + sum(p.n_neg * (p.v0 - a.auroc) ^ 2) / (a.n - 1) / a.n) AS se
  FROM p JOIN a USING (model) GROUP BY a.model, a.auroc, a.m, a.n
)
SELECT model, auroc, se, greatest(0, auroc - 1.959963984540054 * se) AS ci_low,
       least(1, auroc + 1.959963984540054 * se) AS ci_high FROM e""")

PSEUDO_R2_SQL = with_current(_SCORED_CTE + """
, l AS (
  SELECT model, sum(y * ln(least(greatest(score, 1e-6), 1 - 1e-6))
                    + (1 - y) * ln(1 - least(greatest(score, 1e-6), 1 - 1e-6))) AS ll,
         avg(y) AS ybar, count(*) AS n FROM sc GROUP BY model
), l0 AS (SELECT *, n * (ybar * ln(ybar) + (1 - ybar) * ln(1 - ybar)) AS ll0 FROM l)
SELECT model, 1 - ll / ll0 AS mcfadden, 1 - exp(2 * (ll0 - ll) / n) AS cox_snell,
       (1 - exp(2 * (ll0 - ll) / n)) / (1 - exp(2 * ll0 / n)) AS nagelkerke FROM l0""")

CALIBRATION_CURVE_SQL = with_current(_SCORED_CTE + """
, q AS (
  SELECT model, list_distinct(quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8,
                                                    0.9, 1.0])) AS e
  FROM sc GROUP BY model
), q2 AS (SELECT model, list_sort(e) AS e FROM q)
, b AS (
  SELECT sc.*, len(list_filter(e[2:len(e) - 1], lambda x: x < score))::INT AS bin
  FROM sc JOIN q2 USING (model)
)
SELECT model, bin, count(*) AS n, avg(score) AS mean_score, avg(y) AS observed
FROM b GROUP BY model, bin""")
