"""Model search, selection, calibration and the saved scoring bundle."""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import evaluation as ev
from granary.operators.isotonic import apply_isotonic, fit_isotonic
from granary.operators.logit import unscaled
from granary.plans import models as md
from granary.plans.analytic import derive_analytic_table
from granary.plans.bundles import attributions, model_inputs, save_bundle
from granary.plans.evaluation import model_comparison
from granary.plans.explain import importance
from granary.session import checkpoint_dir


def random_search(spark: SparkSession, folder: str, models=("forest", "boosting"),
                  seed: int = 42, folds: int = 10) -> DataFrame:
    """Mean fold AUROC of seeded random settings per tree model, folds by cluster."""
    frame, names = md.training_frame(spark, folder, seed)
    rows = []
    for model in models:
        found = md.search_settings(spark, folder, frame, names, model, seed, folds)
        best = md.best_setting(found)
        rows += [(model, i + 1, json.dumps(s, sort_keys=True), mean, i == best) for i, (s, mean) in enumerate(found)]
    return spark.createDataFrame(rows, "model string, setting int, params string, "
                                       "mean_auroc double, best boolean")


def _scores(name: str, model, frame: DataFrame) -> DataFrame:
    return md.with_score(model, frame).select(F.lit(name).alias("model"), "menage", "score",
                                              F.col("y").cast("int").alias("y"), "split")


def fit_candidates(spark: SparkSession, folder: str, seed: int = 42, folds: int = 10, table: DataFrame | None = None):
    """The three candidate models and their scores on the rows that none of them was fitted on."""
    frame, names = md.training_frame(spark, folder, seed, table=table)
    with ThreadPoolExecutor(3) as pool:  # their many small jobs wait on the driver, not on each other
        logit = pool.submit(md.elastic_net_search, frame, names, folds)
        forest = pool.submit(md.forest_model, spark, folder, frame, names, seed, folds)
        boosting = pool.submit(md.boosted_model, frame, names, seed).result()
        forest, (enet, scale, *_) = forest.result(), logit.result()
    enet = unscaled(enet, scale)
    unseen = F.col("split") != "train"
    frame_unseen = frame.filter(unseen)
    scores = (_scores("logit", enet, frame_unseen).unionByName(_scores("forest", forest, frame_unseen))
              .unionByName(_scores("boosting", boosting, frame_unseen)))
    return {"logit": enet, "forest": forest, "boosting": boosting}, scores.checkpoint(), frame, names


def train_select_calibrate(spark: SparkSession, folder: str, out_dir: str | None = None,
                           seed: int = 42, folds: int = 10) -> DataFrame:
    """Split, fit the three candidates, compare them on the hold-out, choose one,
    calibrate it on the calibration rows and save the bundle under ``out_dir`` (a new
    folder under the session's checkpoint folder when not given)."""
    out = (out_dir or f"{checkpoint_dir(spark).rstrip('/')}/model-{uuid.uuid4().hex}").rstrip("/")
    analytic = derive_analytic_table(spark, folder)
    fitted, scores, frame, names = fit_candidates(spark, folder, seed, folds, analytic)
    holdout = scores.filter(F.col("split") == "holdout").drop("split")
    holdout.write.partitionBy("model").parquet(f"{out}/holdout_scores")
    table = model_comparison(holdout).persist()
    table.write.parquet(f"{out}/comparison")
    chosen = table.filter("chosen").first()["model"]
    calib_rows = scores.filter((F.col("split") == "calibration") & (F.col("model") == chosen))
    intervals = fit_isotonic(calib_rows, "score", "y")
    save_bundle(spark, out, fitted[chosen], intervals, model_inputs(spark, md.scoring_schema(spark, folder, analytic), frame, names), chosen)
    return table.select("model", "auroc", F.col("ci_low").alias("auroc_low"),
                        F.col("ci_high").alias("auroc_high"), "recall", "brier", "chosen")


def train_bundle(spark: SparkSession, folder: str, out_dir: str | None = None, seed: int = 42, table: DataFrame | None = None) -> str:
    """Refit boosting with the settings in use, calibrate it on the calibration rows and save the
    model, the calibration map, the inputs with their defaults, hold-out metrics, risk cuts and the
    15 most important features. Returns the bundle's folder (by default a new one under the
    session's checkpoint folder). ``table`` is the analytic table, if it is at hand."""
    out = (out_dir or f"{checkpoint_dir(spark)}/bundle-{uuid.uuid4().hex}").rstrip("/")
    table = table or derive_analytic_table(spark, folder)
    frame, names = md.training_frame(spark, folder, seed, table=table)
    model = md.boosted_model(frame, names, seed)
    scores = _scores("boosting", model, frame.filter(F.col("split") != "train")).checkpoint()
    calib = fit_isotonic(scores.filter(F.col("split") == "calibration"), "score", "y").persist()
    hold = scores.filter(F.col("split") == "holdout")
    calibrated = apply_isotonic(hold.select("menage", "y", "score"), calib, "score", "cal")
    metrics = (ev.auroc_delong(ev.score_counts(hold.select("model", "menage", "score", "y")))
               .join(ev.brier(hold.select("model", "score", "y")), "model")
               .join(ev.brier(calibrated.select(F.lit("boosting").alias("model"),
                                                F.col("cal").alias("score"), "y"))
                     .withColumnRenamed("brier", "brier_calibrated").drop("n"), "model"))
    m = metrics.first().asDict()
    phi = attributions(frame.filter(F.col("split") == "holdout").select("menage", "x"), model)
    top = importance(phi.select(F.col("feature").alias("term"), "value", "phi"))
    md.scoring_schema(spark, folder, table).write.parquet(f"{out}/schema")
    save_bundle(spark, out, model, calib, model_inputs(spark, spark.read.parquet(f"{out}/schema"), frame, names), "boosting",
                {"metrics": {k: v for k, v in m.items() if k != "model"}})
    top.select("rank", F.col("term").alias("feature"), F.col("mean_abs").alias("importance")).write.parquet(f"{out}/top_features")
    calib.unpersist()
    return out


def export_model_bundle(spark: SparkSession, folder: str, out_dir: str | None = None,
                        seed: int = 42) -> DataFrame:
    """Save the scoring bundle (see ``train_bundle``); returns its table of important features."""
    return spark.read.parquet(f"{train_bundle(spark, folder, out_dir, seed)}/top_features").orderBy("rank")


def outcome_sensitivity(spark: SparkSession, folder: str, seed: int = 42,
                        folds: int = 10) -> DataFrame:
    """Hold-out AUROC of the elastic-net logit and boosting refitted under each outcome
    definition (each with its own stratified split)."""
    table = derive_analytic_table(spark, folder)

    def refit(outcome: str) -> tuple:
        frame, names = md.training_frame(spark, folder, seed, outcome, table)
        prevalence = frame.agg(F.avg("label")).first()[0]
        enet, scale, *_ = md.elastic_net_search(frame, names, folds)
        boosting = md.boosted_model(frame, names, seed)
        aucs = {}
        for name, model in (("logit", unscaled(enet, scale)), ("boosting", boosting)):
            hold = _scores(name, model, frame.filter(F.col("split") == "holdout")).checkpoint()
            aucs[name] = ev.auroc_delong(ev.score_counts(hold)).first()["auroc"]
        return outcome, float(prevalence), float(aucs["logit"]), float(aucs["boosting"]), aucs["boosting"] >= aucs["logit"]

    with ThreadPoolExecutor(3) as pool:
        rows = list(pool.map(refit, md.OUTCOME_CODES))
    return spark.createDataFrame(rows, "outcome string, prevalence double, auroc_logit double, "
                                       "auroc_boosting double, boosting_better boolean")
