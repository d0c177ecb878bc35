"""Model fitting: split, training weights, cluster folds, logit, forest and boosting.

The logit is fitted by Newton steps on sums over all training rows (see
:mod:`granary.operators.logit`), so its training is distributed. Tree ensembles learn from a bounded sample of them (see
:mod:`granary.operators.tree_fits`). Quantities sized by the number of features (the sandwich
covariance of the logit) are reduced to small matrices before they reach the driver.
"""

from __future__ import annotations

import functools
import itertools
import math
import random

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.distributions import norm_two_sided
from granary.operators.logit import Logit, Scale, cluster_scores, feature_scale, fit_logit, row_sums, unscaled, weighted
from granary.operators.logit_search import search_logit
from granary.operators.ranking import column_medians, prefix_sums
from granary.operators.tree_fits import (SEARCH_ROWS, fit_all, fit_forest, labelled_sample, model_score,
                                         search_trees)
from granary.operators.trees import Trees
from granary.plans.analytic import CATEGORICAL, NUMERIC, derive_analytic_table
from granary.session import stored

TRAIN_SHARE = 0.7
# Severity classes counted as insecure under each outcome definition.
OUTCOME_CODES = {"y": (3, 4), "y_strict": (4,), "y_large": (2, 3, 4)}


def _order_key(seed: int) -> F.Column:
    return F.xxhash64(F.col("menage"), F.lit(seed))


def stratified_split(spark: SparkSession, folder: str, seed: int = 42,
                     outcome: str = "y") -> DataFrame:
    """'train' / 'calibration' / 'holdout' per household, stratified by outcome.

    Within each outcome class households are ordered by a seeded hash of their number
    (ties by number), so membership depends on (menage, seed) only.
    """
    from granary.functions.derive import outcome_flag
    from granary.sources.households import current_households

    hh = current_households(spark, folder, ["severity"]).select(
        "menage", outcome_flag(F.col("severity"), OUTCOME_CODES[outcome]).cast("int").alias("y")).filter(
        F.col("y").isNotNull())
    hh = stored(hh)
    return hh.withColumn("split", split_of(hh, seed))


def split_of(households: DataFrame, seed: int = 42) -> F.Column:
    """The split of :func:`stratified_split` as a column for ``households`` (menage, y) with a known outcome.

    Only the last household of the training and of the calibration rows of each class has to be
    known. Counts by the first 16 bits of the hash tell in which narrow range of hashes it lies, and
    only the few households of that range are put in order.
    """
    keyed = households.select("y", _order_key(seed).alias("key"), F.coalesce("menage", F.lit(-1 << 63)).alias("menage"))
    keyed = keyed.withColumn("range", F.shiftright("key", 48))
    counts = keyed.groupBy("y", "range").agg(F.count(F.lit(1)).alias("n")).orderBy("y", "range").toPandas()
    ends = []  # class, split, range of hashes that holds its last household, and its place there
    for y, own in counts.groupby("y"):
        below, n = own["n"].cumsum().to_numpy(), int(own["n"].sum())
        n_train = math.floor(n * TRAIN_SHARE + 0.5)
        for split, last in (("train", n_train), ("calibration", n_train + (n - n_train) // 2)):
            if last:
                at = int(np.searchsorted(below, last))
                ends.append((int(y), split, int(own["range"].iloc[at]), last - 1 - int(below[at] - own["n"].iloc[at])))
    near = [keyed.where((F.col("y") == y) & (F.col("range") == place)) for y, place in sorted({(e[0], e[2]) for e in ends})]
    held: dict[tuple, list] = {}
    for r in functools.reduce(DataFrame.unionAll, near).collect() if near else []:
        held.setdefault((r["y"], r["range"]), []).append((r["key"], r["menage"]))
    key, menage = _order_key(seed), F.coalesce("menage", F.lit(-1 << 63))
    split = F.when(F.lit(False), "")
    for y, name, place, at in ends:
        last_key, last = sorted(held[y, place])[at]
        split = split.when((F.col("y") == y) & ((key < last_key) | ((key == last_key) & (menage <= last))), name)
    return split.otherwise("holdout")


def training_weights(spark: SparkSession, folder: str, seed: int = 42,
                     outcome: str = "y") -> DataFrame:
    """Normalised survey weights and the balanced and boosting variants."""
    from granary.sources.households import current_households

    train = stratified_split(spark, folder, seed, outcome).filter(F.col("split") == "train")
    w = current_households(spark, folder).select("menage", "weight").filter(
        F.col("weight").isNotNull())
    return weights_of(train.join(w, "menage"))


def weights_of(rows: DataFrame) -> DataFrame:
    """The weights of :func:`training_weights` for training households (menage, y, weight)."""
    rows = stored(rows)
    return rows.select("menage", *weight_columns(rows))


def weight_columns(rows: DataFrame) -> list[F.Column]:
    """The weights of :func:`training_weights` as columns, with the means and counts of the training households ``rows``."""
    mean, n, n1, n0 = map(F.lit, rows.agg(F.avg("weight"), F.count(F.lit(1)), F.count_if(F.col("y") == 1), F.count_if(F.col("y") == 0)).first())
    w_norm, insecure = F.col("weight") / mean, F.col("y") == 1
    return [w_norm.alias("w_norm"), (w_norm * n / (2 * F.when(insecure, n1).otherwise(n0))).alias("balanced"),
            F.when(insecure, w_norm * n0 / n1).otherwise(w_norm).alias("boost")]


def group_folds(spark: SparkSession, folder: str, k: int = 10, seed: int = 42,
                outcome: str = "y") -> DataFrame:
    """Clusters dealt round-robin to k folds by size (largest first, ties by cluster).

    A cluster's rank = clusters with more households + clusters of equal size with a
    smaller number + 1, both from distributed prefix counts.
    """
    from granary.sources.households import current_households

    train = stratified_split(spark, folder, seed, outcome).filter(F.col("split") == "train")
    return folds_of(train.join(current_households(spark, folder).select("menage", "grappe"), "menage"), k)


def folds_of(rows: DataFrame, k: int) -> DataFrame:
    """The folds of :func:`group_folds` for training households (menage, grappe)."""
    return rows.join(cluster_folds(rows, k), "grappe").select("menage", "grappe", "fold")


def cluster_folds(rows: DataFrame, k: int) -> DataFrame:
    """(grappe, fold) of the clusters of ``rows``."""
    sizes = rows.groupBy("grappe").agg(F.count(F.lit(1)).alias("size"))
    by_size = sizes.groupBy("size").agg(F.count(F.lit(1)).alias("cnt")).withColumn(
        "_neg", -F.col("size")).withColumn("_all", F.lit(1))
    larger = prefix_sums(by_size.select("_all", "_neg", "cnt"), ["_all"], "_neg", ["cnt"])
    larger = larger.select((-F.col("_neg")).alias("size"),
                           F.col("cnt_below").alias("_larger"))
    same = prefix_sums(sizes.withColumn("cnt", F.lit(1)), ["size"], "grappe", ["cnt"])
    ranked = same.join(larger, "size").select(
        "grappe", (F.col("_larger") + F.col("cnt_below") + 1).alias("_rank"))
    return ranked.select("grappe", ((F.col("_rank") - 1) % k).cast("int").alias("fold"))


# ------------------------------------------------------------------ design matrix


def category_levels(table: DataFrame) -> dict[str, list[str]]:
    """Distinct levels of each categorical predictor (a handful each)."""
    row = table.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in CATEGORICAL]).first()
    return {c: list(row[c]) for c in CATEGORICAL}


def feature_names(levels: dict[str, list[str]]) -> list[str]:
    return NUMERIC + [f"{c}_{lv}" for c in CATEGORICAL for lv in levels[c][1:]]


def feature_array(levels: dict[str, list[str]]) -> F.Column:
    """Numeric predictors followed by dummies (first level in sort order dropped), in the order of :func:`feature_names`."""
    return F.array(*[F.col(c).cast("double") for c in NUMERIC],
                   *[(F.col(c) == lv).cast("double") for c in CATEGORICAL for lv in levels[c][1:]])


def training_frame(spark: SparkSession, folder: str, seed: int = 42, outcome: str = "y",
                   table: DataFrame | None = None):
    """(rows with split, weights and features, feature names); ``y`` is the chosen
    outcome. ``table`` is the analytic table, if it is at hand. Split and weights follow from a few
    numbers about the whole table, so one pass without a join makes the rows, which are stored once
    for the many steps that follow. ``x`` holds the features as an array, ``features`` as a vector."""
    whole = table or derive_analytic_table(spark, folder)
    levels = category_levels(whole)
    known = whole.withColumn("y", F.col(outcome).cast("int")).filter(F.col("y").isNotNull())
    known = known.withColumn("split", split_of(known.select("menage", "y"), seed))
    weighted = (F.col("split") == "train") & F.col("weight").isNotNull()
    weights = dict(zip(("w_norm", "balanced", "boost"), weight_columns(known.filter(weighted)), strict=True))
    frame = stored(known.filter(F.col("menage").isNotNull()).select(
        "menage", "grappe", "y", "split", *[F.when(weighted, w).alias(name) for name, w in weights.items()],
        feature_array(levels).alias("x")))
    return frame.withColumns({"features": array_to_vector("x"), "label": F.col("y").cast("double")}), feature_names(levels)


def with_score(model, frame: DataFrame) -> DataFrame:
    """``frame`` with ``score``, the probability of insecurity under a fitted model."""
    return frame.withColumn("score", model_score(frame.sparkSession, model))


def holdout_scores(model, frame: DataFrame) -> DataFrame:
    return with_score(model, frame.filter(F.col("split") == "holdout")).select("menage", "y", "score")


def training_rows(frame: DataFrame, weight: str) -> DataFrame:
    return frame.filter((F.col("split") == "train") & F.col(weight).isNotNull())


def frame_folds(frame: DataFrame, folds: int) -> DataFrame:
    """(grappe, fold) of the clusters of the training households of ``frame``."""
    return stored(cluster_folds(frame.filter(F.col("split") == "train").select("grappe"), folds))


# The settings in use, found by a search of the grid below over ten folds of clusters.
BOOSTING_SETTINGS = {"trees": 500, "depth": 5, "rate": 0.01, "rows": 0.7, "columns": 0.7, "min_gain": 0.1, "penalty": 1.0}

NO_LIMIT = 1000
# Forest: trees, features tried per split (the last is the root of their number), smallest leaf, depth.
FOREST_GRID = {"trees": [300, 500, 1000], "per_node": [2, 5, 8, None], "min_rows": [1, 5, 10], "depth": [NO_LIMIT, 20, 40]}
BOOSTING_GRID = {"depth": [3, 5, 7], "rate": [0.01, 0.05, 0.1], "rows": [0.7, 0.8, 1.0], "columns": [0.7, 0.8, 1.0],
                 "trees": [300, 500], "min_gain": [0.0, 0.1, 0.5], "penalty": [0.5, 1.0, 2.0]}
SEARCHES = {"forest": (FOREST_GRID, 20, "balanced"), "boosting": (BOOSTING_GRID, 30, "boost")}


def sample_settings(grid: dict, n: int, seed: int, features: int) -> list[dict]:
    """``n`` distinct settings drawn from the grid's product with a seeded generator."""
    product = [dict(zip(grid, values, strict=True)) for values in itertools.product(*grid.values())]
    drawn = random.Random(seed).sample(product, min(n, len(product)))
    return [s | {"per_node": s["per_node"] or int(features**0.5)} if "per_node" in s else s for s in drawn]


def search_settings(spark: SparkSession, folder: str, frame: DataFrame, names: list[str], kind: str, seed: int = 42,
                    folds: int = 10, grid: dict | None = None, most: int = SEARCH_ROWS) -> list[tuple[dict, float | None]]:
    """Settings of a tree model drawn from its grid, each with its mean AUROC over folds of whole clusters.

    The search learns from at most about ``most`` labelled households.
    """
    own_grid, n, weight = SEARCHES[kind]
    rows = training_rows(frame, weight).join(frame_folds(frame, folds), "grappe")
    settings = sample_settings(grid or own_grid, n, seed, len(names))
    found = {r["setting"]: r["mean_auroc"] for r in search_trees(spark, kind, labelled_sample(rows, weight, most), settings, seed).collect()}
    return [(s, found.get(i)) for i, s in enumerate(settings)]


def best_setting(found: list[tuple[dict, float | None]]) -> int:
    """Place of the highest mean AUROC, the first one on ties."""
    return max(range(len(found)), key=lambda i: (-1.0 if found[i][1] is None else found[i][1], -i))


def boosted_model(frame: DataFrame, names: list[str], seed: int = 42, settings: dict | None = None) -> Trees:
    sample = labelled_sample(training_rows(frame, "boost"), "boost")
    return fit_all(frame.sparkSession, [sample], [("boosting", 0, seed, settings or BOOSTING_SETTINGS)], names)[0]


def forest_model(spark: SparkSession, folder: str, frame: DataFrame, names: list[str], seed: int = 42, folds: int = 10) -> Trees:
    """A random forest with the settings that the search finds best."""
    found = search_settings(spark, folder, frame, names, "forest", seed, folds)
    return fit_forest(spark, labelled_sample(training_rows(frame, "balanced"), "balanced"), seed, found[best_setting(found)][0], names)


def fit_boosted_trees(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    frame, names = training_frame(spark, folder, seed)
    return holdout_scores(boosted_model(frame, names, seed), frame)


def fit_random_forest(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    frame, names = training_frame(spark, folder, seed)
    return holdout_scores(forest_model(spark, folder, frame, names, seed), frame)


L1_RATIOS = (0.1, 0.3, 0.5, 0.7, 0.9, 1.0)
C_VALUES = tuple(float(c) for c in np.logspace(-3, 2, 10))


def elastic_net_search(frame: DataFrame, names: list[str], folds: int = 10) -> tuple[Logit, Scale, float, float, float]:
    """Grouped cross-validated search over L1 ratio × C (on a bounded sample), refitted on all
    training rows.

    Features are standardised with the training rows' population SD. The C-form minimises C times
    the summed loss plus the penalty, so the penalty on the mean loss is 1 / (C · Σw).
    Returns (model of the standardised features, their scale, l1 ratio, C, mean fold AUROC).
    """
    train = training_rows(frame, "balanced")
    scale = feature_scale(train, len(names))
    train = train.filter(F.col("grappe").isNotNull())
    l1, c, auc = search_logit(train.join(frame_folds(frame, folds), "grappe"), L1_RATIOS, C_VALUES, scale=scale)
    return fit_logit(train, "balanced", scale, 1.0 / c, l1), scale, l1, c, auc


def fit_elastic_net(spark: SparkSession, folder: str, seed: int = 42,
                    folds: int = 10) -> DataFrame:
    """Class-balanced elastic-net logit on standardised features: coefficients on the
    standardised scale with the chosen settings."""
    frame, names = training_frame(spark, folder, seed)
    model, _, l1, c, auc = elastic_net_search(frame, names, folds)
    rows = [("intercept", model.intercept)] + [(n, float(v)) for n, v in zip(names, model.coefficients, strict=True)]
    out = spark.createDataFrame(rows, "term string, coefficient double")
    return out.select("term", "coefficient", F.lit(l1).alias("l1_ratio"), F.lit(c).alias("c"),
                      F.lit(auc).alias("cv_auroc"))


# ------------------------------------------------------------------ weighted logit


def adjusted_odds_ratios(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Weighted maximum-likelihood logit with cluster-robust (sandwich) standard errors."""
    frame, names = training_frame(spark, folder, seed)
    train = training_rows(frame, "w_norm")
    scale = feature_scale(train, len(names), "w_norm")
    model = unscaled(fit_logit(train, "w_norm", scale), scale)
    beta = np.append(model.intercept, model.coefficients)
    k = len(beta)

    def curvature(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> list:
        p = model.probability(x)
        x = np.column_stack([np.ones(len(x)), x])
        return [len(x), (x * (w * p * (1 - p))[:, None]).T @ x]

    n, *a = row_sums(weighted(train, "w_norm"), k - 1, curvature)
    a = np.reshape(a, (k, k))
    s = cluster_scores(train, "w_norm", model)
    g, *b = row_sums(s.select("x", F.lit(1.0).alias("y"), F.lit(1.0).alias("w")), k, lambda x, y, w: [len(x), x.T @ x])
    b = np.reshape(b, (k, k))
    c = g / (g - 1) * (n - 1) / (n - k)
    a_inv = np.linalg.pinv(a)
    cov = c * a_inv @ b @ a_inv
    se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    terms = ["intercept"] + names
    rows = [(t, float(bb), float(ss)) for t, bb, ss in zip(terms, beta, se)]
    out = spark.createDataFrame(rows, "term string, beta double, se double")
    z = F.col("beta") / F.col("se")
    p = norm_two_sided(z)
    return out.select("term", "beta", "se", F.exp("beta").alias("odds_ratio"),
                      F.exp(F.col("beta") - 1.96 * F.col("se")).alias("ci_low"),
                      F.exp(F.col("beta") + 1.96 * F.col("se")).alias("ci_high"),
                      p.alias("p_value")).withColumn("signif", F.col("p_value") < 0.05)


def scoring_schema(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """The scoring input template frozen from the analytic table: one row per input
    column in model order (numeric predictors, then categorical ones) with its median
    default, or its levels and reference level (first in sort order). ``table`` is the analytic
    table, if it is at hand."""
    table = table or derive_analytic_table(spark, folder)
    med = spark.createDataFrame(list(column_medians(table, NUMERIC).items()), "column string, default double")
    levels = table.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in CATEGORICAL])
    cats = levels.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("levels")) for c in CATEGORICAL]))
        .alias("_c")).select("_c.column", "_c.levels")
    order = spark.createDataFrame(
        [(i + 1, c, "numeric" if c in NUMERIC else "categorical")
         for i, c in enumerate(NUMERIC + CATEGORICAL)], "position int, column string, kind string")
    return (order.join(med, "column", "left").join(cats, "column", "left")
            .select("position", "column", "kind", "default", "levels",
                    F.col("levels")[0].alias("reference")))
