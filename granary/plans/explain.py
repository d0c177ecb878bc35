"""Explaining the models: importance, dependence and example rows of the linear
bundle, and exact Shapley attributions of the boosted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.operators.ranking import kth_row
from granary.plans.scoring import linear_attributions, scored_lines


def importance(attributions: DataFrame, top: int = 15) -> DataFrame:
    """Terms by mean |phi| with the sign of the covariance of value and phi.

    One row per term before ranking, so the ranking window is bounded by the bundle.
    """
    per_term = attributions.groupBy("term").agg(
        F.avg(F.abs("phi")).alias("mean_abs"), F.covar_pop("value", "phi").alias("_cov"))
    direction = (F.when(F.col("_cov") > 0, "raises").when(F.col("_cov") < 0, "lowers")
                 .otherwise("none"))
    order = Window.partitionBy(F.lit(1)).orderBy(F.col("mean_abs").desc(), "term")
    ranked = per_term.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("rank", "term", "mean_abs",
                                                      direction.alias("direction"))


def attribution_importance(spark: SparkSession, folder: str) -> DataFrame:
    return importance(linear_attributions(spark, folder))


def dependence(attributions: DataFrame, terms: DataFrame, bins: int = 10) -> DataFrame:
    rows = attributions.join(F.broadcast(terms.select("term")), "term")
    rng = rows.groupBy("term").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_lo")) / width) + 1, F.lit(bins)))
    binned = rows.join(F.broadcast(rng), "term").withColumn("bin", b.cast("int"))
    return binned.groupBy("term", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"),
        F.avg("phi").alias("mean_phi"))


def attribution_dependence(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """Equal-width bins of value for the ``top`` most important terms."""
    attributions = linear_attributions(spark, folder).persist()
    terms = importance(attributions, top)
    return dependence(attributions, terms)


def representative_rows(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The lowest, median (0-based position n div 2) and highest risk lines, ordered by
    raw risk then (upload_id, line_no), each with its ``top`` largest |phi|."""
    scored = scored_lines(spark, folder).select("upload_id", "line_no", "raw").persist()
    order = ["raw", "upload_id", "line_no"]
    n = scored.count()
    picks = [("lowest", kth_row(scored, order, 0)), ("median", kth_row(scored, order, n // 2)),
             ("highest", kth_row(scored, order, n - 1))]
    chosen = None
    for which, row in picks:
        tagged = row.select(F.lit(which).alias("which"), "upload_id", "line_no")
        chosen = tagged if chosen is None else chosen.unionByName(tagged)
    attributions = linear_attributions(spark, folder)
    rows = attributions.join(F.broadcast(chosen), ["upload_id", "line_no"])
    rank = F.row_number().over(Window.partitionBy("which").orderBy(F.abs("phi").desc(), "term"))
    return (rows.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
            .select("which", "upload_id", "line_no", "rank", "term", "phi"))


def household_features(table: DataFrame) -> tuple[DataFrame, list[str]]:
    """(menage, x) for every household of the analytic ``table`` in model feature order, and the names."""
    from granary.plans import models as md

    levels = md.category_levels(table)
    return table.select("menage", md.feature_array(levels).alias("x")), md.feature_names(levels)


def tree_attributions(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Exact path-dependent Shapley values of the boosted model for every household, on
    the log-odds scale: per (menage, feature) the feature value and its phi; with the
    shared ``base`` the phis of a household add up to its log-odds."""
    from granary.plans import models as md
    from granary.plans.analytic import derive_analytic_table
    from granary.plans.bundles import attributions

    table = derive_analytic_table(spark, folder)
    frame, names = md.training_frame(spark, folder, seed, table=table)
    rows, _ = household_features(table)
    return attributions(rows, md.boosted_model(frame, names, seed))


def tree_attribution_importance(spark: SparkSession, folder: str, top: int = 15,
                                seed: int = 42) -> DataFrame:
    """Features of the boosted model ranked by mean |phi| over all households, with the
    direction of effect; the tree counterpart of the linear bundle's ranking."""
    tree = tree_attributions(spark, folder, seed).select(
        F.col("feature").alias("term"), "value", "phi")
    return importance(tree, top)
