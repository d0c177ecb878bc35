"""Checking the served linear bundle against the households of the newest survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.bands import BAND_NAMES, risk_band
from granary.functions.derive import outcome_flag
from granary.operators import evaluation as ev
from granary.operators import scoring as sc
from granary.plans.analytic import CATEGORICAL, NUMERIC, feature_columns
from granary.plans.households import ingest_survey_submissions
from granary.session import stored
from granary.sources.tables import read_table


def survey_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """(menage, commune, weight, severity) and every model input, named ``in_...``, of every usable household."""
    own = feature_columns()
    own["sexe_cm"] = F.coalesce((F.col("q1_01") == 1).cast("double"), F.lit(0.0))
    columns = [own[c].cast("double").alias(f"in_{c}") for c in NUMERIC] + [sc.category(own[c]).alias(f"in_{c}") for c in CATEGORICAL]
    return ingest_survey_submissions(spark, folder).select("menage", "commune", "weight", "severity", *columns)


def household_inputs(spark: SparkSession, folder: str, bundle: sc.Bundle, rows: DataFrame | None = None) -> DataFrame:
    """(menage, commune, weight, severity) and one column per term of ``bundle`` for every usable household.

    A missing answer takes the term's default; a missing category switches off its group. Terms
    that the survey has no input for keep their default. ``rows`` is the table of
    :func:`survey_inputs`, if it is at hand.
    """
    rows = rows or survey_inputs(spark, folder)
    terms = [F.coalesce(F.col(f"in_{t.name}"), F.lit(t.default)).alias(t.name) if t.name in NUMERIC
             else F.coalesce((F.col(f"in_{t.group}") == t.level).cast("double"), F.lit(0.0)).alias(t.name) if t.group in CATEGORICAL
             else F.lit(t.default).alias(t.name) for t in bundle.terms]
    return rows.select("menage", "commune", "weight", "severity", *terms)


def backtest_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and observed food insecurity per bundle version and risk band, and how well each version ranks households."""
    versions = sorted(r[0] for r in read_table(spark, folder, "model_terms").select("model_version").distinct().collect())
    scored, rows = None, stored(survey_inputs(spark, folder))
    for version in versions:
        bundle = sc.load_bundle(spark, folder, version)
        own = household_inputs(spark, folder, bundle, rows).select(
            F.lit(version).alias("model_version"), "menage", "weight", outcome_flag(F.col("severity"), (3, 4)).alias("y"),
            sc.linear_predictor(bundle).alias("score")).filter("y IS NOT NULL")
        scored = own if scored is None else scored.unionByName(own)
    scored = scored.withColumn("risk", 1 / (1 + F.exp(-F.col("score")))).persist()
    bands = F.explode(F.array(risk_band(F.col("risk")), F.lit("all")))
    mean = lambda c: F.try_divide(100 * F.sum(F.col("weight") * F.col(c)), F.sum("weight"))
    found = scored.withColumn("band", bands).groupBy("model_version", "band").agg(
        F.count("*").alias("n"), mean("risk").alias("predicted_pct"), mean("y").alias("observed_pct"))
    auroc = ev.auroc_delong(ev.score_counts(scored, ("model_version",)), ("model_version",)).select("model_version", F.lit("all").alias("band"), "auroc")
    every = spark.createDataFrame([(v, b) for v in versions for b in (*BAND_NAMES, "all")], "model_version string, band string")
    return (every.join(found, ["model_version", "band"], "left").join(auroc, ["model_version", "band"], "left")
            .select("model_version", "band", F.coalesce("n", F.lit(0)).alias("n"), "predicted_pct", "observed_pct", "auroc"))
