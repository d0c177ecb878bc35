"""Jobs that score with the saved model: uploaded batches with reasons, and the risk map."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.bands import risk_band
from granary.operators import scoring as sc
from granary.operators import spatial as sp
from granary.plans import spatial
from granary.plans.analytic import derive_analytic_table
from granary.plans.bundles import bundle_risk, load_bundle, main_reasons
from granary.plans.explain import household_features
from granary.plans.households import write_household_tables
from granary.plans.modelling import train_bundle
from granary.plans.scoring import term_labels, upload_lines
from granary.session import checkpoint_dir


def uploads_with_reasons(spark: SparkSession, folder: str, path: str, k: int = 10) -> DataFrame:
    """Every upload line with its own fields, its risk under the bundle in ``path``, band and ``k`` main reasons.

    ``raw`` is the risk before rounding.
    """
    bundle = load_bundle(spark, path)
    labels = {r["term"]: r["label"] for r in term_labels(spark, folder, bundle.inputs).collect()}
    names, values = F.col("_names"), F.col("_values")
    fields = F.arrays_zip(names.alias("name"), F.slice(values, F.lit(1), F.size(names)).alias("value"))
    lines = sc.parse_uploads(upload_lines(spark, folder)).select(
        "upload_id", "line_no", fields.alias("fields"), sc.term_array(bundle.inputs, names, values).alias("x"))
    scored = lines.select("upload_id", "line_no", "fields", bundle_risk(spark, bundle, F.col("x")).alias("raw"),
                          main_reasons(spark, bundle, F.col("x"), labels, k).alias("reasons"))
    return scored.select("upload_id", "line_no", "fields", F.round("raw", 4).alias("risk"),
                         risk_band(F.col("raw")).alias("band"), "reasons", "raw")


def score_uploads_with_saved_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Risk, band and ten reasons of every upload line under a saved bundle; without ``path`` one is trained and saved first."""
    return uploads_with_reasons(spark, folder, path or train_bundle(spark, folder)).drop("raw")


def write_uploads_with_reasons(spark: SparkSession, folder: str, path: str, out_dir: str) -> None:
    """Write one folder of scored lines per upload, highest risk first.

    A very large upload spans several files, which continue one another in the order of their names.
    """
    rows = uploads_with_reasons(spark, folder, path)
    order = ["upload_id", F.desc("raw"), "line_no"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("raw").write.partitionBy("upload_id").parquet(out_dir)


def household_risk(spark: SparkSession, households: DataFrame, features: DataFrame, path: str) -> DataFrame:
    """(menage, commune, weight, risk) of the ``households`` whose outcome is known, under the bundle in ``path``."""
    known = households.filter(F.col("severity").isin(1, 2, 3, 4)).select("menage", "commune", "weight")
    risk = bundle_risk(spark, load_bundle(spark, path), F.col("x"))
    return known.join(features, "menage").select("menage", "commune", "weight", risk.alias("risk"))


def refresh_risk_map(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """From raw uploads to the map of risk by area, with a model trained on them.

    Writes under ``out_dir`` (by default a new folder under the session's checkpoint folder) the
    clean and the quarantined households, the model bundle, each household's risk, the counts of
    matched and unmatched areas, the spatial clustering of risk and one GeoJSON feature per area.
    Returns one row per shape, and one per commune without a shape.
    """
    out = (out_dir or f"{checkpoint_dir(spark)}/risk-map-{uuid.uuid4().hex}").rstrip("/")
    tables = write_household_tables(spark, folder, out)
    table = derive_analytic_table(spark, folder)
    path = train_bundle(spark, folder, f"{out}/model", table=table)
    features, _ = household_features(table)
    household_risk(spark, spark.read.parquet(tables["households"]), features, path).write.parquet(f"{out}/household_risk")
    communes = spark.read.parquet(f"{out}/household_risk").groupBy("commune").agg(
        (F.sum(F.col("weight") * F.col("risk")) / F.sum("weight")).alias("risk"), F.count("*").alias("n"))
    spatial.match_communes(spark, folder, communes).write.parquet(f"{out}/areas")
    areas = spark.read.parquet(f"{out}/areas")
    spatial.map_report(areas).write.json(f"{out}/match_report")
    spatial.map_features(spark, folder, areas).select("feature").write.text(f"{out}/features")
    mapped = areas.filter("feature_id IS NOT NULL AND risk IS NOT NULL").join(
        spatial.read_area_shapes(spark, folder).select("feature_id", "coords"), "feature_id")
    sp.moran_permutation(mapped.select("feature_id", "risk"), sp.queen_graph(mapped), 999, 12345).write.json(f"{out}/clustering")
    return areas.select("feature_id", "shape_name", "commune", "risk", "n", risk_band(F.col("risk"), closed="right").alias("band"))
