"""Area risk, polygons, contiguity, spatial autocorrelation and the risk map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.bands import risk_band
from granary.functions.text import normalize_name, repair_label
from granary.operators import spatial as sp
from granary.plans.evaluation import model_scores
from granary.sources.households import current_households, with_current
from granary.sources.tables import read_table


def scored_current(spark: SparkSession, folder: str, model: str = "boosting") -> DataFrame:
    """Current households with a weight and a score of ``model``."""
    hh = current_households(spark, folder).filter(F.col("weight").isNotNull())
    scores = model_scores(spark, folder).filter(F.col("model") == model)
    return hh.join(scores.select("menage", "score"), "menage")


def area_risk(spark: SparkSession, folder: str, model: str = "boosting") -> DataFrame:
    """Weighted mean score per commune, per region and nationally (one rollup)."""
    rows = scored_current(spark, folder, model)
    return rows.rollup("departement", "commune").agg(
        F.try_divide(F.sum(F.col("weight") * F.col("score")), F.sum("weight")).alias("risk"),
        F.count(F.lit(1)).alias("n"))


def commune_risk(spark: SparkSession, folder: str, model: str = "boosting") -> DataFrame:
    return area_risk(spark, folder, model).filter(F.col("commune").isNotNull()).select(
        "commune", "risk", "n")


def commune_names(spark: SparkSession, folder: str) -> DataFrame:
    """(commune, name_key): repaired codebook labels, aliased to the shapes' spelling
    where the two disagree, then normalised."""
    cb = (read_table(spark, folder, "codebook")
          .filter((F.col("variable") == "commune") & F.col("code").isNotNull())
          .select(F.col("code").cast("int").alias("commune"),
                  repair_label(F.col("label")).alias("_name"))
          .dropDuplicates(["commune"]))
    aliases = read_table(spark, folder, "name_aliases").dropDuplicates(["survey_name"])
    named = cb.join(F.broadcast(aliases), cb["_name"] == aliases["survey_name"], "left")
    return named.select("commune", normalize_name(
        F.coalesce(F.col("shape_name"), F.col("_name"))).alias("name_key"))


def read_area_shapes(spark: SparkSession, folder: str) -> DataFrame:
    shapes = read_table(spark, folder, "area_shapes").dropDuplicates(["feature_id"])
    coords = sp.multipolygon_coords(F.col("geometry"))
    return shapes.select("feature_id", "shape_name", coords.alias("coords")).withColumn(
        "n_vertices", sp.vertex_count(F.col("coords")).cast("int"))


def match_areas(spark: SparkSession, folder: str, model: str = "boosting") -> DataFrame:
    """The shapes matched with each commune's mean score of ``model``."""
    return match_communes(spark, folder, commune_risk(spark, folder, model))


def match_communes(spark: SparkSession, folder: str, risks: DataFrame) -> DataFrame:
    """Every shape with its commune's risk (NULL when unmatched), plus communes with a
    risk but no shape. ``risks`` has commune, risk and n."""
    shapes = read_table(spark, folder, "area_shapes").dropDuplicates(["feature_id"]).select(
        "feature_id", "shape_name", normalize_name(F.col("shape_name")).alias("name_key"))
    risk = risks.join(commune_names(spark, folder), "commune", "left")
    matched = shapes.join(risk, "name_key", "left").select("feature_id", "shape_name",
                                                           "commune", "risk", "n")
    unmapped = risk.join(shapes, "name_key", "left_anti").select(
        F.lit(None).cast("bigint").alias("feature_id"),
        F.lit(None).cast("string").alias("shape_name"), "commune", "risk", "n")
    return matched.unionByName(unmapped)


def mapped_areas(spark: SparkSession, folder: str, model: str = "boosting") -> DataFrame:
    """Matched areas with risk and their coordinates."""
    m = match_areas(spark, folder, model).filter(
        F.col("feature_id").isNotNull() & F.col("risk").isNotNull())
    return m.join(read_area_shapes(spark, folder).select("feature_id", "coords"), "feature_id")


def queen_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    return sp.queen_graph(mapped_areas(spark, folder))


def morans_i(spark: SparkSession, folder: str) -> DataFrame:
    areas = mapped_areas(spark, folder).persist()
    out = sp.moran_terms(areas.select("feature_id", "risk"), sp.queen_graph(areas))
    return out.select("n", "s0", "moran_i")


def moran_permutation(spark: SparkSession, folder: str, permutations: int = 999,
                      seed: int = 12345) -> DataFrame:
    areas = mapped_areas(spark, folder).persist()
    return sp.moran_permutation(areas.select("feature_id", "risk"), sp.queen_graph(areas),
                                permutations, seed)


def natural_breaks(spark: SparkSession, folder: str, classes: int = 4) -> DataFrame:
    return sp.natural_breaks(commune_risk(spark, folder), classes)


def area_risk_map(spark: SparkSession, folder: str) -> DataFrame:
    return banded_areas(match_areas(spark, folder))


def banded_areas(matched: DataFrame) -> DataFrame:
    """The shapes among matched areas, with risk in percent and band."""
    return matched.filter(F.col("feature_id").isNotNull()).select(
        "feature_id", "shape_name", "commune", "risk", F.round(F.col("risk") * 100, 1).alias("risk_pct"),
        risk_band(F.col("risk"), closed="right").alias("band"))


def map_features(spark: SparkSession, folder: str, matched: DataFrame | None = None) -> DataFrame:
    """One GeoJSON Feature text per area: MultiPolygon geometry, risk and band."""
    rows = banded_areas(matched or match_areas(spark, folder)).join(
        read_area_shapes(spark, folder).select("feature_id", "coords"), "feature_id")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col("coords").alias("coordinates"))
        .alias("geometry"),
        F.struct("feature_id", "shape_name", "commune", "risk", "risk_pct", "band")
        .alias("properties"))
    return rows.select("feature_id", F.to_json(feature).alias("feature"))


def map_report(matched: DataFrame) -> DataFrame:
    """Counts of matched shapes, unmatched shapes and communes without a shape."""
    return matched.agg(
        F.count_if(F.col("feature_id").isNotNull() & F.col("risk").isNotNull()).alias("matched"),
        F.count_if(F.col("feature_id").isNotNull() & F.col("risk").isNull())
        .alias("unmatched_shapes"),
        F.count_if(F.col("feature_id").isNull()).alias("unmatched_communes"))


def write_area_map(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the map as GeoJSON feature lines and the match report as JSON."""
    map_features(spark, folder).select("feature").write.mode("overwrite").text(
        f"{out_dir.rstrip('/')}/features")
    map_report(match_areas(spark, folder)).write.mode("overwrite").json(f"{out_dir.rstrip('/')}/report")


# Reference SQL (DuckDB dialect) of the area risk rollup.
AREA_RISK_SQL = with_current("""
, s AS (SELECT DISTINCT menage, score FROM model_scores WHERE model = 'boosting')
SELECT departement, commune, sum(weight * score) / sum(weight) AS risk, count(*) AS n
FROM cur JOIN s USING (menage) WHERE weight IS NOT NULL
GROUP BY ROLLUP (departement, commune)""")
