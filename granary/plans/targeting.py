"""Targeting: coverage per threshold, selected areas, map export, reports, budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.bands import BAND_NAMES
from granary.functions.text import repair_label
from granary.plans import spatial
from granary.sources.tables import read_table

THRESHOLDS = 101  # 0, 1, ..., 100 percent


def _coverage(rows: DataFrame, level: F.Column, sums: dict[str, F.Column]) -> DataFrame:
    """For every threshold t in 0..100, the sums over rows whose ``level`` ≥ t.

    Rows are first reduced to a histogram of the highest threshold each one reaches
    (at most 101 bins, map-side combined), then summed from the top; the bounded
    histogram is the only thing ordered in one window.
    """
    top = F.least(F.floor(level), F.lit(THRESHOLDS - 1)).cast("int")
    hist = rows.filter(level >= 0).groupBy(top.alias("threshold")).agg(
        *[F.sum(e).alias(k) for k, e in sums.items()])
    grid = rows.sparkSession.range(THRESHOLDS).select(F.col("id").cast("int").alias("threshold"))
    full = grid.join(hist, "threshold", "left").withColumn("_k", F.lit(1))
    down = Window.partitionBy("_k").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return full.select("threshold", *[F.coalesce(F.sum(k).over(down), F.lit(0)).alias(k)
                                      for k in sums])


def target_households(spark: SparkSession, folder: str, model: str = "boosting") -> DataFrame:
    from granary.plans.evaluation import model_scores
    from granary.sources.households import current_households

    hh = current_households(spark, folder).select("menage")
    scored = hh.join(model_scores(spark, folder).filter(F.col("model") == model), "menage")
    cov = _coverage(scored, F.col("score") * 100, {"n": F.lit(1).cast("bigint")})
    total = scored.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    return (cov.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .select("threshold", F.col("n").cast("bigint").alias("n"),
                    (F.col("n") / F.col("_total")).alias("share")))


def targeting_errors(spark: SparkSession, folder: str, model: str = "boosting") -> DataFrame:
    """Per threshold, for the country and each region: percent of weight reached, of insecure
    weight missed and of reached weight that is secure.

    Households are summed by the highest threshold that they reach (-1: none), so that only
    102 sums per region are ordered.
    """
    from granary.functions.derive import outcome_flag
    from granary.plans.evaluation import model_scores
    from granary.sources.households import current_households

    hh = current_households(spark, folder, ["severity"]).withColumn(
        "y", outcome_flag(F.col("severity"), (3, 4))).filter("y is not null and weight is not null")
    scores = model_scores(spark, folder).filter(
        (F.col("model") == model) & F.col("score").isNotNull())
    # the product with 100 may be off by one rounding, so compare the score with t / 100 itself
    near = F.round(F.col("score") * 100)
    reached = F.when(F.col("score") >= near / 100, near).otherwise(near - 1)
    top = F.greatest(F.lit(-1), F.least(F.lit(THRESHOLDS - 1), reached)).cast("int")
    sums = hh.join(scores, "menage").groupBy("departement", top.alias("threshold")).agg(
        F.sum("weight").alias("w"), F.sum(F.col("weight") * F.col("y")).alias("poor"),
        F.sum(F.col("weight") * (1 - F.col("y"))).alias("secure"))
    areas = F.array(F.lit("all"), F.col("departement").cast("string"))
    hist = sums.select("threshold", "w", "poor", "secure", F.explode(areas).alias("area")).filter(
        "area is not null").groupBy("area", "threshold").agg(
        *[F.sum(c).alias(c) for c in ("w", "poor", "secure")])
    grid = hist.select("area").distinct().withColumn(
        "threshold", F.explode(F.sequence(F.lit(-1), F.lit(THRESHOLDS - 1))))
    up = Window.partitionBy("area").orderBy("threshold")
    down = Window.partitionBy("area").orderBy(F.col("threshold").desc())
    before = up.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("area")
    total = lambda c, over: F.coalesce(F.sum(c).over(over), F.lit(0.0))
    table = grid.join(hist, ["area", "threshold"], "left").select(
        "area", "threshold", total("w", down).alias("w"), total("secure", down).alias("secure"),
        total("poor", before).alias("missed"), total("w", whole).alias("all_w"),
        total("poor", whole).alias("all_poor"))
    percent = lambda part, of: F.try_divide(F.lit(100.0) * part, F.col(of))
    return table.filter("threshold >= 0").select(
        F.when(F.col("area") != "all", F.col("area")).cast("int").alias("departement"),
        "threshold", percent(F.col("w"), "all_w").alias("reached_pct"),
        percent(F.col("missed"), "all_poor").alias("missed_pct"),
        percent(F.col("secure"), "w").alias("leaked_pct"))


def mapped_with_risk(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.match_areas(spark, folder).filter(
        F.col("feature_id").isNotNull() & F.col("risk").isNotNull())


def target_areas(spark: SparkSession, folder: str) -> DataFrame:
    """An area is selected at t when its risk in percent, rounded half-up to one
    decimal, is at least t."""
    areas = mapped_with_risk(spark, folder)
    cov = _coverage(areas, F.round(F.col("risk") * 100, 1),
                    {"n_areas": F.lit(1).cast("bigint"), "households": F.col("n")})
    return cov.select("threshold", F.col("n_areas").cast("bigint").alias("n_areas"),
                      F.col("households").cast("bigint").alias("households"))


def export_area_features(spark: SparkSession, folder: str,
                         threshold: float = 14.0) -> DataFrame:
    """GeoJSON Feature text of each area whose risk, rounded to 4 places, is at least
    ``threshold`` percent; the geometry text is passed through unchanged."""
    areas = spatial.match_areas(spark, folder).filter(F.col("feature_id").isNotNull())
    shapes = read_table(spark, folder, "area_shapes").dropDuplicates(["feature_id"]).select(
        "feature_id", "geometry")
    r = F.coalesce(F.round(F.col("risk"), 4), F.lit(0.0))
    kept = areas.withColumn("_r", r).filter(F.col("_r") * 100 >= F.lit(threshold)).join(
        shapes, "feature_id")
    props = F.to_json(F.struct(F.col("shape_name").alias("name"), F.col("_r").alias("risk"),
                               F.col("n").alias("n")))
    feature = F.concat(F.lit('{"type": "Feature", "geometry": '), F.col("geometry"),
                       F.lit(', "properties": '), props, F.lit("}"))
    return kept.select("feature_id", F.col("_r").alias("risk"), feature.alias("feature"))


def write_area_features(spark: SparkSession, folder: str, out_dir: str,
                        threshold: float = 14.0) -> None:
    export_area_features(spark, folder, threshold).select("feature").write.mode(
        "overwrite").text(out_dir)


def priority_report(spark: SparkSession, folder: str) -> DataFrame:
    rows = spatial.area_risk_map(spark, folder).filter(F.col("band").isNotNull())
    rows = rows.join(spatial.match_areas(spark, folder).filter(
        F.col("feature_id").isNotNull()).select("feature_id", "n"), "feature_id")
    counts = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n_areas"),
                                      F.sum("n").alias("households"))
    bands = spark.createDataFrame([(b,) for b in BAND_NAMES], "band string")
    out = bands.join(counts, "band", "left")
    return out.select("band", F.coalesce("n_areas", F.lit(0)).cast("bigint").alias("n_areas"),
                      F.coalesce("households", F.lit(0)).cast("bigint").alias("households"),
                      F.col("band").isin("high", "very_high").alias("priority"))


def _labels(spark: SparkSession, folder: str, variable: str) -> DataFrame:
    return (read_table(spark, folder, "codebook")
            .filter((F.col("variable") == variable) & F.col("code").isNotNull())
            .select(F.col("code").cast("int").alias("code"),
                    repair_label(F.col("label")).alias("label"))
            .dropDuplicates(["code"]))


def region_risk_ranking(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """Regions by weighted risk with the labels of their ``top`` riskiest communes.

    Region and commune tables are bounded by the survey's area codes, so their
    rankings are small windows.
    """
    risk = spatial.area_risk(spark, folder).persist()
    regions = risk.filter(F.col("departement").isNotNull() & F.col("commune").isNull())
    communes = risk.filter(F.col("commune").isNotNull()).join(
        F.broadcast(_labels(spark, folder, "commune")),
        F.col("commune") == F.col("code"), "left")
    in_region = Window.partitionBy("departement").orderBy(F.col("risk").desc(), "commune")
    tops = (communes.withColumn("_r", F.row_number().over(in_region))
            .filter(F.col("_r") <= top)
            .groupBy("departement")
            .agg(F.array_sort(F.collect_list(F.struct("_r", "label"))).alias("_t"))
            .select("departement", F.transform("_t", lambda s: s["label"]).alias("top_areas")))
    ranked = regions.withColumn("_k", F.lit(1)).withColumn("rank", F.row_number().over(
        Window.partitionBy("_k").orderBy(F.col("risk").desc(), "departement")).cast("int"))
    labels = _labels(spark, folder, "departement").withColumnRenamed("code", "departement")
    return (ranked.join(F.broadcast(labels), "departement", "left")
            .join(tops, "departement", "left")
            .select("rank", "departement", "label", "risk", "n", "top_areas"))


def allocate_budget(spark: SparkSession, folder: str, budget: float = 1_000_000.0,
                    cost_per_household: float = 50.0) -> DataFrame:
    """Fund areas from the riskiest down until the budget is spent (the last funded
    area may be partly covered)."""
    areas = spatial.commune_risk(spark, folder).withColumn(
        "need", F.col("n") * F.lit(float(cost_per_household))).withColumn("_k", F.lit(1))
    order = Window.partitionBy("_k").orderBy(F.col("risk").desc(), "commune")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("need").over(earlier), F.lit(0.0))
    alloc = F.greatest(F.lit(0.0), F.least(F.col("need"), F.lit(float(budget)) - spent))
    out = areas.select("commune", F.row_number().over(order).cast("int").alias("order"),
                       "need", alloc.alias("allocated"))
    return out.withColumn("covered", F.col("allocated") == F.col("need"))


# Reference SQL (DuckDB dialect) of household coverage per threshold.
TARGET_HOUSEHOLDS_SQL = """
WITH cur AS (
  SELECT * FROM survey_raw
  QUALIFY row_number() OVER (PARTITION BY menage
                             ORDER BY uploaded_at DESC, submission_id DESC) = 1
), s AS (
  SELECT DISTINCT m.menage, m.score FROM model_scores m JOIN cur USING (menage)
  WHERE m.model = 'boosting'
), t AS (SELECT range::INT AS threshold FROM range(0, 101))
SELECT t.threshold, count(s.menage) AS n, count(s.menage) / (SELECT count(*) FROM s) AS share
FROM t LEFT JOIN s ON 100 * s.score >= t.threshold GROUP BY t.threshold"""
