"""Scoring jobs: uploaded CSV batches, natural-unit forms, attributions, scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.bands import BAND_NAMES, risk_band
from granary.functions.termnames import CODED_GROUPS, group_name, readable_name
from granary.operators import scoring as sc
from granary.plans.households import code_labels
from granary.session import stored
from granary.sources.tables import read_table

LINES_PER_TASK = 200_000
SCORED_COLUMNS = ["upload_id", "line_no", "ref_menage", "risk", "band"]


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upload lines, one per (upload_id, line_no); repeated deliveries are copies."""
    return read_table(spark, folder, "score_uploads").dropDuplicates(["upload_id", "line_no"])


def scored_lines(spark: SparkSession, folder: str, version: str = "v1") -> DataFrame:
    """Every upload line aligned to the bundle and scored, with pass-through columns."""
    bundle = sc.load_bundle(spark, folder, version)
    return sc.with_risk(sc.align_uploads(upload_lines(spark, folder), bundle), bundle)


def score_uploaded_batches(spark: SparkSession, folder: str, version: str = "v1") -> DataFrame:
    return scored_lines(spark, folder, version).select(*SCORED_COLUMNS)


def upload_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n"), (F.avg("risk") * 100).alias("mean_risk_pct"),
        *[F.count_if(F.col("band") == b).alias(f"n_{b}") for b in BAND_NAMES])


def write_scored_uploads(spark: SparkSession, folder: str, out_dir: str,
                         version: str = "v1") -> None:
    """Write one scored folder per upload (with every uploaded column) and the
    per-upload summary next to it."""
    scored = scored_lines(spark, folder, version).select(
        *SCORED_COLUMNS, "agent", "commentaire", "uploaded").persist()
    (scored.repartition("upload_id", F.floor(F.col("line_no") / LINES_PER_TASK)).write.mode("overwrite").partitionBy("upload_id")
     .parquet(f"{out_dir.rstrip('/')}/scored"))
    upload_summary(scored).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/summary")
    scored.unpersist()


def upload_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    return upload_summary(score_uploaded_batches(spark, folder))


def top_risk_lines(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """The k highest-risk lines per upload (ties: lower line number first).

    Spark plans ``row_number() <= k`` as a per-partition top-k before the shuffle, so
    a large upload never sends more than k rows per input partition.
    """
    order = Window.partitionBy("upload_id").orderBy(F.col("risk").desc(), F.col("line_no"))
    ranked = score_uploaded_batches(spark, folder).withColumn(
        "rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("upload_id", "rank", "line_no", "risk",
                                                    "band")


def aligned_forms(spark: SparkSession, folder: str, version: str = "v1"):
    bundle = sc.load_bundle(spark, folder, version)
    return sc.align_forms(read_table(spark, folder, "form_requests"), bundle), bundle


def score_form_requests(spark: SparkSession, folder: str, version: str = "v1") -> DataFrame:
    aligned, bundle = aligned_forms(spark, folder, version)
    return sc.with_risk(aligned, bundle).select("request_id", "risk", "band")


def linear_attributions(spark: SparkSession, folder: str, version: str = "v1") -> DataFrame:
    """phi = coefficient × (x − mean x) per line and term.

    The means and the contributions both need every line's features, so these are stored once:
    parsing and aligning the text costs far more than reading the numbers again.
    """
    bundle = sc.load_bundle(spark, folder, version)
    aligned = stored(sc.align_uploads(upload_lines(spark, folder), bundle).select(
        "upload_id", "line_no", *[t.name for t in bundle.terms]))
    return sc.with_contributions(aligned, bundle).select(
        "upload_id", "line_no", F.explode("contributions").alias("c")).select(
        "upload_id", "line_no", "c.term", "c.value", "c.phi")


def term_labels(spark: SparkSession, folder: str, bundle: sc.Bundle) -> DataFrame:
    """(term, label) of a bundle: readable names, 'group : level' for dummies. Levels that
    are answer codes take their label from the codebook."""
    terms = spark.createDataFrame(
        [(t.name, CODED_GROUPS.get(t.group), t.level, readable_name(t.name, t.group, t.level),
          group_name(t.group)) for t in bundle.terms],
        "term string, variable string, level string, name string, grp string")
    codes = code_labels(spark, folder, list(CODED_GROUPS.values())).select(
        "variable", F.format_string("%.0f", "code").alias("level"), F.col("label").alias("_label"))
    return terms.join(F.broadcast(codes), ["variable", "level"], "left").select(
        "term", F.coalesce(F.concat("grp", F.lit(" : "), "_label"), "name").alias("label"))


def explain_form_requests(spark: SparkSession, folder: str, version: str = "v1",
                          k: int = 10) -> DataFrame:
    """Every form's risk and band with the ``k`` terms that move it most from the mean form."""
    aligned, bundle = aligned_forms(spark, folder, version)
    scored = sc.with_contributions(sc.with_risk(aligned, bundle), bundle)
    largest = F.slice(F.array_sort(F.transform("contributions", lambda c: F.struct(
        (-F.abs(c["phi"])).alias("size"), c["term"].alias("term"), c["phi"].alias("phi")))), 1, k)
    top = scored.select("request_id", "risk", "band", F.posexplode(largest).alias("place", "c"))
    return top.select("request_id", (F.col("place") + 1).alias("rank"), "c.term",
                      F.round("c.phi", 4).alias("value"), "risk", "band").join(
        F.broadcast(term_labels(spark, folder, bundle)), "term").select(
        "request_id", "rank", "term", "label", "value", "risk", "band")


def lines_under_both(spark: SparkSession, folder: str, a: str = "v1", b: str = "v2") -> DataFrame:
    """Risk and band of every upload line under two bundle versions; lines are parsed once."""
    parsed = sc.parse_uploads(upload_lines(spark, folder))
    raw = []
    for version in (a, b):
        bundle = sc.load_bundle(spark, folder, version)
        raw.append(_prob(sc.linear_predictor(bundle, sc.term_values(
            bundle, F.col("_names"), F.col("_values")))))
    return parsed.select("upload_id", "line_no", raw[0].alias("a"), raw[1].alias("b")).select(
        "upload_id", "line_no", F.round("a", 4).alias("risk_a"), F.round("b", 4).alias("risk_b"),
        risk_band(F.col("a")).alias("band_a"), risk_band(F.col("b")).alias("band_b"))


def compare_bundle_versions(spark: SparkSession, folder: str, a: str = "v1",
                            b: str = "v2") -> DataFrame:
    """Lines per pair of bands under two bundle versions, pairs without lines too."""
    counts = lines_under_both(spark, folder, a, b).groupBy("band_a", "band_b").agg(
        F.count(F.lit(1)).alias("n"), F.avg("risk_a").alias("mean_a"), F.avg("risk_b").alias("mean_b"))
    pairs = spark.createDataFrame([(x, y) for x in BAND_NAMES for y in BAND_NAMES],
                                  "band_a string, band_b string")
    urgent = [F.col(c).isin("high", "very_high") for c in ("band_a", "band_b")]
    return pairs.join(counts, ["band_a", "band_b"], "left").select(
        "band_a", "band_b", F.coalesce("n", F.lit(0)).alias("n"), "mean_a", "mean_b",
        F.when(urgent[1] & ~urgent[0], "enters").when(urgent[0] & ~urgent[1], "leaves")
        .otherwise("same").alias("priority"))


def write_band_changes(spark: SparkSession, folder: str, out_dir: str, a: str = "v1",
                       b: str = "v2") -> None:
    """Write the lines whose band differs between two bundle versions, with both risks."""
    lines_under_both(spark, folder, a, b).filter("band_a != band_b").write.mode(
        "overwrite").parquet(out_dir)


def significant_factors(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    terms = read_table(spark, folder, "model_terms").dropDuplicates(["model_version", "term"])
    sig = terms.filter((F.col("term") != "intercept") & (F.col("p_value") < alpha))
    odds = F.exp("coefficient")
    return sig.select("model_version", "term", odds.alias("odds_ratio"), "p_value",
                      F.when(odds > 1, F.lit("aggravating")).otherwise(F.lit("protective"))
                      .alias("kind"))


def _capped_plus_one(c: str, cap: float) -> F.Column:
    return F.least(F.col(c) + 1, F.lit(cap))


SCENARIOS = {
    "power": {"electricite": lambda: F.lit(1.0),
              "indice_logement": lambda: _capped_plus_one("indice_logement", 3)},
    "sanitation": {"toilette_amelioree": lambda: F.lit(1.0)},
    "income": {"log_revenu": lambda: F.log1p(2 * F.expm1(F.col("log_revenu"))),
               "diversification_revenus": lambda: _capped_plus_one(
                   "diversification_revenus", 3)},
    "schooling": {"instruction_cm": lambda: F.lit(1.0),
                  "taux_scolarisation": lambda: F.lit(1.0)},
}


def _prob(e: F.Column) -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-e))


def what_if_scenarios(spark: SparkSession, folder: str, version: str = "v1") -> DataFrame:
    """Mean risk before and after each improvement, from one pass over the forms."""
    aligned, bundle = aligned_forms(spark, folder, version)
    eta = sc.linear_predictor(bundle)
    aggs = [F.avg(_prob(eta)).alias("_before")]
    for name, changes in SCENARIOS.items():
        e = sc.linear_predictor(bundle, {c: f() for c, f in changes.items()})
        aggs.append(F.avg(_prob(e)).alias(name))
    wide = aligned.agg(*aggs)
    long = wide.select("_before", F.explode(F.array(*[
        F.struct(F.lit(n).alias("scenario"), F.col(n).alias("_after")) for n in SCENARIOS]))
        .alias("_s")).select("_s.scenario", (F.col("_before") * 100).alias("before"),
                             (F.col("_s._after") * 100).alias("after"))
    return long.select("scenario", "before", "after",
                       (F.col("after") - F.col("before")).alias("change"),
                       ((F.col("before") - F.col("after")) / F.col("before")).alias("relative"))
