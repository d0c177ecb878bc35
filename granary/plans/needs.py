"""Sizing and placing aid: people in need with margins of error, pockets of high risk, and what to fund where."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.distributions import norm_two_sided
from granary.operators import scoring as sc
from granary.operators.inference import fdr_adjust
from granary.operators.spatial import queen_graph
from granary.plans.bundle_checks import household_inputs
from granary.plans.households import ingest_survey_submissions
from granary.plans.scoring import SCENARIOS
from granary.plans.spatial import mapped_areas
from granary.sources.households import with_current

STATUSES = ["insecure", "severe", "unknown"]


def people_in_need(spark: SparkSession, folder: str) -> DataFrame:
    """People in insecure, severely insecure and unclassified households, with a 95 % margin of error.

    Places are the country, each region and each commune. People are summed per cluster first, so
    everything after works on clusters; the variance between the clusters of a stratum counts
    those that add nothing to a place.
    """
    hh = ingest_survey_submissions(spark, folder)
    middle = hh.agg(F.median("q1_08_tcalculate")).first()[0]
    people = F.col("weight") * F.coalesce("q1_08_tcalculate", F.lit(middle))
    severity = F.coalesce("severity", F.lit(0.0))
    status = F.when(severity == 4, F.array(F.lit("insecure"), F.lit("severe"))).when(severity == 3, F.array(F.lit("insecure")))
    status = status.when(severity.isin(1, 2), F.array().cast("array<string>")).otherwise(F.array(F.lit("unknown")))
    stratum = ["region", "rural"]
    clusters = (hh.select(F.col("departement").alias("region"), (F.col("milieu") == 2).alias("rural"), "grappe", "commune",
                          people.alias("people"), F.explode(F.concat(F.array(F.lit("all")), status)).alias("status"))
                .groupBy(*stratum, "grappe", "commune", "status").agg(F.sum("people").alias("t")).persist())
    n = clusters.groupBy(*stratum).agg(F.count_distinct("grappe").alias("n"))
    places = [(F.lit(None).cast("int"), F.lit(None).cast("int")), (F.col("region"), F.lit(None).cast("int")), (F.col("region"), F.col("commune"))]
    sums = clusters.select("*", F.explode(F.array(*[F.struct(d.alias("departement"), c.alias("commune")) for d, c in places])).alias("place"))
    per_cluster = sums.groupBy("place", "status", *stratum, "grappe").agg(F.sum("t").alias("t"))
    spread = F.when(F.col("n") > 1, F.col("n") / (F.col("n") - 1) * F.greatest(F.sum(F.col("t") ** 2) - F.sum("t") ** 2 / F.col("n"), F.lit(0.0))).otherwise(0.0)
    per_stratum = per_cluster.join(n, stratum).groupBy("place", "status", *stratum, "n").agg(F.sum("t").alias("people"), spread.alias("variance"))
    totals = per_stratum.groupBy("place").pivot("status", ["all", *STATUSES]).agg(F.sum("people").alias("people"), F.sum("variance").alias("variance"))
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("status"), F.coalesce(f"{s}_people", F.lit(0.0)).alias("people"),
                                        F.coalesce(f"{s}_variance", F.lit(0.0)).alias("variance")) for s in STATUSES]))
    return totals.select("place", F.col("all_people").alias("whole"), rows.alias("s")).select(
        "place.departement", "place.commune", "s.status", "s.people", F.try_divide(100 * F.col("s.people"), "whole").alias("pct"),
        (1.96 * F.sqrt("s.variance")).alias("margin"))


# Reference SQL (DuckDB dialect) of the people and their share.
PEOPLE_SQL = with_current("""
, h AS (SELECT *, weight * coalesce(q1_08_tcalculate, (SELECT median(q1_08_tcalculate) FROM cur WHERE weight > 0)) AS people
        FROM cur WHERE weight > 0),
p AS (SELECT departement, commune, sum(people) AS whole,
        coalesce(sum(people) FILTER (severity IN (3, 4)), 0) AS insecure,
        coalesce(sum(people) FILTER (severity = 4), 0) AS severe,
        coalesce(sum(people) FILTER (severity IS NULL OR severity NOT IN (1, 2, 3, 4)), 0) AS unknown
      FROM h GROUP BY ROLLUP (departement, commune))
SELECT departement, commune, status, people, 100 * people / whole AS pct
FROM p UNPIVOT (people FOR status IN (insecure, severe, unknown))""")


def pockets(areas: pd.DataFrame, links: pd.DataFrame) -> pd.Series:
    """For every area of ``areas`` (feature_id, kind) the smallest id among the areas of its kind that ``links`` reach."""
    kind = dict(zip(areas["feature_id"], areas["kind"], strict=True))
    near: dict[int, list[int]] = {}
    for a, b in zip(links["src"], links["dst"], strict=True):
        if kind.get(a) == kind.get(b) != "none":
            near.setdefault(a, []).append(b)
    pocket: dict[int, int] = {}
    for start in sorted(i for i, k in kind.items() if k != "none"):
        reached = [start]
        while reached:
            at = reached.pop()
            if at not in pocket:
                pocket[at] = start
                reached += near.get(at, [])
    return areas["feature_id"].map(pocket).astype("Int64")


def find_risk_hotspots(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """Areas whose neighbourhood has more, or less, risk than chance explains (Getis-Ord), and the pockets they form.

    Pockets are joined up in one task over the table of mapped areas, which is bounded by the
    country's communes.
    """
    areas = mapped_areas(spark, folder).select("feature_id", "shape_name", "risk", "coords").persist()
    graph = queen_graph(areas).select("src", "dst").persist()
    near = (graph.join(areas.select(F.col("feature_id").alias("dst"), "risk"), "dst")
            .groupBy(F.col("src").alias("feature_id")).agg(F.count("*").alias("near"), F.sum("risk").alias("near_risk")))
    whole = areas.agg(F.count("*").alias("n"), F.avg("risk").alias("m"), F.stddev_pop("risk").alias("s"), (F.min("risk") < F.max("risk")).alias("varied"))
    rows = areas.drop("coords").join(near, "feature_id", "left").withColumn("one", F.lit(1)).join(F.broadcast(whole.withColumn("one", F.lit(1))), "one")
    k, n = F.coalesce("near", F.lit(0)) + 1, F.col("n")
    z = (F.col("risk") + F.coalesce("near_risk", F.lit(0.0)) - k * F.col("m")) / (F.col("s") * F.sqrt((n * k - k * k) / (n - 1)))
    tested = rows.select("feature_id", "shape_name", "risk", F.when(F.col("varied") & (k < n), z).alias("z"))
    tested = tested.withColumn("p_value", norm_two_sided(F.col("z"))).withColumn("tested", F.col("z").isNotNull())
    kind = F.when(F.coalesce(F.col("p_adjusted") < alpha, F.lit(False)), F.when(F.col("z") > 0, "hot").otherwise("cold")).otherwise("none")
    judged = fdr_adjust(tested, family=["tested"]).drop("tested").withColumn("kind", kind).withColumn("one", F.lit(1))
    schema = "feature_id long, shape_name string, risk double, z double, p_value double, p_adjusted double, kind string, pocket long"
    return judged.groupBy("one").cogroup(graph.withColumn("one", F.lit(1)).groupBy("one")).applyInPandas(
        lambda a, links: a.drop(columns="one").assign(pocket=pockets(a, links)), schema)


def choose_interventions(spark: SparkSession, folder: str, version: str = "v1") -> DataFrame:
    """Weighted risk of each commune's households before and after every scenario, and the one that lowers it most.

    Scenarios change a household's own inputs, after missing ones took their defaults, and never lower one.
    """
    bundle = sc.load_bundle(spark, folder, version)
    hh = household_inputs(spark, folder, bundle)
    risk = lambda changes: 1 / (1 + F.exp(-sc.linear_predictor(bundle, changes)))
    after = {name: risk({c: F.greatest(F.col(c), change()) for c, change in changes.items()}) for name, changes in SCENARIOS.items()}
    scored = hh.select("commune", "weight", risk({}).alias("before"), *[r.alias(name) for name, r in after.items()])
    mean = lambda c: 100 * F.sum(F.col("weight") * F.col(c)) / F.sum("weight")
    wide = scored.groupBy("commune").agg(F.count("*").alias("n"), mean("before").alias("before"), *[mean(name).alias(name) for name in SCENARIOS])
    gains = [F.struct((F.col("before") - F.col(name)).alias("gain"), F.lit(name).alias("scenario"), F.col(name).alias("after")) for name in sorted(SCENARIOS)]
    best = F.reduce("gains", F.col("gains")[0], lambda a, b: F.when(b["gain"] > a["gain"], b).otherwise(a))
    rows = wide.select("commune", "n", "before", F.array(*gains).alias("gains")).select("commune", "n", "before", best.alias("best"), F.explode("gains").alias("g"))
    return rows.select("commune", "g.scenario", "n", "before", "g.after", "g.gain",
                       ((F.col("g.scenario") == F.col("best.scenario")) & (F.col("g.gain") > 0)).alias("chosen"))
