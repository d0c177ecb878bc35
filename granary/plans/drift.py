"""Do uploaded batches resemble the surveyed population behind the model?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions import derive as d
from granary.functions.csvtext import csv_fields, csv_header, field
from granary.operators.ranking import prefix_sums, value_counts
from granary.operators.scoring import number
from granary.plans.scoring import upload_lines
from granary.sources.households import current_households
from granary.sources.tables import INCOME_COLUMNS, LIVESTOCK_COLUMNS

CLASSES = 10
SMALLEST_SHARE = 1e-4
WATCH, SHIFTED = 0.1, 0.25


def _features() -> dict[str, F.Column]:
    return {"age_cm": F.col("q1_02"), "taille_menage": F.col("q1_08_tcalculate"),
            "electricite": d.indicator("q3_06", [1, 5]), "indice_logement": d.housing_index(),
            "log_revenu": d.log_total(INCOME_COLUMNS),
            "log_depenses_alim": d.log_total(["q6_08_1", "q6_08_2"]), "tlu": d.livestock_units()}


def _stacked(rows: DataFrame, values: dict[str, F.Column], keep: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"),
                               F.round(value.cast("double"), 3).alias("value"))
                      for name, value in values.items()])
    return rows.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.*")


def _class_counts() -> list[F.Column]:
    """Rows per class; a class ends at its cut point, which it includes."""
    position = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    weight = F.when(F.col("value").isNotNull(), F.col("cnt")).otherwise(0)
    return [F.sum(F.when(position == k, weight).otherwise(0)) for k in range(CLASSES)]


def survey_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: its decile cut points in the survey and the households per class."""
    columns = ["q1_02", "q1_08_tcalculate", "q3_02", "q3_03", "q3_04", "q3_06", "q6_08_1",
               "q6_08_2", "q8_01"] + INCOME_COLUMNS + LIVESTOCK_COLUMNS
    long = _stacked(current_households(spark, folder, columns), _features(), [])
    counts = value_counts(long, ["feature"], "value")
    below, upto = F.col("cnt_below"), F.col("cnt_below") + F.col("cnt")
    tenth = F.array(*[F.lit(k) for k in range(1, CLASSES)])
    is_cut = F.exists(tenth, lambda k: (below * CLASSES < k * F.col("cnt_total"))
                      & (upto * CLASSES >= k * F.col("cnt_total")))
    cuts = (prefix_sums(counts, ["feature"], "value", ["cnt"]).filter(is_cut)
            .groupBy("feature").agg(F.sort_array(F.collect_set("value")).alias("cuts")))
    return counts.join(F.broadcast(cuts), "feature").groupBy("feature", "cuts").agg(
        F.array(*_class_counts()).alias("surveyed"))


def upload_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index of seven inputs per upload, and the percent of lines whose
    input is missing. One row per feature of the survey is broadcast."""
    parsed = upload_lines(spark, folder).select(
        "upload_id", csv_header(F.col("header")).alias("names"),
        csv_fields(F.col("line")).alias("fields"))
    long = _stacked(parsed, {f: number(field(F.col("names"), F.col("fields"), f))
                             for f in _features()}, ["upload_id"]).withColumn("cnt", F.lit(1))
    found = long.join(F.broadcast(survey_classes(spark, folder)), "feature", "left").groupBy(
        "upload_id", "feature", "cuts", "surveyed").agg(
        F.count("value").alias("n"), F.count(F.lit(1)).alias("lines"),
        F.array(*_class_counts()).alias("uploaded"))
    total = F.aggregate("surveyed", F.lit(0).cast("long"), lambda s, k: s + k)

    def term(both: F.Column) -> F.Column:
        p = F.greatest(both["uploaded"] / F.col("n"), F.lit(SMALLEST_SHARE))
        q = F.greatest(both["surveyed"] / F.col("total"), F.lit(SMALLEST_SHARE))
        return (p - q) * F.log(p / q)

    classes = F.slice(F.arrays_zip("uploaded", "surveyed"), F.lit(1), F.size("cuts") + 1)
    psi = F.when((F.col("n") > 0) & (F.col("total") > 0), F.aggregate(
        F.transform(classes, term), F.lit(0.0), lambda s, t: s + t))
    level = (F.when(F.col("psi") < WATCH, "stable").when(F.col("psi") < SHIFTED, "watch")
             .when(F.col("psi").isNotNull(), "shifted"))
    return found.withColumn("total", total).withColumn("psi", psi).select(
        "upload_id", "feature", "n",
        (F.lit(100.0) * (F.col("lines") - F.col("n")) / F.col("lines")).alias("defaulted_pct"),
        "psi", level.alias("level"))
