"""Ingest, validation and per-household indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions import derive as d
from granary.functions.text import repair_label
from granary.sources.households import current_households, latest_per_household, with_current
from granary.sources.tables import (
    ANSWER_COLUMNS,
    COPING_COLUMNS,
    FOOD_COLUMNS,
    INCOME_COLUMNS,
    read_survey,
    read_table,
)
from granary.streaming.tables import PartitionedTable

# ------------------------------------------------------------------ ingest


def household_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every current household (latest upload) with its upload count, all answers kept."""
    raw = read_survey(spark, folder)
    uploads = Window.partitionBy("menage")
    cols = ["menage", "grappe", "departement", "commune", "milieu", "weight",
            "uploaded_at"] + ANSWER_COLUMNS
    latest = latest_per_household(
        raw.withColumn("n_uploads", F.size(F.collect_set("submission_id").over(uploads)))
    )
    return latest.select(*cols[:7], "severity", F.col("n_uploads").cast("bigint"),
                         *[c for c in ANSWER_COLUMNS if c != "severity"])


def _bad_weight(df: DataFrame) -> F.Column:
    return F.col("weight").isNull() | (F.col("weight") <= 0)


def ingest_survey_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean household table: re-synced copies dropped, latest correction kept,
    households unusable for estimation (null or non-positive weight) left out."""
    hh = household_table(spark, folder)
    return hh.filter(~_bad_weight(hh))


def quarantined_households(spark: SparkSession, folder: str) -> DataFrame:
    """Current households held back from estimation, with the reason."""
    hh = household_table(spark, folder)
    return hh.filter(_bad_weight(hh)).withColumn("reason", F.lit("bad_weight"))


def write_household_tables(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Write the household and quarantine tables as Parquet (overwriting both).

    The job is a pure function of its input, so a re-run after a failure rewrites the
    same rows.
    """
    hh = household_table(spark, folder).persist()
    good = hh.filter(~_bad_weight(hh))
    bad = hh.filter(_bad_weight(hh)).withColumn("reason", F.lit("bad_weight"))
    good.write.mode("overwrite").parquet(f"{out_dir}/households")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    hh.unpersist()
    return {"households": f"{out_dir}/households", "quarantine": f"{out_dir}/quarantine"}


# ------------------------------------------------------------------ outcomes


def define_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    hh = current_households(spark, folder, ["severity"])
    sev = F.col("severity")
    return hh.select(
        "menage",
        d.outcome_flag(sev, (3, 4)).alias("y"),
        d.outcome_flag(sev, (4,)).alias("y_strict"),
        d.outcome_flag(sev, (2, 3, 4)).alias("y_large"),
    )


# ------------------------------------------------------------------ validation

_DAY_COLUMNS = FOOD_COLUMNS + COPING_COLUMNS
_VALIDATION_COLUMNS = (
    _DAY_COLUMNS + ["q1_02", "severity", "q1_01", "q1_04", "q1_09", "q7_01", "q8_01",
                    "q9_01", "q1_10_1", "q1_10_2", "q1_08_2", "q1_08_7"] + INCOME_COLUMNS
)


def _is_code(x: F.Column, allowed: F.Column) -> F.Column:
    return (x == F.floor(x)) & allowed


def validation_rules() -> list[tuple[str, F.Column, F.Column]]:
    """(variable, breaks-rule predicate, offending value) for every checked answer."""
    rules = []
    for c in _DAY_COLUMNS:
        x = F.col(c)
        rules.append((c, ~_is_code(x, x.between(0, 7)), x))
    x = F.col("q1_02")
    rules.append(("q1_02", (x == 0) | (x > 110), x))
    for c in INCOME_COLUMNS:
        rules.append((c, F.col(c) < 0, F.col(c)))
    codes = {
        "severity": lambda v: v.between(1, 4),
        "q1_01": lambda v: v.isin(1, 2),
        "q1_04": lambda v: v.between(1, 6),
        "q1_09": lambda v: v.between(1, 8),
        "q7_01": lambda v: v.isin(0, 1),
        "q8_01": lambda v: v.isin(0, 1),
        "q9_01": lambda v: v.isin(0, 1),
    }
    for c, ok in codes.items():
        x = F.col(c)
        rules.append((c, ~_is_code(x, ok(x)), x))
    enrolled = F.col("q1_10_1") + F.col("q1_10_2")
    rules.append(("q1_10", enrolled > F.col("q1_08_2") + F.col("q1_08_7"), enrolled))
    w = F.col("weight")
    rules.append(("weight", w.isNull() | (w <= 0), F.lit(None).cast("double")))
    return rules


def validate_survey_answers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (household, variable) whose answer breaks its rule (narrow plan)."""
    hh = current_households(spark, folder, _VALIDATION_COLUMNS)
    flags = F.array(*[
        F.when(F.coalesce(broken, F.lit(False)),
               F.struct(F.lit(name).alias("variable"), value.cast("double").alias("value")))
        for name, broken, value in validation_rules()
    ])
    return (hh.select("menage", F.explode(F.filter(flags, lambda e: e.isNotNull()))
                      .alias("f"))
            .select("menage", "f.variable", "f.value"))


def review_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The table of faulty answers that supervisors work through."""
    schema = T.StructType().add("menage", "long").add("variable", "string").add("value", "double")
    return PartitionedTable(spark, path, schema, "menage")


def write_review_table(spark: SparkSession, folder: str, path: str) -> None:
    """Put the faulty answers of all current households into the review table at ``path``.

    Readers see the old table until the new one is complete.
    """
    review_table(spark, path).replace(validate_survey_answers(spark, folder))


# ------------------------------------------------------------------ codebook


def repair_codebook(spark: SparkSession, folder: str) -> DataFrame:
    cb = read_table(spark, folder, "codebook")
    return (cb.filter(F.col("code").isNotNull())
            .select("variable", "code",
                    repair_label(F.col("variable_label")).alias("variable_label"),
                    repair_label(F.col("label")).alias("label"))
            .dropDuplicates(["variable", "code"]))


def code_labels(spark: SparkSession, folder: str, variables: list[str]) -> DataFrame:
    """(variable, code, label) of the repaired codebook for a few variables."""
    return (repair_codebook(spark, folder).filter(F.col("variable").isin(*variables))
            .select("variable", "code", "label"))


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of region, area, residence, marital status and severity with their labels.

    The codebook is a fixed, small dictionary (one row per variable and code), so each
    lookup is a broadcast hash join: household rows are never shuffled.
    """
    targets = {"departement": "departement_label", "commune": "commune_label",
               "milieu": "milieu_label", "q1_04": "marital_label",
               "severity": "severity_label"}
    hh = current_households(spark, folder, ["q1_04", "severity"])
    labels = F.broadcast(code_labels(spark, folder, list(targets)))
    out = hh
    for var, name in targets.items():
        lab = labels.filter(F.col("variable") == var).select(
            F.col("code").alias(f"_{var}_code"), F.col("label").alias(name))
        out = out.join(F.broadcast(lab), F.col(var).cast("double") == F.col(f"_{var}_code"),
                       "left").drop(f"_{var}_code")
    return out.select("menage", *targets.values())


# ------------------------------------------------------------------ profiles


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    hh = current_households(spark, folder, ANSWER_COLUMNS)
    counts = hh.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in ANSWER_COLUMNS])
    stacked = counts.select(
        F.col("_n"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("variable"),
                                     F.col(c).alias("missing")) for c in ANSWER_COLUMNS]))
        .alias("s"))
    # one row per answer column: a window over this small table is cheap
    order = Window.orderBy(F.col("pct_missing").desc(), F.col("variable"))
    return (stacked.select("s.variable",
                           (F.lit(100.0) * F.col("s.missing") / F.col("_n"))
                           .alias("pct_missing"))
            .withColumn("rank", F.row_number().over(order).cast("int")))


# ------------------------------------------------------------------ indicators


def food_consumption_score(spark: SparkSession, folder: str) -> DataFrame:
    hh = current_households(spark, folder, FOOD_COLUMNS)
    return (hh.select("menage", d.food_consumption_score().alias("fcs"))
            .withColumn("fcs_class", d.fcs_class(F.col("fcs"))))


def coping_strategy_index(spark: SparkSession, folder: str) -> DataFrame:
    hh = current_households(spark, folder, COPING_COLUMNS)
    return hh.select("menage", d.coping_index().alias("rcsi"))


def livestock_units(spark: SparkSession, folder: str) -> DataFrame:
    from granary.sources.tables import LIVESTOCK_COLUMNS

    hh = current_households(spark, folder, ["q8_01"] + LIVESTOCK_COLUMNS)
    return hh.select("menage", d.livestock_units().alias("tlu"))


def housing_services_flags(spark: SparkSession, folder: str) -> DataFrame:
    hh = current_households(spark, folder, ["q3_02", "q3_03", "q3_04", "q3_10", "q3_06",
                                            "q3_13", "q7_03_1"])
    return hh.select(
        "menage",
        d.housing_index().alias("indice_logement"),
        d.indicator("q3_10", [1, 2, 3, 4, 7]).alias("eau_amelioree"),
        d.indicator("q3_06", [1, 5]).alias("electricite"),
        d.indicator("q3_13", [1, 4]).alias("toilette_amelioree"),
        d.indicator("q7_03_1", [1, 2]).alias("securite_fonciere"),
        d.indicator("milieu", [2]).alias("rural"),
    )


def household_composition(spark: SparkSession, folder: str) -> DataFrame:
    from granary.sources.tables import MEMBER_COLUMNS

    hh = current_households(spark, folder, MEMBER_COLUMNS + ["q1_10_1", "q1_10_2", "q1_09"])
    return hh.select(
        "menage",
        d.dependency_ratio().alias("ratio_dependance"),
        d.schooling_rate().alias("taux_scolarisation"),
        d.head_education().alias("instruction_cm"),
    )


def income_features(spark: SparkSession, folder: str) -> DataFrame:
    hh = current_households(spark, folder, INCOME_COLUMNS + ["q2_04", "q6_08_1", "q6_08_2",
                                                             "q5_02_1", "q5_02_2",
                                                             "q5_02_3"])
    remit = d.positive_part("q2_04")
    return hh.select(
        "menage",
        d.log_total(INCOME_COLUMNS).alias("log_revenu"),
        F.log1p(remit).alias("log_transfert_migrants"),
        (remit > 0).cast("int").alias("a_transfert"),
        d.log_total(["q6_08_1", "q6_08_2"]).alias("log_depenses_alim"),
        d.income_sources().alias("diversification_revenus"),
        d.main_activity().alias("activite_principale"),
    )


def shock_and_farm_features(spark: SparkSession, folder: str) -> DataFrame:
    from granary.sources.tables import STOCK_COLUMNS

    hh = current_households(spark, folder, [
        "q9_01", "q9_02_01_a1", "q9_02_01_d1", "q9_04_02_1", "q9_04_03_1", "q7_01",
        "q7_04", "q7_05", "q7_06", "q7_11_1_1"] + STOCK_COLUMNS)
    return hh.select(
        "menage",
        d.shock_type().alias("type_choc"),
        d.recovery_capacity().alias("capacite_relevement"),
        d.asset_sales().alias("vente_actifs_productifs"),
        d.stock_months().alias("mois_couverture_stocks"),
        d.farm_fill("q7_04").alias("femmes_proprietaires"),
        d.farm_fill("q7_05").alias("superficie_emblavee"),
        d.farm_fill("q7_06").alias("cultures_irriguees"),
        d.farm_fill("q7_11_1_1", always=True).alias("semences_ameliorees"),
    )


# ------------------------------------------------------------------ reference SQL

DEFINE_OUTCOMES_SQL = with_current("""
SELECT menage,
  CASE WHEN severity IN (1,2,3,4) THEN (severity IN (3,4))::INT END AS y,
  CASE WHEN severity IN (1,2,3,4) THEN (severity = 4)::INT END AS y_strict,
  CASE WHEN severity IN (1,2,3,4) THEN (severity IN (2,3,4))::INT END AS y_large
FROM cur""")

FOOD_CONSUMPTION_SCORE_SQL = with_current("""
, g AS (
  SELECT menage,
    coalesce(greatest(least(greatest(q4_01_1_a,0),7), least(greatest(q4_01_2_a,0),7),
                      least(greatest(q4_01_3_a,0),7), least(greatest(q4_01_4_a,0),7)),0)*2
  + coalesce(least(greatest(q4_01_5_a,0),7),0)*3
  + coalesce(greatest(least(greatest(q4_01_6_a,0),7), least(greatest(q4_01_7_a,0),7),
                      least(greatest(q4_01_8_a,0),7)),0)*1
  + coalesce(greatest(least(greatest(q4_01_9_a,0),7), least(greatest(q4_01_10_a,0),7)),0)*1
  + coalesce(greatest(least(greatest(q4_01_11_a,0),7), least(greatest(q4_01_12_a,0),7),
                      least(greatest(q4_01_13_a,0),7), least(greatest(q4_01_14_a,0),7)),0)*4
  + coalesce(least(greatest(q4_01_15_a,0),7),0)*4
  + coalesce(least(greatest(q4_01_16_a,0),7),0)*0.5
  + coalesce(least(greatest(q4_01_17_a,0),7),0)*0.5 AS fcs
  FROM cur)
SELECT menage, fcs::DOUBLE AS fcs,
  CASE WHEN fcs <= 28 THEN 'poor' WHEN fcs <= 42 THEN 'borderline' ELSE 'acceptable' END
    AS fcs_class
FROM g""")

COPING_STRATEGY_INDEX_SQL = with_current("""
SELECT menage,
  (coalesce(greatest(q9_03_01,0),0)*1 + coalesce(greatest(q9_03_02,0),0)*2
 + coalesce(greatest(q9_03_03,0),0)*1 + coalesce(greatest(q9_03_04,0),0)*3
 + coalesce(greatest(q9_03_05,0),0)*3 + coalesce(greatest(q9_03_06,0),0)*2
 + coalesce(greatest(q9_03_07,0),0)*1)::DOUBLE AS rcsi
FROM cur""")

LIVESTOCK_UNITS_SQL = with_current("""
SELECT menage,
  CASE WHEN q8_01 = 0 THEN 0.0 ELSE
    coalesce(greatest(q8_02_01,0),0)*0.7 + coalesce(greatest(q8_02_02,0),0)*0.1
  + coalesce(greatest(q8_02_03,0),0)*0.1 + coalesce(greatest(q8_02_04,0),0)*0.01
  + coalesce(greatest(q8_02_05,0),0)*0.2 + coalesce(greatest(q8_02_06,0),0)*0.5
  + coalesce(greatest(q8_02_07,0),0)*0.5 + coalesce(greatest(q8_02_08,0),0)*0.1
  END::DOUBLE AS tlu
FROM cur""")

HOUSING_SERVICES_FLAGS_SQL = with_current("""
SELECT menage,
  (coalesce(q3_02 IN (5,6,7), false)::INT + coalesce(q3_03 IN (1,2,5), false)::INT
   + coalesce(q3_04 IN (1,2), false)::INT) AS indice_logement,
  coalesce(q3_10 IN (1,2,3,4,7), false)::INT AS eau_amelioree,
  coalesce(q3_06 IN (1,5), false)::INT AS electricite,
  coalesce(q3_13 IN (1,4), false)::INT AS toilette_amelioree,
  coalesce(q7_03_1 IN (1,2), false)::INT AS securite_fonciere,
  coalesce(milieu = 2, false)::INT AS rural
FROM cur""")

HOUSEHOLD_COMPOSITION_SQL = with_current("""
, s AS (
  SELECT menage, q1_09,
    coalesce(q1_08_1,0)+coalesce(q1_08_2,0)+coalesce(q1_08_5,0)+coalesce(q1_08_6,0)
      +coalesce(q1_08_7,0)+coalesce(q1_08_10,0) AS dep,
    coalesce(q1_08_3,0)+coalesce(q1_08_4,0)+coalesce(q1_08_8,0)+coalesce(q1_08_9,0) AS act,
    (q1_10_1 + q1_10_2) AS num, (q1_08_2 + q1_08_7) AS den
  FROM cur)
SELECT menage,
  CASE WHEN act = 0 THEN dep ELSE dep / act END::DOUBLE AS ratio_dependance,
  CASE WHEN den IS NULL OR num IS NULL OR den = 0 THEN NULL
       ELSE least(greatest(num / den, 0), 1) END::DOUBLE AS taux_scolarisation,
  CASE WHEN q1_09 IN (1,2,6,7) THEN 0 WHEN q1_09 = 3 THEN 1 WHEN q1_09 IN (4,5) THEN 2
  END::INT AS instruction_cm
FROM s""")

INCOME_FEATURES_SQL = with_current("""
SELECT menage,
  ln(1 + coalesce(greatest(q5_03_1_1,0),0) + coalesce(greatest(q5_03_2_1,0),0)
       + coalesce(greatest(q5_03_3_1,0),0)) AS log_revenu,
  ln(1 + coalesce(greatest(q2_04,0),0)) AS log_transfert_migrants,
  (coalesce(greatest(q2_04,0),0) > 0)::INT AS a_transfert,
  ln(1 + coalesce(greatest(q6_08_1,0),0) + coalesce(greatest(q6_08_2,0),0))
    AS log_depenses_alim,
  (coalesce(q5_02_1 <> 29, false)::INT + coalesce(q5_02_2 <> 29, false)::INT
   + coalesce(q5_02_3 <> 29, false)::INT) AS diversification_revenus,
  CASE WHEN q5_02_1 BETWEEN 1 AND 2 THEN 'Agriculture'
       WHEN q5_02_1 BETWEEN 3 AND 9 THEN 'Elevage_peche'
       WHEN q5_02_1 BETWEEN 10 AND 16 THEN 'Commerce'
       WHEN q5_02_1 BETWEEN 17 AND 23 THEN 'Salarie_travail'
       WHEN q5_02_1 BETWEEN 24 AND 28 THEN 'Transferts_aides'
       ELSE 'Autre' END AS activite_principale
FROM cur""")

SHOCK_AND_FARM_FEATURES_SQL = with_current("""
SELECT menage,
  CASE WHEN q9_01 = 0 THEN 'Aucun'
       WHEN q9_02_01_a1 IS NULL OR q9_02_01_a1 = 25 THEN NULL
       WHEN q9_02_01_a1 BETWEEN 1 AND 7 THEN 'Climatique'
       WHEN q9_02_01_a1 BETWEEN 8 AND 12 THEN 'Sante'
       WHEN q9_02_01_a1 BETWEEN 13 AND 21 THEN 'Economique'
       ELSE 'Autre' END AS type_choc,
  CASE WHEN q9_01 = 0 THEN 4.0 ELSE q9_02_01_d1 END AS capacite_relevement,
  coalesce(q9_04_02_1 = 1 OR q9_04_03_1 = 1, false)::INT AS vente_actifs_productifs,
  coalesce(least(greatest(greatest(q7_08_1_6_b1, q7_08_1_7_b1, q7_08_1_8_b1,
                                   q7_08_1_9_b1), 0), 12), 0)::DOUBLE
    AS mois_couverture_stocks,
  CASE WHEN q7_01 = 0 THEN coalesce(q7_04, 0) ELSE q7_04 END AS femmes_proprietaires,
  CASE WHEN q7_01 = 0 THEN coalesce(q7_05, 0) ELSE q7_05 END AS superficie_emblavee,
  CASE WHEN q7_01 = 0 THEN coalesce(q7_06, 0) ELSE q7_06 END AS cultures_irriguees,
  coalesce(q7_11_1_1, 0) AS semences_ameliorees
FROM cur""")

MISSING_PROFILE_SQL = with_current(
    ", p AS (\n"
    + "\nUNION ALL\n".join(
        f"  SELECT '{c}' AS variable, 100.0 * count_if({c} IS NULL) / count(*) AS pct_missing"
        " FROM cur" for c in ANSWER_COLUMNS)
    + ")\nSELECT variable, pct_missing,\n"
    "  row_number() OVER (ORDER BY pct_missing DESC, variable)::INT AS rank FROM p")


# ------------------------------------------------------------------ outcome validation


def outcome_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Official outcome against the rebuilt consumption score: agreement, Cohen's κ
    and the Spearman correlation of the score with the severity class."""
    from granary.operators.inference import spearman

    hh = current_households(spark, folder, ["severity"] + FOOD_COLUMNS)
    rows = hh.select("menage", "severity",
                     d.outcome_flag(F.col("severity"), (3, 4)).alias("y"),
                     d.food_consumption_score().alias("fcs")).filter(F.col("y").isNotNull())
    rows = rows.withColumn("vul", (F.col("fcs") <= 42).cast("int")).persist()
    agg = rows.agg(F.count(F.lit(1)).alias("n"),
                   F.avg((F.col("vul") == F.col("y")).cast("double")).alias("_po"),
                   F.avg("y").alias("_py"), F.avg("vul").alias("_pv"))
    chance = F.col("_py") * F.col("_pv") + (1 - F.col("_py")) * (1 - F.col("_pv"))
    kappa = (F.col("_po") - chance) / (1 - chance)
    pairs = rows.select(F.col("menage").alias("rid"), F.lit("fcs").alias("var_a"),
                        F.lit("severity").alias("var_b"), F.col("fcs").alias("a"),
                        F.col("severity").alias("b"))
    rho = spearman(pairs).select("rho").withColumn("_k", F.lit(1))
    return (agg.withColumn("_k", F.lit(1)).join(rho, "_k")
            .select("n", (F.col("_po") * 100).alias("pct_agreement"), kappa.alias("kappa"),
                    "rho"))


def coping_index_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Mean coping index per outcome group and a one-sided Mann-Whitney test that it is
    higher among insecure households."""
    from granary.operators.inference import mann_whitney

    hh = current_households(spark, folder, ["severity"] + COPING_COLUMNS)
    rows = hh.select(d.outcome_flag(F.col("severity"), (3, 4)).alias("y"),
                     d.coping_index().alias("value")).filter(F.col("y").isNotNull())
    rows = rows.withColumn("variable", F.lit("rcsi"))
    means = rows.groupBy("variable").agg(
        F.avg(F.when(F.col("y") == 0, F.col("value"))).alias("mean_rcsi_0"),
        F.avg(F.when(F.col("y") == 1, F.col("value"))).alias("mean_rcsi_1"))
    mw = mann_whitney(rows, alternative="greater")
    return mw.join(means, "variable").select("n0", "n1", "mean_rcsi_0", "mean_rcsi_1", "u",
                                             "p_value")
