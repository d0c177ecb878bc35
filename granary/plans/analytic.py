"""The analytic table: predictors, outcomes and design columns per current household.

All features are native column expressions over one read of the current households,
so the table is one projection of the de-duplicated survey: no joins between feature
groups. Imputation then fills what the questionnaire's skip rules do not explain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions import derive as d
from granary.operators.describe import unpivot_values
from granary.operators.ranking import column_medians
from granary.session import stored
from granary.sources.households import latest_per_household
from granary.sources.tables import read_survey

CATEGORICAL = ["statut_matrimonial", "departement", "activite_principale", "type_choc"]
NUMERIC = [
    "sexe_cm", "age_cm", "instruction_cm", "taille_menage", "ratio_dependance",
    "taux_scolarisation", "rural", "indice_logement", "eau_amelioree", "electricite",
    "toilette_amelioree", "temps_eau", "nb_contributeurs", "log_revenu",
    "diversification_revenus", "contribution_principale", "credit", "log_transfert_migrants",
    "a_transfert", "log_depenses_alim", "pratique_agriculture", "superficie_emblavee",
    "cultures_irriguees", "femmes_proprietaires", "semences_ameliorees",
    "mois_couverture_stocks", "securite_fonciere", "proprietaire_animaux", "tlu",
    "choc_subi", "capacite_relevement", "vente_actifs_productifs", "assistance_recue",
]
OUTCOMES = ["y", "y_strict", "y_large"]
DESIGN = ["menage", "grappe", "weight", "departement_code", "commune", "milieu"]


def feature_columns() -> dict[str, F.Column]:
    """Every predictor and outcome as an expression over raw answers."""
    remit = d.positive_part("q2_04")
    sev = F.col("severity")
    return {
        "y": d.outcome_flag(sev, (3, 4)), "y_strict": d.outcome_flag(sev, (4,)),
        "y_large": d.outcome_flag(sev, (2, 3, 4)),
        "sexe_cm": F.when(F.col("q1_01").isNotNull(), (F.col("q1_01") == 1).cast("double")),
        "age_cm": F.col("q1_02"),
        "instruction_cm": d.head_education().cast("double"),
        "taille_menage": F.col("q1_08_tcalculate"),
        "ratio_dependance": d.dependency_ratio(),
        "taux_scolarisation": d.schooling_rate(),
        "rural": d.indicator("milieu", [2]).cast("double"),
        "indice_logement": d.housing_index().cast("double"),
        "eau_amelioree": d.indicator("q3_10", [1, 2, 3, 4, 7]).cast("double"),
        "electricite": d.indicator("q3_06", [1, 5]).cast("double"),
        "toilette_amelioree": d.indicator("q3_13", [1, 4]).cast("double"),
        "temps_eau": F.col("q3_11"),
        "nb_contributeurs": F.col("q5_01"),
        "log_revenu": d.log_total(["q5_03_1_1", "q5_03_2_1", "q5_03_3_1"]),
        "diversification_revenus": d.income_sources().cast("double"),
        "contribution_principale": F.col("q5_04_1"),
        "credit": F.col("q6_02"),
        "log_transfert_migrants": F.log1p(remit),
        "a_transfert": (remit > 0).cast("double"),
        "log_depenses_alim": d.log_total(["q6_08_1", "q6_08_2"]),
        "pratique_agriculture": F.col("q7_01"),
        "superficie_emblavee": d.farm_fill("q7_05"),
        "cultures_irriguees": d.farm_fill("q7_06"),
        "femmes_proprietaires": d.farm_fill("q7_04"),
        "semences_ameliorees": d.farm_fill("q7_11_1_1", always=True),
        "mois_couverture_stocks": d.stock_months(),
        "securite_fonciere": d.indicator("q7_03_1", [1, 2]).cast("double"),
        "proprietaire_animaux": F.col("q8_01"),
        "tlu": d.livestock_units(),
        "choc_subi": F.col("q9_01"),
        "capacite_relevement": d.recovery_capacity(),
        "vente_actifs_productifs": d.asset_sales().cast("double"),
        "assistance_recue": F.col("q10_1"),
        "statut_matrimonial": F.col("q1_04").cast("int").cast("string"),
        "departement": F.col("departement").cast("string"),
        "activite_principale": d.main_activity(),
        "type_choc": d.shock_type(),
    }


def derived_table(spark: SparkSession, folder: str) -> DataFrame:
    """Predictors after the structural fills, before imputation.

    They are derived from every upload before the latest one per household is chosen, since they
    take a fraction of the room of the answers behind them.
    """
    cols = feature_columns()
    uploads = read_survey(spark, folder).select(
        "menage", "grappe", "weight", F.col("departement").alias("departement_code"), "commune", "milieu",
        *[cols[c].alias(c) for c in OUTCOMES + NUMERIC + CATEGORICAL], "uploaded_at", "submission_id")
    return latest_per_household(uploads).drop("uploaded_at", "submission_id")


def fill_values(df: DataFrame, numeric=NUMERIC, categorical=CATEGORICAL) -> DataFrame:
    """(variable, fill): the median of each numeric column (interpolated) and the most
    frequent level of each categorical column (smallest level on ties), over all rows.

    Medians are exact; modes come from one count per (variable, level). The result has one
    row per variable. ``df`` is read several times.
    """
    med = df.sparkSession.createDataFrame(
        list(column_medians(df, numeric).items()), "variable string, fill double").select(
        "variable", F.col("fill").cast("string").alias("fill"))
    cat_long = unpivot_values(df, {c: F.col(c) for c in categorical},
                              value_type="string").filter(
        F.col("value").isNotNull())
    counts = cat_long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy("variable").orderBy(F.col("_n").desc(), F.col("value"))
    modes = (counts.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1)
             .select("variable", F.col("value").alias("fill")))
    return med.unionByName(modes)


def impute(df: DataFrame, numeric=NUMERIC, categorical=CATEGORICAL) -> DataFrame:
    """Fill the gaps of ``df`` with :func:`fill_values`."""
    fills = {r["variable"]: r["fill"] for r in fill_values(df, numeric, categorical).collect()}
    return df.select(*[F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c)
                       if fills.get(c) is not None else F.col(c) for c in df.columns])


def derive_analytic_table(spark: SparkSession, folder: str) -> DataFrame:
    """The analytic table: 33 numeric and 4 categorical predictors (imputed), three
    outcomes, cluster, weight and area per current household.

    The derived columns are stored; reading the table again only fills their gaps."""
    return impute(stored(derived_table(spark, folder)))


def impute_predictors(spark: SparkSession, folder: str) -> DataFrame:
    """Per predictor: its kind, the value that fills its gaps and how many households
    it fills."""
    raw = stored(derived_table(spark, folder))
    names = NUMERIC + CATEGORICAL
    missing = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).isNull().cast("long").alias("_m"))
        for c in names])).alias("_s")).groupBy("_s.variable").agg(
        F.sum("_s._m").alias("n_filled"))
    kinds = raw.sparkSession.createDataFrame(
        [(c, "numeric" if c in NUMERIC else "categorical") for c in names],
        "variable string, kind string")
    return (kinds.join(fill_values(raw), "variable", "left").join(missing, "variable", "left")
            .select("variable", "kind", F.col("fill").alias("fill_value"), "n_filled"))
