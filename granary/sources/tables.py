"""Declared schemas and readers of the input tables.

Every reader takes the folder holding the tables and reads ``<folder>/<name>.parquet``
with a declared schema, so a drifted file fails loudly instead of changing types, and
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Household size and member counts by age group (groups 3, 4, 8, 9 are active adults,
# 2 and 7 school age, the rest dependants).
MEMBER_COLUMNS = [f"q1_08_{k}" for k in range(1, 11)]
FOOD_COLUMNS = [f"q4_01_{k}_a" for k in range(1, 19)]
STOCK_COLUMNS = [f"q7_08_1_{k}_b1" for k in range(6, 10)]
LIVESTOCK_COLUMNS = [f"q8_02_0{k}" for k in range(1, 9)]
COPING_COLUMNS = [f"q9_03_0{k}" for k in range(1, 8)]
INCOME_COLUMNS = ["q5_03_1_1", "q5_03_2_1", "q5_03_3_1"]
ACTIVITY_COLUMNS = ["q5_02_1", "q5_02_2", "q5_02_3"]

# Every double answer column of the raw survey, in file order (severity .. q10_1).
ANSWER_COLUMNS = (
    ["severity", "q1_01", "q1_02", "q1_04", "q1_09", "q1_08_tcalculate"]
    + MEMBER_COLUMNS
    + ["q1_10_1", "q1_10_2", "q3_02", "q3_03", "q3_04", "q3_06", "q3_10", "q3_11",
       "q3_12", "q3_13"]
    + FOOD_COLUMNS
    + ["q5_01"] + ACTIVITY_COLUMNS + INCOME_COLUMNS + ["q5_04_1", "q2_04", "q6_02",
                                                      "q6_08_1", "q6_08_2"]
    + ["q7_01", "q7_03_1", "q7_04", "q7_05", "q7_06", "q7_11_1_1"] + STOCK_COLUMNS
    + ["q8_01"] + LIVESTOCK_COLUMNS
    + ["q9_01", "q9_02_01_a1", "q9_02_01_d1"] + COPING_COLUMNS
    + ["q9_04_02_1", "q9_04_03_1", "q10_1"]
)

KEY_COLUMNS = ["submission_id", "menage", "grappe", "departement", "commune", "milieu",
               "weight", "interview_start", "uploaded_at", "enumerator", "form_version"]

SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("menage", T.LongType()),
        T.StructField("grappe", T.LongType()),
        T.StructField("departement", T.IntegerType()),
        T.StructField("commune", T.IntegerType()),
        T.StructField("milieu", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("interview_start", T.TimestampType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("enumerator", T.StringType()),
        T.StructField("form_version", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in ANSWER_COLUMNS]
    + [T.StructField("note", T.StringType())]
)

CODEBOOK_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("variable_label", T.StringType()),
    T.StructField("code", T.DoubleType()),
    T.StructField("label", T.StringType()),
])

AREA_SHAPES_SCHEMA = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("shape_name", T.StringType()),
    T.StructField("shape_type", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

NAME_ALIASES_SCHEMA = T.StructType([
    T.StructField("survey_name", T.StringType()),
    T.StructField("shape_name", T.StringType()),
])

MODEL_TERMS_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("cat_group", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("default_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("menage", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

SCORE_UPLOADS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("header", T.StringType()),
    T.StructField("line", T.StringType()),
])

FORM_NUMERIC_FIELDS = [
    "taille_menage", "instruction_cm", "taux_scolarisation", "electricite",
    "indice_logement", "toilette_amelioree", "log_depenses_alim", "log_revenu",
    "diversification_revenus", "pratique_agriculture", "superficie_emblavee", "tlu",
    "securite_fonciere", "vente_actifs_productifs", "assistance_recue",
    "capacite_relevement",
]
FORM_CATEGORICAL_FIELDS = ["statut_matrimonial", "departement", "activite_principale"]

FORM_REQUESTS_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()),
     T.StructField("submitted_at", T.TimestampType())]
    + [T.StructField(c, T.StringType() if c in FORM_CATEGORICAL_FIELDS else T.DoubleType())
       for c in ["taille_menage", "instruction_cm", "taux_scolarisation",
                 "statut_matrimonial", "departement", "electricite", "indice_logement",
                 "toilette_amelioree", "log_depenses_alim", "log_revenu",
                 "diversification_revenus", "activite_principale", "pratique_agriculture",
                 "superficie_emblavee", "tlu", "securite_fonciere",
                 "vente_actifs_productifs", "assistance_recue", "capacite_relevement"]]
)

SCHEMAS = {
    "survey_raw": SURVEY_SCHEMA,
    "codebook": CODEBOOK_SCHEMA,
    "area_shapes": AREA_SHAPES_SCHEMA,
    "name_aliases": NAME_ALIASES_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "score_uploads": SCORE_UPLOADS_SCHEMA,
    "form_requests": FORM_REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; NaN answers become NULL."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.select(*[
        F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name)
        if f.name in doubles else F.col(f.name)
        for f in schema.fields
    ])


def read_survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_raw")
