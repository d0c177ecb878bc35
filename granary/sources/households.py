"""The current household table: one valid interview per household.

Tablets re-sync (exact repeat rows, same ``submission_id``) and households get corrected
resubmissions (new ``submission_id``, later ``uploaded_at``). The valid interview of a
household is its latest upload, ties broken by the larger submission id.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.sources.tables import read_survey

HOUSEHOLD_KEYS = ["menage", "grappe", "departement", "commune", "milieu", "weight"]


def _latest_first() -> Window:
    return Window.partitionBy("menage").orderBy(
        F.col("uploaded_at").desc(), F.col("submission_id").desc())


def latest_per_household(raw: DataFrame) -> DataFrame:
    """Keep each household's latest upload.

    One shuffle on ``menage``; Spark turns the ``row_number() = 1`` filter into a
    partial per-partition top-1 before the exchange, so re-synced copies are dropped
    map-side. Exact repeats share the ordering key, so they collapse here too.
    """
    return (
        raw.withColumn("_rn", F.row_number().over(_latest_first()))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def current_households(spark: SparkSession, folder: str,
                       columns: Iterable[str] = ()) -> DataFrame:
    """Current households with the key columns plus the requested answer columns.

    Only the named columns are read from Parquet.
    """
    wanted = list(dict.fromkeys(list(HOUSEHOLD_KEYS) + [c for c in columns]))
    raw = read_survey(spark, folder)
    base = raw.select(*dict.fromkeys(wanted + ["uploaded_at", "submission_id"]))
    out = latest_per_household(base)
    keep = [c for c in out.columns if c in wanted]
    return out.select(*keep)


def with_outcome(df: DataFrame, source: str = "severity", name: str = "y") -> DataFrame:
    """Main outcome: 1 for severity 3 or 4, 0 for 1 or 2, NULL otherwise."""
    from granary.functions.derive import outcome_flag

    return df.withColumn(name, outcome_flag(F.col(source), (3, 4)))


# Reference SQL (DuckDB dialect) of the current household table, used as a common table
# expression by the reference queries of the jobs.
CURRENT_HOUSEHOLDS_SQL = """
cur AS (
  SELECT * FROM survey_raw
  QUALIFY row_number() OVER (PARTITION BY menage
                             ORDER BY uploaded_at DESC, submission_id DESC) = 1
)"""


def with_current(sql_body: str) -> str:
    """Prefix a reference query with the current-household CTE."""
    return "WITH" + CURRENT_HOUSEHOLDS_SQL + sql_body
