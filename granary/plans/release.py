"""Publishing survey answers so that no household can be recognised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.derive import age_band
from granary.plans.households import ingest_survey_submissions
from granary.sources.tables import ANSWER_COLUMNS, MEMBER_COLUMNS

TRAITS = ["milieu", "sex", "age_band", "size"]
#: Places published at each level, from the most to the least precise.
LEVELS = {"commune": ["departement", "commune"], "departement": ["departement"], "country": []}
#: Answers that are published as traits, or would give them away.
HELD_BACK = {"q1_01", "q1_02", "q1_08_tcalculate", "q1_10_1", "q1_10_2", *MEMBER_COLUMNS}


def grouped(rows: DataFrame, k: int) -> DataFrame:
    """``rows`` (departement, commune, traits) with ``level`` and ``group_size``.

    Groups of equal places and traits count at the most precise level at which at least ``k``
    households are left to share them. Sizes come from pre-aggregated counts, joined back null-safe.
    """
    done, left = None, rows
    for level, places in LEVELS.items():
        keys = [*places, *TRAITS]
        counts = left.groupBy(*[F.col(c).alias(f"_{c}") for c in keys]).agg(F.count("*").alias("group_size"))
        same = F.lit(True)
        for c in keys:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        sized = left.join(counts, same).drop(*[f"_{c}" for c in keys])
        enough = sized.filter(F.col("group_size") >= k).withColumn("level", F.lit(level))
        done = enough if done is None else done.unionByName(enough)
        last, left = sized.filter(F.col("group_size") < k), sized.filter(F.col("group_size") < k).drop("group_size")
    return done.unionByName(last.withColumn("level", F.lit("withheld")))


def with_levels(spark: SparkSession, folder: str, k: int) -> DataFrame:
    """Usable households with all answers, their traits, level and group size; places and traits as they may be published."""
    hh = ingest_survey_submissions(spark, folder)
    traits = hh.withColumn("sex", F.col("q1_01")).withColumn("age_band", age_band(F.col("q1_02"))).withColumn("size", F.least("q1_08_tcalculate", F.lit(10.0)))
    traits = traits.withColumn("size", F.when(F.col("q1_08_tcalculate").isNotNull(), F.col("size")))
    found = grouped(traits, k)
    shown = {"departement": ["commune", "departement"], "commune": ["commune"]} | {t: list(LEVELS) for t in TRAITS}
    return found.withColumns({c: F.when(F.col("level").isin(levels), F.col(c)) for c, levels in shown.items()})


def release_microdata(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """How precisely each household can be published if at least ``k`` must share its places and traits."""
    return with_levels(spark, folder, k).select("menage", "level", "departement", "commune", *TRAITS, "group_size")


def write_release(spark: SparkSession, folder: str, public_dir: str, key_dir: str, k: int = 5) -> None:
    """Write the public records, and apart from them the key from record number to household.

    Records are numbered in a random order, drawn anew for each release. The numbers are fixed by
    writing them first; the public file is made from what was written.
    """
    rows = with_levels(spark, folder, k).filter("level <> 'withheld'")
    answers = [c for c in ANSWER_COLUMNS if c not in HELD_BACK]
    drawn = rows.select("menage", F.expr("uuid()").alias("record"))
    drawn.write.parquet(key_dir)
    public = rows.join(spark.read.parquet(key_dir), "menage").select("record", "departement", "commune", *TRAITS, "weight", *answers)
    public.repartitionByRange("record").sortWithinPartitions("record").write.parquet(public_dir)
