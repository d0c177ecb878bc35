"""Food insecurity per region and week of interview, revised while uploads still arrive.

The stream keeps the current household table and, for each of its partitions, the sums that the
partition adds to every region and week. A batch renews both for the partitions it touches, so a
late or corrected interview moves out of its old week, and a batch replayed after a stop changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.derive import outcome_flag
from granary.sources.tables import SURVEY_SCHEMA
from granary.streaming import households as hs
from granary.streaming.tables import FILES_PER_BATCH, PartitionedTable

SUMS_SCHEMA = (T.StructType().add("part", "long").add("departement", "integer").add("week", "date").add("households", "long")
               .add("weight", "double").add("insecure", "double").add("corrected", "long"))


def sums_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{path}/weekly_sums", SUMS_SCHEMA, "part", span=1)


def weekly_sums(households: DataFrame, part: F.Column) -> DataFrame:
    known = F.when(F.col("weight") > 0, outcome_flag(F.col("severity"), (3, 4)))
    return households.groupBy(part.alias("part"), "departement", F.date_trunc("week", "interview_start").cast("date").alias("week")).agg(
        F.count("*").alias("households"), F.sum(F.when(known.isNotNull(), F.col("weight"))).alias("weight"),
        F.sum(F.col("weight") * known).alias("insecure"), F.count_if(F.size("submissions") > 1).alias("corrected"))


def start_weekly_stream(spark: SparkSession, source_dir: str, path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH):
    """Stream uploads from ``source_dir`` into the tables under ``path`` until every file present at the start is read."""
    def merge(batch: DataFrame, _batch_id: int) -> None:
        parts = hs.upsert(spark, f"{path}/households", batch)
        if parts:
            table = hs.household_table(spark, f"{path}/households")
            sums_table(spark, path).replace(weekly_sums(table.read(parts), table.part()), parts)

    stream = spark.readStream.schema(SURVEY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def weekly_insecurity(spark: SparkSession, path: str) -> DataFrame:
    """The published figures: per region and week the households, weighted insecurity, its change and the corrected households."""
    rows = sums_table(spark, path).read().groupBy("departement", "week").agg(
        F.sum("households").alias("households"), F.try_divide(100 * F.sum("insecure"), F.sum("weight")).alias("insecure_pct"), F.sum("corrected").alias("corrected"))
    before = rows.select("departement", F.date_add("week", 7).alias("week"), F.col("insecure_pct").alias("before"))
    return rows.join(before, ["departement", "week"], "left").select(
        "departement", "week", "households", "insecure_pct", (F.col("insecure_pct") - F.col("before")).alias("change"), "corrected")
