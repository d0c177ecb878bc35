"""Keeping the current household table up to date as uploads arrive.

Both the batch upsert and the stream use one merge: the table and the new rows are
reduced per household to the latest upload (ties: larger submission id), the earliest
upload time and the set of submission ids. The merge is associative, commutative and
idempotent, so batches may arrive in any order, twice, or be replayed after a restart,
and the table ends the same as one pass over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.sources.tables import SURVEY_SCHEMA
from granary.streaming.tables import FILES_PER_BATCH, PartitionedTable

#: Every column of an upload but the key is kept, from the household's latest upload.
KEPT = [c for c in SURVEY_SCHEMA.names if c != "menage"]

TABLE_SCHEMA = T.StructType(SURVEY_SCHEMA.fields + [
    T.StructField("first_upload", T.TimestampType()),
    T.StructField("submissions", T.ArrayType(T.LongType())),
])


def as_table_rows(raw: DataFrame) -> DataFrame:
    """Raw uploads in the table's shape (one row per upload)."""
    return raw.select(*SURVEY_SCHEMA.names, F.col("uploaded_at").alias("first_upload"),
                      F.array(F.col("submission_id")).alias("submissions"))


def merge_rows(rows: DataFrame) -> DataFrame:
    """Reduce table-shaped rows to one per household."""
    latest = F.max_by(F.struct(*KEPT), F.struct("uploaded_at", "submission_id"))
    merged = rows.groupBy("menage").agg(
        latest.alias("_l"), F.min("first_upload").alias("first_upload"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("submissions"))))
        .alias("submissions"))
    return merged.select(*[F.col("menage") if c == "menage" else F.col(f"_l.{c}").alias(c) for c in SURVEY_SCHEMA.names],
                         "first_upload", "submissions")


def household_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, TABLE_SCHEMA, "menage")


def unseen(rows: DataFrame, table: DataFrame) -> DataFrame:
    """(menage) of the table-shaped uploads ``rows`` that change the household ``table``: all but repeated submissions."""
    held = table.select("menage", F.col("uploaded_at").alias("_last"), F.col("submission_id").alias("_id"),
                        F.col("first_upload").alias("_first"), F.col("submissions").alias("_held"))
    repeated = (F.array_contains("_held", F.col("submission_id")) & (F.col("uploaded_at") >= F.col("_first"))
                & (F.struct("uploaded_at", "submission_id") <= F.struct("_last", "_id")))
    return rows.select("menage", "uploaded_at", "submission_id").join(held, "menage", "left").where(
        ~F.coalesce(repeated, F.lit(False))).select("menage")


def upsert(spark: SparkSession, path: str, batch_raw: DataFrame) -> list[int]:
    """Merge raw uploads into the table at ``path``; returns the partitions that they touched.

    Only partitions in which an upload changes a household are merged and written.
    """
    return household_table(spark, path).upsert(as_table_rows(batch_raw), merge_rows, unseen, ["uploaded_at", "submission_id"])


def final_columns(table: DataFrame) -> DataFrame:
    return table.select("menage", "submission_id", "uploaded_at", "severity", "q1_02",
                        "first_upload",
                        (F.size("submissions") - 1).cast("bigint").alias("corrections"))


def start_ingest_stream(spark: SparkSession, source_dir: str, table_path: str,
                        checkpoint: str, files_per_batch: int = FILES_PER_BATCH):
    """Stream Parquet upload files from ``source_dir`` into the household table.

    Progress (which files were read) lives in ``checkpoint``; each micro-batch is an
    idempotent merge, so a batch replayed after a crash leaves the table unchanged.
    Runs until every file present at start is read, then stops.
    """
    stream = (spark.readStream.schema(SURVEY_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert(spark, table_path, batch)

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
