"""Scoring upload lines as a stream.

Lines are parsed and scored by the same expressions as the batch job; repeated
deliveries of a line are dropped by streaming de-duplication on (upload_id, line_no)
kept in the checkpointed state store, and scored rows are appended to a Parquet
table by the file sink, which commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from granary.operators import scoring as sc
from granary.sources.tables import SCORE_UPLOADS_SCHEMA
from granary.streaming.tables import FILES_PER_BATCH

OUTPUT = ["upload_id", "line_no", "ref_menage", "risk", "band"]


def start_scoring_stream(spark: SparkSession, source_dir: str, bundle: sc.Bundle,
                         sink_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH):
    stream = (spark.readStream.schema(SCORE_UPLOADS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    unique = stream.dropDuplicates(["upload_id", "line_no"])
    scored = sc.with_risk(sc.align_uploads(unique, bundle), bundle).select(*OUTPUT)
    return (scored.writeStream.format("parquet").option("path", sink_dir)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())
