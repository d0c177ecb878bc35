"""Spark session helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "granary", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-node runs.

    Adaptive execution coalesces shuffle partitions and splits skewed joins at run time;
    the UI is off because nothing reads it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; only when that is unset in a local run
    is a fresh temporary folder created and recorded in the session.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = os.environ.get("TMPDIR", "/tmp")
        current = tempfile.mkdtemp(prefix="granary-ckpt-", dir=base)
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once as Parquet below the checkpoint folder, and read from there.

    Takes a fraction of the room of a checkpoint or of persisted rows, and later steps read only
    the columns that they need. While the rows are written, Spark makes no methods above the 8,000
    bytes up to which the JVM compiles them: those of wide rows would be interpreted.
    """
    path = f"{checkpoint_dir(rows.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    conf, limit = rows.sparkSession.conf, "spark.sql.codegen.hugeMethodLimit"
    before = conf.get(limit)
    conf.set(limit, "8000")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(limit, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
