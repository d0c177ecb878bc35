"""Tables that are updated in place: merged batches, few rewritten files, and the writers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from granary.plans import households as hh
from granary.sources.households import latest_per_household
from granary.sources.tables import SURVEY_SCHEMA, read_survey
from granary.streaming.households import TABLE_SCHEMA, as_table_rows, household_table, merge_rows, start_ingest_stream, upsert
from granary.streaming.tables import PartitionedTable


@pytest.fixture()
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "households"), TABLE_SCHEMA, "menage", span=20_000)


def merged(table, raw):
    table.upsert(merge_rows(as_table_rows(raw)), merge_rows)


def rows(df):
    return sorted(map(tuple, df.select(*SURVEY_SCHEMA.names).collect()), key=repr)


def test_batches_in_any_order_give_the_latest_uploads(spark, odd, table):
    raw = read_survey(spark, odd)
    parts = [raw.filter(F.pmod(F.xxhash64("submission_id", "uploaded_at"), F.lit(3)) == i) for i in range(3)]
    for i in (1, 0, 2, 0):
        merged(table, parts[i])
    assert rows(table.read()) == rows(latest_per_household(raw))


def test_a_small_batch_rewrites_few_partitions(spark, sf001, table):
    raw = read_survey(spark, sf001)
    merged(table, raw)
    before = table.folders()
    assert len(before) > 30
    some = raw.filter(F.col("grappe").between(1_000_100, 1_000_106))  # about 1 % of all clusters
    merged(table, some.withColumn("uploaded_at", F.col("uploaded_at") + F.expr("INTERVAL 200 DAYS")).withColumn("severity", F.lit(4.0)))
    after = table.folders()
    assert sum(after[p] != before[p] for p in before) == 1 and len(after) == len(before)
    assert table.read().count() == raw.select("menage").distinct().count()
    assert table.read().filter("severity = 4 AND grappe BETWEEN 1000100 AND 1000106").count() == some.select("menage").distinct().count()


def test_unpublished_rows_are_not_seen(spark, odd, table, monkeypatch):
    raw = read_survey(spark, odd)
    merged(table, raw.filter("commune < 600"))
    before = rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(table.places, "commit", lambda _: (_ for _ in ()).throw(RuntimeError("stopped")))
        merged(table, raw)
    assert rows(table.read()) == before
    merged(table, raw)
    assert rows(table.read()) == rows(latest_per_household(raw))


def test_review_table_holds_the_faulty_answers(spark, odd, tmp_path):
    path = str(tmp_path / "review")
    hh.write_review_table(spark, odd, path)
    flagged = sorted(map(tuple, hh.validate_survey_answers(spark, odd).collect()), key=repr)
    assert flagged and sorted(map(tuple, hh.review_table(spark, path).read().collect()), key=repr) == flagged
    hh.review_table(spark, path).replace(spark.createDataFrame([], hh.review_table(spark, path).schema))
    assert hh.review_table(spark, path).read().count() == 0


def test_household_tables(spark, odd, tmp_path):
    tables = hh.write_household_tables(spark, odd, str(tmp_path / "out"))
    good, held = (spark.read.parquet(tables[k]) for k in ("households", "quarantine"))
    assert good.count() == hh.ingest_survey_submissions(spark, odd).count()
    assert held.filter("weight > 0").count() == 0
    assert good.count() + held.count() == read_survey(spark, odd).select("menage").distinct().count()
    assert os.path.isdir(tables["households"])


def test_waiting_files_are_merged_together(spark, odd, tmp_path):
    raw = read_survey(spark, odd)
    raw.repartition(6).write.parquet(str(tmp_path / "source"))
    start_ingest_stream(spark, str(tmp_path / "source"), str(tmp_path / "table"), str(tmp_path / "progress")).awaitTermination()
    table = household_table(spark, str(tmp_path / "table"))
    assert table.places.current_version() == 0  # one batch
    assert rows(table.read()) == rows(latest_per_household(raw))


def test_a_repeated_batch_writes_nothing(spark, odd, tmp_path):
    raw, path = read_survey(spark, odd), str(tmp_path / "households")
    parts = upsert(spark, path, raw)
    before = household_table(spark, path).folders()
    assert parts and sorted(upsert(spark, path, raw.filter("commune < 600"))) and household_table(spark, path).folders() == before
    later = raw.limit(1).withColumn("uploaded_at", F.expr("uploaded_at + INTERVAL 900 DAYS")).withColumn("severity", F.lit(4.0))
    upsert(spark, path, later)
    assert household_table(spark, path).folders() != before


def test_a_repeated_batch_is_read_once(spark, odd, tmp_path):
    raw, path = read_survey(spark, odd), str(tmp_path / "households")
    upsert(spark, path, raw)
    read = spark.sparkContext.accumulator(0)

    def counted(_):
        read.add(1)
        return True

    parts = upsert(spark, path, raw.where(F.udf(counted, "boolean").asNondeterministic()("menage")))
    assert sorted(parts) == sorted(household_table(spark, path).folders())
    assert read.value == raw.count()


def test_written_rows_are_not_read_back(spark, tmp_path, monkeypatch):
    table = PartitionedTable(spark, str(tmp_path / "counts"), StructType().add("id", "long").add("n", "long"), "id", span=10)
    paths, parquet = [], DataFrameReader.parquet
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", lambda self, *p, **o: paths.extend(p) or parquet(self, *p, **o))
        table.replace(spark.createDataFrame([(None, 1), (3, 2), (12, 3), (13, 4)], table.schema))
        table.replace(spark.createDataFrame([(14, 5)], table.schema), [-1, 1])
        table.replace(spark.createDataFrame([], table.schema), [7])
    assert not [p for p in paths if "/rows/" in p]
    assert sorted(table.folders()) == [0, 1]
    assert sorted(map(tuple, table.read().collect())) == [(3, 2), (14, 5)]
