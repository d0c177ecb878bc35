"""Odd and degenerate input: constant answers, long fields, names beyond Latin, known tails."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.functions.csvtext import csv_fields
from granary.functions.text import normalize_name
from granary.operators import inference
from granary.operators.scoring import number
from granary.plans import spatial


@pytest.mark.parametrize("n, d, tail", [(6, 0.2712, 0.6801), (1, 0.75, 0.5), (2, 0.5, 0.5)])
def test_two_sided_ks_tail(n, d, tail):
    assert inference.two_sided_ks(n, d) == pytest.approx(tail, abs=1e-4)


def test_constant_answers_give_rows(spark):
    long = spark.createDataFrame([("a", 2.0, i % 2) for i in range(20)], "variable string, value double, y int")
    for test in (inference.t_tests, inference.levene, inference.mann_whitney, inference.chi_square):
        assert len(test(long).collect()) == 1
    assert len(inference.ks_normality(long, spark).collect()) == 1


def test_text_fields(spark):
    note = 'x, "" ' * 10_000
    row = spark.createDataFrame([(f'1,"{note}",2', "Ｋａｎｄｉ Sèmè", "12d", " -1.5e2 ")], "line string, name string, bad string, good string")
    got = row.select(csv_fields(F.col("line")), normalize_name(F.col("name")), number(F.col("bad")), number(F.col("good"))).first()
    assert got[0] == ["1", note.replace('""', '"'), "2"]
    assert tuple(got)[1:] == ("kandi seme", None, -150.0)


def test_every_commune_with_risk_is_listed(spark, odd):
    communes = spatial.commune_risk(spark, odd).count()
    assert spatial.match_areas(spark, odd).select("commune").where("commune is not null").distinct().count() == communes
