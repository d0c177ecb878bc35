"""Logits fitted on sums over all rows, and the split and sample of the rows that they learn from."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from granary.plans.models import split_of


@pytest.fixture()
def made(spark):
    # made-up rows; the last feature is the sum of two others
    draw = np.random.default_rng(4)
    x = draw.normal(size=(900, 4)) * [1, 5, 0.2, 1] + [0, 3, 0, 0]
    x = np.column_stack([x, x[:, 0] + x[:, 3]])
    y = (x[:, 0] + 0.2 * x[:, 1] + draw.normal(size=900) > 1).astype(float)
    w = draw.uniform(0.5, 2, 900)
    rows = spark.createDataFrame([(i, a.tolist(), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x, y, w))],
                                 "menage long, x array<double>, label double, w double").repartition(5)
    return x, y, w, rows


@pytest.mark.parametrize("n", [1, 2, 15, 3001])
def test_split_takes_households_in_the_order_of_their_hash(spark, n):
    rows = spark.range(n).select(F.col("id").alias("menage"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    got = rows.select("*", F.xxhash64("menage", F.lit(7)).alias("key"), split_of(rows, 7).alias("split")).toPandas().sort_values("key")
    for _, own in got.groupby("y"):
        first = int(len(own) * 0.7 + 0.5)
        second = (len(own) - first) // 2
        assert own["split"].tolist() == ["train"] * first + ["calibration"] * second + ["holdout"] * (len(own) - first - second)
