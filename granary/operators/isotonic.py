"""Isotonic (monotone non-decreasing) regression by pool-adjacent-violators.

The isotonic fit of a sequence can be rebuilt from the isotonic fits of its parts: the
level sets of the whole are unions of the parts' level sets. So points are collapsed to
one row per distinct x (ties pooled), split into ordered buckets at approximate
quantiles, fitted per bucket with ``applyInPandas``, and adjacent buckets' blocks are
merged pairwise, level by level, until one bucket remains. Each level only carries the
blocks of the previous one.

The fitted map interpolates linearly between the distinct fitted x values and is flat
outside their range; it is returned as a table of intervals that covers the real line.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64

_BLOCK_SCHEMA = T.StructType([
    T.StructField("_grp", T.IntegerType()), T.StructField("x_lo", T.DoubleType()),
    T.StructField("x_hi", T.DoubleType()), T.StructField("sy", T.DoubleType()),
    T.StructField("n", T.DoubleType())])

INTERVAL_SCHEMA = T.StructType([
    T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
    T.StructField("closed", T.BooleanType()), T.StructField("v_lo", T.DoubleType()),
    T.StructField("v_hi", T.DoubleType())])


def _pool(blocks: pd.DataFrame) -> list[list[float]]:
    """Pool adjacent violators over blocks sorted by x (each block: x_lo, x_hi, sy, n)."""
    stack: list[list[float]] = []
    for x_lo, x_hi, sy, n in blocks.sort_values("x_lo")[["x_lo", "x_hi", "sy", "n"]].itertuples(
            index=False):
        cur = [x_lo, x_hi, sy, n]
        while stack and stack[-1][2] / stack[-1][3] >= cur[2] / cur[3]:
            prev = stack.pop()
            cur = [prev[0], cur[1], prev[2] + cur[2], prev[3] + cur[3]]
        stack.append(cur)
    return stack


def _merge_level(pdf: pd.DataFrame) -> pd.DataFrame:
    grp = int(pdf["_grp"].iloc[0]) // 2
    out = _pool(pdf)
    return pd.DataFrame({"_grp": np.full(len(out), grp, dtype="int32"),
                         "x_lo": [b[0] for b in out], "x_hi": [b[1] for b in out],
                         "sy": [b[2] for b in out], "n": [b[3] for b in out]})


def _to_intervals(pdf: pd.DataFrame) -> pd.DataFrame:
    blocks = _pool(pdf)
    rows = []
    first_v = blocks[0][2] / blocks[0][3]
    rows.append((-np.inf, blocks[0][0], False, first_v, first_v))
    for k, (x_lo, x_hi, sy, n) in enumerate(blocks):
        v = sy / n
        rows.append((x_lo, x_hi, True, v, v))
        if k + 1 < len(blocks):
            nxt = blocks[k + 1]
            rows.append((x_hi, nxt[0], False, v, nxt[2] / nxt[3]))
    last_v = blocks[-1][2] / blocks[-1][3]
    rows.append((blocks[-1][1], np.inf, False, last_v, last_v))
    return pd.DataFrame(rows, columns=["lo", "hi", "closed", "v_lo", "v_hi"])


def _splits(df: DataFrame, x: str, buckets: int) -> DataFrame:
    probs = [i / buckets for i in range(1, buckets)]
    splits = (F.percentile_approx(F.col(x), probs, 1000) if probs
              else F.array().cast("array<double>"))
    return df.agg(splits.alias("_splits")).withColumn("_k", F.lit(1))


def _bucket(v: F.Column) -> F.Column:
    return F.size(F.filter(F.col("_splits"), lambda s: s < v)).cast("int")


def fit_isotonic(rows: DataFrame, x: str, y: str, buckets: int = BUCKETS) -> DataFrame:
    """Intervals ``(lo, hi, closed, v_lo, v_hi)`` of the fitted map of y on x."""
    points = rows.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(x).agg(
        F.sum(F.col(y).cast("double")).alias("sy"), F.count(F.lit(1)).cast("double")
        .alias("n"))
    splits = _splits(points, x, buckets)
    blocks = (points.withColumn("_k", F.lit(1)).join(F.broadcast(splits), "_k")
              .select(_bucket(F.col(x)).alias("_grp"), F.col(x).alias("x_lo"),
                      F.col(x).alias("x_hi"), "sy", "n"))
    # each level pools within a group and halves the group number for the next level
    width = buckets
    while width > 1:
        blocks = blocks.groupBy("_grp").applyInPandas(_merge_level, _BLOCK_SCHEMA)
        width = (width + 1) // 2
    return blocks.groupBy("_grp").applyInPandas(_to_intervals, INTERVAL_SCHEMA)


def apply_isotonic(rows: DataFrame, intervals: DataFrame, x: str, out: str,
                   buckets: int = BUCKETS) -> DataFrame:
    """Add column ``out`` = fitted map at ``x``.

    Intervals are matched by an equi-join on quantile buckets of x (each interval is
    listed under every bucket it overlaps), then by containment.
    """
    splits = _splits(rows, x, buckets)
    keyed = rows.withColumn("_k", F.lit(1)).join(F.broadcast(splits), "_k").withColumn(
        "_b", _bucket(F.col(x))).drop("_splits", "_k")
    spans = (intervals.withColumn("_k", F.lit(1)).join(F.broadcast(splits), "_k")
             .withColumn("_b", F.explode(F.sequence(_bucket(F.col("lo")),
                                                    _bucket(F.col("hi")))))
             .drop("_splits", "_k"))
    s = F.col(x)
    inside = F.when(F.col("closed"), (s >= F.col("lo")) & (s <= F.col("hi"))).otherwise(
        (s > F.col("lo")) & (s < F.col("hi")))
    joined = keyed.join(spans, "_b").filter(inside)
    frac = F.when(F.col("lo").isin(float("-inf")) | F.col("hi").isin(float("inf"))
                  | (F.col("hi") == F.col("lo")), F.lit(0.0)).otherwise(
        (s - F.col("lo")) / (F.col("hi") - F.col("lo")))
    value = F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))
    return joined.select(*rows.columns, value.alias(out))
