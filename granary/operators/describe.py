"""Descriptive statistics, frequencies, histograms, box plots and kernel densities."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.operators.ranking import exact_quantiles


def unpivot_values(df: DataFrame, variables: dict[str, Column], keep: Sequence[str] = (),
                   drop_null: bool = True, value_type: str = "double") -> DataFrame:
    """Long format (keep..., variable, value): one scan serves every variable."""
    pairs = F.array(*[F.struct(F.lit(k).alias("variable"), v.cast(value_type).alias("value"))
                      for k, v in variables.items()])
    out = df.select(*keep, F.explode(pairs).alias("_p")).select(*keep, "_p.variable",
                                                                 "_p.value")
    return out.filter(F.col("value").isNotNull()) if drop_null else out


def frequency(long: DataFrame, weight: str = "weight") -> DataFrame:
    """Counts and raw / weighted shares per (variable, value), NULL values included."""
    counts = long.groupBy("variable", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(weight)).alias("_sw"))
    per_var = Window.partitionBy("variable")
    return counts.select(
        "variable", "value", "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(per_var)).alias("pct"),
        (F.lit(100.0) * F.coalesce(F.col("_sw"), F.lit(0.0))
         / F.sum("_sw").over(per_var)).alias("weighted_pct"))


def describe(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """n, mean, median, SD, CV %, min, P10, P25, P75, P90, max, skewness, kurtosis.

    Moments are one aggregate; quantiles are exact and distributed (prefix sums).
    Skewness and excess kurtosis are the population (biased) forms.
    """
    by = list(by)
    moments = long.groupBy(*by).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.skewness("value").alias("skewness"),
        F.kurtosis("value").alias("kurtosis"))
    q = exact_quantiles(long, by, "value", [0.5, 0.1, 0.25, 0.75, 0.9])
    out = moments.join(q.drop("n"), on=by, how="left")
    return out.select(
        *by, "n", "mean", F.col("q0").alias("median"), "sd",
        F.when(F.col("mean") != 0, F.lit(100.0) * F.col("sd") / F.col("mean"))
        .alias("cv_pct"),
        "min", F.col("q1").alias("p10"), F.col("q2").alias("p25"),
        F.col("q3").alias("p75"), F.col("q4").alias("p90"), "max", "skewness",
        "kurtosis")


def histogram(df: DataFrame, value: str, bins: int, spark: SparkSession) -> DataFrame:
    """Equal-width bins from min to max, left-closed, the maximum in the last bin; empty
    bins kept with n = 0."""
    rng = df.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = (df.join(F.broadcast(rng.withColumn("_k", F.lit(0))),
                      F.lit(0) == F.col("_k"))
              .withColumn("bin", F.when(width > 0, F.least(
                  F.floor((F.col(value) - F.col("_lo")) / width).cast("int") + 1,
                  F.lit(bins))).otherwise(F.lit(1)))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"),
                                           F.lit(0).alias("_k"))
    grid = grid.join(F.broadcast(rng.withColumn("_k", F.lit(0))), on="_k")
    return (grid.join(binned, on="bin", how="left")
            .select("bin",
                    (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("_lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def box_summary(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per group."""
    q = exact_quantiles(df, [by], value, [0.25, 0.5, 0.75]).select(
        by, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    x = F.col(value)
    fences = df.join(F.broadcast(q), on=by).groupBy(by).agg(
        F.min(F.when(x >= F.col("q1") - 1.5 * F.col("iqr"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("q3") + 1.5 * F.col("iqr"), x)).alias("whisker_high"))
    counted = df.join(F.broadcast(fences), on=by).groupBy(by).agg(
        F.count_if((x < F.col("whisker_low")) | (x > F.col("whisker_high")))
        .alias("n_outliers"))
    return (q.join(fences, on=by).join(counted, on=by)
            .select(by, "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
                    "n_outliers"))


def kernel_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth s·n^(-1/5) on an even grid from min to max.

    Rows collapse to distinct values with counts first; each distinct value adds its
    kernel to every grid point and the per-point sums are combined map-side.
    """
    stats = df.agg(F.count(value).alias("_n"), F.stddev_samp(value).alias("_s"),
                   F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2)).withColumn(
        "_step", (F.col("_hi") - F.col("_lo")) / (points - 1)).withColumn("_k", F.lit(0))
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("cnt")).withColumn(
        "_k", F.lit(0))
    inv = 1.0 / math.sqrt(2 * math.pi)
    contrib = counts.join(F.broadcast(stats), on="_k").select(
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(points - 1)),
            lambda i: F.col("cnt") * F.exp(
                -0.5 * F.pow((F.col("_lo") + i * F.col("_step") - F.col(value))
                             / F.col("_h"), 2)))).alias("point", "_c"))
    sums = contrib.groupBy("point").agg(F.sum("_c").alias("_sum"))
    return sums.withColumn("_k", F.lit(0)).join(F.broadcast(stats), on="_k").select(
        F.col("point").cast("int"),
        (F.col("_lo") + F.col("point") * F.col("_step")).alias("x"),
        (F.lit(inv) * F.col("_sum") / (F.col("_n") * F.col("_h"))).alias("density"))
