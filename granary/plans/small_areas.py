"""Food insecurity per commune from few interviews: survey estimate and model combined."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.derive import outcome_flag
from granary.operators.design import taylor_mean
from granary.plans.spatial import commune_risk
from granary.plans.survey import DESIGN, design_rows


def _line(x: np.ndarray, d: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the weighted least-squares line (slope 0 if x is constant)."""
    centre, level = np.average(x, weights=weight), np.average(d, weights=weight)
    spread = np.sum(weight * (x - centre) ** 2)
    slope = np.sum(weight * (x - centre) * (d - level)) / spread if spread > 0 else 0.0
    return level - slope * centre, slope


def combine_estimates(areas: pd.DataFrame) -> pd.DataFrame:
    """Shrinks each direct estimate to a line through the predicted risks (Fay-Herriot).

    The variance s² between communes is where the weighted residuals reach their expected
    size; they fall as s² grows, so halving an interval finds it. Columns read: direct,
    se (missing: unmeasured) and risk. At least three measured communes are needed.
    """
    d, x, v = areas["direct"].to_numpy(float), areas["risk"].to_numpy(float), areas["se"].to_numpy(float) ** 2
    known = ~np.isnan(v)
    if known.sum() < 3:
        return areas.assign(fitted=np.nan, share=np.nan, estimate=np.nan)

    def residual(between: float) -> float:
        weight = 1 / (between + v[known])
        a, b = _line(x[known], d[known], weight)
        return np.sum(weight * (d[known] - a - b * x[known]) ** 2) - (known.sum() - 2)

    low, high = 0.0, 0.0
    if residual(0.0) > 0:
        high = 1.0
        while residual(high) > 0:
            high *= 2
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (middle, high) if residual(middle) > 0 else (low, middle)
    a, b = _line(x[known], d[known], 1 / (high + v[known]))
    fitted = a + b * x
    share = np.where(known, high / (high + np.where(known, v, 1.0)), 0.0)
    return areas.assign(fitted=fitted, share=share,
                        estimate=np.clip(share * d + (1 - share) * fitted, 0, 1))


def area_prevalence_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Insecurity per commune: direct estimate, line through the model's risk, and both
    combined by their precision. The table of communes, bounded by the survey's area codes,
    is fitted in one task."""
    rows = (design_rows(spark, folder, ["severity"])
            .withColumn("y", outcome_flag(F.col("severity"), (3, 4))).filter("y is not null"))
    direct = taylor_mean(rows, "y", DESIGN, by=["commune"], design_by=[])
    varied = rows.groupBy("commune").agg(
        ((F.min("grappe") < F.max("grappe")) & (F.min("y") < F.max("y"))).alias("varied"))
    measured = F.col("varied") & (F.col("se") > 1e-12)
    areas = (direct.join(varied, "commune").join(commune_risk(spark, folder).drop("n"), "commune")
             .filter("estimate is not null and risk is not null")
             .select("commune", "n", F.col("estimate").alias("direct"),
                     F.when(measured, F.col("se")).alias("se"), "risk"))
    columns = ["commune", "n", "direct", "se", "fitted", "share", "estimate"]
    schema = ("commune int, n long, direct double, se double, fitted double, share double, "
              "estimate double")
    return areas.withColumn("all", F.lit(1)).groupBy("all").applyInPandas(lambda t: combine_estimates(t)[columns], schema)
