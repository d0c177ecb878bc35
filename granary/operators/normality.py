"""Shapiro-Wilk normality test with Royston's approximation (1992, 1995).

Coefficients: m_i = Φ⁻¹((i − 3/8)/(n + 1/4)); the two outermost weights get Royston's
polynomial corrections in u = 1/√n and the rest are m_i rescaled. The p-value comes
from the normal approximation of ln(1 − W) for n ≥ 12 and of −ln(γ − ln(1 − W)) for
4 ≤ n ≤ 11.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_N = NormalDist()
#: Leading bits of a hash by which rows are counted before some of them are drawn.
HASH_BITS = 14

# Royston's polynomial coefficients, lowest power first: the corrections of the two
# outermost weights in u = 1/√n, then the p-value approximations in n (small samples)
# and ln n (n ≥ 12).
_AN = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_AN1 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_SMALL_GAMMA = [-2.273, 0.459]
_SMALL_MU = [0.5440, -0.39978, 0.025054, -0.0006714]
_SMALL_SIGMA = [1.3822, -0.77857, 0.062767, -0.0020322]
_LARGE_MU = [-1.5861, -0.31082, -0.083751, 0.0038915]
_LARGE_SIGMA = [-0.4803, -0.082676, 0.0030302]


def _poly(c, x):
    return sum(ci * x ** i for i, ci in enumerate(c))


def shapiro_w(values: np.ndarray) -> tuple[float, float]:
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < 3 or np.ptp(x) == 0:
        return float("nan"), float("nan")
    m = np.array([_N.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    if n == 3:
        a = np.array([-np.sqrt(0.5), 0.0, np.sqrt(0.5)])
    else:
        u = 1.0 / np.sqrt(n)
        c = m / np.sqrt(np.sum(m * m))
        an = c[-1] + _poly(_AN, u)
        a = c.copy()
        if n > 5:
            an1 = c[-2] + _poly(_AN1, u)
            phi = (np.sum(m * m) - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (
                1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = m / np.sqrt(phi)
            a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
        else:
            phi = (np.sum(m * m) - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a = m / np.sqrt(phi)
            a[-1], a[0] = an, -an
    w = float(np.sum(a * x) ** 2 / np.sum((x - x.mean()) ** 2))
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, 6 / np.pi * (np.arcsin(np.sqrt(w)) - np.arcsin(np.sqrt(0.75))))
        return w, float(p)
    if w >= 1.0:
        return w, 1.0
    if n <= 11:
        gamma = _poly(_SMALL_GAMMA, n)
        z = (-np.log(gamma - np.log(1 - w)) - _poly(_SMALL_MU, n)) / np.exp(
            _poly(_SMALL_SIGMA, n))
    else:
        ln = np.log(n)
        z = (np.log(1 - w) - _poly(_LARGE_MU, ln)) / np.exp(_poly(_LARGE_SIGMA, ln))
    return w, float(1 - _N.cdf(z))


def _test(pdf: pd.DataFrame) -> pd.DataFrame:
    w, p = shapiro_w(pdf["value"].to_numpy())
    return pd.DataFrame({"variable": [pdf["variable"].iloc[0]], "n": [len(pdf)],
                         "w": [w], "p_value": [p]})


def shapiro_wilk(long: DataFrame, max_n: int = 5000, seed: int = 42) -> DataFrame:
    """Per variable of ``long`` (menage, variable, value): W, p and normal = p > 0.05 on
    the ``max_n`` rows with the smallest seeded hash. Counts per stretch of hashes tell
    how far these reach, so that only little more than ``max_n`` rows per variable are
    sorted. ``long`` is read twice."""
    keyed = long.withColumn("_h", F.xxhash64("menage", "variable", F.lit(seed))).withColumn("_part", F.shiftright("_h", 64 - HASH_BITS))
    before = Window.partitionBy("variable").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    reach = (keyed.groupBy("variable", "_part").agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .filter(F.col("_before") < max_n).groupBy("variable").agg(F.max("_part").alias("_last")))
    order = Window.partitionBy("variable").orderBy("_h", "menage")
    near = keyed.join(F.broadcast(reach), "variable").filter(F.col("_part") <= F.col("_last"))
    sample = near.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= max_n)
    out = sample.select("variable", "value").groupBy("variable").applyInPandas(
        _test, "variable string, n long, w double, p_value double")
    return out.withColumn("normal", F.col("p_value") > 0.05)
