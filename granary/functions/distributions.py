"""Tail probabilities and quantiles as Column expressions.

Spark SQL has no erf, gamma or beta functions, but the JVM ships Apache Commons Math,
whose static special functions ``java_method`` can call. They run on aggregated rows
(one per variable or model), never per household, and return NULL for NULL input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _call(cls: str, method: str, *args: Column) -> Column:
    guard = None
    for a in args:
        guard = a.isNotNull() if guard is None else guard & a.isNotNull()
    value = F.java_method(F.lit(cls), F.lit(method),
                          *[a.cast("double") for a in args]).cast("double")
    return F.when(guard, value)


def erfc(x: Column) -> Column:
    return _call(_ERF, "erfc", x)


def erf_inv(x: Column) -> Column:
    return _call(_ERF, "erfInv", x)


def log_gamma(x: Column) -> Column:
    return _call(_GAMMA, "logGamma", x)


def regularized_gamma_q(a: Column, x: Column) -> Column:
    return _call(_GAMMA, "regularizedGammaQ", a, x)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _call(_BETA, "regularizedBeta", x, a, b)


def norm_sf(z: Column) -> Column:
    """P(Z > z) for a standard normal Z."""
    return F.lit(0.5) * erfc(z / F.lit(math.sqrt(2.0)))


def norm_two_sided(z: Column) -> Column:
    """P(|Z| > |z|)."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile."""
    return F.lit(math.sqrt(2.0)) * erf_inv(F.lit(2.0) * p - F.lit(1.0))


def chi2_sf(x: Column, df: Column) -> Column:
    """Upper tail of the chi-square distribution."""
    return F.when(df > 0, regularized_gamma_q(df / 2.0, F.greatest(x, F.lit(0.0)) / 2.0))


def t_two_sided(t: Column, df: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return F.when(df > 0, regularized_beta(x, df / 2.0, F.lit(0.5)))


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F(d1, d2) distribution."""
    x = d2 / (d2 + d1 * F.greatest(f, F.lit(0.0)))
    return F.when((d1 > 0) & (d2 > 0), regularized_beta(x, d2 / 2.0, d1 / 2.0))


def _t_cdf_upper(t: Column, df: Column) -> Column:
    # P(T ≤ t) for t ≥ 0
    return F.lit(1.0) - F.lit(0.5) * regularized_beta(df / (df + t * t), df / 2.0,
                                                      F.lit(0.5))


def _t_pdf(t: Column, df: Column) -> Column:
    log_c = (log_gamma((df + 1.0) / 2.0) - log_gamma(df / 2.0)
             - F.lit(0.5) * F.log(df * F.lit(math.pi)))
    return F.exp(log_c - (df + 1.0) / 2.0 * F.log1p(t * t / df))


def _t_cornish_fisher(p: Column, v: Column) -> Column:
    z = norm_ppf(p)
    return (z + (z ** 3 + z) / (4.0 * v)
            + (5 * z ** 5 + 16 * z ** 3 + 3 * z) / (96.0 * v ** 2)
            + (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / (384.0 * v ** 3)
            + (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z)
            / (92160.0 * v ** 4))


def with_t_quantile(df: DataFrame, p: str, dof: str, out: str,
                    newton_steps: int = 2) -> DataFrame:
    """Append the Student t quantile of probability ``p`` (≥ 0.5) with ``dof`` degrees.

    A Cornish-Fisher start refined by Newton steps, each materialised as its own column
    so the expression stays small.
    """
    v = F.col(dof)
    df = df.withColumn(out, F.when(v > 0, _t_cornish_fisher(F.col(p), v)))
    for _ in range(newton_steps):
        t = F.col(out)
        df = df.withColumn(out, t - (_t_cdf_upper(t, v) - F.col(p)) / _t_pdf(t, v))
    return df


def expit(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def logit(p: Column) -> Column:
    return F.log(F.try_divide(p, F.lit(1.0) - p))
