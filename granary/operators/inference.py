"""Hypothesis tests over long tables ``(variable, value, y)``.

Each test reduces household rows to small per-variable aggregates (counts per distinct
value, per cell or per group) in one shuffle, and computes statistics and tail
probabilities on those aggregates only. Ranks come from distributed prefix sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from granary.functions.distributions import (
    chi2_sf,
    f_sf,
    log_gamma,
    norm_sf,
    norm_two_sided,
    t_two_sided,
)
from granary.operators.ranking import exact_quantiles, midranks, prefix_sums, value_counts

# ------------------------------------------------------------------ rank tests


def mann_whitney(long: DataFrame, by: Sequence[str] = ("variable",),
                 alternative: str = "two-sided") -> DataFrame:
    """Mann-Whitney U of the y = 1 group with midranks, tie-corrected normal
    approximation and continuity correction 0.5.

    Returns by, n0, n1, u, z, p_value, r (= |z|/√n).
    """
    by = list(by)
    counts = value_counts(long, by, "value", {"n1": (F.col("y") == 1).cast("long")})
    ranked = midranks(counts, by, "value")
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("n1") * F.col("rank")).alias("_r1"), F.sum("n1").alias("n1"),
        F.sum("cnt").alias("_n"),
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("_tie"))
    n1, n = F.col("n1"), F.col("_n")
    n0 = n - n1
    u = F.col("_r1") - n1 * (n1 + 1) / 2.0
    mu = n0 * n1 / 2.0
    sigma = F.sqrt(n0 * n1 / 12.0 * ((n + 1) - F.try_divide("_tie", n * (n - 1))))
    if alternative == "greater":
        z = F.try_divide(u - mu - 0.5, sigma)
        p = norm_sf(z)
    else:
        z = F.try_divide(F.abs(u - mu) - 0.5, sigma)
        p = F.least(F.lit(1.0), F.lit(2.0) * norm_sf(z))
    return agg.select(*by, n0.cast("bigint").alias("n0"), n1.cast("bigint").alias("n1"),
                      u.alias("u"), z.alias("z"), p.alias("p_value"),
                      (F.abs(z) / F.sqrt(n)).alias("r"))


def spearman(pairs: DataFrame, by: Sequence[str] = ("var_a", "var_b")) -> DataFrame:
    """Spearman correlation of (a, b) per pair: Pearson correlation of midranks, with a
    two-sided t-test p-value. ``pairs``: by..., rid, a, b (both non-null)."""
    by = list(by)
    out = pairs
    for side in ("a", "b"):
        counts = value_counts(pairs.withColumnRenamed(side, "value"), by, "value")
        ranks = midranks(counts, by, "value").select(
            *by, F.col("value").alias(side), F.col("rank").alias(f"rank_{side}"))
        out = out.join(ranks, on=by + [side], how="inner")
    agg = out.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                               F.try_divide(F.covar_pop("rank_a", "rank_b"),
                                             F.stddev_pop("rank_a") * F.stddev_pop("rank_b")).alias("rho"))
    n, rho = F.col("n"), F.col("rho")
    t = rho * F.sqrt(F.try_divide(n - 2, F.lit(1.0) - rho * rho))
    return agg.select(*by, n.cast("bigint").alias("n"), rho.alias("rho"),
                      F.when(F.abs(rho) >= 1, F.lit(0.0))
                      .otherwise(t_two_sided(t, (n - 2).cast("double"))).alias("p_value"))


# ------------------------------------------------------------------ mean tests


def group_moments(long: DataFrame, by: Sequence[str] = ("variable",)) -> DataFrame:
    by = list(by)
    g = lambda k, e: F.when(F.col("y") == k, e)
    return long.groupBy(*by).agg(
        F.count(g(0, F.col("value"))).alias("n0"), F.count(g(1, F.col("value"))).alias("n1"),
        F.avg(g(0, F.col("value"))).alias("mean_0"),
        F.avg(g(1, F.col("value"))).alias("mean_1"),
        F.var_samp(g(0, F.col("value"))).alias("v0"),
        F.var_samp(g(1, F.col("value"))).alias("v1"))


def t_tests(long: DataFrame, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Student (pooled) and Welch t tests of mean(y=1) − mean(y=0)."""
    by = list(by)
    m = group_moments(long, by)
    n0, n1, v0, v1 = F.col("n0"), F.col("n1"), F.col("v0"), F.col("v1")
    diff = F.col("mean_1") - F.col("mean_0")
    pooled = F.try_divide((n0 - 1) * v0 + (n1 - 1) * v1, n0 + n1 - 2)
    t_s = F.try_divide(diff, F.sqrt(pooled * (F.try_divide(F.lit(1.0), n0) + F.try_divide(F.lit(1.0), n1))))
    s0, s1 = F.try_divide(v0, n0), F.try_divide(v1, n1)
    se2 = s0 + s1
    t_w = F.try_divide(diff, F.sqrt(se2))
    df_w = F.try_divide(se2 * se2, F.try_divide(s0 ** 2, n0 - 1) + F.try_divide(s1 ** 2, n1 - 1))
    return m.select(*by, diff.alias("diff"), t_s.alias("t_student"),
                    t_two_sided(t_s, (n0 + n1 - 2).cast("double")).alias("p_student"),
                    t_w.alias("t_welch"), df_w.alias("df_welch"),
                    t_two_sided(t_w, df_w).alias("p_welch"))


def levene(long: DataFrame, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test between y groups: one-way ANOVA F on
    absolute deviations from the group medians."""
    by = list(by)
    med = exact_quantiles(long, by + ["y"], "value", [0.5]).select(
        *by, "y", F.col("q0").alias("_med"))
    dev = long.join(F.broadcast(med), on=by + ["y"]).withColumn(
        "_d", F.abs(F.col("value") - F.col("_med")))
    grp = dev.groupBy(*by, "y").agg(F.count(F.lit(1)).alias("_n"), F.avg("_d").alias("_m"),
                                    F.var_samp("_d").alias("_v"))
    tot = grp.groupBy(*by).agg(
        F.sum("_n").alias("N"), F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_grand"),
        F.sum(F.coalesce((F.col("_n") - 1) * F.col("_v"), F.lit(0.0))).alias("_within"))
    between = grp.join(tot.select(*by, "_grand"), on=by).groupBy(*by).agg(
        F.sum(F.col("_n") * F.pow(F.col("_m") - F.col("_grand"), 2)).alias("_between"))
    out = tot.join(between, on=by)
    k, N = F.col("k").cast("double"), F.col("N").cast("double")
    f = F.try_divide(F.try_divide("_between", k - 1), F.try_divide("_within", N - k))
    return out.select(*by, f.alias("f"), f_sf(f, k - 1, N - k).alias("p_value"))


# ------------------------------------------------------------------ normality


def _smirnov_terms(spark: SparkSession, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact one-sided Birnbaum-Tingey tail P(D⁺ ≥ d) per group of (n, d).

    The sum over j = 0..⌊n(1−d)⌋ runs on a distributed range joined to the small group
    table, so no single task walks all terms of a large sample.
    """
    by = list(by)
    n, d = F.col("n").cast("double"), F.col("d")
    stats = stats.withColumn("_jmax", F.floor(n * (F.lit(1.0) - d)).cast("long"))
    top = stats.agg(F.max("_jmax")).first()[0]
    if top is None or top < 0:
        return stats.select(*by, F.lit(None).cast("double").alias("_bt"))
    js = spark.range(0, int(top) + 1).withColumnRenamed("id", "_j")
    terms = js.join(F.broadcast(stats), F.col("_j") <= F.col("_jmax"))
    j = F.col("_j").cast("double")
    log_term = (log_gamma(n + 1) - log_gamma(j + 1) - log_gamma(n - j + 1)
                + (n - j) * F.log(F.lit(1.0) - d - j / n)
                + (j - 1) * F.log(d + j / n))
    # java_method is non-deterministic to Spark, so terms are projected before summing
    summed = (terms.select(*by, F.exp(log_term).alias("_t"))
              .groupBy(*by).agg(F.sum("_t").alias("_s")))
    return summed.join(stats.select(*by, "d"), on=by).select(
        *by, (F.col("d") * F.col("_s")).alias("_bt"))


def two_sided_ks(n: int, d: float) -> float:
    """Exact P(D >= d) of the two-sided Kolmogorov-Smirnov distance over n values.

    Follows Marsaglia, Tsang and Wang (2003): a power of a matrix of 2 * ceil(n * d) - 1 rows.
    """
    k = int(n * d) + 1
    m, h = 2 * k - 1, k - n * d
    i = np.arange(m)
    steps = i[:, None] - i + 1
    table = (steps >= 0).astype(float)
    table[:, 0] -= h ** (i + 1.0)
    table[-1] -= h ** (m - i.astype(float))
    table[-1, 0] += max(2 * h - 1, 0.0) ** m
    table *= np.exp(-np.array([math.lgamma(x + 1) for x in range(m + 1)]))[np.maximum(steps, 0)]
    out, scale, factor, factor_scale, power = np.eye(m), 0.0, table, 0.0, n
    while power:
        if power & 1:
            out, scale = out @ factor, scale + factor_scale
            scale, out = scale + math.log(out.max()), out / out.max()
        factor, factor_scale, power = factor @ factor, 2 * factor_scale, power >> 1
        factor_scale, factor = factor_scale + math.log(factor.max()), factor / factor.max()
    inside = out[k - 1, k - 1]
    return 1 - math.exp(math.log(inside) + scale + math.lgamma(n + 1) - n * math.log(n)) if inside > 0 else 1.0


@F.pandas_udf(DoubleType())
def _central_ks(n: pd.Series, d: pd.Series) -> pd.Series:
    """The exact tail where both sides matter and the matrix stays small, else NULL."""
    return pd.Series([two_sided_ks(int(a), b) if 0 < a <= 100_000 and 0 < b < 1 and a * b * b < 2.2 else None
                      for a, b in zip(n, d)], dtype="float64")


def ks_normality(long: DataFrame, spark: SparkSession,
                 by: Sequence[str] = ("variable",)) -> DataFrame:
    """One-sample Kolmogorov-Smirnov distance of z-scores (mean, sample SD) from the
    standard normal, over both sides of every ECDF step, with its exact two-sided tail.

    Where n·d² is below 2.2 (and n at most 100,000) the tail comes from the exact two-sided
    distribution. Beyond, it doubles the exact one-sided Birnbaum-Tingey probability, as
    the chance to exceed d on both sides is negligible there, and subtracts the next terms
    of the Kolmogorov series; where 2·exp(−2nd²) is below 1e-300 the exact
    value lies below double precision and is reported as 0.
    """
    by = list(by)
    mom = long.groupBy(*by).agg(F.avg("value").alias("_mu"),
                                F.stddev_samp("value").alias("_sd"))
    counts = value_counts(long, by, "value")
    pre = prefix_sums(counts, by, "value", ["cnt"])
    z = F.try_divide(F.col("value") - F.col("_mu"), "_sd")
    phi = F.lit(1.0) - norm_sf(z)
    steps = pre.join(F.broadcast(mom), on=by).select(
        *by, F.col("cnt_total").alias("n"),
        F.greatest((F.col("cnt_below") + F.col("cnt")) / F.col("cnt_total") - phi,
                   phi - F.col("cnt_below") / F.col("cnt_total")).alias("_gap"))
    stat = steps.groupBy(*by).agg(F.first("n").alias("n"), F.max("_gap").alias("d"))
    needs_sum = stat.filter(F.lit(2.0) * F.exp(-2.0 * F.col("n") * F.col("d") * F.col("d"))
                            >= 1e-300)
    bt = _smirnov_terms(spark, needs_sum, by)
    out = stat.join(bt, on=by, how="left")
    nd2 = F.col("n") * F.col("d") * F.col("d")
    series = F.lit(0.0)
    for k in range(2, 6):
        series = series + F.lit(2.0 * (-1) ** (k - 1)) * F.exp(-2.0 * k * k * nd2)
    p = F.when(F.lit(2.0) * F.exp(-2.0 * nd2) < 1e-300, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * F.col("_bt") + series)))
    out = out.withColumn("p_value", F.coalesce(_central_ks(F.col("n"), F.col("d")), p))
    return out.select(*by, F.col("n").cast("bigint").alias("n"), "d", "p_value",
                      (F.col("p_value") > 0.05).alias("normal"))


# ------------------------------------------------------------------ contingency tables


def contingency(long: DataFrame, by: Sequence[str] = ("variable",),
                cell_weight: Column | None = None) -> DataFrame:
    """Full r × c grid of observed cells (levels × y) with expected counts.

    Observed cells are left-joined to the grid of row × column margins so empty cells
    take part. Returns by, value, y, o, e, r, c, n.
    """
    by = list(by)
    wexpr = F.lit(1.0) if cell_weight is None else cell_weight
    cells = long.groupBy(*by, "value", "y").agg(F.sum(wexpr).alias("o"))
    rows = cells.groupBy(*by, "value").agg(F.sum("o").alias("_rt"))
    cols = cells.groupBy(*by, "y").agg(F.sum("o").alias("_ct"))
    size = cells.groupBy(*by).agg(F.sum("o").alias("n"),
                                  F.count_distinct("value").alias("r"),
                                  F.count_distinct("y").alias("c"))
    grid = rows.join(cols, on=by).join(size, on=by)
    return (grid.join(cells, on=by + ["value", "y"], how="left")
            .select(*by, "value", "y", F.coalesce(F.col("o"), F.lit(0.0)).alias("o"),
                    F.try_divide(F.col("_rt") * F.col("_ct"), "n").alias("e"), "r", "c", "n"))


def chi_square(long: DataFrame, by: Sequence[str] = ("variable",), yates: bool = True,
               cell_weight: Column | None = None) -> DataFrame:
    """Pearson χ² (Yates-corrected on 2 × 2 when ``yates``), df, p, share of expected
    counts ≥ 5 and Cramér's V from the same χ²."""
    by = list(by)
    grid = contingency(long, by, cell_weight)
    dev = F.abs(F.col("o") - F.col("e"))
    two_by_two = (F.col("r") == 2) & (F.col("c") == 2)
    corr = F.least(F.lit(0.5), dev) if yates else F.lit(0.0)
    term = F.try_divide(F.when(two_by_two, F.pow(dev - corr, 2)).otherwise(F.pow(dev, 2)), "e")
    agg = grid.groupBy(*by).agg(
        F.sum(term).alias("chi2"), F.first("r").alias("r"), F.first("c").alias("c"),
        F.first("n").alias("n"),
        (F.lit(100.0) * F.avg((F.col("e") >= 5).cast("double"))).alias("pct_expected_ge5"))
    dof = ((F.col("r") - 1) * (F.col("c") - 1)).cast("int")
    k = F.least(F.col("r"), F.col("c")) - 1
    return agg.select(*by, F.col("n"), "chi2", dof.alias("df"),
                      chi2_sf(F.col("chi2"), dof.cast("double")).alias("p_value"),
                      "pct_expected_ge5",
                      F.sqrt(F.try_divide("chi2", F.col("n") * k)).alias("cramers_v"))


def two_by_two(long: DataFrame, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Cells of exposure (value = 1 versus other non-null) by outcome: a exposed
    insecure, b exposed secure, c unexposed insecure, d unexposed secure."""
    by = list(by)
    e, y = F.col("value") == 1, F.col("y") == 1
    return long.groupBy(*by).agg(
        F.count_if(e & y).alias("a"), F.count_if(e & ~y).alias("b"),
        F.count_if(~e & y).alias("c"), F.count_if(~e & ~y).alias("d"))


def odds_ratio(cells: DataFrame, by: Sequence[str] = ("variable",)) -> DataFrame:
    """ad/bc with the Woolf 95 % interval; NULL when any cell is 0."""
    a, b, c, d = [F.col(x).cast("double") for x in "abcd"]
    ok = (a > 0) & (b > 0) & (c > 0) & (d > 0)
    orr = a * d / (b * c)
    half = 1.96 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    return cells.select(*by, F.when(ok, orr).alias("odds_ratio"),
                        F.when(ok, F.exp(F.log(orr) - half)).alias("ci_low"),
                        F.when(ok, F.exp(F.log(orr) + half)).alias("ci_high"))


def fisher_exact(cells: DataFrame, spark: SparkSession,
                 by: Sequence[str] = ("variable",)) -> DataFrame:
    """Two-sided Fisher exact test of 2 × 2 cells: the sum of hypergeometric
    probabilities of every table with the observed margins that is no more likely than
    the observed one (relative tolerance 1e-7)."""
    by = list(by)
    a, b, c, d = [F.col(x) for x in "abcd"]
    m = cells.select(*by, "a", "b", "c", "d", (a + b).alias("_r1"), (a + c).alias("_c1"),
                     (a + b + c + d).alias("_n"))
    m = m.withColumn("_lo", F.greatest(F.lit(0), F.col("_r1") + F.col("_c1") - F.col("_n")))
    m = m.withColumn("_hi", F.least(F.col("_r1"), F.col("_c1")))

    def log_pmf(x: Column) -> Column:
        c1, n, r1 = [F.col(k).cast("double") for k in ("_c1", "_n", "_r1")]
        xd = x.cast("double")
        lc = lambda nn, kk: (log_gamma(nn + 1) - log_gamma(kk + 1)
                             - log_gamma(nn - kk + 1))
        return lc(c1, xd) + lc(n - c1, r1 - xd) - lc(n, r1)

    m = m.withColumn("_lobs", log_pmf(F.col("a")))
    top = m.agg(F.max("_hi")).first()[0]
    xs = spark.range(0, int(top or 0) + 1).withColumnRenamed("id", "_x")
    tables = xs.join(F.broadcast(m), (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col(
        "_hi")))
    lp = log_pmf(F.col("_x"))
    keep = lp <= F.col("_lobs") + math.log1p(1e-7)
    p = (tables.select(*by, F.when(keep, F.exp(lp)).alias("_pr"))
         .groupBy(*by).agg(F.sum("_pr").alias("p_value")))
    return m.join(p, on=by).select(*by, *[F.col(x).cast("bigint") for x in "abcd"],
                                   F.least(F.lit(1.0), F.col("p_value")).alias("p_value"))


# ------------------------------------------------------------------ multiple testing


def fdr_adjust(tests: DataFrame, p: str = "p_value", family: Sequence[str] = ()) -> DataFrame:
    """Benjamini-Hochberg: adjusted p₍ᵢ₎ = min over j ≥ i of m·p₍ⱼ₎/j, capped at 1.

    ``tests`` has one row per test (sized by the number of tests, not households).
    """
    fam = list(family)
    order = Window.partitionBy(*fam).orderBy(F.col(p))
    ranked = tests.withColumn("_i", F.row_number().over(order)).withColumn(
        "_m", F.count(F.lit(1)).over(Window.partitionBy(*fam)))
    later = Window.partitionBy(*fam).orderBy(F.col("_i").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    adj = F.min(F.col("_m") * F.col(p) / F.col("_i")).over(later)
    return ranked.withColumn("p_adjusted", F.least(F.lit(1.0), adj)).drop("_i", "_m")


# ------------------------------------------------------------------ collinearity


def cross_products(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Σx, Σxxᵀ and n in one aggregate; returns the p × p correlation matrix.

    The result is sized by the number of columns, so collecting it is bounded.
    """
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}")
                                             for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.sum(F.col(a) * F.col(cols[j])).alias(f"p{i}_{j}"))
    row = df.agg(*aggs).first().asDict()
    n = float(row["n"])
    p = len(cols)
    s = np.array([row[f"s{i}"] or 0.0 for i in range(p)], dtype=float)
    m = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            m[i, j] = m[j, i] = row[f"p{i}_{j}"] or 0.0
    cov = (m - np.outer(s, s) / n) / (n - 1)
    sd = np.sqrt(np.diag(cov))
    return cov / np.outer(sd, sd)
