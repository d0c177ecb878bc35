"""Bivariate tests of answers against the food-insecurity outcome."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions import derive as d
from granary.operators import inference as inf
from granary.operators.describe import unpivot_values
from granary.sources.households import current_households

NUMERIC = ["q1_02", "q1_08_tcalculate", "q5_03_1_1", "q6_08_1", "q2_04"]
CATEGORICAL = ["q1_01", "q1_04", "q3_13", "q6_02", "q7_01", "q8_01", "q9_01",
               "departement", "milieu"]
BINARY = ["q6_02", "q7_01", "q8_01", "q9_01"]
WEIGHTED_CHI_SQUARE = ["q1_01", "q1_04", "q3_13", "departement", "milieu"]


def outcome_rows(spark: SparkSession, folder: str, columns) -> DataFrame:
    """Current households with the main outcome y, rows with a known outcome only."""
    hh = current_households(spark, folder, ["severity"] + list(columns))
    return hh.withColumn("y", d.outcome_flag(F.col("severity"), (3, 4))).filter(
        F.col("y").isNotNull())


def outcome_long(spark: SparkSession, folder: str, variables) -> DataFrame:
    rows = outcome_rows(spark, folder, variables)
    return unpivot_values(rows, {v: F.col(v) for v in variables}, keep=["y", "weight"])


def ks_normality(spark: SparkSession, folder: str) -> DataFrame:
    hh = current_households(spark, folder, NUMERIC)
    long = unpivot_values(hh, {v: F.col(v) for v in NUMERIC})
    return inf.ks_normality(long, spark)


def t_tests(spark: SparkSession, folder: str) -> DataFrame:
    return inf.t_tests(outcome_long(spark, folder, NUMERIC))


def levene_test(spark: SparkSession, folder: str) -> DataFrame:
    return inf.levene(outcome_long(spark, folder, NUMERIC))


def mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    mw = inf.mann_whitney(outcome_long(spark, folder, NUMERIC))
    return mw.select("variable", "n0", "n1", "u", "p_value", "r")


def compare_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per variable: Mann-Whitney unless both outcome groups pass the KS normality check;
    then Student when Levene's p > 0.05, else Welch."""
    long = outcome_long(spark, folder, NUMERIC).persist()
    from granary.operators.ranking import exact_quantiles

    mom = inf.group_moments(long)
    med = exact_quantiles(long, ["variable", "y"], "value", [0.5]).groupBy("variable").agg(
        F.max(F.when(F.col("y") == 0, F.col("q0"))).alias("median_0"),
        F.max(F.when(F.col("y") == 1, F.col("q0"))).alias("median_1"))
    ks = inf.ks_normality(long, spark, by=["variable", "y"]).groupBy("variable").agg(
        F.min(F.col("normal").cast("int")).alias("_normal"))
    lev = inf.levene(long).select("variable", F.col("p_value").alias("_p_lev"))
    tt = inf.t_tests(long).select("variable", "p_student", "p_welch")
    mw = inf.mann_whitney(long).select("variable", F.col("p_value").alias("_p_mw"))
    out = (mom.join(med, "variable").join(ks, "variable").join(lev, "variable")
           .join(tt, "variable").join(mw, "variable"))
    test = (F.when(F.col("_normal") != 1, F.lit("mann_whitney"))
            .when(F.col("_p_lev") > 0.05, F.lit("student")).otherwise(F.lit("welch")))
    p = (F.when(test == "mann_whitney", F.col("_p_mw"))
         .when(test == "student", F.col("p_student")).otherwise(F.col("p_welch")))
    return out.select("variable", "mean_0", "mean_1", "median_0", "median_1",
                      test.alias("test"), p.alias("p_value"))


def chi_square_tests(spark: SparkSession, folder: str) -> DataFrame:
    out = inf.chi_square(outcome_long(spark, folder, CATEGORICAL))
    return out.select("variable", F.col("n").cast("bigint").alias("n"), "chi2", "df",
                      "p_value", "pct_expected_ge5", "cramers_v")


def fisher_exact(spark: SparkSession, folder: str) -> DataFrame:
    cells = inf.two_by_two(outcome_long(spark, folder, BINARY))
    return inf.fisher_exact(cells, spark)


def crude_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return inf.odds_ratio(inf.two_by_two(outcome_long(spark, folder, BINARY)))


SPEARMAN_PAIRS = [("q1_02", "q1_08_tcalculate"), ("q5_03_1_1", "q6_08_1"),
                  ("severity", "q1_08_tcalculate")]


def spearman_correlation(spark: SparkSession, folder: str) -> DataFrame:
    cols = sorted({c for p in SPEARMAN_PAIRS for c in p} - {"severity"})
    hh = current_households(spark, folder, ["severity"] + cols)
    pairs = F.array(*[F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                               F.col(a).alias("a"), F.col(b).alias("b"))
                      for a, b in SPEARMAN_PAIRS])
    long = (hh.select(F.col("menage").alias("rid"), F.explode(pairs).alias("_p"))
            .select("rid", "_p.*").filter(F.col("a").isNotNull() & F.col("b").isNotNull()))
    return inf.spearman(long)


def _test_family(spark: SparkSession, folder: str) -> DataFrame:
    mw = inf.mann_whitney(outcome_long(spark, folder, NUMERIC)).select(
        F.lit("mann_whitney").alias("test"), "variable", F.col("u").alias("statistic"),
        F.col("r").alias("effect"), "p_value")
    chi = inf.chi_square(outcome_long(spark, folder, CATEGORICAL)).select(
        F.lit("chi_square").alias("test"), "variable", F.col("chi2").alias("statistic"),
        F.col("cramers_v").alias("effect"), "p_value")
    return mw.unionByName(chi)


def fdr_adjust(spark: SparkSession, folder: str) -> DataFrame:
    fam = _test_family(spark, folder).select("test", "variable", "p_value")
    return inf.fdr_adjust(fam)


def screen_predictors(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate predictor against the outcome with its test, effect size and
    Benjamini-Hochberg adjusted p, ranked."""
    from pyspark.sql import Window

    adj = inf.fdr_adjust(_test_family(spark, folder))
    order = Window.orderBy(F.col("p_adjusted"), F.col("variable"))
    return adj.select("variable", "test", "statistic", "effect", "p_value", "p_adjusted",
                      (F.col("p_adjusted") < 0.05).alias("significant"),
                      F.row_number().over(order).cast("int").alias("rank"))


def weighted_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson χ² on cells of weights rescaled to sum to the sample size (no Yates)."""
    long = outcome_long(spark, folder, WEIGHTED_CHI_SQUARE).filter(
        F.col("weight").isNotNull())
    scale = long.groupBy("variable").agg(
        (F.count(F.lit(1)) / F.sum("weight")).alias("_scale"))
    long = long.join(F.broadcast(scale), on="variable")
    out = inf.chi_square(long, yates=False, cell_weight=F.col("weight") * F.col("_scale"))
    return out.select("variable", "chi2", "df", "p_value")


def design_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Design-based against naive verdicts for every screened variable."""
    from granary.operators.design import with_stratum
    from granary.plans.survey import domain_difference

    naive = _test_family(spark, folder).select("variable", F.col("p_value").alias("p_naive"))
    two_level = {"q1_01": (F.col("q1_01") == 1).cast("double")}
    for v in BINARY:
        two_level[v] = (F.col(v) == 1).cast("double")
    diff_vars = {v: F.col(v) for v in NUMERIC} | two_level
    rows = outcome_rows(spark, folder, NUMERIC + CATEGORICAL)
    design = with_stratum(rows.filter(F.col("weight").isNotNull()))
    # households with unknown outcome stay in the design but in no domain
    hh = current_households(spark, folder, ["severity"] + NUMERIC + CATEGORICAL)
    full = with_stratum(hh.filter(F.col("weight").isNotNull())).withColumn(
        "y", d.outcome_flag(F.col("severity"), (3, 4)))
    del design
    diff = domain_difference(full, diff_vars).select("variable",
                                                     F.col("p_value").alias("p_design"))
    multi = [v for v in WEIGHTED_CHI_SQUARE if v not in two_level]
    wchi = weighted_chi_square(spark, folder).filter(F.col("variable").isin(*multi)).select(
        "variable", F.col("p_value").alias("p_design"))
    out = naive.join(diff.unionByName(wchi), on="variable", how="left")
    sn, sd = F.col("p_naive") < 0.05, F.col("p_design") < 0.05
    return out.select("variable", "p_naive", "p_design", sn.alias("sig_naive"),
                      sd.alias("sig_design"), (sn != sd).alias("changed"))


VIF_COLUMNS = ["q1_02", "q1_08_tcalculate", "q5_01", "q5_04_1", "q3_11", "q6_08_1"]


def variance_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """VIF_j = 1/(1 − R²_j) = j-th diagonal element of the inverse correlation matrix,
    from one distributed pass of cross products."""
    hh = current_households(spark, folder, VIF_COLUMNS).dropna(subset=VIF_COLUMNS)
    corr = inf.cross_products(hh, VIF_COLUMNS)
    vif = np.diag(np.linalg.inv(corr))
    rows = [(c, float(v), "severe" if v > 10 else "watch" if v > 5 else "ok")
            for c, v in zip(VIF_COLUMNS, vif)]
    schema = T.StructType([T.StructField("variable", T.StringType()),
                           T.StructField("vif", T.DoubleType()),
                           T.StructField("level", T.StringType())])
    return spark.createDataFrame(rows, schema)


def generalized_vif(spark: SparkSession, folder: str) -> DataFrame:
    """GVIF = det R₁₁ · det R₂₂ / det R per block; dummy blocks of marital status
    (levels 2-6) and region (2-12)."""
    num = ["q1_02", "q1_08_tcalculate", "q5_01"]
    hh = current_households(spark, folder, num + ["q1_04"]).dropna(
        subset=num + ["q1_04", "departement"])
    blocks: dict[str, list[str]] = {c: [c] for c in num}
    cols = {c: F.col(c) for c in num}
    for var, levels in (("q1_04", range(2, 7)), ("departement", range(2, 13))):
        names = []
        for lv in levels:
            name = f"{var}_{lv}"
            cols[name] = (F.col(var) == lv).cast("double")
            names.append(name)
        blocks[var] = names
    wide = hh.select(*[e.alias(k) for k, e in cols.items()])
    order = list(cols)
    corr = inf.cross_products(wide, order)
    _, logdet_all = np.linalg.slogdet(corr)
    rows = []
    for block, members in blocks.items():
        idx = [order.index(m) for m in members]
        rest = [i for i in range(len(order)) if i not in idx]
        ld1 = np.linalg.slogdet(corr[np.ix_(idx, idx)])[1]
        ld2 = np.linalg.slogdet(corr[np.ix_(rest, rest)])[1]
        g = float(np.exp(ld1 + ld2 - logdet_all))
        rows.append((block, len(idx), g, g ** (1.0 / (2 * len(idx)))))
    schema = T.StructType([T.StructField("block", T.StringType()),
                           T.StructField("df", T.IntegerType()),
                           T.StructField("gvif", T.DoubleType()),
                           T.StructField("adjusted", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


BOX_TIDWELL_COLUMNS = ["q1_02", "q1_08_tcalculate", "q6_08_1"]


def box_tidwell(spark: SparkSession, folder: str) -> DataFrame:
    """Linearity in the logit: for each positive predictor x, refit the logit of y on
    all predictors plus x'·ln x' (x' = max(x, 1e-6), shifted by 1 when any x ≤ 0) and
    report the Wald test of the added term. Fits are MLlib binomial GLMs (IRLS)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    rows = outcome_rows(spark, folder, BOX_TIDWELL_COLUMNS).dropna(
        subset=BOX_TIDWELL_COLUMNS).persist()
    shifts = rows.agg(*[F.min(c).alias(c) for c in BOX_TIDWELL_COLUMNS]).first()
    out = []
    for c in BOX_TIDWELL_COLUMNS:
        xp = F.greatest(F.col(c), F.lit(1e-6)) + (1.0 if shifts[c] <= 0 else 0.0)
        data = rows.withColumn("_bt", xp * F.log(xp)).withColumn("label", F.col("y").cast(
            "double"))
        data = VectorAssembler(inputCols=BOX_TIDWELL_COLUMNS + ["_bt"],
                               outputCol="features").transform(data)
        glm = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=50,
                                          featuresCol="features", labelCol="label")
        model = glm.fit(data)
        coef = float(model.coefficients[len(BOX_TIDWELL_COLUMNS)])
        p = float(model.summary.pValues[len(BOX_TIDWELL_COLUMNS)])
        out.append((c, coef, p, p < 0.05))
    return spark.createDataFrame(out, "variable string, coefficient double, p_value double, "
                                      "nonlinear boolean")
