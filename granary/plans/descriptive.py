"""Descriptive chapter: frequencies, numeric summaries, cross-tables, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions import derive as d
from granary.operators import describe as ds
from granary.session import stored
from granary.sources.households import current_households, with_current
from granary.sources.tables import INCOME_COLUMNS

CODED_VARIABLES = ["q1_01", "q1_04", "q1_09", "q3_02", "q3_03", "q3_04", "q3_06", "q3_10",
                   "q3_13", "severity", "milieu", "departement"]
NUMERIC_VARIABLES = ["q1_02", "q1_08_tcalculate", "q5_03_1_1", "q6_08_1", "q2_04"]


def frequency_tables(spark: SparkSession, folder: str) -> DataFrame:
    hh = current_households(spark, folder, CODED_VARIABLES)
    long = ds.unpivot_values(hh, {c: F.col(c) for c in CODED_VARIABLES}, keep=["weight"],
                             drop_null=False)
    return ds.frequency(long)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries of numeric answers overall ('all') and per residence ('0', '1', '2')."""
    hh = current_households(spark, folder, NUMERIC_VARIABLES)
    long = ds.unpivot_values(hh, {c: F.col(c) for c in NUMERIC_VARIABLES}, keep=["milieu"])
    long = long.withColumn("grp", F.explode(F.array(F.lit("all"),
                                                    F.col("milieu").cast("string"))))
    return ds.describe(long.drop("milieu"), ["variable", "grp"])


def crosstab_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome by region with margins from one cube aggregation."""
    hh = current_households(spark, folder, ["severity"])
    rows = hh.withColumn("y", d.outcome_flag(F.col("severity"), (3, 4))).filter(
        F.col("y").isNotNull())
    cube = rows.cube("departement", "y").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("_sw"),
        F.grouping("departement").alias("_gd"), F.grouping("y").alias("_gy"))
    margin = Window.partitionBy("departement", "_gd")
    base_n = F.max(F.when(F.col("_gy") == 1, F.col("n"))).over(margin)
    base_w = F.max(F.when(F.col("_gy") == 1, F.col("_sw"))).over(margin)
    return cube.select(
        "departement", "y", ((F.col("_gd") + F.col("_gy")) > 0).alias("is_margin"),
        F.col("n").cast("bigint").alias("n"),
        (F.lit(100.0) * F.col("n") / base_n).alias("row_pct"),
        (F.lit(100.0) * F.col("_sw") / base_w).alias("weighted_pct"))


def age_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    hh = current_households(spark, folder, ["severity", "q1_02"])
    rows = hh.select(d.age_band(F.col("q1_02")).alias("band"), "weight",
                     d.outcome_flag(F.col("severity"), (3, 4)).alias("y"))
    wy = F.col("weight").isNotNull() & F.col("y").isNotNull()
    return rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("y") == 1).alias("n_insecure"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("y") == 1), F.count("y")).alias("pct_insecure"),
        (F.lit(100.0) * F.sum(F.when(wy, F.col("weight") * F.col("y")))
         / F.sum(F.when(wy, F.col("weight")))).alias("weighted_pct"))


def _income(spark: SparkSession, folder: str, columns=("severity",)) -> DataFrame:
    hh = current_households(spark, folder, INCOME_COLUMNS + list(columns))
    return hh.withColumn("income", d.total_income()).withColumn("x", d.log_income())


def income_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Total monthly income histogram trimmed at the 99th percentile."""
    from granary.operators.ranking import exact_quantiles

    inc = _income(spark, folder).withColumn("_k", F.lit(0))
    p99 = exact_quantiles(inc, ["_k"], "income", [0.99]).select("_k", F.col("q0").alias(
        "_p99"))
    kept = inc.join(F.broadcast(p99), on="_k").filter(F.col("income") <= F.col("_p99"))
    return ds.histogram(kept.select("income"), "income", bins, spark)


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    rows = _income(spark, folder).withColumn(
        "y", d.outcome_flag(F.col("severity"), (3, 4))).filter(F.col("y").isNotNull())
    return ds.box_summary(rows.select("y", "x"), "y", "x").drop("iqr")


def income_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    return ds.kernel_density(_income(spark, folder).select("x"), "x", points)


# ------------------------------------------------------------------ reference SQL

FREQUENCY_TABLES_SQL = with_current(
    ", l AS (\n" + "\nUNION ALL\n".join(
        f"  SELECT '{c}' AS variable, {c}::DOUBLE AS value, weight FROM cur"
        for c in CODED_VARIABLES) + """)
, g AS (SELECT variable, value, count(*) n, sum(weight) sw FROM l GROUP BY ALL)
SELECT variable, value, n::BIGINT AS n, 100.0*n/sum(n) OVER (PARTITION BY variable) AS pct,
  100.0*coalesce(sw, 0)/sum(sw) OVER (PARTITION BY variable) AS weighted_pct FROM g""")

DESCRIBE_NUMERIC_SQL = with_current(
    ", l AS (\n" + "\nUNION ALL\n".join(
        f"  SELECT '{c}' AS variable, {c}::DOUBLE AS value, milieu FROM cur "
        f"WHERE {c} IS NOT NULL" for c in NUMERIC_VARIABLES) + """)
, l2 AS (SELECT variable, value, 'all' AS grp FROM l
         UNION ALL SELECT variable, value, milieu::VARCHAR FROM l)
, m AS (SELECT variable, grp, count(*) n, avg(value) mean, stddev_samp(value) sd,
          min(value) mn, max(value) mx,
          quantile_cont(value, 0.5) med, quantile_cont(value, 0.1) p10,
          quantile_cont(value, 0.25) p25, quantile_cont(value, 0.75) p75,
          quantile_cont(value, 0.9) p90 FROM l2 GROUP BY ALL)
, c AS (SELECT l2.variable, l2.grp, avg(power(value - mean, 2)) m2,
          avg(power(value - mean, 3)) m3, avg(power(value - mean, 4)) m4
        FROM l2 JOIN m USING (variable, grp) GROUP BY ALL)
SELECT variable, grp, n::BIGINT AS n, mean, med AS median, sd,
  CASE WHEN mean <> 0 THEN 100*sd/mean END AS cv_pct, mn AS min, p10, p25, p75, p90,
  mx AS max, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
  CASE WHEN m2 > 0 THEN m4 / (m2*m2) - 3 END AS kurtosis
FROM m JOIN c USING (variable, grp)""")

CROSSTAB_OUTCOME_SQL = with_current("""
, r AS (SELECT departement, (severity IN (3,4))::INT AS y, weight FROM cur
        WHERE severity IN (1,2,3,4))
, c AS (SELECT departement, y, grouping(departement) gd, grouping(y) gy, count(*) n,
          sum(weight) sw FROM r GROUP BY CUBE (departement, y))
SELECT departement, y, (gd + gy) > 0 AS is_margin, n::BIGINT AS n,
  100.0 * n / max(CASE WHEN gy = 1 THEN n END) OVER (PARTITION BY departement, gd)
    AS row_pct,
  100.0 * sw / max(CASE WHEN gy = 1 THEN sw END) OVER (PARTITION BY departement, gd)
    AS weighted_pct
FROM c""")

AGE_BAND_PROFILE_SQL = with_current("""
, r AS (SELECT CASE WHEN q1_02 > 0 AND q1_02 <= 29 THEN '(0,29]'
                    WHEN q1_02 > 29 AND q1_02 <= 44 THEN '(29,44]'
                    WHEN q1_02 > 44 AND q1_02 <= 59 THEN '(44,59]'
                    WHEN q1_02 > 59 THEN '>59' END AS band, weight,
          CASE WHEN severity IN (1,2,3,4) THEN (severity IN (3,4))::INT END AS y FROM cur)
SELECT band, count(*)::BIGINT AS n, count(*) FILTER (WHERE y = 1)::BIGINT AS n_insecure,
  100.0 * count(*) FILTER (WHERE y = 1) / count(y) AS pct_insecure,
  100.0 * sum(weight * y) FILTER (WHERE weight IS NOT NULL AND y IS NOT NULL)
    / sum(weight) FILTER (WHERE weight IS NOT NULL AND y IS NOT NULL) AS weighted_pct
FROM r GROUP BY band""")

_INCOME_CTE = """
, inc AS (SELECT menage, severity,
   coalesce(greatest(q5_03_1_1,0),0)+coalesce(greatest(q5_03_2_1,0),0)
   +coalesce(greatest(q5_03_3_1,0),0) AS income FROM cur)"""

INCOME_HISTOGRAM_SQL = with_current(_INCOME_CTE + """
, k AS (SELECT income FROM inc WHERE income <= (SELECT quantile_cont(income, 0.99) FROM inc))
, r AS (SELECT min(income) lo, max(income) hi, (max(income) - min(income))/30 w FROM k)
, b AS (SELECT CASE WHEN w > 0 THEN least(floor((income - lo)/w)::INT + 1, 30) ELSE 1 END
          AS bin FROM k, r)
, g AS (SELECT range::INT AS bin FROM range(1, 31))
SELECT g.bin::INT AS bin, lo + (g.bin - 1)*w AS lower, lo + g.bin*w AS upper,
  (SELECT count(*) FROM b WHERE b.bin = g.bin)::BIGINT AS n FROM g, r""")

BOX_SUMMARY_SQL = with_current(_INCOME_CTE + """
, r AS (SELECT (severity IN (3,4))::INT AS y, ln(1 + income) AS x FROM inc
        WHERE severity IN (1,2,3,4))
, q AS (SELECT y, quantile_cont(x, 0.25) q1, quantile_cont(x, 0.5) med,
          quantile_cont(x, 0.75) q3 FROM r GROUP BY y)
, w AS (SELECT y, q1, med, q3, min(x) FILTER (WHERE x >= q1 - 1.5*(q3-q1)) wl,
          max(x) FILTER (WHERE x <= q3 + 1.5*(q3-q1)) wh FROM r JOIN q USING (y)
        GROUP BY ALL)
SELECT y, q1, med AS median, q3, wl AS whisker_low, wh AS whisker_high,
  (SELECT count(*) FROM r WHERE r.y = w.y AND (r.x < wl OR r.x > wh))::BIGINT AS n_outliers
FROM w""")

INCOME_DENSITY_SQL = with_current(_INCOME_CTE + """
, r AS (SELECT ln(1 + income) AS x FROM inc)
, s AS (SELECT count(*) n, stddev_samp(x) * power(count(*), -0.2) h, min(x) lo,
          (max(x) - min(x))/199 step FROM r)
, g AS (SELECT range::INT AS point, lo + range*step AS gx FROM range(0, 200), s)
SELECT point, gx AS x,
  sum(exp(-0.5*power((gx - x)/h, 2))) / sqrt(2*pi()) / (n*h) AS density
FROM g, r, s GROUP BY point, gx, n, h""")


# ------------------------------------------------------------------ normality


def qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Normal QQ points of standardised log income: the i-th smallest z against
    Φ⁻¹(i/(n+1)), with positions from distributed prefix counts."""
    from granary.functions.distributions import norm_ppf
    from granary.operators.ranking import order_positions

    x = _income(spark, folder).select(F.lit(1).alias("_k"), "x")
    stats = x.groupBy("_k").agg(F.avg("x").alias("_m"), F.stddev_samp("x").alias("_s"),
                                F.count(F.lit(1)).alias("_n"))
    pos = order_positions(x, ["_k"], "x").join(F.broadcast(stats), "_k")
    return pos.select("i", norm_ppf(F.col("i") / (F.col("_n") + 1)).alias("theoretical"),
                      F.try_divide(F.col("x") - F.col("_m"), "_s").alias("sample"))


SHAPIRO_COLUMNS = ["q1_02", "q1_08_tcalculate", "q5_03_1_1", "q6_08_1", "q2_04"]


def shapiro_wilk(spark: SparkSession, folder: str, max_n: int = 5000,
                 seed: int = 42) -> DataFrame:
    """Shapiro-Wilk W and p per numeric answer on a seeded sample of at most ``max_n``
    values: the rows with the smallest seeded hash of (household, variable). The sample
    size is the test's own limit; each sample is tested in one pandas call."""
    from granary.operators.normality import shapiro_wilk as sw

    hh = stored(current_households(spark, folder, SHAPIRO_COLUMNS))
    long = ds.unpivot_values(hh, {v: F.col(v) for v in SHAPIRO_COLUMNS}, keep=["menage"])
    return sw(long, max_n=max_n, seed=seed)
