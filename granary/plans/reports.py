"""Report tables and the prototype scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.formats import decimal_comma, interval_text, p_value_text
from granary.plans import inference
from granary.sources.tables import read_table


def format_results(spark: SparkSession, folder: str) -> DataFrame:
    """The crude odds-ratio table as printed in reports: households in spaced
    thousands, odds ratio and Woolf interval with a decimal comma, Fisher p-value
    in scientific form below 0.001."""
    cells = inference.fisher_exact(spark, folder)
    odds = inference.crude_odds_ratios(spark, folder)
    t = cells.join(odds, "variable")
    n = (F.col("a") + F.col("b") + F.col("c") + F.col("d")).cast("double")
    return t.select("variable", decimal_comma(n, 0).alias("households"),
                    decimal_comma(F.col("odds_ratio"), 3).alias("odds_ratio"),
                    interval_text(F.col("ci_low"), F.col("ci_high")).alias("ci_95"),
                    p_value_text(F.col("p_value")).alias("p_value"))


# Prototype scorecard: intercept and per-term weights on the probability scale, the
# household-size hinge (size above 5 adds 0.015 per member), and the clip range.
SCORECARD_INTERCEPT = 0.35
SCORECARD_TERMS = {"pratique_agriculture": 0.18, "instruction_cm": -0.09,
                   "electricite": -0.12, "diversification_revenus": -0.08}
SCORECARD_HINGE = ("taille_menage", 5.0, 0.015)
SCORECARD_BOUNDS = (0.05, 0.95)


def scorecard(spark: SparkSession, folder: str, terms: dict[str, float] = SCORECARD_TERMS,
              intercept: float = SCORECARD_INTERCEPT, hinge=SCORECARD_HINGE,
              bounds=SCORECARD_BOUNDS, flag_at: float = 50.0) -> DataFrame:
    """Clipped additive score of each scoring form, its per-term contributions in
    points and the at-risk flag (score ≥ 50 %).

    The prototype's inputs are mapped to form fields: farming household for rural
    residence, head's education, electricity for improved services, number of income
    sources, household size. A missing field contributes nothing.
    """
    forms = read_table(spark, folder, "form_requests")
    contrib = {name: F.coalesce(F.col(name), F.lit(0.0)) * w for name, w in terms.items()}
    h_col, h_at, h_w = hinge
    contrib[f"{h_col}_above_{int(h_at)}"] = F.greatest(
        F.coalesce(F.col(h_col), F.lit(h_at)) - h_at, F.lit(0.0)) * h_w
    total = F.lit(intercept)
    for e in contrib.values():
        total = total + e
    score = F.least(F.greatest(total, F.lit(bounds[0])), F.lit(bounds[1]))
    pct = F.round(score * 100).cast("int")
    return forms.select(
        "request_id", score.alias("score"), pct.alias("score_pct"),
        (pct >= flag_at).alias("at_risk"),
        F.map_from_arrays(F.array(*[F.lit(k) for k in contrib]),
                          F.array(*[e * 100 for e in contrib.values()])).alias("points"))
