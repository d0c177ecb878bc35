"""Household indicators as native Column expressions (no UDFs, no shuffles).

Missing-value rules differ by indicator and follow the survey's analysis plan: row sums
skip missing answers, flags turn a missing answer into 0, and clipping keeps a missing
value missing. Spark's ``greatest``/``least`` skip NULLs, so every clip here guards NULL
explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from granary.sources.tables import (
    COPING_COLUMNS,
    FOOD_COLUMNS,
    INCOME_COLUMNS,
    LIVESTOCK_COLUMNS,
    STOCK_COLUMNS,
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def outcome_flag(severity: Column, positive: Iterable[int],
                 valid: Iterable[int] = (1, 2, 3, 4)) -> Column:
    """1 when the class is in ``positive``, 0 for other valid classes, NULL otherwise."""
    return (F.when(severity.isin(*valid), severity.isin(*positive).cast("int"))
            .otherwise(F.lit(None).cast("int")))


def indicator(c: str | Column, codes: Iterable[float]) -> Column:
    """1 when the answer is one of ``codes``; a missing answer gives 0."""
    return F.coalesce(col(c).isin(*codes), F.lit(False)).cast("int")


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip to [lo, hi], keeping NULL as NULL."""
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def positive_part(c: str | Column) -> Column:
    """max(x, 0) with a missing value counted as 0."""
    return F.coalesce(F.greatest(col(c), F.lit(0.0)), F.lit(0.0))


def null_sum(cols: Iterable[str | Column]) -> Column:
    """Row sum that skips missing values (all missing gives 0)."""
    terms = [F.coalesce(col(c), F.lit(0.0)) for c in cols]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def weighted_index(weights: Sequence[tuple[str, float]]) -> Column:
    """Σ weight × max(x, 0), missing answers adding 0."""
    out = F.lit(0.0)
    for name, w in weights:
        out = out + F.lit(float(w)) * positive_part(name)
    return out


def log_total(cols: Iterable[str]) -> Column:
    """ln(1 + Σ max(x, 0)) with missing terms adding 0."""
    return F.log1p(null_sum([F.greatest(col(c), F.lit(0.0)) for c in cols]))


def row_max(cols: Iterable[str], lo: float, hi: float) -> Column:
    """Largest non-missing value clipped to [lo, hi]; all missing stays missing."""
    return clip(F.greatest(*[col(c) for c in cols]), lo, hi)


def count_valid(cols: Iterable[str], exclude: float) -> Column:
    """Number of answers that are present and differ from a sentinel code."""
    out = F.lit(0)
    for c in cols:
        out = out + F.coalesce((col(c) != F.lit(exclude)).cast("int"), F.lit(0))
    return out


def recode_ranges(c: str | Column, ranges: Sequence[tuple[float, float, str]],
                  default: str | None, null_value: str | None) -> Column:
    """Map inclusive code ranges to labels; other codes take ``default``."""
    x = col(c)
    expr = F.when(x.isNull(), F.lit(null_value))
    for lo, hi, label in ranges:
        expr = expr.when((x >= lo) & (x <= hi), F.lit(label))
    return expr.otherwise(F.lit(default))


def recode_map(c: str | Column, mapping: dict[float, float]) -> Column:
    """Map codes to values; unmapped and missing codes give NULL."""
    x = col(c)
    expr = None
    for k, v in mapping.items():
        expr = (F.when(x == F.lit(k), F.lit(v)) if expr is None
                else expr.when(x == F.lit(k), F.lit(v)))
    return expr.otherwise(F.lit(None))


def cut_right_closed(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (edges[i], edges[i+1]] → labels[i]; outside gives NULL."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None))


# ---------------------------------------------------------------- survey preset
# Food consumption score groups: (item numbers of q4_01_k_a, group weight).
FCS_GROUPS = [
    ([1, 2, 3, 4], 2.0),   # cereals, tubers
    ([5], 3.0),            # pulses
    ([6, 7, 8], 1.0),      # vegetables
    ([9, 10], 1.0),        # fruit
    ([11, 12, 13, 14], 4.0),  # meat, fish, eggs
    ([15], 4.0),           # milk
    ([16], 0.5),           # sugar
    ([17], 0.5),           # oil
]
FCS_POOR, FCS_BORDERLINE = 28.0, 42.0

# Reduced coping strategies index weights of q9_03_01 .. q9_03_07.
RCSI_WEIGHTS = [1, 2, 1, 3, 3, 2, 1]

# Tropical livestock units per head: cattle, goats, sheep, poultry, pigs, donkeys,
# horses, rabbits (q8_02_01 .. q8_02_08).
TLU_WEIGHTS = [0.7, 0.1, 0.1, 0.01, 0.2, 0.5, 0.5, 0.1]

# Main activity classes of q5_02_1 codes; anything else, including missing, is 'Autre'.
ACTIVITY_RANGES = [
    (1, 2, "Agriculture"),
    (3, 9, "Elevage_peche"),
    (10, 16, "Commerce"),
    (17, 23, "Salarie_travail"),
    (24, 28, "Transferts_aides"),
]
NO_FURTHER_SOURCE = 29.0

# Shock classes of q9_02_01_a1; 25 or missing gives NULL, other codes 'Autre'.
SHOCK_RANGES = [(1, 7, "Climatique"), (8, 12, "Sante"), (13, 21, "Economique")]

# Education of the head (q1_09): none or informal 0, primary 1, secondary or higher 2.
EDUCATION_LEVELS = {1: 0, 2: 0, 6: 0, 7: 0, 3: 1, 4: 2, 5: 2}

AGE_EDGES = [0, 29, 44, 59, float("inf")]
AGE_LABELS = ["(0,29]", "(29,44]", "(44,59]", ">59"]


def food_consumption_score() -> Column:
    """Σ group weight × max of its items clipped to 0-7; an empty group counts 0."""
    total = F.lit(0.0)
    for items, w in FCS_GROUPS:
        clipped = [F.least(F.greatest(F.col(FOOD_COLUMNS[i - 1]), F.lit(0.0)), F.lit(7.0))
                   for i in items]
        freq = F.coalesce(F.greatest(*clipped) if len(clipped) > 1 else clipped[0],
                          F.lit(0.0))
        total = total + F.lit(w) * freq
    return total


def fcs_class(fcs: Column) -> Column:
    return (F.when(fcs.isNull(), F.lit(None))
            .when(fcs <= FCS_POOR, "poor")
            .when(fcs <= FCS_BORDERLINE, "borderline")
            .otherwise("acceptable"))


def coping_index() -> Column:
    return weighted_index(list(zip(COPING_COLUMNS, RCSI_WEIGHTS)))


def livestock_units() -> Column:
    units = weighted_index(list(zip(LIVESTOCK_COLUMNS, TLU_WEIGHTS)))
    return F.when(F.col("q8_01") == 0, F.lit(0.0)).otherwise(units)


def housing_index() -> Column:
    return (indicator("q3_02", [5, 6, 7]) + indicator("q3_03", [1, 2, 5])
            + indicator("q3_04", [1, 2]))


def dependency_ratio() -> Column:
    dep = null_sum([f"q1_08_{k}" for k in (1, 2, 5, 6, 7, 10)])
    act = null_sum([f"q1_08_{k}" for k in (3, 4, 8, 9)])
    return F.when(act == 0, dep).otherwise(dep / act)


def schooling_rate() -> Column:
    den = F.col("q1_08_2") + F.col("q1_08_7")
    num = F.col("q1_10_1") + F.col("q1_10_2")
    return clip(F.when(den != 0, num / den), 0.0, 1.0)


def head_education() -> Column:
    return recode_map("q1_09", EDUCATION_LEVELS).cast("int")


def main_activity() -> Column:
    return recode_ranges("q5_02_1", ACTIVITY_RANGES, default="Autre", null_value="Autre")


def income_sources() -> Column:
    return count_valid(["q5_02_1", "q5_02_2", "q5_02_3"], NO_FURTHER_SOURCE)


def shock_type() -> Column:
    x = F.col("q9_02_01_a1")
    base = (F.when(x.isNull() | (x == 25), F.lit(None))
            .when((x >= 1) & (x <= 7), "Climatique")
            .when((x >= 8) & (x <= 12), "Sante")
            .when((x >= 13) & (x <= 21), "Economique")
            .otherwise("Autre"))
    return F.when(F.col("q9_01") == 0, F.lit("Aucun")).otherwise(base)


def recovery_capacity() -> Column:
    return F.when(F.col("q9_01") == 0, F.lit(4.0)).otherwise(F.col("q9_02_01_d1"))


def asset_sales() -> Column:
    return (F.coalesce((F.col("q9_04_02_1") == 1) | (F.col("q9_04_03_1") == 1),
                       F.lit(False))
            # a NULL or-ed with TRUE is TRUE; NULL or FALSE is NULL → 0
            .cast("int"))


def stock_months() -> Column:
    return F.coalesce(row_max(STOCK_COLUMNS, 0.0, 12.0), F.lit(0.0))


def farm_fill(c: str, always: bool = False) -> Column:
    """A skipped farm answer of a non-farmer becomes 0; observed values are kept."""
    x = F.col(c)
    if always:
        return F.coalesce(x, F.lit(0.0))
    return F.when((F.col("q7_01") == 0) & x.isNull(), F.lit(0.0)).otherwise(x)


def age_band(age: Column) -> Column:
    return cut_right_closed(age, AGE_EDGES, AGE_LABELS)


def total_income() -> Column:
    return null_sum([F.greatest(F.col(c), F.lit(0.0)) for c in INCOME_COLUMNS])


def log_income() -> Column:
    return F.log1p(total_income())
