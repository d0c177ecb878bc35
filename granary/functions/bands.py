"""Risk bands of probabilities.

Households move up a band at a cut (score ≥ cut); areas move up only above it
(risk > cut). NULL stays NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk cuts between the four classes, and the class names from lowest to highest.
RISK_CUTS = (0.08, 0.14, 0.23)
BAND_NAMES = ("low", "moderate", "high", "very_high")


def risk_band(c: Column, cuts: Sequence[float] = RISK_CUTS,
              names: Sequence[str] = BAND_NAMES, closed: str = "left") -> Column:
    """``closed='left'``: a value equal to a cut takes the upper band (households);
    ``closed='right'``: it keeps the lower band (areas)."""
    expr = F.when(c.isNull(), F.lit(None))
    for cut, name in zip(cuts, names):
        cond = (c < F.lit(cut)) if closed == "left" else (c <= F.lit(cut))
        expr = expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(names[len(cuts)]))
