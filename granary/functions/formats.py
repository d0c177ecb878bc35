"""Report formats: decimal comma, spaced thousands, scientific p-values, intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_comma(c: Column, decimals: int = 2) -> Column:
    """1234567.891 → '1 234 567,89' (thousands separated by a space)."""
    return F.translate(F.format_number(c, decimals), ",.", " ,")


def p_value_text(p: Column) -> Column:
    """'0,042' at and above 0.001, '1,2×10^-5' below it."""
    mantissa = F.translate(F.format_string("%.1e", p), ".", ",")
    sci = F.concat(F.regexp_extract(mantissa, "^([^e]+)e", 1), F.lit("×10^"),
                   F.regexp_extract(mantissa, "e([+-]\\d+)$", 1).cast("int").cast("string"))
    return F.when(p.isNull(), F.lit("")).when(p < 0.001, sci).otherwise(decimal_comma(p, 3))


def interval_text(lo: Column, hi: Column, decimals: int = 3) -> Column:
    return F.concat(F.lit("["), decimal_comma(lo, decimals), F.lit(" ; "),
                    decimal_comma(hi, decimals), F.lit("]"))
