"""Fragments shared by the reference SQL (DuckDB dialect) of the jobs.

DuckDB has no error function, so the normal tail uses the Chebyshev fit of erfc from
Numerical Recipes (fractional error below 1.2e-7), close enough to check p-values.
"""

from __future__ import annotations


def erfc_sql(x: str) -> str:
    t = f"(1.0/(1.0+0.5*abs({x})))"
    poly = ("(-1.26551223+{t}*(1.00002368+{t}*(0.37409196+{t}*(0.09678418+{t}*(-0.18628806"
            "+{t}*(0.27886807+{t}*(-1.13520398+{t}*(1.48851587+{t}*(-0.82215223"
            "+{t}*0.17087277)))))))))").format(t=t)
    pos = f"({t}*exp(-({x})*({x})+{poly}))"
    return f"(CASE WHEN ({x}) >= 0 THEN {pos} ELSE 2.0 - {pos} END)"


def norm_two_sided_sql(z: str) -> str:
    return erfc_sql(f"(abs({z})/sqrt(2.0))")


def norm_sf_sql(z: str) -> str:
    return f"(0.5*{erfc_sql(f'(({z})/sqrt(2.0))')})"
