"""Comparison helpers: run a reference query in DuckDB and compare with a Spark result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["survey_raw", "codebook", "area_shapes", "name_aliases", "model_terms",
          "model_scores", "score_uploads", "form_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def _equal(a, b, rtol: float, atol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    try:
        a_null = a_null or bool(pd.isna(a))
        b_null = b_null or bool(pd.isna(b))
    except (TypeError, ValueError):
        pass
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (list, tuple)) or hasattr(a, "__len__") and not isinstance(a, str):
        return len(a) == len(b) and all(_equal(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= atol + rtol * abs(float(b))
    return a == b


def compare(spark_df, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-7,
            atol: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and an expected pandas frame, by key."""
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    problems = []
    if list(got.columns) != list(exp.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(exp.columns)}")
        common = [c for c in exp.columns if c in got.columns]
        got, exp = got[common], exp[common]
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    if keys:
        got = got.sort_values(keys, na_position="first").reset_index(drop=True)
        exp = exp.sort_values(keys, na_position="first").reset_index(drop=True)
    for i in range(min(len(got), len(exp))):
        for c in got.columns:
            a, b = got.at[i, c], exp.at[i, c]
            if not _equal(a, b, rtol, atol):
                problems.append(f"row {i} col {c}: {a!r} vs {b!r}")
                if len(problems) > 10:
                    return problems
    return problems
