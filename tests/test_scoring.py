"""Scoring jobs against a plain-Python scorer of the same bundle and inputs."""

from __future__ import annotations

import csv
import math

import duckdb
import pytest

from granary.plans import scoring
from granary.sources.tables import MODEL_TERMS_SCHEMA, SCORE_UPLOADS_SCHEMA

BANDS = [(0.08, "low"), (0.14, "moderate"), (0.23, "high")]


def _band(p):
    for cut, name in BANDS:
        if p < cut:
            return name
    return "very_high"


def _bundle(folder, version="v1"):
    rows = duckdb.sql(f"SELECT DISTINCT term, cat_group, level, coefficient, default_value "
                      f"FROM '{folder}/model_terms.parquet' WHERE model_version = '{version}'"
                      ).fetchall()
    intercept = [r[3] for r in rows if r[0] == "intercept"][0]
    terms = [(t, g, lv, c, 0.0 if d is None or math.isnan(d) else d)
             for t, g, lv, c, d in rows if t != "intercept"]
    return intercept, terms


def _number(text):
    try:
        v = float(text.strip())
    except (ValueError, AttributeError):
        return None
    return None if math.isnan(v) else v


def _category(text):
    t = text.strip()
    if t.endswith(".0"):
        t = t[:-2]
    return t


def _score_line(header, line, intercept, terms):
    names = [n.strip() for n in next(csv.reader([header.lstrip("﻿").rstrip("\r")]))]
    values = next(csv.reader([line.rstrip("\r")]))
    row = {n: (values[i] if i < len(values) else None) for i, n in reversed(list(enumerate(names)))}
    eta = intercept
    for term, group, level, coef, default in terms:
        if group is None:
            v = _number(row[term]) if row.get(term) is not None else None
            x = default if v is None else v
        elif group not in row:
            x = default
        else:
            x = 1.0 if _category(row[group] or "") == level else 0.0
        eta += coef * x
    return 1 / (1 + math.exp(-eta)), row.get("ref_menage")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_uploaded_batches_match_plain_scorer(spark, request, which):
    folder = request.getfixturevalue(which)
    intercept, terms = _bundle(folder)
    lines = duckdb.sql(f"SELECT DISTINCT upload_id, line_no, header, line "
                       f"FROM '{folder}/score_uploads.parquet'").fetchall()
    expected = {}
    for upload_id, line_no, header, line in lines:
        raw, ref = _score_line(header, line, intercept, terms)
        expected[(upload_id, line_no)] = (ref, round(raw, 4), _band(raw))
    got = scoring.score_uploaded_batches(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        ref, risk, band = expected[(r.upload_id, r.line_no)]
        assert r.ref_menage == ref
        assert r.risk == pytest.approx(risk, abs=1e-9)
        assert r.band == band


def test_form_requests_match_plain_scorer(spark, sf001):
    intercept, terms = _bundle(sf001)
    forms = duckdb.sql(f"SELECT * FROM '{sf001}/form_requests.parquet'").df()
    expected = {}
    for rec in forms.to_dict("records"):
        eta = intercept
        for term, group, level, coef, default in terms:
            x = default
            if group is None:
                v = rec.get(term)
                if v is not None and not (isinstance(v, float) and math.isnan(v)):
                    x = math.log1p(max(v, 0.0)) if term in ("log_depenses_alim",
                                                            "log_revenu") else v
            elif group in rec and rec[group] is not None and _category(rec[group]) != "":
                x = 1.0 if _category(rec[group]) == level else 0.0
            eta += coef * x
        raw = 1 / (1 + math.exp(-eta))
        expected[rec["request_id"]] = (round(raw, 4), _band(raw))
    got = scoring.score_form_requests(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        risk, band = expected[r.request_id]
        assert r.risk == pytest.approx(risk, abs=1e-9)
        assert r.band == band


def test_csv_fields_keep_quotes_commas_and_empty_fields(spark):
    from pyspark.sql import functions as F

    from granary.functions.csvtext import csv_fields, csv_header

    df = spark.createDataFrame([("﻿a, b ,c\r", ',x,"q, ""r""",\r')], "h string, l string")
    row = df.select(csv_header(F.col("h")).alias("h"), csv_fields(F.col("l")).alias("l")).first()
    assert row.h == ["a", "b", "c"]
    assert row.l == ["", "x", 'q, "r"', ""]


def test_attributions_parse_every_line_once(spark, tmp_path):
    # made-up upload: a repeated line, a missing line, a missing line number, a short line
    header = "age,zone,size"
    lines = [(1, 1, "40,2,3"), (1, 1, "40,2,3"), (1, 2, None), (1, None, "x,2.0,5"), (2, 1, "30")]
    spark.createDataFrame([(u, n, None, header, line) for u, n, line in lines], SCORE_UPLOADS_SCHEMA).write.parquet(
        str(tmp_path / "score_uploads.parquet"))
    spark.createDataFrame([("v1", "intercept", None, None, 0.5, None, 0.0), ("v1", "age", None, None, 0.1, 35.0, 0.0),
                           ("v1", "zone_2", "zone", "2", -1.0, None, 0.0), ("v1", "size", None, None, 2.0, None, 0.0)],
                          MODEL_TERMS_SCHEMA).write.parquet(str(tmp_path / "model_terms.parquet"))
    got = scoring.linear_attributions(spark, str(tmp_path))
    values = {(1, 1): (40, 1, 3), (1, 2): (35, 0, 0), (1, None): (35, 1, 5), (2, 1): (30, 0, 0)}
    want = {}
    for i, (term, coefficient) in enumerate([("age", 0.1), ("zone_2", -1.0), ("size", 2.0)]):
        mean = sum(v[i] for v in values.values()) / len(values)
        want |= {(*key, term): (v[i], pytest.approx(coefficient * (v[i] - mean))) for key, v in values.items()}
    assert {(r.upload_id, r.line_no, r.term): (r.value, r.phi) for r in got.collect()} == want
    assert "regexp_extract_all" not in got._jdf.queryExecution().optimizedPlan().toString()
