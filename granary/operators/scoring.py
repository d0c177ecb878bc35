"""Scoring with a frozen linear bundle (logistic model on aligned features).

The bundle is a small fixed table of terms: numeric features, dummies of categorical
groups (the reference level has no term) and an intercept. It is read once and turned
into native column expressions, so aligning and scoring a batch is one projection per
row inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.bands import risk_band
from granary.functions.csvtext import csv_fields, csv_header, field, has_field
from granary.sources.tables import read_table


@dataclass(frozen=True)
class Term:
    name: str
    group: str | None
    level: str | None
    coefficient: float
    default: float


@dataclass(frozen=True)
class Bundle:
    version: str
    intercept: float
    terms: tuple[Term, ...]

    @property
    def numeric(self) -> list[Term]:
        return [t for t in self.terms if t.group is None]

    @property
    def groups(self) -> dict[str, list[Term]]:
        out: dict[str, list[Term]] = {}
        for t in self.terms:
            if t.group is not None:
                out.setdefault(t.group, []).append(t)
        return out


def load_bundle(spark: SparkSession, folder: str, version: str = "v1") -> Bundle:
    """Read one version of the bundle (a fixed table of at most a few hundred terms)."""
    rows = (read_table(spark, folder, "model_terms").filter(F.col("model_version") == version)
            .dropDuplicates(["term"]).orderBy("term").collect())
    if not rows:
        raise ValueError(f"no terms for bundle version {version!r}")
    intercept = 0.0
    terms = []
    for r in rows:
        if r.term == "intercept":
            intercept = float(r.coefficient)
            continue
        # a term without a default contributes nothing when its input is missing
        default = r.default_value
        terms.append(Term(r.term, r.cat_group, r.level, float(r.coefficient),
                          0.0 if default is None or default != default else float(default)))
    return Bundle(version, intercept, tuple(terms))


_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def number(text: Column) -> Column:
    """The text as a number; NULL if it is anything else, such as '12d' or 'NaN'."""
    return F.when(F.trim(text).rlike(_NUMBER), F.trim(text).try_cast("double"))


def category(text: Column) -> Column:
    """Trimmed category text with a trailing '.0' removed; NULL when blank."""
    cleaned = F.regexp_replace(F.trim(text), "\\.0$", "")
    return F.when(cleaned != "", cleaned)


def term_values(bundle: Bundle, names: Column, values: Column) -> dict[str, Column]:
    """The bundle's aligned features of one parsed upload line, by term.

    Numeric terms take the field as a number, else the term default. Dummies are 1 for
    the named level, 0 for any other value (reference, unknown or blank), and the term
    default when the upload has no such column.
    """
    out = {}
    for t in bundle.numeric:
        out[t.name] = F.coalesce(number(field(names, values, t.name)), F.lit(t.default))
    for group, members in bundle.groups.items():
        present = has_field(names, group)
        cat = category(F.coalesce(field(names, values, group), F.lit("")))
        for t in members:
            dummy = F.when(present, F.coalesce((cat == F.lit(t.level)).cast("double"),
                                               F.lit(0.0)))
            out[t.name] = dummy.otherwise(F.lit(t.default))
    return out


def term_array(bundle: Bundle, names: Column, values: Column) -> Column:
    """The values of ``term_values`` as one array in the bundle's order.

    One expression is applied to every term, which keeps the generated code small.
    """
    terms = F.array(*[F.struct(F.lit(t.name).alias("name"), F.lit(t.group).cast("string").alias("group"),
                               F.lit(t.level).cast("string").alias("level"), F.lit(float(t.default)).alias("default"))
                      for t in bundle.terms])

    def value(t: Column) -> Column:
        level = category(F.coalesce(field(names, values, t["group"]), F.lit("")))
        dummy = F.when(has_field(names, t["group"]), F.coalesce((level == t["level"]).cast("double"), F.lit(0.0)))
        return F.coalesce(F.when(t["group"].isNull(), number(field(names, values, t["name"]))).otherwise(dummy), t["default"])

    return F.transform(terms, value)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Upload lines with ``_names`` and ``_values``, the fields of header and line."""
    return uploads.select("*", csv_header(F.col("header")).alias("_names"),
                          csv_fields(F.col("line")).alias("_values"))


def align_uploads(uploads: DataFrame, bundle: Bundle) -> DataFrame:
    """One column per bundle term from each upload line's own header.

    ``uploaded`` keeps every field of the line, whatever its column, as (name, value).
    """
    names, values = F.col("_names"), F.col("_values")
    cols = [v.alias(name) for name, v in term_values(bundle, names, values).items()]
    passthrough = [field(names, values, c).alias(c) for c in ("ref_menage", "agent",
                                                              "commentaire")]
    passthrough.append(F.arrays_zip(names.alias("name"), values.alias("value")).alias("uploaded"))
    keep = [c for c in uploads.columns if c not in ("header", "line")]
    return parse_uploads(uploads).select(*keep, *passthrough, *cols)


def with_contributions(aligned: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``contributions``, one (term, value, phi) per bundle term, where phi is the
    coefficient times the distance of the value from its mean over all rows.

    All means come from one aggregation; its single row is joined by broadcast.
    """
    means = aligned.agg(F.array(*[F.avg(t.name) for t in bundle.terms]).alias("_means"))
    parts = [F.struct(F.lit(t.name).alias("term"), F.col(t.name).alias("value"),
                      (F.lit(t.coefficient) * (F.col(t.name) - F.col("_means")[i])).alias("phi"))
             for i, t in enumerate(bundle.terms)]
    joined = aligned.withColumn("_all", F.lit(1)).join(
        F.broadcast(means.withColumn("_all", F.lit(1))), "_all")
    return joined.withColumn("contributions", F.array(*parts)).drop("_all", "_means")


NATURAL_LOG_FIELDS = ("log_depenses_alim", "log_revenu")


def align_forms(forms: DataFrame, bundle: Bundle) -> DataFrame:
    """One column per bundle term from natural-unit scoring forms.

    Money fields are given in natural units and take ln(1 + max(v, 0)); other numeric
    fields are used as given. A categorical field that is set resets its group's dummies
    and switches on its level's dummy when that level has a term. Absent fields keep the
    term defaults.
    """
    present = set(forms.columns)
    cols = []
    for t in bundle.numeric:
        if t.name in present:
            v = F.col(t.name)
            if t.name in NATURAL_LOG_FIELDS:
                v = F.when(v.isNotNull(), F.log1p(F.greatest(v, F.lit(0.0))))
            cols.append(F.coalesce(v, F.lit(t.default)).alias(t.name))
        else:
            cols.append(F.lit(t.default).cast("double").alias(t.name))
    for group, members in bundle.groups.items():
        cat = category(F.col(group).cast("string")) if group in present else F.lit(None)
        for t in members:
            dummy = F.when(cat.isNotNull(), (cat == F.lit(t.level)).cast("double"))
            cols.append(F.coalesce(dummy, F.lit(t.default)).alias(t.name))
    keep = [c for c in forms.columns if c not in {t.name for t in bundle.numeric}
            and c not in bundle.groups]
    return forms.select(*keep, *cols)


def linear_predictor(bundle: Bundle, values: dict[str, Column] | None = None) -> Column:
    """intercept + Σ coefficient·x, summed in term order.

    The products are gathered in one array, whose generated code Spark splits into
    methods; a plain chain of additions over every aligned feature would exceed the
    JVM's method size limit and fall back to interpretation.
    """
    values = values or {}
    products = [F.lit(t.coefficient) * values.get(t.name, F.col(t.name)) for t in bundle.terms]
    return F.aggregate(F.array(*products), F.lit(bundle.intercept), lambda acc, v: acc + v)


def with_risk(aligned: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``raw`` (probability), ``risk`` (rounded to 4 places) and ``band``."""
    raw = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(bundle)))
    return (aligned.withColumn("raw", raw)
            .withColumn("risk", F.round("raw", 4))
            .withColumn("band", risk_band(F.col("raw"))))
