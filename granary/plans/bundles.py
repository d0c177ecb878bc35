"""The saved scoring model: written once, loaded by every job that scores with it."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.bands import RISK_CUTS
from granary.operators import scoring as sc
from granary.operators.trees import Trees
from granary.operators.treeshap import leaf_shares, shapley_values
from granary.plans.analytic import CATEGORICAL

NODE_COLUMNS = ("feature", "cut", "left", "value", "cover")


@dataclass
class ModelBundle:
    """A tree ensemble, its calibration map (``points`` to ``risks``, linear between them) and its inputs."""

    trees: Trees
    points: np.ndarray
    risks: np.ndarray
    inputs: sc.Bundle

    def risk(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.probability(x), self.points, self.risks)


def model_inputs(spark: SparkSession, schema: DataFrame, frame: DataFrame, names: list[str]) -> DataFrame:
    """(position, name, group, level, default) per model input; the default is its median.

    Medians of numeric inputs come from the scoring ``schema``; a dummy's follows from its mean over
    ``frame``, the households with a known outcome.
    """
    numeric = {r["column"]: r["default"] for r in schema.filter("kind = 'numeric'").collect()}
    dummies = [n for n in names if n not in numeric]
    means = frame.agg(*[F.avg(F.col("x")[names.index(n)]).alias(str(i)) for i, n in enumerate(dummies)]).first() if dummies else []
    median = dict(zip(dummies, [0.0 if m is None else (np.sign(m - 0.5) + 1) / 2 for m in means], strict=True))
    group = {n: next(c for c in CATEGORICAL if n.startswith(f"{c}_")) for n in dummies}
    rows = [(i, n, group.get(n), n[len(group[n]) + 1:] if n in group else None, float(numeric.get(n, median.get(n)) or 0.0)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, name string, group string, level string, default double")


def save_bundle(spark: SparkSession, out: str, model, intervals: DataFrame, inputs: DataFrame, kind: str,
                extra: dict | None = None) -> None:
    """Model, calibration intervals, inputs and risk cuts under ``out``; tree ensembles as a table of nodes."""
    if isinstance(model, Trees):
        nodes = pd.DataFrame({c: getattr(model, c) for c in NODE_COLUMNS})
        nodes.insert(0, "node", np.arange(len(nodes)))
        nodes.insert(1, "root", np.isin(nodes["node"], model.roots))
        spark.createDataFrame(nodes).write.parquet(f"{out}/nodes")
    else:
        terms = zip(["intercept", *(r["name"] for r in inputs.orderBy("position").collect())], map(float, [model.intercept, *model.coefficients]), strict=True)
        spark.createDataFrame(list(terms), "term string, coefficient double").write.parquet(f"{out}/model")
    intervals.write.parquet(f"{out}/calibrator")
    inputs.write.parquet(f"{out}/inputs")
    about = {"model": kind, "base": getattr(model, "base", None), "risk_cuts": list(RISK_CUTS)} | (extra or {})
    spark.createDataFrame([(json.dumps(about),)], "bundle string").write.text(f"{out}/bundle")


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """The saved tree ensemble under ``path``; everything read here is sized by the model."""
    about = json.loads(spark.read.text(f"{path}/bundle").first()[0])
    if about["base"] is None:
        raise ValueError(f"the bundle in {path} holds a {about['model']} model, not a tree ensemble")
    inputs = spark.read.parquet(f"{path}/inputs").orderBy("position").collect()
    nodes = spark.read.parquet(f"{path}/nodes").toPandas().sort_values("node")
    trees = Trees(about["model"], about["base"], np.flatnonzero(nodes["root"]), *(nodes[c].to_numpy() for c in NODE_COLUMNS), [r["name"] for r in inputs])
    steps = spark.read.parquet(f"{path}/calibrator").filter("closed").toPandas().sort_values("lo")
    terms = tuple(sc.Term(r["name"], r["group"], r["level"], 0.0, r["default"]) for r in inputs)
    return ModelBundle(trees, steps[["lo", "hi"]].to_numpy().ravel(), np.repeat(steps["v_lo"].to_numpy(), 2), sc.Bundle("saved", 0.0, terms))


def bundle_risk(spark: SparkSession, bundle: ModelBundle, x: Column) -> Column:
    """The calibrated risk of inputs ``x`` (an array in the model's order)."""
    held = spark.sparkContext.broadcast(bundle)

    def risk(rows: pd.Series) -> pd.Series:
        return pd.Series(held.value.risk(np.stack(rows)) if len(rows) else [], dtype=float)

    return F.pandas_udf(risk, T.DoubleType())(x)


def attributions(rows: DataFrame, trees: Trees, key: str = "menage") -> DataFrame:
    """Long table (key, feature, value, phi, base) of the log-odds of ``rows`` (key, x array<double>)."""
    held = rows.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        names, leaves = np.array(held.value.features, object), leaf_shares(held.value)
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                yield pd.DataFrame({key: np.repeat(batch[key].to_numpy(), len(names)), "feature": np.tile(names, len(batch)), "value": x.ravel(),
                                    "phi": shapley_values(x, leaves, len(names)).ravel(), "base": leaves.base})

    return rows.select(key, "x").mapInPandas(run, f"{key} long, feature string, value double, phi double, base double")


def main_reasons(spark: SparkSession, bundle: ModelBundle, x: Column, labels: dict[str, str], k: int = 10) -> Column:
    """The ``k`` features with the largest attributions to the log-odds, largest first, ties by name."""
    held = spark.sparkContext.broadcast(bundle.trees)
    names = bundle.trees.features

    def reasons(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        by_name, leaves = np.argsort(np.argsort(names)), leaf_shares(held.value)
        for rows in batches:
            phi = shapley_values(np.stack(rows), leaves, len(names)) if len(rows) else np.zeros((0, len(names)))
            order = np.lexsort((np.broadcast_to(by_name, phi.shape), -np.abs(phi)), axis=1)[:, :k]
            yield pd.DataFrame({"which": list(order), "value": list(np.take_along_axis(phi, order, axis=1))})

    found = F.pandas_udf(reasons, T.StructType([T.StructField("which", T.ArrayType(T.IntegerType())), T.StructField("value", T.ArrayType(T.DoubleType()))]))(x)
    shown = [F.array(*map(F.lit, own)) for own in (names, [labels.get(n, n) for n in names])]
    return F.transform(F.arrays_zip(found["which"].alias("which"), found["value"].alias("value")), lambda r: F.struct(
        F.get(shown[0], r["which"]).alias("feature"), F.get(shown[1], r["which"]).alias("label"), r["value"].alias("value")))
