"""Area geometry and spatial statistics as DataFrame operations.

Polygons are parsed from GeoJSON text with ``from_json``; contiguity comes from an
equi-join of areas on exact vertex coordinates; Moran's I and its permutation test are
joins and aggregations over the neighbour graph, with permutations generated as rows
(one block of areas per permutation) so that they spread over the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_POINT = T.ArrayType(T.DoubleType())
_RING = T.ArrayType(_POINT)
_POLYGON = T.ArrayType(_RING)
_MULTI = T.ArrayType(_POLYGON)


def multipolygon_coords(geometry: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text → polygons → rings → [lon, lat]."""
    kind = F.get_json_object(geometry, "$.type")
    poly = F.from_json(geometry, T.StructType([T.StructField("coordinates", _POLYGON)]))
    multi = F.from_json(geometry, T.StructType([T.StructField("coordinates", _MULTI)]))
    return (F.when(kind == "Polygon", F.array(poly["coordinates"]))
            .when(kind == "MultiPolygon", multi["coordinates"]))


def vertex_count(coords: Column) -> Column:
    return F.aggregate(F.transform(coords, lambda p: F.aggregate(
        F.transform(p, lambda r: F.size(r)), F.lit(0), lambda a, b: a + b)),
        F.lit(0), lambda a, b: a + b)


def queen_graph(areas: DataFrame, key: str = "feature_id",
                coords: str = "coords") -> DataFrame:
    """(src, dst, w): areas sharing at least one exact vertex; w = 1/degree(src)."""
    vertices = areas.select(
        F.col(key).alias("_id"),
        F.explode(F.flatten(F.flatten(F.col(coords)))).alias("_v")).distinct()
    a = vertices.select(F.col("_id").alias("src"), "_v")
    b = vertices.select(F.col("_id").alias("dst"), "_v")
    pairs = a.join(b, "_v").filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    degree = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    return pairs.join(degree, "src").select("src", "dst", (1.0 / F.col("_deg")).alias("w"))


def moran_terms(values: DataFrame, graph: DataFrame, key: str = "feature_id",
                value: str = "risk") -> DataFrame:
    """One row: n, s0 = Σw, cross = Σ wᵢⱼ zᵢ zⱼ, ss = Σ zᵢ² and moran_i."""
    mean = values.agg(F.avg(value).alias("_mean"), F.count(F.lit(1)).alias("n")).withColumn(
        "_k", F.lit(1))
    z = (values.withColumn("_k", F.lit(1)).join(F.broadcast(mean), "_k")
         .select(F.col(key).alias("_id"), (F.col(value) - F.col("_mean")).alias("z")))
    ss = z.agg(F.sum(F.col("z") ** 2).alias("ss")).withColumn("_k", F.lit(1))
    cross = (graph.join(z.select(F.col("_id").alias("src"), F.col("z").alias("zi")), "src")
             .join(z.select(F.col("_id").alias("dst"), F.col("z").alias("zj")), "dst")
             .agg(F.sum(F.col("w")).alias("s0"),
                  F.sum(F.col("w") * F.col("zi") * F.col("zj")).alias("cross"))
             .withColumn("_k", F.lit(1)))
    out = mean.join(ss, "_k").join(cross, "_k")
    return out.select("n", F.coalesce("s0", F.lit(0.0)).alias("s0"), "cross", "ss",
                      (F.col("n") / F.col("s0") * F.col("cross") / F.col("ss"))
                      .alias("moran_i"))


def moran_permutation(values: DataFrame, graph: DataFrame, permutations: int = 999,
                      seed: int = 12345, key: str = "feature_id",
                      value: str = "risk") -> DataFrame:
    """Observed I against I under random reassignments of values to areas.

    Each permutation p orders the areas by a seeded hash of (p, area) and hands them the
    values in area order; I for every permutation comes from one join of the graph with
    the permuted values keyed by (p, area).
    """
    observed = moran_terms(values, graph, key, value)
    mean = values.agg(F.avg(value).alias("_mean")).withColumn("_k", F.lit(1))
    z = (values.withColumn("_k", F.lit(1)).join(F.broadcast(mean), "_k")
         .select(F.col(key).alias("_id"), (F.col(value) - F.col("_mean")).alias("z")))
    slot = z.withColumn("_slot", F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy("_id")))
    perms = slot.select("_id", "_slot", "z",
                        F.explode(F.sequence(F.lit(1), F.lit(permutations))).alias("p"))
    shuffled = perms.withColumn("_pos", F.row_number().over(
        Window.partitionBy("p").orderBy(F.xxhash64("p", "_id", F.lit(seed)), "_id")))
    assigned = (shuffled.select("p", "_id", "_pos")
                .join(perms.select("p", F.col("_slot").alias("_pos"), F.col("z").alias("zp")),
                      ["p", "_pos"])
                .select("p", "_id", "zp"))
    cross = (graph.join(assigned.select("p", F.col("_id").alias("src"),
                                        F.col("zp").alias("zi")), "src")
             .join(assigned.select("p", F.col("_id").alias("dst"), F.col("zp").alias("zj")),
                   ["p", "dst"])
             .groupBy("p").agg(F.sum(F.col("w") * F.col("zi") * F.col("zj")).alias("_c")))
    obs = observed.withColumn("_k", F.lit(1))
    counted = (cross.withColumn("_k", F.lit(1)).join(F.broadcast(obs), "_k")
               .withColumn("_i", F.col("n") / F.col("s0") * F.col("_c") / F.col("ss"))
               .groupBy("_k").agg(F.count_if(F.col("_i") >= F.col("moran_i")).alias("_larger")))
    larger = F.when(F.col("_larger") > (permutations // 2), permutations - F.col("_larger")
                    ).otherwise(F.col("_larger"))
    out = obs.join(counted, "_k", "left").withColumn(
        "_larger", F.coalesce(F.col("_larger"), F.lit(0)))
    p = (larger + 1) / float(permutations + 1)
    return out.select("moran_i", (-1.0 / (F.col("n") - 1)).alias("expected"),
                      p.alias("p_value")).withColumn(
        "clustered", (F.col("moran_i") > 0) & (F.col("p_value") < 0.05))


def _jenks(pdf: pd.DataFrame, classes: int) -> pd.DataFrame:
    """Optimal contiguous partition of sorted values (Fisher's exact dynamic program)."""
    pdf = pdf.sort_values(["risk", "commune"]).reset_index(drop=True)
    x = pdf["risk"].to_numpy(dtype=float)
    n = len(x)
    k = min(classes, len(np.unique(x)))
    s1 = np.concatenate([[0.0], np.cumsum(x)])
    s2 = np.concatenate([[0.0], np.cumsum(x * x)])

    def ssd(i, j):  # values i..j-1
        m = j - i
        return s2[j] - s2[i] - (s1[j] - s1[i]) ** 2 / m

    cost = np.full((k + 1, n + 1), np.inf)
    back = np.zeros((k + 1, n + 1), dtype=int)
    cost[0, 0] = 0.0
    for c in range(1, k + 1):
        for j in range(c, n + 1):
            best, arg = np.inf, c - 1
            for i in range(c - 1, j):
                v = cost[c - 1, i] + ssd(i, j)
                if v < best - 1e-15:
                    best, arg = v, i
            cost[c, j], back[c, j] = best, arg
    labels = np.zeros(n, dtype=int)
    j = n
    for c in range(k, 0, -1):
        i = back[c, j]
        labels[i:j] = c
        j = i
    pdf["class"] = labels.astype("int32")
    pdf["upper"] = pdf.groupby("class")["risk"].transform("max")
    return pdf[["commune", "risk", "class", "upper"]]


def natural_breaks(areas: DataFrame, classes: int = 4) -> DataFrame:
    """Classes 1..k of (commune, risk) rows by minimal within-class squared deviation.

    Area tables are bounded by the survey's area codes (a few hundred rows), so the
    exact O(k·n²) program runs on the whole table in one pandas call.
    """
    schema = "commune int, risk double, class int, upper double"
    return (areas.select("commune", "risk").withColumn("_k", F.lit(1)).groupBy("_k")
            .applyInPandas(lambda pdf: _jenks(pdf, classes), schema))
