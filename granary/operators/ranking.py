"""Distributed prefix sums, midranks and exact quantiles.

Ranking household rows in one unpartitioned window would pull every row into a single
task. Instead, rows are first collapsed to one row per distinct value with its counts
(map-side combined), split into ordered buckets at approximate quantile split points,
summed cumulatively inside each bucket (one window partition per group and bucket), and
shifted by the totals of earlier buckets, taken from a small table with one row per
group and bucket. The result is exact whatever the split points are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
#: Rows from which the ends of the stretch around a median are guessed.
MEDIAN_SAMPLE = 100_000


def value_counts(df: DataFrame, by: Sequence[str], value: str,
                 sums: dict[str, F.Column] | None = None) -> DataFrame:
    """One row per (by, value) with ``cnt`` and optional extra sums."""
    aggs = [F.count(F.lit(1)).alias("cnt")]
    for name, expr in (sums or {}).items():
        aggs.append(F.sum(expr).alias(name))
    return df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(*aggs)


def prefix_sums(counts: DataFrame, by: Sequence[str], value: str,
                measures: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``<m>_below`` (sum over strictly smaller values) and ``<m>_total`` per group.

    ``counts`` must hold one row per (by, value).
    """
    by = list(by)
    probs = [i / buckets for i in range(1, buckets)]
    splits = counts.groupBy(*by).agg(
        F.percentile_approx(F.col(value), probs, 1000).alias("_splits"))
    bucketed = (
        counts.join(F.broadcast(splits), on=by, how="inner")
        .withColumn("_bucket", F.size(F.filter("_splits", lambda s: s < F.col(value))))
        .drop("_splits")
    )
    within = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    for m in measures:
        bucketed = bucketed.withColumn(f"_{m}_in", F.coalesce(F.sum(m).over(within),
                                                              F.lit(0)))
    totals = bucketed.groupBy(*by, "_bucket").agg(
        *[F.sum(m).alias(f"_{m}_bt") for m in measures])
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_{m}_bt").over(earlier), F.lit(0)).alias(f"_{m}_off")
          for m in measures],
        *[F.sum(f"_{m}_bt").over(whole).alias(f"{m}_total") for m in measures],
    )
    out = bucketed.join(F.broadcast(offsets), on=by + ["_bucket"], how="inner")
    return out.select(
        *[c for c in counts.columns],
        *[(F.col(f"_{m}_off") + F.col(f"_{m}_in")).alias(f"{m}_below") for m in measures],
        *[F.col(f"{m}_total") for m in measures],
    )


def midranks(counts: DataFrame, by: Sequence[str], value: str,
             buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct values with ``cnt``, ``rank`` (1-based midrank of ties) and ``n``."""
    pre = prefix_sums(counts, by, value, ["cnt"], buckets)
    return (pre.withColumn("rank", F.col("cnt_below") + (F.col("cnt") + 1) / 2.0)
            .withColumnRenamed("cnt_total", "n"))


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    probs: Sequence[float], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (type 7).

    Returns one row per group with columns ``q0``, ``q1``... for ``probs`` in order,
    plus ``n``. Distributed: no group's values are ever gathered in one place.
    """
    by = list(by)
    counts = value_counts(df, by, value)
    pre = prefix_sums(counts, by, value, ["cnt"], buckets)
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    idx_arr = F.array(*[F.lit(i) for i in range(len(probs))])
    h = lambda p: (F.col("cnt_total") - 1) * p
    pos = F.arrays_zip(idx_arr.alias("i"),
                       F.transform(prob_arr, lambda p: F.floor(h(p))).alias("lo"),
                       F.transform(prob_arr, lambda p: F.ceil(h(p))).alias("hi"),
                       F.transform(prob_arr, lambda p: h(p) - F.floor(h(p))).alias("frac"))
    lo_in = lambda e: (e["lo"] >= F.col("cnt_below")) & (
        e["lo"] < F.col("cnt_below") + F.col("cnt"))
    hi_in = lambda e: (e["hi"] >= F.col("cnt_below")) & (
        e["hi"] < F.col("cnt_below") + F.col("cnt"))
    hits = (
        pre.withColumn("_pos", F.filter(pos, lambda e: lo_in(e) | hi_in(e)))
        .filter(F.size("_pos") > 0)
        .select(*by, value, "cnt_total", F.explode("_pos").alias("_p"),
                "cnt_below", "cnt")
        .withColumn("_lo", F.when(lo_in(F.col("_p")), F.col(value)))
        .withColumn("_hi", F.when(hi_in(F.col("_p")), F.col(value)))
        .groupBy(*by, F.col("_p.i").alias("_i"))
        .agg(F.max("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
             F.first(F.col("_p.frac")).alias("_frac"), F.first("cnt_total").alias("n"))
        .withColumn("_q", F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
    )
    return hits.groupBy(*by).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}")
          for i in range(len(probs))])


def around_median(values: np.ndarray) -> tuple[float, float]:
    """Two of the ``values``, drawn from a larger table, that all but surely enclose its median."""
    far = 3 * math.sqrt(len(values)) + 1  # six standard deviations of the median's place
    lo, hi = math.floor(len(values) / 2 - far), math.ceil(len(values) / 2 + far)
    values = np.sort(values)
    return (float(values[lo]) if lo >= 0 else -math.inf, float(values[hi]) if hi < len(values) else math.inf)


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Exact medians of numeric columns, interpolated, without those that hold no value.

    Two values drawn from some of the rows enclose each median. Counts over all rows tell whether
    they do; an end that does not is given up. Only the values between the ends are then counted
    one by one, so no long table of all values is needed. ``df`` is read several times.
    """
    share = MEDIAN_SAMPLE / max(df.count(), 1)
    drawn = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    drawn = (drawn.sample(share, seed=1) if share < 1 else drawn).toPandas()
    ends = {c: around_median(drawn[c].dropna().to_numpy()) for c in columns}
    n = df.agg(*[F.struct(F.count(c), F.count_if(F.col(c) < lo), F.count_if(F.col(c) <= hi)).alias(c) for c, (lo, hi) in ends.items()]).first()
    found, between = {}, {}
    for c, (lo, hi) in ends.items():
        held, under, up_to = n[c]
        if held and lo == hi and under <= (held - 1) // 2 and held // 2 < up_to:
            found[c] = lo
        elif held:
            between[c] = (lo if under <= (held - 1) // 2 else -math.inf, hi if held // 2 < up_to else math.inf)
    if not between:
        return found
    n = {c: (n[c][0], n[c][1] if lo > -math.inf else 0) for c, (lo, _) in between.items()}
    near = F.array(*[F.struct(F.lit(c).alias("variable"), F.when(F.col(c).between(lo, hi), F.col(c).cast("double")).alias("value"))
                     for c, (lo, hi) in between.items()])
    values = df.select(F.explode(F.filter(near, lambda v: v["value"].isNotNull())).alias("v")).select("v.*")
    below = prefix_sums(value_counts(values, ["variable"], "value"), ["variable"], "value", ["cnt"])
    first = F.create_map(*[F.lit(v) for c in between for v in (c, (n[c][0] - 1) // 2 - n[c][1])])[F.col("variable")]
    last = F.create_map(*[F.lit(v) for c in between for v in (c, n[c][0] // 2 - n[c][1])])[F.col("variable")]
    holds = lambda at: (F.col("cnt_below") <= at) & (at < F.col("cnt_below") + F.col("cnt"))
    for r in below.groupBy("variable").agg(F.max(F.when(holds(first), F.col("value"))).alias("lo"),
                                           F.max(F.when(holds(last), F.col("value"))).alias("hi")).collect():
        found[r["variable"]] = r["lo"] + 0.5 * (r["hi"] - r["lo"])
    return found


def order_positions(df: DataFrame, by: Sequence[str], value: str,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per input row: (by..., i, value) with i the 1-based position of the row
    in ascending order of ``value`` within its group (equal values take consecutive
    positions). Built from counts per distinct value, so no group is sorted in one task.
    """
    by = list(by)
    pre = prefix_sums(value_counts(df, by, value), by, value, ["cnt"], buckets)
    first = (F.col("cnt_below") + 1).cast("long")
    last = (F.col("cnt_below") + F.col("cnt")).cast("long")
    return pre.select(*by, F.explode(F.sequence(first, last)).alias("i"), value)


def kth_row(df: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """The row at 0-based position ``k`` in the ascending order of ``order`` (earlier
    columns first), found by narrowing one column at a time.

    Each step counts the remaining candidates per distinct value of one column, takes
    the value whose run of positions holds k and keeps only its rows, so every step is
    one distributed aggregation and a one-row lookup; no group is sorted whole.
    """
    candidates = df
    offset = k
    for c in order:
        counts = candidates.groupBy(c).agg(F.count(F.lit(1)).alias("cnt")).withColumn(
            "_all", F.lit(1))
        pre = prefix_sums(counts, ["_all"], c, ["cnt"])
        hit = pre.filter((F.col("cnt_below") <= offset)
                         & (F.col("cnt_below") + F.col("cnt") > offset)).select(
            c, "cnt_below").first()
        if hit is None:
            return df.limit(0)
        offset -= int(hit["cnt_below"])
        candidates = candidates.filter(F.col(c) == F.lit(hit[c]))
    return candidates.limit(1)
