"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are dealt into shards. Each task builds the graph of its shard as flat arrays of
neighbour numbers, walks it for every query, and the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.common import read_table, saved

VISITED_BYTES = 32_000_000


class SmallWorld:
    """A graph over unit vectors; layer ``l`` holds the first ``n / degree ** l`` of them.

    ``links[l][i]`` are the neighbours of vector ``i``, filled up with -1. Vectors must come
    in random order, as that decides which of them reach the upper layers.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 16, effort: int = 96):
        self.x, self.effort = vectors, effort
        sizes = [len(vectors)]
        while sizes[-1] > 2 * degree:
            sizes.append(sizes[-1] // degree)
        self.links = [np.full((n, degree * (1 if level else 2)), -1, np.int32) for level, n in enumerate(sizes)]
        for level in range(len(sizes) - 1, -1, -1):
            self.build(level)

    def build(self, level: int) -> None:
        links, done = self.links[level], 1
        n, width = links.shape
        while done < n:
            size = min(n - done, max(1, done), 1024)
            new = np.arange(done, done + size)
            starts = self.descend(self.x[new], level)
            starts = np.where(starts < done, starts, new[:, None] % done)
            found, near = self.walk(level, self.x[new], starts, self.effort, done)
            among = self.x[new] @ self.x[new].T  # the batch's own vectors are not in the graph yet
            np.fill_diagonal(among, -np.inf)
            k = min(size, width)
            own = np.argpartition(-among, k - 1, axis=1)[:, :k]
            found = np.column_stack([found, np.where(own == np.arange(size)[:, None], -1, own + done)])
            near = np.column_stack([near, np.take_along_axis(among, own, axis=1)])
            links[new] = self.varied(found, near, width)
            self.link_back(links, new)
            done += size

    def varied(self, found: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` neighbours for each row, first those nearer to the vector than to any chosen one.

        This keeps links in all directions, also where many vectors crowd in one place.
        """
        near = np.where(found < 0, -np.inf, near)
        order = np.argsort(-near, axis=1, kind="stable")[:, :3 * width]
        found, near = np.take_along_axis(found, order, axis=1), np.take_along_axis(near, order, axis=1)
        vectors = self.x[found]
        between = vectors @ vectors.transpose(0, 2, 1)
        closest = np.full(found.shape, -np.inf, np.float32)
        chosen = np.zeros(found.shape, bool)
        for c in range(found.shape[1]):
            take = (near[:, c] > closest[:, c]) & (found[:, c] >= 0)
            chosen[take, c] = True
            closest[take] = np.maximum(closest[take], between[take, :, c])
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :width]
        kept = np.take_along_axis(np.where(near > -np.inf, found, -1), order, axis=1)
        out = np.full((len(found), width), -1, np.int32)
        out[:, :kept.shape[1]] = kept
        return out

    def link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Adds the reverse of each new link, choosing anew where a vector has too many."""
        width = links.shape[1]
        source, target = np.repeat(new, width), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("ij,ij->i", self.x[source], self.x[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        owners, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        incoming = np.full((len(owners), width), -1, np.int32)
        fits = place < width
        incoming[np.searchsorted(owners, target[fits]), place[fits]] = source[fits]
        for at in range(0, len(owners), 2048):
            some = owners[at:at + 2048]
            both = np.column_stack([links[some], incoming[at:at + 2048]])
            both.sort(axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            links[some] = self.varied(both, np.einsum("ijk,ik->ij", self.x[both], self.x[some]), width)

    def descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Good starting points for ``queries`` on ``level``, found on the layers above it."""
        starts = np.zeros((len(queries), 1), np.int64)
        for upper in range(len(self.links) - 1, level, -1):
            starts = self.walk(upper, queries, starts, 4, len(self.links[upper]))[0]
            starts = np.where(starts < 0, starts[:, :1], starts)
        return starts

    def walk(self, level: int, queries: np.ndarray, starts: np.ndarray, effort: int, limit: int,
             step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``effort`` best vectors below ``limit`` met on the way, with their similarities.

        All queries walk at once; each opens its ``step`` best unopened vectors at a time and
        stops when the best ``effort`` are all open.
        """
        block = max(1, VISITED_BYTES // limit)
        if len(queries) > block:
            parts = [self.walk(level, queries[i:i + block], starts[i:i + block], effort, limit, step)
                     for i in range(0, len(queries), block)]
            return tuple(np.concatenate(x) for x in zip(*parts, strict=True))
        links, n = self.links[level], len(queries)
        best = np.full((n, effort), -1, np.int64)
        near = np.full((n, effort), -np.inf, np.float32)
        opened = np.ones((n, effort), bool)
        seen = np.zeros((n, limit), bool)
        live, candidates = np.arange(n), starts
        while len(live):
            rows = live[:, None]
            candidates = np.sort(candidates, axis=1)
            fresh = (candidates >= 0) & (candidates < limit) & ~seen[rows, candidates % limit]
            fresh[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            i, j = np.nonzero(fresh)
            seen[live[i], candidates[i, j]] = True
            score = np.full(candidates.shape, -np.inf, np.float32)
            score[i, j] = np.einsum("ij,ij->i", self.x[candidates[i, j]], queries[live[i]])
            ids = np.column_stack([best[live], np.where(fresh, candidates, -1)])
            scores = np.column_stack([near[live], score])
            open_ = np.column_stack([opened[live], ~fresh])
            order = np.argsort(-scores, axis=1)[:, :effort]
            best[live], near[live], opened[live] = (np.take_along_axis(x, order, axis=1) for x in (ids, scores, open_))
            live = live[~opened[live].all(axis=1)]
            at = np.argsort(opened[live], axis=1, kind="stable")[:, :min(step, effort)]
            todo = np.where(np.take_along_axis(opened[live], at, axis=1), -1, np.take_along_axis(best[live], at, axis=1))
            opened[live[:, None], at] = True
            candidates = np.where(todo[:, :, None] >= 0, links[todo], -1).reshape(len(live), links.shape[1] * at.shape[1])
        return best, near

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Numbers of the best vectors met on the way from each query, at least ``k`` of them, filled up with -1."""
        starts = self.descend(queries, 0)
        return self.walk(0, queries, starts, max(2 * self.effort, k), len(self.x))[0]


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null or zero, and every component a finite number."""
    finite = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def even(vectors: np.ndarray) -> np.ndarray:
    """The vectors, each multiplied by a power of two that brings it near length 1; this changes no digit of a cosine."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def best_members(ids: np.ndarray, queries: np.ndarray, found: np.ndarray, points: np.ndarray, members: list[list[int]], k: int) -> pd.DataFrame:
    """The ``k`` nearest of the vectors that the ``found`` points stand for, by exact cosine and then number, for each query."""
    score = np.einsum("ijk,ik->ij", points[found], queries)
    score /= np.sqrt(np.einsum("ij,ij->i", points, points))[found] * np.sqrt(np.einsum("ij,ij->i", queries, queries))[:, None]
    row, col = np.nonzero(found >= 0)
    own = [members[p] for p in found[row, col].tolist()]
    sizes = np.fromiter(map(len, own), np.int64, len(own))
    out = pd.DataFrame({"query_id": np.repeat(ids[row], sizes), "vec_id": [m for some in own for m in some], "score": np.repeat(score[row, col], sizes)})
    out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out[out.groupby("query_id").cumcount() < k]


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries`` by cosine, but never the query itself.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score`` (the cosine in double precision); equal scores go by smaller ``vec_id``.
    Unusable vectors take no part, and vectors of different lengths never meet. Equal
    vectors are one point of the graph that stands for its ``k + 1`` smallest numbers, so any
    number of copies costs one. Each shard holds about ``shard_rows`` points; queries go to all.
    """
    embedding = F.col("embedding").cast("array<double>").alias("embedding")
    rows = vectors.select("vec_id", embedding).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).distinct()
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    points = saved(spark, rows.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
                   .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("members")), "points")
    shards = max(1, -(-points.count() // shard_rows))
    deal = F.xxhash64(F.lit("shard"), "embedding")
    size = F.size("embedding").alias("size")
    asked = queries.select("vec_id", embedding).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).distinct()
    stream = (points.select(size, F.pmod(deal, F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"), deal.alias("place"), "members", "embedding")
              .unionByName(asked.select(size, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("kind"),
                                        F.col("vec_id").alias("place"), F.array("vec_id").alias("members"), "embedding")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come by shard, first its points, then its queries."""
        key, members, held, graph = None, [], [], None
        for batch in batches:
            for (size_, shard, kind), part in batch.groupby(["size", "shard", "kind"], sort=True):
                if key != (size_, shard):
                    key, members, held, graph = (size_, shard), [], [], None
                block = np.stack(part["embedding"])
                if kind == 0:
                    members += part["members"].tolist()
                    held.append(block)
                    continue
                if not held:
                    continue
                if graph is None:
                    exact = even(np.concatenate(held))
                    graph = SmallWorld(unit(exact))
                ids, queries_ = np.array([m[0] for m in part["members"]]), even(block)
                found = graph.search(unit(block), k + 1)
                for at in range(0, len(ids), 128):
                    some = slice(at, at + 128)
                    yield best_members(ids[some], queries_[some], found[some], exact, members, k)

    found = (stream.repartition("size", "shard").sortWithinPartitions("size", "shard", "kind", "place")
             .mapInPandas(run, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    rows = read_table(spark, folder, "embeddings")
    return nearest(spark, rows, rows.where("vec_id % 50 = 0"))
