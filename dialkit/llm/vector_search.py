"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards of about ``SHARD_ROWS``, queries into blocks of as many, and
each pair of shard and block is one task's work.  A task builds a ball tree over its
shard.  No vector in a ball has an inner product with a query above ``query . centre +
|query| * radius``, so nodes are visited by that bound until it falls below the query's
current k-th score.  Each query first searches its own shard; the k-th score found there
is the starting bar in all others.

Components become ``floor(scale * x)``, and scores are exact integers, which must fit 64 bits.
Vectors that are null or hold null or non-finite components take no part; shorter ones count
as filled up with zeros.  A query never finds its own row.  Ties go to the smaller id.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialkit.llm.tables import Workspace

SHARD_ROWS = 4096
LEAF_ROWS = 64
FOUND = "query_id bigint, vec_id bigint, score bigint"


class BallTree:
    """Nodes in arrays; node i holds rows ``order[first[i]:last[i]]``, its halves are ``left[i]`` and ``left[i] + 1``."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = np.arange(len(rows))
        self.first, self.last, self.left = [0], [len(rows)], []
        centres, radii = [], []
        node = 0
        while node < len(self.first):
            a, b = self.first[node], self.last[node]
            own = rows[self.order[a:b]]
            centre = own.mean(axis=0)
            away = own - centre
            radii.append(np.sqrt((away**2).sum(axis=1).max()))
            centres.append(centre)
            if b - a > LEAF_ROWS and radii[-1] > 0:
                far = away[np.argmax((away**2).sum(axis=1))]
                half = (b - a) // 2
                self.order[a:b] = self.order[a:b][np.argpartition(away @ far, half)]
                self.left.append(len(self.first))
                self.first += [a, a + half]
                self.last += [a + half, b]
            else:
                self.left.append(-1)
            node += 1
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, bars: np.ndarray):
        """For each query, up to k (score, id) of at least its bar, best first."""
        bounds = queries @ self.centres.T + np.sqrt((queries**2).sum(axis=1))[:, None] * self.radii
        bounds += 1e-9 * np.abs(bounds) + 1e-6  # above any rounding
        for query, self_id, bound, bar in zip(queries, own, bounds, bars):
            best: list[tuple[int, int]] = []
            queue = [(-bound[0], 0)]
            while queue and -queue[0][0] >= bar:
                _, node = heapq.heappop(queue)
                if self.left[node] >= 0:
                    for child in (self.left[node], self.left[node] + 1):
                        heapq.heappush(queue, (-bound[child], child))
                    continue
                at = self.order[self.first[node]: self.last[node]]
                scores = self.rows[at] @ query
                good = scores >= bar
                best += [(-int(s), i) for s, i in zip(scores[good], ids[at[good]].tolist()) if i != self_id]
                if len(best) >= k:
                    best = heapq.nsmallest(k, best)
                    bar = max(bar, -best[-1][0])
            yield sorted(best)[:k]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _searcher(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            width = max(vectors.v.map(len).max(), queries.asked.map(len).max())
            rows, asked = _matrix(vectors.v, width), _matrix(queries.asked, width)
            if np.abs(rows).max(initial=0) * np.abs(asked).max(initial=0) * max(width, 1) >= 2**53:
                # Floats would round such scores.
                rows, asked = (m.astype(object) for m in (_whole(vectors.v, width), _whole(queries.asked, width)))
                scores = asked @ rows.T
                ids = vectors.vec_id.tolist()
                results = [sorted((-s, i) for s, i in zip(line, ids) if i != q and s >= bar)[:k]
                           for line, q, bar in zip(scores, queries.query_id, queries.bar)]
            else:
                results = BallTree(rows).search(asked, queries.query_id.to_numpy(), vectors.vec_id.to_numpy(), k,
                                                queries.bar.to_numpy(float))
            found = [(q, i, -s) for q, best in zip(queries.query_id, results) for s, i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def _whole(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), object)
    for row, v in zip(out, vectors):
        row[: len(v)] = [int(x) for x in v]
    return out


def top_k(vectors: DataFrame, is_query: Column, work: Workspace, k: int = 5, scale: int = 256,
          vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k best other rows for every row where ``is_query`` holds."""
    whole = F.transform(F.col(embedding).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    odd = F.exists(F.col(embedding).cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull()).where(~odd)
    rows = work.keep(usable.select(F.col(vec_id).cast("bigint").alias("vec_id"), whole.alias("v"),
                                   F.coalesce(is_query, F.lit(False)).alias("asks")))
    count, asking = rows.agg(F.count("vec_id"), F.count(F.when(F.col("asks"), 1))).first()
    shards, groups = max(1, -(-count // SHARD_ROWS)), max(1, -(-asking // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A group of queries holds whole shards' queries or parts of one, by a second hash.
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("v").alias("asked"), shard.alias("home"),
                                      F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int").alias("group"))
    spread = rows.select("vec_id", "v", shard.alias("shard"))
    at_home = (spread.groupBy("shard").cogroup(
        asked.select("query_id", "asked", "home", F.lit(float("-inf")).alias("bar")).groupBy("home"))
        .applyInPandas(_searcher(k), FOUND))
    at_home = work.keep(at_home)
    bars = at_home.groupBy("query_id").agg(F.count("score").alias("n"), F.min("score").alias("low")).select(
        F.col("query_id").alias("of"), F.when(F.col("n") >= k, F.col("low").cast("double")).alias("bar"))
    away = (asked.join(bars, asked["query_id"] == bars["of"], "left")
            .select("query_id", "asked", "home", "group", F.coalesce("bar", F.lit(float("-inf"))).alias("bar"))
            .withColumn("away", every(shards)).where("away != home"))
    elsewhere = (spread.withColumn("group", every(groups)).groupBy("shard", "group")
                 .cogroup(away.select("query_id", "asked", "bar", "away", F.col("group").alias("asked_group"))
                          .groupBy("away", "asked_group"))
                 .applyInPandas(_searcher(k), FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (at_home.union(elsewhere).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
