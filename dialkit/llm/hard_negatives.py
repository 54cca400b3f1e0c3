"""Hard negatives for contrastive training, by cover trees.

An anchor's positives are the rows of its label with the highest inner products.  Its hard negatives are the rows
of other labels whose score lies between ``low`` and ``high`` percent of a positive's.

A further component gives all rows one norm, so that an inner product falls as the distance to the anchor grows.
The first levels of a cover tree, built on a sample of at most ``SAMPLE_ROWS`` rows, deal all rows into cells, and each
task builds the lower levels over one cell's rows, or a part of a large cell.  A node knows how far its rows
lie from its centre, which bounds their inner products from both sides.  Only cells and nodes whose bounds reach a
search's window are visited, best ones first, and the rows of their leaves are scored exactly.

Components become ``floor(scale * x)``; scores are exact integers, which must fit 64 bits.  Rows with a null id
or label, a null vector, or a null or non-finite component take no part; shorter vectors count as filled up with
zeros.  Of rows with the same id, the smallest counts.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialkit.llm.tables import Workspace

SAMPLE_ROWS = 8192
MAX_CELLS = 256
CELL_ROWS = 4096
SEARCH_ROWS = 8192
LEAF_ROWS = 64
CHILDREN = 8
NONE = -(2**63) + 1  # below any score
_FOUND = "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint"


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def one_norm(rows: np.ndarray, norm: float) -> np.ndarray:
    """The rows with a further component that gives all the same norm."""
    return np.column_stack([rows, np.sqrt(np.maximum(norm**2 - (rows**2).sum(axis=1), 0))])


def cover(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``most`` centres, each point's nearest one, and how far it is.

    Each next centre is the point farthest from those before: centres lie at least as far apart as they cover.
    """
    centres, nearest = [0], np.zeros(len(points), np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(centres) < most and away.max() > 0:
        new = int(away.argmax())
        to_new = np.sqrt(((points - points[new]) ** 2).sum(axis=1))
        closer = to_new < away
        nearest[closer], away[closer] = len(centres), to_new[closer]
        centres.append(new)
    return np.array(centres), nearest, away


def score_bounds(asked: np.ndarray, centres: np.ndarray, radii: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each asked vector with any row within ``radii`` of a centre."""
    middle = asked @ centres[:, :-1].T
    own = (asked**2).sum(axis=1)[:, None]
    away = np.sqrt(np.maximum(own + norm**2 - 2 * middle, 0))
    reach = np.sqrt(own) * radii
    high = np.minimum(middle + reach, np.where(radii < away, middle + radii * (away - radii / 2), (own + norm**2) / 2))
    low = np.maximum(middle - reach, middle - radii * (away + radii / 2))
    slack = 1e-9 * (np.abs(middle) + reach + norm**2 + own) + 1e-6  # above any rounding
    return low - slack, high + slack


class CoverTree:
    """Node i holds rows ``order[first[i]:last[i]]``; its children are nodes ``child[i]`` to ``child[i] + children[i]``."""

    def __init__(self, rows: np.ndarray, norm: float):
        points, self.norm = one_norm(rows, norm), norm
        self.order = np.arange(len(rows))
        self.first, self.last, self.child, self.children = [0], [len(rows)], [], []
        centres, radii = [points[0]], [np.sqrt(((points - points[0]) ** 2).sum(axis=1)).max()]
        node = 0
        while node < len(self.first):
            a, b = self.first[node], self.last[node]
            self.child.append(len(self.first))
            if b - a > LEAF_ROWS and radii[node] > 0:
                own = self.order[a:b].copy()  # the chosen centres are numbered in this order
                chosen, nearest, away = cover(points[own], CHILDREN)
                self.order[a:b] = own[np.argsort(nearest, kind="stable")]
                ends = a + np.cumsum(np.bincount(nearest, minlength=len(chosen)))
                self.first += [a, *ends[:-1].tolist()]
                self.last += ends.tolist()
                centres += list(points[own[chosen]])
                radii += [away[nearest == i].max() for i in range(len(chosen))]
                self.children.append(len(chosen))
            else:
                self.children.append(0)
            node += 1
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, asked: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, score) -> tuple[np.ndarray, np.ndarray]:
        """For each asked vector its k best scores from low to high, and their rows; ``NONE`` where there are fewer.

        Searches descend together: in each round every search visits its best leaf left, and those at the same leaf are
        scored at once.  ``score(searches, rows)`` gives exact scores, ``NONE`` for rows that may not count.
        """
        leaves = np.flatnonzero(np.array(self.children) == 0)
        least, most = score_bounds(asked, self.centres[leaves], self.radii[leaves], self.norm)
        most[least > high[:, None]] = -np.inf
        visits = np.argsort(-most, axis=1, kind="stable")
        bar = low.copy()
        scores, found = np.full((len(asked), k), NONE), np.full((len(asked), k), -1)
        active = np.arange(len(asked))
        for turn in range(len(leaves)):
            leaf = visits[active, turn]
            reached = most[active, leaf] >= bar[active]
            active, leaf = active[reached], leaf[reached]
            if not len(active):
                break
            order = np.argsort(leaf, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
                node, own = leaves[leaf[at[0]]], active[at]
                rows = self.order[self.first[node]: self.last[node]]
                new = score(own, rows)
                new[(new < bar[own, None]) | (new > high[own, None])] = NONE
                better = (new > NONE).any(axis=1)
                own, new = own[better], new[better]
                new = np.concatenate([scores[own], new], axis=1)
                their = np.concatenate([found[own], np.broadcast_to(rows, (len(own), len(rows)))], axis=1)
                best = np.lexsort([their, -new])[:, :k]
                scores[own], found[own] = np.take_along_axis(new, best, 1), np.take_along_axis(their, best, 1)
                bar[own] = np.maximum(bar[own], scores[own, -1])
        return scores, found


def _searcher(same_label: bool, k: int, norm: float, width: int, exact_floats: bool):
    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame(columns=["anchor_id", "positive_id", "vec_id", "score"], dtype="int64")
        rows = rows.sort_values("vec_id", ignore_index=True)  # so that row order breaks ties
        ids, labels = rows.vec_id.to_numpy(), rows.label.to_numpy()
        points, vectors = matrix(rows.v, width), matrix(asked.asked, width)
        own, own_labels = asked.anchor_id.to_numpy(), asked.asked_label.to_numpy()
        whole, whole_asked = (points, vectors) if exact_floats else (points.astype(np.int64), vectors.astype(np.int64))

        def score(searches: np.ndarray, at: np.ndarray) -> np.ndarray:
            out = (whole_asked[searches] @ whole[at].T).astype(np.int64)
            fits = ((labels[at] == own_labels[searches, None]) == same_label) & (ids[at] != own[searches, None])
            return np.where(fits, out, NONE)

        scores, found = CoverTree(points, norm).search(vectors, asked.low.to_numpy(), asked.high.to_numpy(), k, score)
        search, place = np.nonzero(scores > NONE)
        return pd.DataFrame({"anchor_id": own[search], "positive_id": asked.positive_id.to_numpy()[search],
                             "vec_id": ids[found[search, place]], "score": scores[search, place]})

    return search


class Cells:
    """All rows dealt into cells around the centres of a cover tree's first levels."""

    def __init__(self, rows: DataFrame, work: Workspace):
        self.work = work
        size = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
        count, square, self.width = rows.agg(F.count("vec_id"), F.max(size), F.max(F.size("v"))).first()
        self.norm, self.width = float(np.sqrt(square or 0)), self.width or 0
        self.exact_floats = (square or 0) < 2**53
        # Of the ids' hashes, the smallest make a sample that does not depend on partitions.
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("v").limit(SAMPLE_ROWS).toPandas()
        if len(sample):
            points = one_norm(matrix(sample.v, self.width), self.norm)
            self.centres = points[cover(points, min(MAX_CELLS, 1 + count // CELL_ROWS))[0]]
        else:
            self.centres = np.zeros((1, 1))
        centres, norm, width = self.centres, self.norm, self.width

        def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                points = one_norm(matrix(frame.v, width), norm)
                away = np.stack([np.sqrt(((points - c) ** 2).sum(axis=1)) for c in centres])
                yield frame.assign(cell=away.argmin(axis=0).astype(np.int32), away=away.min(axis=0))

        self.rows = work.keep(rows.mapInPandas(deal, "vec_id bigint, label bigint, v array<double>, asks boolean, cell int, away double"))
        sizes = self.rows.groupBy("cell").agg(F.count("vec_id").alias("n"), F.max("away").alias("away")).collect()
        self.sizes, self.radii = np.zeros(len(centres), np.int64), np.full(len(centres), -1.0)
        for cell, n, away in sizes:
            self.sizes[cell], self.radii[cell] = n, away

    def reached(self, searches: DataFrame) -> DataFrame:
        """The searches with every cell whose bounds reach their window, but for the one in ``done``."""
        centres, radii, norm, width = self.centres, self.radii, self.norm, self.width

        def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                least, most = score_bounds(matrix(frame.asked, width), centres, np.maximum(radii, 0), norm)
                hit = (radii >= 0) & (most >= frame.low.to_numpy()[:, None]) & (least <= frame.high.to_numpy()[:, None])
                search, cell = np.nonzero(hit & (np.arange(len(radii)) != frame.done.to_numpy()[:, None]))
                yield frame.iloc[search].assign(cell=cell.astype(np.int32))

        return searches.mapInPandas(route, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in searches.schema) + ", cell int")

    def search(self, searches: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Up to k rows for each search and part of its cell; a search has a row for every cell it visits."""
        searches = self.work.keep(searches)
        asked = dict(searches.groupBy("cell").count().collect())
        cells = [(c, max(1, -(-int(self.sizes[c]) // CELL_ROWS)), -(-n // SEARCH_ROWS)) for c, n in asked.items()]
        # At most MAX_CELLS rows: how many parts a cell's rows and its searches are split to.
        split = F.broadcast(self.work.spark.createDataFrame(cells, "cell int, parts int, groups int"))
        some = lambda n, *key: F.pmod(F.xxhash64(*key), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        rows = self.rows.join(split, "cell").select(
            "cell", "vec_id", "label", "v", some("parts", "vec_id").alias("part"), every("groups").alias("group"))
        searches = searches.join(split, "cell").select(
            "cell", "anchor_id", "positive_id", "asked", "asked_label", "low", "high",
            some("groups", "anchor_id", "positive_id").alias("group"), every("parts").alias("part"))
        key = ["cell", "part", "group"]
        return rows.groupBy(key).cogroup(searches.groupBy(key)).applyInPandas(
            _searcher(same_label, k, self.norm, self.width, self.exact_floats), _FOUND)


def _first(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column, work: Workspace, positives: int = 5,
                   negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id and embedding.  For every row where ``is_anchor`` holds and each of its best ``positives``
    rows of the same label, the best ``negatives`` rows of other labels whose score is ``low`` to ``high`` percent
    of the positive's.  No score is at least 80 and at most 100 percent of a negative one, so such positives have none.
    """
    numbers = F.col("embedding").cast("array<double>")
    odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), label.cast("bigint").alias("label"),
        F.when(~odd, F.transform(numbers, lambda x: F.floor(x * scale).cast("double"))).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")).dropna()
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("vec_id", "row.*")
    cells = Cells(work.keep(rows), work)
    anchors = cells.rows.where("asks").select(
        F.col("vec_id").alias("anchor_id"), F.lit(-1).cast("bigint").alias("positive_id"), F.col("v").alias("asked"),
        F.col("label").alias("asked_label"), F.lit(NONE + 1).alias("low"), F.lit(2**63 - 1).alias("high"), "cell")
    # The k-th score in an anchor's own cell is the bar for all others.
    near = work.keep(_first(cells.search(anchors, True, positives), positives))
    bars = near.where(F.col("rank") == positives).select("anchor_id", F.col("score").alias("bar"))
    others = anchors.join(bars, "anchor_id", "left").select(
        "anchor_id", "positive_id", "asked", "asked_label", F.coalesce("bar", "low").alias("low"), "high", F.col("cell").alias("done"))
    far = cells.search(cells.reached(others), True, positives)
    best = work.keep(_first(near.drop("rank").union(far), positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # In whole numbers, rounded up or down.
    percent = lambda n, more: F.expr(f"positive_score div 100 * {n} + (positive_score % 100 * {n} + {more}) div 100")
    windows = anchors.select("anchor_id", "asked", "asked_label").join(best, "anchor_id").where("positive_score >= 0")
    windows = windows.select(
        "anchor_id", "positive_id", "asked", "asked_label", percent(low, 99).alias("low"), percent(high, 0).alias("high"), F.lit(-1).alias("done"))
    found = _first(cells.search(cells.reached(windows), False, negatives), negatives)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
