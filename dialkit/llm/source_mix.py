"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is cut into blocks of equal length in words, which is at most ``BLOCK_WORDS`` and no more than
the smallest target.  Sources get blocks by highest quotients (weight over 1, 3, 5, ...), and no source more than
``MAX_REPEATS`` times its size; the last block of a source that reaches this limit may be shorter.  A source's blocks are spread over its shards in proportion
to their sizes.  Within a shard, documents stand in an order given by a seeded hash, and
the shard's quota is taken from its start, in whole rounds and a last part.  So
the same seed always takes the same words.

Sources are ordered by code point, null last.  Null and empty texts have no words and are
not taken.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialkit.llm.tables import Workspace, spare_name
from dialkit.llm.text import blocks, count_words

MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 250_000
WEIGHTS = (1, 2, 3)


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MAX_REPEATS) -> np.ndarray:
    """Shares of the sum of ``sizes`` by weight, at most ``most`` times a size; the excess is reshared."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        rest = sizes.sum() - out[~free].sum()
        share = rest * weights / weights[free].sum()
        above = free & (share > most * sizes)
        if not above.any():
            out[free] = share[free]
            break
        out[above] = most * sizes[above]
        free &= ~above
    return out


def apportion(seats: int, weights: Sequence[float], limits: Sequence[int]) -> np.ndarray:
    """Sainte-Laguë: each seat goes to the highest ``weight / (2 * seats so far + 1)`` below its limit.

    Ties go to the earlier entry.  The common divisor is found by bisection, so the
    cost doesn't depend on the number of seats.
    """
    weights, limits = np.asarray(weights, float), np.asarray(limits, np.int64)
    seats = min(seats, int(limits[weights > 0].sum()))
    given = lambda d: np.minimum(np.floor(weights / d + 0.5), limits).astype(np.int64)
    if seats <= 0:
        return np.zeros(len(weights), np.int64)
    low, high = weights[weights > 0].min() / (2.0 * (limits.max() + 1)), 2 * weights.max() + 1
    for _ in range(200):  # given(high) stays below or at the seats, given(low) at or above
        middle = (low + high) / 2
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    out = given(high)
    while (left := seats - out.sum()) > 0:
        quotients = np.where(out < limits, weights / (2 * out + 1), -1)
        out[np.argsort(-quotients, kind="stable")[:left]] += 1
    return out


def _sizes(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("source"), pa.array(count_words(block.column("text")), pa.int64())],
                ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text").mapInArrow(
        count, "doc_id bigint, source string, size bigint")


def mix_sources(docs: DataFrame, work: Workspace, weights: Sequence[float] = WEIGHTS, seed: int = 17,
                shard_words: int = SHARD_WORDS) -> DataFrame:
    """doc_id, source, size, source_size, target, taken for every row of ``docs``.

    ``weights`` are given to the sources in turn, repeating.  ``taken`` counts the words that
    the mix takes of the document, repeats included.  One row a source passes the driver.
    """
    spark = docs.sparkSession
    sizes = work.keep(_sizes(docs))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source))
    words = [r.n for r in totals]
    own = [weights[i % len(weights)] for i in range(len(words))]
    goal = targets(words, own)
    block = max(1, min([BLOCK_WORDS, *(int(t) for t in goal if t > 0)]))
    limits = [-(-MAX_REPEATS * n // block) for n in words]
    missing = sum(q * block - MAX_REPEATS * n for q, n, t in zip(limits, words, goal) if t >= MAX_REPEATS * n)  # in short blocks
    quotas = apportion((sum(words) + missing) // block, own, limits)
    plan = spark.createDataFrame(
        [(r.source, r.n, float(t), int(q), max(1, -(-r.n // shard_words))) for r, t, q in zip(totals, goal, quotas)],
        "source string, source_size bigint, target double, quota bigint, shards bigint")

    order = F.xxhash64("doc_id", F.lit(seed))
    placed = (sizes.withColumnRenamed("source", "own").join(F.broadcast(plan), F.col("own").eqNullSafe(F.col("source")))
              .drop("own").withColumn("order", order)
              .withColumn("shard", F.pmod(F.xxhash64("order"), F.col("shards"))))
    # Each shard gets the blocks between its source's rounded running shares.
    by_source = Window.partitionBy("source").orderBy("shard")
    shards = placed.groupBy("source", "source_size", "quota", "shard").agg(F.sum("size").alias("n"))
    share = lambda words: F.floor(words / F.greatest("source_size", F.lit(1)) * F.col("quota") + 0.5)
    upto, before = share(F.col("end")), share(F.col("end") - F.col("n"))
    shards = shards.withColumn("end", F.sum("n").over(by_source)).select(
        F.col("source").alias("of"), F.col("shard").alias("in"), F.col("n").alias("shard_size"),
        F.when(F.col("quota") * block >= MAX_REPEATS * F.col("source_size"), MAX_REPEATS * F.col("n"))
        .otherwise(F.least((upto - before) * block, MAX_REPEATS * F.col("n"))).alias("words"))
    ends = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size")
                              .rowsBetween(Window.unboundedPreceding, 0))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - rounds * F.col("shard_size") - (F.col("end") - F.col("size"))
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (placed.withColumn("end", ends)
            .join(shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in")))
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken")))


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, whole; all columns stay.

    A document of which only a part is taken (one a shard at most) is kept whole if that
    part is half of it or more.  Rows of a source that share an id, or have none, are repeated alike.
    """
    times, key, of = (spare_name(docs, name) for name in ("times", "mixed_id", "mixed_source"))
    copies = mixed.groupBy(F.col("doc_id").alias(key), F.col("source").alias(of)).agg(
        F.max(F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + 0.5)).cast("int").alias(times))
    joined = docs.join(copies.where(F.col(times) > 0), docs["doc_id"].eqNullSafe(copies[key])
                       & docs["source"].cast("string").eqNullSafe(copies[of]))
    return joined.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*[docs[c] for c in docs.columns])
