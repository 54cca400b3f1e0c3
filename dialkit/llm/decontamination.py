"""Benchmark passages in documents, found with spaced seeds.

A spaced seed is a mask over consecutive words of which some positions are ignored.
Two passages that differ in single words still agree under a mask whose ignored
positions fall on the differences.  The masks' hashes of all benchmark positions are
looked up at every position of every document.  Each item is also cut into one part more than
words of it may differ, so that one part is always found as it stands.  Around a hit, the two texts are
compared word by word on the same diagonal, so substituted words are tolerated.

Words are compared in lower case without ASCII punctuation.  A passage counts when at
least ``MATCH_SHARE`` of an item's words agree at their places, or ``RUN_WORDS`` in a
stretch of that share.  Items of fewer than ``SHORTEST`` words must agree in every word.
Null and empty texts match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialkit.llm.text import blocks, word_hashes

MASKS = ("11101101", "11011011", "1010110011", "1100101011")
SHORTEST = 8
RUN_WORDS = 13
MATCH_SHARE = 0.8
#: Benchmark items held by a task at once; a longer benchmark takes several passes over the documents.
ITEMS_PER_PASS = 50_000


def least_equal(size: int) -> int:
    """How many words of an item must agree at their places."""
    return size if size < SHORTEST else int(np.ceil(MATCH_SHARE * size))


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the mask's positions at every place where the whole mask fits."""
    n = max(len(words) - len(mask) + 1, 0)
    out = np.full(n, len(mask), np.uint64)
    for i in (i for i, bit in enumerate(mask) if bit == "1"):
        out = (out + words[i: i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


class SeedTable:
    """Seeds of a set of benchmark items and the items' words."""

    def __init__(self, item_ids: list[int], texts: pa.Array):
        words = word_hashes(texts, punctuation=False)
        self.items = [(i, words.hashes[a:b]) for i, a, b in zip(item_ids, words.bounds[:-1], words.bounds[1:])
                      if b > a]
        self.masks = set(MASKS)
        seeds, places = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
        for number, (_, item) in enumerate(self.items):
            for mask in MASKS:
                found = _seeds(item, mask)
                seeds.append(found)
                places.append(np.column_stack([np.full(len(found), number), np.arange(len(found))]))
            parts = len(item) - least_equal(len(item)) + 1
            cuts = [i * len(item) // parts for i in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                self.masks.add("1" * (b - a))
                seeds.append(_seeds(item[a:b], "1" * (b - a)))
                places.append(np.array([[number, a]]))
        seeds, places = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.places = seeds[order], places[order]
        self.maybe = np.zeros(1 << 22, bool)  # most places of a text are ruled out by 22 bits
        self.maybe[(self.seeds >> np.uint64(42)).astype(np.int64)] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item numbers and diagonals (document place less item place) with a common seed, both distinct."""
        out = [np.zeros((0, 2), np.int64)]
        for mask in self.masks:
            seeds = _seeds(words, mask)
            at = np.flatnonzero(self.maybe[(seeds >> np.uint64(42)).astype(np.int64)])
            low, high = (np.searchsorted(self.seeds, seeds[at], side) for side in ("left", "right"))
            counts = high - low
            rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            place = self.places[rows]
            out.append(np.column_stack([place[:, 0], np.repeat(at, counts) - place[:, 1]]))
        found = np.unique(np.concatenate(out), axis=0)
        return found[:, 0], found[:, 1]


def overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The longest qualifying stretch of ``doc`` laid over ``item``: start, end, equal words."""
    start, end = max(shift, 0), min(shift + len(item), len(doc))
    equal = doc[start:end] == item[start - shift: end - shift]
    if equal.sum() >= least_equal(len(item)):
        at = np.flatnonzero(equal)
        return start + int(at[0]), start + int(at[-1]) + 1, int(equal.sum())
    # Score each equal word so that stretches above the share rise; take the best stretch.
    rise = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - MATCH_SHARE, -MATCH_SHARE))])
    gain = rise - np.minimum.accumulate(rise)
    last = int(np.argmax(gain))
    first = int(np.argmin(rise[: last + 1]))
    count = int(equal[first:last].sum())
    return (start + first, start + last, count) if count >= RUN_WORDS else None


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start_word, end_word, equal_words: the best overlap per document and item.

    Only documents with a passage appear.  Rows that share an id are searched together.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null and text is not null").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = None
    for number in range(passes):
        chosen = items.where(part == number).toArrow()
        one = _search(docs, chosen.column("item_id").to_pylist(), chosen.column("text").to_pylist())
        found = one if found is None else found.union(one)
    best = F.max(F.struct("equal_words", -F.col("start_word"), -F.col("end_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("start_word"), (-F.col("best.col3")).alias("end_word"),
        "best.equal_words")


def _search(docs: DataFrame, item_ids: list[int], texts: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((item_ids, texts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = SeedTable(shared.value[0], pa.array(shared.value[1], pa.string()))
        for block in blocks(batches):
            words = word_hashes(block.column("text"), punctuation=False)
            rows = []
            # One look at the whole block; hits that cross documents fail the comparison below.
            numbers, shifts = table.hits(words.hashes)
            for number, shift in zip(numbers.tolist(), shifts.tolist()):
                item_id, item = table.items[number]
                first = int(np.searchsorted(words.bounds, max(shift, 0), "right")) - 1
                last = int(np.searchsorted(words.bounds, shift + len(item), "left"))
                for i in range(first, min(last, block.num_rows)):
                    a, b = words.bounds[i], words.bounds[i + 1]
                    if found := overlap(words.hashes[a:b], item, shift - int(a)):
                        rows.append((i, item_id, *found))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(columns[0], pa.int64())),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "item_id", "start_word", "end_word", "equal_words"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        search, "doc_id bigint, item_id bigint, start_word bigint, end_word bigint, equal_words bigint")
