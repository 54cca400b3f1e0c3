"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its distinct words, hashed.  The machine adds a weight for each
term and, through a short vector per term, one for each pair of terms, so that an
insult next to a mention of a group can count more than the two alone.

It is fitted on at most ``sample_rows`` labelled documents, taken in an order given by
a hash of their ids, and on the terms that at least ``MIN_DOCUMENTS`` of them hold; the
sample bounds what reaches the driver.  All documents are scored over their whole texts.
A text without known terms, an empty or a null one gets the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialkit.llm.text import blocks, hash_spans, lower, text_bytes, word_edges

SAMPLE_ROWS = 4000
MIN_DOCUMENTS = 8
FACTORS = 4
STEM_BYTES = 4


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and of longer words' first ``STEM_BYTES`` bytes, and whose they are.

    Punctuation is left out.  Stems catch inflections and compounds that were not seen before.
    """
    data, offsets = text_bytes(column, punctuation=False)
    starts, ends, words = word_edges(data, offsets)
    long = ends - starts > STEM_BYTES
    stems = hash_spans(lower(data), starts[long], starts[long] + STEM_BYTES, words.bounds).hashes ^ np.uint64(1)
    docs = np.repeat(np.arange(len(column)), np.diff(words.bounds))
    return np.concatenate([words.hashes, stems]), np.concatenate([docs, docs[long]])


class FactorizationMachine(NamedTuple):
    """Logistic factorization machine; ``terms`` are sorted hashes, rows of ``weights`` and ``vectors``."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, docs: np.ndarray, terms: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores before the sigmoid; entry i says that document ``docs[i]`` holds term number ``terms[i]``."""
        out = self.bias + np.bincount(docs, self.weights[terms], n_docs)
        for column in self.vectors.T:
            v = column[terms]
            out += (np.bincount(docs, v, n_docs) ** 2 - np.bincount(docs, v * v, n_docs)) / 2
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of toxicity of each text."""
        hashes, docs = terms_of(column)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        distinct = np.unique(docs[known] * len(self.terms) + at[known])
        docs, terms = np.divmod(distinct, len(self.terms))
        return 1 / (1 + np.exp(-np.clip(self.logits(docs, terms, len(column)), -500, 500)))


def fit(docs: np.ndarray, hashes: np.ndarray, toxic: np.ndarray, steps: int = 50, rate: float = 0.1,
        decay: float = 2e-4, seed: int = 0) -> FactorizationMachine:
    """Fit on pairs (document number, distinct term hash) and a 0/1 label per document, by Adam on all rows."""
    terms, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    common = counts >= MIN_DOCUMENTS
    docs, at = docs[common[at]], (np.cumsum(common) - 1)[at[common[at]]]
    terms = terms[common] if common.any() else np.zeros(1, np.uint64)
    n, m, rng = len(toxic), len(terms), np.random.default_rng(seed)
    rest = (toxic.sum() + 0.5) / (n + 1)
    params = [np.array([np.log(rest / (1 - rest))]), np.zeros(m), *rng.normal(0, 0.01, (FACTORS, m))]
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    for step in range(1, steps + 1):
        sums = [np.bincount(docs, v[at], n) for v in params[2:]]
        logits = params[0][0] + np.bincount(docs, params[1][at], n)
        for v, s in zip(params[2:], sums):
            logits += (s * s - np.bincount(docs, v[at] ** 2, n)) / 2
        error = (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - toxic) / max(n, 1)
        spread = error[docs]
        per_term = np.bincount(at, spread, m)
        slopes = [error.sum(keepdims=True), per_term + decay * params[1]]
        slopes += [np.bincount(at, spread * s[docs], m) - v * per_term + decay * v for v, s in zip(params[2:], sums)]
        for p, g, a, b in zip(params, slopes, first, second):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            p -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(float(params[0][0]), terms, params[1], np.array(params[2:]).T)


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        hashes, docs = terms_of(block.column("text"))
        order = np.argsort(docs, kind="stable")
        terms = [np.unique(x).tobytes() for x in np.split(hashes[order], np.cumsum(np.bincount(docs, minlength=block.num_rows))[:-1])]
        yield pa.RecordBatch.from_arrays([block.column("toxic"), pa.array(terms, pa.binary())], ["toxic", "terms"])


def train(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on labelled documents for which ``usable``, a condition on doc_id, holds.

    Labels other than 0 and 1 are left out.  Without any usable row every score is 0.5.
    """
    sample = (labels.where(usable & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
            .mapInArrow(_distinct_terms, "toxic int, terms binary").toArrow())
    terms = [np.frombuffer(t, np.uint64) for t in rows.column("terms").to_pylist()]
    owners = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    return fit(owners, np.concatenate([np.zeros(0, np.uint64), *terms]), rows.column("toxic").to_numpy().astype(float))


def drop_toxic(docs: DataFrame, machine: FactorizationMachine, toxic_from: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``toxic_from``."""
    model = docs.sparkSession.sparkContext.broadcast(tuple(machine))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorizationMachine(*model.value)
        for block in blocks(batches):
            yield block.filter(pa.array(machine.score(block.column("text")) < toxic_from))

    return docs.mapInArrow(apply, docs.schema)


def score(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """doc_id and score of every row of ``docs``."""
    model = docs.sparkSession.sparkContext.broadcast(tuple(machine))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorizationMachine(*model.value)
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(machine.score(block.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(apply, "doc_id bigint, score double")
