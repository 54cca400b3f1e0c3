"""Log-probabilities of texts under an n-gram model read as an automaton with failure arcs.

Every sequence of one, two or three words of the training documents counts, however rare it is and
however large the corpus.  A state is a sequence of up to two words.  Its arcs have the counts of the words
after it, and ``PRIOR`` further counts go to its failure arc, which leads to the state without its first
word.  Single words get a discounted share of the training tokens; the discounts go to unseen
words, as one class.  All probabilities after a state sum to one.

A text is read from left to right, carrying the state.  Where a state has no arc for the next word, the failure arc
is followed; the arcs' log-probabilities add up to the text's.

The automaton is never held as a whole.  Texts are read in blocks.  Each block lists its own sequences
once, sorted, in shards by their hash; a shard adds up the counts of all blocks and answers
each with the counts of what it listed.  So a task holds only the part that its own texts reach, and
a frequent sequence has no more entries than there are blocks.

Tokens are the words of a text and one end token.  Null texts count as empty: they
have the end token alone.  Without training documents, all words are unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialkit.llm.tables import Workspace
from dialkit.llm.text import Words, blocks, mix, text_bytes, word_hashes

PRIOR = 2.0
BASE_COUNT = 0.1
READ_BYTES = 8 << 20
END = np.uint64(0x656E64)  # the end token; words never hash to it but by chance


def tokens(column: pa.Array) -> Words:
    """Hashes of the words of each text, followed by the end token."""
    words = word_hashes(column)
    return Words(np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds)))


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the block they are read in, which is named by its first row."""
    first, held = None, 0
    for batch in blocks(batches):
        size = int(text_bytes(batch.column("text"))[1][-1])
        if first is None or held + size > READ_BYTES:
            first, held = batch.column("row")[0].as_py(), 0
        held += size
        yield pa.RecordBatch.from_arrays([pa.array(np.full(batch.num_rows, first)), *batch.columns],
                                         ["block", *batch.schema.names])


class Listed:
    """The tokens of some texts and their sequences, each once: single words, and pairs with triples."""

    def __init__(self, texts: list[pa.RecordBatch]):
        found = [tokens(t.column("text")) for t in texts]
        self.lengths = np.concatenate([np.diff(f.bounds) for f in found])
        words = np.concatenate([f.hashes for f in found])
        place = np.arange(len(words)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.second, self.third = np.flatnonzero(place > 0), np.flatnonzero(place > 1)
        after = lambda before, at: mix(before[at - 1] * np.uint64(0x9E3779B97F4A7C15) + words[at])
        pairs = np.zeros(len(words), np.uint64)
        pairs[self.second] = after(words, self.second)
        # 56 bits tell sequences apart and pack better.
        every = words, np.concatenate([pairs[self.second], after(pairs, self.third)])
        self.sequences, first, self.at = zip(*(np.unique(x >> np.uint64(8), return_index=True, return_inverse=True) for x in every))
        self.first = first[1]

    def learned(self, held_out: np.ndarray) -> list[np.ndarray]:
        """Count of each sequence in the texts that are not held out."""
        weight = np.repeat(~held_out, self.lengths)
        weights = weight, np.concatenate([weight[self.second], weight[self.third]])
        return [np.bincount(at, w, len(s)).astype(np.uint64) for at, w, s in zip(self.at, weights, self.sequences)]


def _pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte, the highest bytes of all first, compressed."""
    return pa.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T[::-1]), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes[::-1].T).view("<u8").ravel()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Texts of one block that follow each other."""
    def cut() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in blocks(batches):
            ids = batch.column("block").to_numpy()
            ends = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
            yield from ((ids[a], batch.slice(a, b - a)) for a, b in zip(ends, ends[1:]))

    for _, parts in groupby(cut(), lambda x: x[0]):
        yield [part for _, part in parts]


LISTS = "block bigint, piece bigint, longer int, shard int, size int, sequences binary, counts binary"
ANSWERS = "block bigint, piece bigint, longer int, shard int, size int, counts binary, tokens bigint, words bigint, once bigint, twice bigint"


def _lists(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    for texts in _pieces(batches):
        listed = Listed(texts)
        held_out = np.concatenate([t.column("held_out").to_numpy(zero_copy_only=False) for t in texts])
        block, piece = (texts[0].column(c)[0].as_py() for c in ("block", "row"))
        for longer, (grams, counts) in enumerate(zip(listed.sequences, listed.learned(held_out))):
            ends = np.searchsorted(grams, np.array([(i << 56) // shards for i in range(shards + 1)], np.uint64))
            rows = [(block, piece, longer, i, int(b - a), _pack(np.diff(grams[a:b], prepend=np.uint64(0))), _pack(counts[a:b]))
                    for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            yield pa.RecordBatch.from_pylist([dict(zip(_names(LISTS), r)) for r in rows], _schema(LISTS))


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


def _schema(columns: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _answer(lists: pa.Table) -> pa.Table:
    """Counts over all blocks for every list of a shard; its first row also has the shard's totals."""
    rows = lists.to_pylist()
    grams = np.concatenate([np.cumsum(_unpack(r.pop("sequences"), r["size"]), dtype=np.uint64) for r in rows])
    counts = np.concatenate([_unpack(r["counts"], r["size"]) for r in rows])
    every, at = np.unique(grams, return_inverse=True)
    total = np.bincount(at, counts, len(every)).astype(np.uint64)
    answers = np.split(total[at], np.cumsum([r["size"] for r in rows])[:-1])
    sums = [int(total.sum()), *(int(x.sum()) for x in (total > 0, total == 1, total == 2))]
    out = [r | {"counts": _pack(a)} | dict(zip(("tokens", "words", "once", "twice"), [0] * 4 if i else sums))
           for i, (r, a) in enumerate(zip(rows, answers))]
    return pa.Table.from_pylist(out, _schema(ANSWERS))


class Totals(NamedTuple):
    """Tokens and distinct words of the training documents, and the discount of single words."""

    tokens: int
    distinct: int
    discount: float

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words alone, by their counts; 0 stands for the class of unseen words."""
        unseen = self.discount * self.distinct / self.tokens if self.tokens else 1.0
        return np.where(counts > 0, (counts - self.discount) / max(self.tokens, 1), unseen)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return (counts + BASE_COUNT) / (self.tokens + BASE_COUNT * (self.distinct + 1))


class Automaton:
    """The states and arcs that a block's texts can reach, with log10 weights.

    State 0 is the start, states 1 to ``n`` the block's distinct words, and the others its pairs.  A learned sequence is
    an arc from the state without its last word; a failure arc leads to the state without its first word.
    """

    def __init__(self, listed: Listed, counts: list[np.ndarray], totals: Totals):
        self.listed, self.learned = listed, [c > 0 for c in counts]
        word, longer = listed.at
        words, grams = counts
        alone = totals.alone(words)
        # Any place where a sequence stands tells of its parts.
        at = np.concatenate([listed.second, listed.third])[listed.first]
        triple = listed.first >= len(listed.second)
        pair = np.zeros(len(word), np.int64)
        pair[listed.second] = longer[:len(listed.second)]
        after = np.zeros(len(grams))
        for some, state, below in ((~triple, words[word[at - 1]], lambda i: alone[word[i]]),
                                   (triple, grams[pair[at - 1]] if len(grams) else grams, lambda i: after[pair[i]])):
            after[some] = (grams[some] + PRIOR * below(at[some])) / (state[some] + PRIOR)
        self.word_arcs, self.longer_arcs = np.log10(alone), np.log10(after)
        self.word_fails, self.pair_fails = (np.log10(PRIOR / (c + PRIOR)) for c in counts)
        self.pair = pair

    def steps(self) -> tuple[np.ndarray, np.ndarray]:
        """For every token and each length of the state before it: the weight of the arcs to follow, and the next length.

        Where a state has no arc for the token, its failure arc is followed first.
        """
        word, longer = self.listed.at
        second, third = self.listed.second, self.listed.third
        weight, length = np.zeros((len(word), 3)), np.zeros((len(word), 3), np.int8)
        weight[:, 0], length[:, 0] = self.word_arcs[word], self.learned[0][word]
        for n, at, arcs, fails in ((1, second, longer[:len(second)], self.word_fails[word]),
                                   (2, third, longer[len(second):], self.pair_fails[self.pair] if len(self.pair_fails) else None)):
            known = self.learned[1][arcs]
            if len(at):
                weight[at, n] = np.where(known, self.longer_arcs[arcs], fails[at - 1] + weight[at, n - 1])
                length[at, n] = np.where(known, 2, length[at, n - 1])
        return weight, length

    def read(self) -> np.ndarray:
        """Log-probability of each text: all are read from left to right at once, each carrying its state."""
        weight, length = self.steps()
        sizes = self.listed.lengths
        order = np.argsort(-sizes, kind="stable")
        at = (np.cumsum(sizes) - sizes)[order] * 3
        weight, length = weight.ravel(), length.ravel()
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order))
        # How many texts have a token at each place.
        for n in (len(order) - np.cumsum(np.bincount(sizes))[:-1]).tolist():
            arc = at[:n] + state[:n]
            total[:n] += weight[arc]
            state[:n] = length[arc]
            at[:n] += 3
        out = np.empty(len(order))
        out[order] = total
        return out


def score_held_out(docs: DataFrame, held_out: Column, work: Workspace) -> DataFrame:
    """Learn from the documents for which ``held_out`` is not true and score all.

    ``base_score`` adds up words alone with ``BASE_COUNT`` added to every count; ``score`` is the
    automaton's log10 probability of the text.
    """
    numbered = work.keep(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                    F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
        .mapInArrow(_number, "block bigint, row bigint, doc_id bigint, held_out boolean, text string"))
    shards = max(1, numbered.select("block").distinct().count())
    answers = work.keep(numbered.mapInArrow(lambda batches: _lists(batches, shards), LISTS)
                        .groupBy("longer", "shard").applyInArrow(_answer, ANSWERS))
    size, distinct, once, twice = answers.where("longer = 0").agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words", "once", "twice"))).first()
    totals = Totals(size, distinct, min(0.9, max(0.1, once / max(once + 2 * twice, 1))))

    def read(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts, out = texts.sort_by("row"), []
        given = answers.sort_by([("piece", "ascending"), ("longer", "ascending"), ("shard", "ascending")]).to_pylist()
        pieces = [(piece, list(rows)) for piece, rows in groupby(given, lambda r: r["piece"])]
        starts = np.searchsorted(texts.column("row").to_numpy(), [piece for piece, _ in pieces]).tolist()
        for (_, rows), a, b in zip(pieces, starts, [*starts[1:], texts.num_rows]):
            part = texts.slice(a, b - a)
            listed = Listed(list(blocks(part.to_batches())))
            counts = [np.concatenate([np.zeros(0), *(_unpack(r["counts"], r["size"]) for r in rows if r["longer"] == k)]) for k in (0, 1)]
            words = counts[0][listed.at[0]]
            doc = np.repeat(np.arange(part.num_rows), listed.lengths)
            add = lambda x: np.bincount(doc, x, part.num_rows)
            out.append(pa.table({
                "doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "n_tokens": listed.lengths,
                "n_known": add(words > 0).astype(np.int64), "train_tokens": np.full(part.num_rows, totals.tokens),
                "base_score": add(np.log10(totals.base(words))), "score": Automaton(listed, counts, totals).read()}))
        return pa.concat_tables(out)

    return numbered.groupBy("block").cogroup(answers.drop("tokens", "words", "once", "twice").groupBy("block")).applyInArrow(
        read, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
              "base_score double, score double")
