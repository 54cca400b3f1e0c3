"""Passages that repeat within or across documents, found by sliding spans of sentences.

A text is cut into short sentences: after punctuation, at line ends, and before the words whose
hash, taken with the next words, is the smallest of ``WINDOW`` in a row (the first one of equals).  So copies are cut alike
wherever they stand, and at least once in ``WINDOW`` words.  From every sentence on, the shortest
run of at least ``SPAN_WORDS`` words is hashed; where it ends at a line or text end only, the run to the
next other cut is hashed too, as copies may be wrapped differently.  Equal spans are joined over all documents.
The first, by document id and position, stays; sentences covered by any later one go.  Where a later one overlaps
the first, as in a text that repeats a few words over and over, only what lies behind the first goes.

Any 50 words in a row that stand elsewhere too hold a whole span.  Of a longer passage, less than a
window stays at either end.  Shorter repeats, such as a common opening line, may stay.  Null and empty texts have
no spans.  Rows without an id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialkit.llm.tables import Workspace
from dialkit.llm.text import Words, blocks, mix, runs, text_bytes, word_edges

SPAN_WORDS = 25
WINDOW = 8
#: Neighbouring words hashed together to choose a cut.
TOGETHER = 2
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?,;:")] = True


def _smallest(words: Words) -> np.ndarray:
    """Places of the words whose hash with the next ones is the smallest of a window inside one text."""
    hashes, ends = runs(words, TOGETHER)
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64)
    left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(hashes))
    first = np.flatnonzero(left >= WINDOW)
    least, at = hashes[first], first.copy()
    for i in range(1, WINDOW):
        other = hashes[first + i]
        less = other < least
        least, at = np.where(less, other, least), np.where(less, first + i, at)
    at = np.unique(at)
    text = np.searchsorted(ends, at, "right") - 1
    return at - ends[text] + words.bounds[text]


class Spans:
    """Spans of a block of texts, as word ranges from ``start`` to ``stop``, with their texts and hashes."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        self.starts, self.ends, words = word_edges(self.data, self.offsets)
        hashes, bounds = words
        n = len(hashes)
        own, every = np.zeros(n + 1, bool), np.zeros(n + 1, bool)  # cuts before a word: by the words alone, and all
        if n:
            own[1:] = _STOPS[self.data[self.ends - 1]]
            own[_smallest(words)] = True
            lines = np.concatenate([[0], np.cumsum(self.data == 0x0A)])
            every[1:-1] = lines[self.starts[1:]] > lines[self.ends[:-1]]
            every[bounds] = True
            every |= own
        start = np.flatnonzero(every[:-1])
        found = []
        for cuts in (every, own):
            cuts = np.append(np.flatnonzero(cuts), n + 1)  # the last one lies after all texts
            found.append(cuts[np.searchsorted(cuts, np.minimum(start + SPAN_WORDS, n + 1))])
        again = found[0] != found[1]
        self.start, self.stop = np.concatenate([start, start[again]]), np.concatenate([found[0], found[1][again]])
        self.doc = np.searchsorted(bounds, self.start, "right") - 1
        whole = self.stop <= bounds[self.doc + 1] if n else np.zeros(0, bool)
        self.start, self.stop, self.doc = self.start[whole], self.stop[whole], self.doc[whole]
        # Prefix sums give the hash of any run of words.
        power = np.cumprod(np.full(n + 1, 0x9E3779B97F4A7C15, np.uint64))
        back = np.cumprod(np.full(n + 1, pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:n], dtype=np.uint64)])
        a, b = self.start, self.stop
        self.hashes = mix((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64))


SPANS = "span bigint, doc_id bigint, start int, stop int"


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        s = Spans(block.column("text"))
        begin = s.offsets[s.doc]
        yield pa.RecordBatch.from_arrays(
            [pa.array(s.hashes.view(np.int64)), block.column("doc_id").take(pa.array(s.doc)),
             pa.array((s.starts[s.start] - begin).astype(np.int32)),
             pa.array((s.ends[s.stop - 1] - begin).astype(np.int32))], ["span", "doc_id", "start", "stop"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove byte ranges from texts and join ranges that touch."""
    for batch in batches:
        texts, removed = [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            raw, kept, joined = text.encode(), [], []
            for a, b in sorted((r["start"], r["stop"]) for r in ranges):
                if joined and not raw[joined[-1][1]: a].strip():
                    joined[-1][1] = max(joined[-1][1], b)
                else:
                    joined.append([a, b])
            at = 0
            for piece in joined:
                a, b = piece
                piece[0] = a = b - len(raw[a:b].lstrip())  # a range behind a first span starts with its space
                kept.append(raw[at:a])
                at = b
            texts.append(b"".join([*kept, raw[at:]]).decode())
            removed.append([raw[a:b].decode() for a, b in joined])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(removed, pa.list_(pa.string())), batch.column("first_doc_ids"),
             pa.array(texts, pa.string())], ["doc_id", "removed", "first_doc_ids", "text"])


def remove_repeats(docs: DataFrame, work: Workspace) -> DataFrame:
    """doc_id, removed (passages), first_doc_ids (where they stay), text (what is left).

    Only documents that lose a passage appear; all others stay as they are.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    spans = docs.mapInArrow(_spans, SPANS)
    first = work.keep(spans.groupBy("span").agg(F.min(F.struct("doc_id", "start", "stop")).alias("first"), F.count("span").alias("n"))
                      .where("n > 1").select("span", F.col("first.doc_id").alias("first_doc"), F.col("first.start").alias("first_start"),
                                             F.col("first.stop").alias("first_stop")))
    later = (spans.join(first, "span").where("doc_id != first_doc or start != first_start")
             .withColumn("start", F.expr("if(doc_id = first_doc, greatest(start, first_stop), start)")).where("start < stop"))
    ranges = work.keep(later.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "stop")).alias("ranges"), F.array_sort(F.collect_set("first_doc")).alias("first_doc_ids")))
    return docs.join(ranges, "doc_id").select("doc_id", "text", "ranges", "first_doc_ids").mapInArrow(
        _cut, "doc_id bigint, removed array<string>, first_doc_ids array<bigint>, text string")
