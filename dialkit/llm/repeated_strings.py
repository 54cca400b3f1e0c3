"""Byte strings of a fixed length that stand more than once in a corpus, by blockwise suffix sorting.

Every text's suffixes count up to ``LENGTH`` bytes.  Only those at positions of a difference cover are sorted: for any
two positions, some offset below ``PERIOD`` takes both into the cover.  Two suffixes that agree in ``LENGTH`` bytes therefore
have cover positions at the same offset whose next ``CORE`` bytes agree.

1. Cover suffixes are dealt into buckets by a fingerprint of their core, and each task sorts one bucket at a time, so
   that memory is bounded by a bucket.  Equal cores get one rank.  Where the ``PERIOD`` bytes around the core agree as
   well, all suffixes that lead to that position repeat.
2. What is left are ties at the edges of repeated passages: suffixes that lead to cover positions of one rank with different
   surroundings.  They alone are compared in full, again bucket by bucket.

Equal suffixes inside a block of texts are settled there, and one of them stands for all, so a string that a
third of all texts share reaches its bucket once a block.  Blocks send a bucket's suffixes together in one row.

Texts are compared as UTF-8 bytes by 64-bit fingerprints (cores with 32 more bits for their surroundings).  Null texts count
as empty.  Repeated rows, also without an id, count as different documents.  Texts below ``LENGTH`` bytes have
nothing to lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialkit.llm.tables import Workspace
from dialkit.llm.text import blocks, hash_spans, text_bytes

LENGTH = 400
PERIOD = 183
#: A perfect difference set modulo 183: every difference occurs.
COVER = (0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175)
CORE = LENGTH - PERIOD + 1
BLOCK_BYTES = 4 << 20
#: Text bytes whose cover suffixes make up one bucket.
BUCKET_BYTES = 32 << 20

_KEY = ["id", "text_hash"]
_PACKED = "bucket int, docs binary, counts binary, ranks binary, around binary, at binary"
_FOUND = "part int, tied boolean, docs binary, counts binary, at binary"


def _shrink(at: np.ndarray) -> bytes:
    """Positions as steps, their bytes sorted by place, which compresses well."""
    return np.diff(at.astype(np.int32), prepend=np.int32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _grow(packed: list[bytes]) -> np.ndarray:
    rows = [np.cumsum(np.frombuffer(p, np.uint8).reshape(4, -1).T.copy().view(np.int32)[:, 0]) for p in packed]
    return np.concatenate([np.zeros(0, np.int64), *rows])


def _ragged(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (count[0] of them), first[1], ..."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)


def _by_document(docs: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Documents, how many positions each has, and these; ``doc`` must be sorted."""
    own, counts = np.unique(doc, return_counts=True)
    return docs[own].tobytes(), counts.astype(np.uint32).tobytes(), _shrink(at)


def _split(*keys: np.ndarray) -> list[np.ndarray]:
    """The places of equal keys, the first key leading; places stay in order."""
    order = np.lexsort(keys[::-1])
    if not len(order):
        return []
    changes = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return np.split(order, np.flatnonzero(changes) + 1)


def _pack(docs: np.ndarray, doc: np.ndarray, at: np.ndarray, ranks: np.ndarray, around: np.ndarray,
          buckets: int) -> pa.RecordBatch:
    """One row for each bucket with suffixes of this block, and one for those settled here.

    ``doc`` and ``at`` must be sorted.  The lowest bit of ``around`` tells that a suffix stands for several.
    """
    around = around & ~np.uint32(1)
    order = np.lexsort([around, ranks])
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (ranks[order][1:] != ranks[order][:-1]) | (around[order][1:] != around[order][:-1])
    around[order[new[:-1] & ~new[1:]]] |= np.uint32(1)
    settled = np.zeros(len(at), bool)
    settled[order[~new[:-1]]] = True
    # Settled suffixes go along as they are, dealt by document.
    bucket = np.where(settled, doc % buckets, ranks % np.uint64(buckets)).astype(np.int32)
    rows = []
    for part in _split(bucket, settled):
        known = settled[part[0]]
        own, counts, places = _by_document(docs, doc[part], at[part])
        rows.append((int(bucket[part[0]]), own, counts, b"" if known else ranks[part].tobytes(),
                     b"" if known else around[part].tobytes(), places))
    columns = list(zip(*rows)) or [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                      ["bucket", "docs", "counts", "ranks", "around", "at"])


def _keys(block: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([block.column(k).to_numpy(zero_copy_only=False) for k in _KEY]).astype(np.int64)


def _cover_suffixes(buckets: int):
    cover = np.zeros(PERIOD, bool)
    cover[list(COVER)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=BLOCK_BYTES):
            data, offsets = text_bytes(block.column("text"))
            size = np.diff(offsets)
            # Positions that some whole string of a text leads to.
            count = np.where(size >= LENGTH, size - CORE + 1, 0)
            doc, at = np.repeat(np.arange(len(size)), count), _ragged(np.zeros(len(size), np.int64), count)
            chosen = cover[at % PERIOD]
            doc, at = doc[chosen], at[chosen]
            start, left, right = offsets[doc] + at, np.minimum(at, PERIOD - 1), np.minimum(size[doc] - at, LENGTH)
            ranks = hash_spans(data, start, start + CORE, offsets).hashes
            around = hash_spans(data, start - left, start + right, offsets).hashes
            around = (around + (left * (LENGTH + 1) + right).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
            yield _pack(_keys(block), doc, at, ranks, around.astype(np.uint32), buckets)

    return run


def _with_positions(texts: pa.Table, found: pa.Table) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[np.ndarray]]]:
    """Blocks of texts with each text's repeated and tied positions."""
    texts = texts.combine_chunks()
    keys = np.column_stack([texts.column(k).to_numpy() for k in _KEY]).astype(np.int64)
    positions = []
    for tied in (False, True):
        rows = found.filter(pa.compute.equal(found.column("tied"), tied))
        docs, counts = (np.frombuffer(b"".join(rows.column(c).to_pylist()), kind) for c, kind in (("docs", np.int64), ("counts", np.uint32)))
        at = _grow(rows.column("at").to_pylist())
        _, number = np.unique(np.concatenate([keys, docs.reshape(-1, 2)]), axis=0, return_inverse=True)
        doc = np.repeat(number[len(keys):], counts)
        order = np.argsort(doc, kind="stable")
        edges = np.searchsorted(doc[order], [number[:len(keys)], number[:len(keys)] + 1])
        positions.append([at[order[a:b]] for a, b in edges.T])
    start = 0
    for block in blocks(iter(texts.to_batches()), max_bytes=BLOCK_BYTES):
        yield block, *(p[start: start + block.num_rows] for p in positions)
        start += block.num_rows


def _tied_suffixes(buckets: int):
    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        packed = []
        for block, _, ties in _with_positions(texts, found):
            data, offsets = text_bytes(block.column("text"))
            leading = [_leading(t, size) for t, size in zip(ties, np.diff(offsets))]
            at = np.concatenate(leading)
            doc = np.repeat(np.arange(len(leading)), [len(f) for f in leading])
            start = offsets[doc] + at
            hashes = hash_spans(data, start, start + LENGTH, offsets).hashes
            packed.append(_pack(_keys(block), doc, at, hashes, np.zeros(len(at), np.uint32), buckets))
        return pa.Table.from_batches(packed, _pack(*[np.zeros(0, int)] * 3, *[np.zeros(0, np.uint32)] * 2, 1).schema)

    return run


def _marks(first: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any range."""
    edges = np.bincount(first, minlength=size + 1) - np.bincount(stop, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def _reach(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of the whole strings that lead to cover positions."""
    at = at.astype(np.int64)
    return np.maximum(at - PERIOD + 1, 0), np.minimum(at, size - LENGTH)


def _leading(at: np.ndarray, size: int) -> np.ndarray:
    first, last = _reach(at, size)
    return np.flatnonzero(_marks(first, last + 1, size))


def _sort_bucket(parts: int):
    def run(table: pa.Table) -> pa.Table:
        """Positions that repeat, and those that tie with others in their core alone, for each part of the documents."""
        load = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        docs, counts, ranks, around = load("docs", np.int64).reshape(-1, 2), load("counts", np.uint32), load("ranks", np.uint64), load("around", np.uint32)
        at = _grow(table.column("at").to_pylist())
        known = np.repeat([not r for r in table.column("ranks").to_pylist()], [len(a) // 4 for a in table.column("at").to_pylist()])
        repeats, ties = known.copy(), np.zeros(len(at), bool)
        order = np.lexsort([around >> np.uint32(1), ranks])
        if len(order):
            ranks, around, place = ranks[order], around[order], np.flatnonzero(~known)[order]
            new_rank = np.concatenate([[True], ranks[1:] != ranks[:-1]])
            new = new_rank | np.concatenate([[True], around[1:] >> np.uint32(1) != around[:-1] >> np.uint32(1)])
            group, rank = np.cumsum(new) - 1, np.cumsum(new_rank) - 1
            repeats[place] = (np.bincount(group)[group] > 1) | (around & np.uint32(1) > 0)
            ties[place] = new & (np.bincount(rank[new])[rank] > 1)
        # Copies of a row from several blocks come together here.
        doc = np.repeat(np.arange(len(docs)), counts)
        part = np.mod(docs[:, 0] ^ docs[:, 1], parts).astype(np.int32)[doc]
        rows = []
        for tied, chosen in ((False, np.flatnonzero(repeats)), (True, np.flatnonzero(ties))):
            rows += [(int(part[p[0]]), tied, *_by_document(docs, doc[p], at[p])) for p in (chosen[i] for i in _split(part[chosen]))]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table({"part": pa.array(columns[0], pa.int32()), "tied": pa.array(columns[1], pa.bool_()),
                         **{name: pa.array(c, pa.binary()) for name, c in zip(("docs", "counts", "at"), columns[2:])}})

    return run


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def _remove(texts: pa.Table, found: pa.Table) -> pa.Table:
    """What is left without the strings that start at, or lead to, the found positions."""
    out = []
    for block, covered, strings in _with_positions(texts, found):
        data, offsets = text_bytes(block.column("text"))
        spans, kept = [], []
        for a, b, leads, starts in zip(offsets, offsets[1:], covered, strings):
            text, size = data[a:b], int(b - a)
            if not len(leads) and not len(starts):
                spans.append([])
                kept.append(text.tobytes())
                continue
            first, last = _reach(leads, size)
            gone = _marks(np.concatenate([first, starts]), np.concatenate([last, starts]) + LENGTH, size)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            spans.append([{"start": s, "stop": e} for s, e in edges.reshape(-1, 2).tolist()])
            kept.append(text[~gone].tobytes())
        out.append(pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(np.diff(offsets)), pa.array(spans, _SPANS), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"]))
    return pa.Table.from_batches(out, pa.schema(
        [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", _SPANS), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, work: Workspace) -> DataFrame:
    """doc_id, n_bytes, removed (byte ranges), kept (the other bytes) for every row of ``docs``.

    A byte goes if any string of ``LENGTH`` bytes over it also starts at another place, in the same text or in another.
    Strings are judged on the texts as given, so all copies of a passage go.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").withColumns(
        {"id": F.coalesce("doc_id", F.lit(0)), "text_hash": F.xxhash64("text")})
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    # A part's texts are about as large as those that make up a bucket of suffixes.
    parts = docs.withColumn("part", F.pmod(F.col("id").bitwiseXOR(F.col("text_hash")), F.lit(buckets)).cast("int")).groupBy("part")
    cover = work.keep(docs.select(*_KEY, "text").mapInArrow(_cover_suffixes(buckets), _PACKED)
                      .groupBy("bucket").applyInArrow(_sort_bucket(buckets), _FOUND))
    strings = work.keep(parts.cogroup(cover.where("tied").groupBy("part")).applyInArrow(_tied_suffixes(buckets), _PACKED)
                        .groupBy("bucket").applyInArrow(_sort_bucket(buckets), _FOUND))
    # Repeated cover positions count with all strings that lead to them, the others by themselves.
    found = cover.where("not tied").union(strings.withColumn("tied", F.lit(True)))
    return parts.cogroup(found.groupBy("part")).applyInArrow(
        _remove, "doc_id bigint, n_bytes bigint, removed array<struct<start: int, stop: int>>, kept binary")


def digests(removed: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return removed.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
