"""Whole-text word hashing for Arrow record batches, without a loop over words.

A word is a run of bytes other than space and \\x09-\\x0D; A-Z count as a-z.  Words
are compared by 64-bit hashes of their bytes, the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~""")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Word hashes of several documents; document i has hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def text_bytes(column: pa.Array, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its values; null counts as empty.

    Without ``punctuation``, ASCII punctuation is left out.
    """
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    data, offsets = data[offsets[0]: offsets[-1]], offsets - offsets[0]
    if not punctuation:
        keep = ~_PUNCTUATION[data]
        data, offsets = data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
    return data, offsets


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``max_bytes`` of text, or one document."""
    for batch in batches:
        offsets = text_bytes(batch.column(text))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            stop = max(start + 1, stop)
            yield batch.slice(start, stop - start)
            start = stop


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        base = _BASE if which == "up" else pow(_BASE, -1, 2**64)
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[which] = np.cumprod(table, dtype=np.uint64)
    return _powers[which][:n]


def _edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word; a document's end also ends a word."""
    filled = ~_SPACE[data]
    first, last = filled.copy(), filled.copy()
    first[1:] &= ~filled[:-1]
    last[:-1] &= ~filled[1:]
    at = offsets[:-1][offsets[:-1] < len(data)]
    first[at] = filled[at]
    at = offsets[1:][offsets[1:] > 0] - 1
    last[at] = filled[at]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def count_words(column: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    data, offsets = text_bytes(column)
    return np.diff(np.searchsorted(_edges(data, offsets)[0], offsets))


def word_hashes(column: pa.Array, punctuation: bool = True) -> Words:
    """Hashes of all words; without ``punctuation``, ASCII punctuation is left out of the texts."""
    data, offsets = text_bytes(column, punctuation)
    return word_edges(data, offsets)[2]


def word_edges(data: np.ndarray, offsets: np.ndarray,
               fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, Words]:
    """Start and end of every word in ``data``, and the hashes."""
    starts, ends = _edges(data, offsets)
    return starts, ends, hash_spans(_LOWER[data] if fold_case else data, starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> Words:
    """Hashes of the given spans of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _power("up", len(data)), out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts]), bounds)


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` consecutive words of a document, and bounds as in ``Words``."""
    h, bounds = words
    count = np.maximum(np.diff(bounds) - n + 1, 0)
    ends = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], count)
    out = np.zeros(len(at), np.uint64)
    for i in range(n):
        out = mix(out + h[at + i])
    return out, ends
