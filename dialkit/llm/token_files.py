"""Token ids stored as directly addressable codes.

Documents are encoded in ascending id order and stored in segments of consecutive
documents.  A segment's ids are cut into 8-bit chunks, lowest first.  Level k holds
the k-th chunk of every id that has one, a bitmap tells which ids continue on
the next level, and a rank directory counts the set bits before every 512th.  So the
id at any position is read by following at most four chunks, without decoding
its neighbours.

Segment bytes: "DAC1", number of levels (uint32), then for each level its length
(uint64), chunks, rank directory (uint64 each) and bitmap, all little-endian.

Segments are rows of a Parquet table, so that writes are committed as a whole and
any file system that Spark reaches can hold them.  Null texts count as empty; an
empty text still has its end id.  Rows that share a document id are stored one after
another; null ids come first.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialkit.llm.text import blocks, hash_spans, text_bytes

MAGIC = b"DAC1"
RANK_STEP = 512
SEGMENTS = ("part int, seq int, doc_ids array<bigint>, ends array<bigint>, n_tokens bigint, codes binary")


def encode_segment(ids: np.ndarray) -> bytes:
    """The ids (unsigned, below 2**32) as directly addressable codes."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.concatenate([[0], np.cumsum(more, dtype=np.int64)])
        levels.append(struct.pack("<Q", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes()
                      + ones[:-1:RANK_STEP].astype("<u8").tobytes() + bits.tobytes())
        rest = rest[more] >> np.uint32(8)
        if not len(rest):
            return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class Segment:
    """Random access to the ids of one encoded segment."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a segment of token ids")
        self.levels, at = [], 8
        for _ in range(struct.unpack_from("<I", data, 4)[0]):
            n = struct.unpack_from("<Q", data, at)[0]
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            ranks = np.frombuffer(data, "<u8", -(-n // RANK_STEP), at + 8 + n)
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at + 8 + n + 8 * len(ranks))
            self.levels.append((chunks, ranks, bits))
            at += 8 + n + 8 * len(ranks) + len(bits)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``, from its own chunks alone."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = shift = 0
        for chunks, ranks, bits in self.levels:
            value |= int(chunks[i]) << shift
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            start = i // RANK_STEP * RANK_STEP
            before = np.unpackbits(bits[start >> 3: (i >> 3) + 1], bitorder="little")[: i - start]
            i, shift = int(ranks[i // RANK_STEP]) + int(before.sum()), shift + 8
        return value

    def all(self) -> np.ndarray:
        value = np.zeros(0, np.uint32)
        for chunks, _, bits in reversed(self.levels):
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            out = chunks.astype(np.uint32)
            out[more] |= value << np.uint32(8)
            value = out
        return value


def _kinds(*chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(b"".join(chars))] = True
    return table


_LETTER = _kinds(string.ascii_letters.encode())
_MARK = _kinds(string.punctuation.replace("|", "").encode())  # "|" is part of special tokens
_MARK_BEFORE_LETTER = _kinds(string.punctuation.replace("|", "").replace("'", "").encode())


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the texts can be cut and encoded piecewise, document starts included.

    The byte-level split always starts a new piece at a space or line end between two
    visible characters, after such a line end, and between ASCII letters and punctuation,
    but for an apostrophe before a letter.  Characters whose first byte may start a wide
    space count as not visible.
    """
    wide = np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3))
    visible = (data > 0x20) & (data != 0x7F)
    ends_wide = np.zeros(len(data), bool)
    ends_wide[1:] = wide[:-1]
    ends_wide[2:] |= wide[:-2]
    after, before = np.zeros(len(data), bool), np.zeros(len(data), bool)
    after[1:] = (visible & ~(ends_wide & (data >= 0x80)))[:-1]
    before[:-1] = (visible & ~wide)[1:]
    # The last character of one document is no neighbour of the next one's first.
    after[offsets[:-1][offsets[:-1] < len(data)]] = False
    before[offsets[1:][offsets[1:] > 0] - 1] = False
    line = (data == 0x0A) & after & before
    letter = _LETTER[data]
    cut = ((data == 0x20) & after & before) | line
    cut[1:] |= line[:-1] | (_MARK[data][1:] & letter[:-1]) | (letter[1:] & _MARK_BEFORE_LETTER[data][:-1])
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


ENCODED_AT_ONCE = 2000


class PieceEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces it has met.

    Pieces are told apart by 64-bit hashes.  Past ``max_pieces`` or ``max_ids`` the
    memory starts afresh, which bounds it.
    """

    def __init__(self, tokenizer_file: str, end_id: int, max_pieces: int = 3_000_000, max_ids: int = 16_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end_id, self.max_pieces, self.max_ids = end_id, max_pieces, max_ids
        self._forget()

    def _forget(self) -> None:
        self.known, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # sorted hashes, their codes
        self.starts, self.sizes = np.zeros(1, np.int32), np.ones(1, np.int32)
        self.flat = np.array([self.end_id], np.uint32)

    def _codes(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The code of each piece, after learning the new ones."""
        distinct, example, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != distinct[at < len(self.known)]
        if new.any():
            raw, example = data.tobytes(), example[new]
            texts = [raw[a:b].decode() for a, b in zip(starts[example].tolist(), ends[example].tolist())]
            # An encoding takes far more memory than its ids, so only a few are held at a time.
            ids = [e.ids for i in range(0, len(texts), ENCODED_AT_ONCE)
                   for e in self.tokenizer.encode_batch_fast(texts[i: i + ENCODED_AT_ONCE], add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int32, len(ids))
            codes = np.arange(len(self.sizes), len(self.sizes) + len(ids), dtype=np.int32)
            self.known = np.insert(self.known, at[new], distinct[new])
            self.codes = np.insert(self.codes, at[new], codes)
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes, dtype=np.int32) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())])
            at = np.searchsorted(self.known, distinct)
        return self.codes[at][back] if len(distinct) else np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each with the end id, and where each text ends."""
        if len(self.known) > self.max_pieces or len(self.flat) > self.max_ids:
            self._forget()
        data, offsets = text_bytes(texts)
        starts = _piece_starts(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        pieces = self._codes(data, hash_spans(data, starts, ends, bounds).hashes, starts, ends)
        codes = np.insert(pieces, bounds[1:], 0)  # code 0 is the end id
        sizes = self.sizes[codes]
        after = np.cumsum(sizes)
        ids = self.flat[np.arange(after[-1]) + np.repeat(self.starts[codes] - after + sizes, sizes)]
        return ids, after[bounds[1:] + np.arange(len(texts))]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every document and write the segments under ``path``, in ascending id order."""
    from pyspark import TaskContext

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = PieceEncoder(tokenizer_file, end_id), TaskContext.get().partitionId()
        for seq, block in enumerate(blocks(batches)):
            ids, ends = encoder.encode(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([seq], pa.int32()),
                 pa.array([block.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()),
                 pa.array([encode_segment(ids)], pa.binary())],
                ["part", "seq", "doc_ids", "ends", "n_tokens", "codes"])

    (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SEGMENTS).write.parquet(path))


def read_token_digests(spark, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.  The segments' sizes are
    summed within each written part and over the parts.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = segments.select("part", "seq", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = sizes.select("part", "seq", (F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("seq")) - F.col("n_tokens")).alias("seq_start"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, seq, doc_ids, ends, codes = (batch.column(c)[row].as_py()
                                                   for c in ("part", "seq", "doc_ids", "ends", "codes"))
                ids = Segment(codes).all().astype("<u4")
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ends), pa.int32()), pa.array([seq] * len(ends), pa.int32()),
                     pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                     pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                     pa.array([zlib.crc32(ids[s:e].tobytes()) for s, e in zip(starts, ends)], pa.int64())],
                    ["part", "seq", "doc_id", "local", "n_tokens", "ids_crc32"])

    found = segments.select("part", "seq", "doc_ids", "ends", "codes").mapInArrow(
        digest, "part int, seq int, doc_id bigint, local bigint, n_tokens bigint, ids_crc32 bigint")
    return (found.join(within, ["part", "seq"]).join(before, "part")
            .select("doc_id", (F.col("part_start") + F.col("seq_start") + F.col("local")).alias("start"),
                    "n_tokens", "ids_crc32"))
