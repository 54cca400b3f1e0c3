"""Secrets in texts, found through a trigram index.

Each rule's regular expression yields a Boolean query over the trigrams that any match
must contain.  Documents are indexed where they lie: every block of texts gets posting
lists for the trigrams that the queries name, the queries intersect and unite them,
and only the texts left are searched by the expression itself.  A rule whose
expression demands no trigram searches all texts.

The index ignores the case of ASCII letters, so it may name a text too many but never
misses one.  Null texts count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants, _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialkit.llm.text import blocks, text_bytes


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``length`` characters are secrets of this kind."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1


BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
)
#: Public formats of further credentials.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: A query is None (no demand) or a set of alternatives, each a set of trigrams that must all occur.
Query = frozenset[frozenset[str]] | None


def _strings(node, most: int = 64) -> list[set[str] | None]:
    """The parts of a parsed expression in order: the strings a part can be, or None if open."""
    out: list[set[str] | None] = []
    for op, arg in node:
        if op is _constants.LITERAL:
            out.append({chr(arg).lower()})
        elif op is _constants.SUBPATTERN:
            out += _strings(arg[3])
        elif op is _constants.BRANCH:
            options = [_joined(_strings(x)) for x in arg[1]]
            out.append(None if None in options else set().union(*options))
        elif op is _constants.IN and all(x is _constants.LITERAL for x, _ in arg) and len(arg) <= 8:
            out.append({chr(c).lower() for _, c in arg})
        elif op is _constants.MAX_REPEAT and arg[1] <= 1 and (option := _joined(_strings(arg[2]))) is not None:
            out.append(option | {""})
        elif op is _constants.MAX_REPEAT and arg[0] == arg[1] <= 8:
            out += _strings(arg[2]) * arg[0]
        else:
            out.append(None)
        if out and out[-1] is not None and len(out[-1]) > most:
            out[-1] = None
    return out


def _joined(parts: list[set[str] | None], most: int = 64) -> set[str] | None:
    whole = {""}
    for part in parts:
        if part is None or len(whole) * len(part) > most:
            return None
        whole = {a + b for a in whole for b in part}
    return whole


def trigram_query(pattern: str) -> Query:
    """Which trigrams (in lower case) a text must hold to match ``pattern``."""
    best: Query = None
    parts = _strings(_parser.parse(pattern))
    for i in range(len(parts)):
        for j in range(i + 1, len(parts) + 1):
            whole = _joined(parts[i:j])
            if whole is None:
                break
            if min(map(len, whole)) >= 3:
                query = frozenset(frozenset(s[k: k + 3] for k in range(len(s) - 2)) for s in whole)
                if best is None or min(map(len, query)) > min(map(len, best)):
                    best = query
    return best


class TrigramIndex:
    """Posting lists over one block of texts, for the trigrams asked for."""

    def __init__(self, column: pa.Array, trigrams: list[str]):
        data, offsets = text_bytes(column)
        self.n = len(column)
        low = data | np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
        keys = np.array([int.from_bytes(t.encode(), "big") for t in trigrams], np.int64)
        self.postings = {t: np.zeros(0, np.int64) for t in trigrams}
        if len(low) < 3 or not trigrams:
            return
        # A table of the first two bytes leaves few places to look at.
        heads = np.zeros(1 << 16, bool)
        heads[keys >> 8] = True
        pairs = low[:-2].astype(np.uint16) << np.uint16(8) | low[1:-1]
        at = np.flatnonzero(heads[pairs])
        found = pairs[at].astype(np.int64) << 8 | low[at + 2]
        owners = np.searchsorted(offsets, at, "right") - 1
        for trigram, key in zip(trigrams, keys):
            self.postings[trigram] = np.unique(owners[found == key])

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the texts that may match, ascending."""
        if query is None:
            return np.arange(self.n)
        found = np.zeros(self.n, bool)
        for needed in query:
            counts = np.zeros(self.n, np.int32)
            for trigram in needed:
                counts[self.postings[trigram]] += 1
            found |= counts == len(needed)
        return np.flatnonzero(found)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """doc_id and ``secrets``, an array of (kind, start, end) by start, then by the rules' order.

    Positions count code points, ends are exclusive.  Each rule's matches are leftmost
    and do not overlap; those too short are dropped.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(r.pattern) for r in rules]
        named = sorted({t for q in queries for need in q or () for t in need})
        compiled = [re.compile(r.pattern) for r in rules]
        for block in blocks(batches):
            column = block.column("text")
            index, texts = TrigramIndex(column, named), column.to_pylist()
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for number, (rule, query, regex) in enumerate(zip(rules, queries, compiled)):
                for i in index.candidates(query):
                    found[i] += [(m.start(), number, m.end()) for m in regex.finditer(texts[i] or "")
                                 if m.end(rule.group) - m.start(rule.group) >= rule.length]
            rows = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(rows, kind)], ["doc_id", "secrets"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def summarise(found: DataFrame) -> DataFrame:
    """Counts per base kind, a SHA-256 of the base spans and all spans as text (kind:start:end, ...)."""
    base = [r.kind for r in BASE_RULES]
    spans = lambda kinds: F.array_join(F.transform(
        F.filter("secrets", lambda s: s["kind"].isin(*kinds)) if kinds else F.col("secrets"),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base), F.sha2(spans(base).cast("binary"), 256).alias("base_sha256"),
                        spans([]).alias("spans"))
