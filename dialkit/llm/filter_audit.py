"""How five document filters interact: what each removes in every order of applying them.

The filters fail a document that

* A: has under 100 words,
* B: repeats itself: distinct words are under 80% of all,
* C: has capitals A-Z in over 10% of its characters,
* D: holds any of ``#$%&*|``,
* E: has the text of a document with a smaller id.

The table's files pass as micro-batches of a stream.  Its keyed state holds, for every text seen, the
smallest id with what that document fails.  When a smaller id arrives, the earlier document's entry is taken
back from the counters and entered again as failing E too, so the counters are right after every batch and do not
depend on the order of arrival.  Counters are kept per part (``lang``) and set of failed filters; all orders are
worked out from them.

Texts are grouped into ``rows / GROUP_ROWS`` pieces of state by their digest, so that a piece stays small at any
size.  Copies inside a task are settled before the shuffle: of one text, each Arrow batch passes on one id.

Null texts count as empty, a null ``lang`` as ''.  Rows without an id are counted, but never fail E nor make
others fail it; repeated rows of the smallest id all stand.  A document has a label if any of its label rows says so.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dialkit.llm.tables import Workspace
from dialkit.llm.text import blocks, text_bytes, word_edges
from dialkit.streaming.ledger import Ledger, file_glob

FILTERS = "ABCDE"
COPY, GOOD, TOXIC = 16, 32, 64  # bits of ``flags`` above those of A to D
GROUP_ROWS = 4096
#: Micro-batches a table's files are dealt to.
BATCHES = 4

_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True
_STARTS = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a character

_COUNTER = ["part", "flags"]
_TEXT = ["high", "low"]  # the text's digest
# ``fixed`` rows have counts that no later document can change.
_ROW = [*_TEXT, "doc_id", *_COUNTER, "n", "fixed"]
_ROW_TYPES = "high bigint, low bigint, doc_id bigint, part string, flags int, n bigint, fixed boolean"


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def failures(column: pa.Array) -> np.ndarray:
    """Bits 0 to 3 for the filters A to D that each text fails."""
    data, offsets = text_bytes(column)
    _, _, (hashes, bounds) = word_edges(data, offsets, fold_case=False)
    words = np.diff(bounds)
    text = np.repeat(np.arange(len(words)), words)
    order = np.lexsort([hashes, text])
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[1:] != text[:-1])
    distinct = np.bincount(text[new], minlength=len(words))
    return ((words < 100) + 2 * (100 * distinct < 80 * words)
            + 4 * (100 * _per_text(_CAPITAL[data], offsets) > 10 * _per_text(_STARTS[data], offsets))
            + 8 * (_per_text(_SYMBOL[data], offsets) > 0)).astype(np.int32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each document fails, and 16 bytes that stand for its text."""
    for block in blocks(batches):
        data, offsets = text_bytes(block.column("text"))
        raw = data.tobytes()
        digests = b"".join(hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(offsets, offsets[1:]))
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        ids = block.column("doc_id")
        yield pa.RecordBatch.from_arrays(
            [pa.array(high.copy()), pa.array(low.copy()), ids.fill_null(0), block.column("part"),
             pa.array(failures(block.column("text"))), pa.array(np.ones(len(high), np.int64)), ids.is_null()], _ROW)


def _sums(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return rows.groupby(keys, as_index=False, sort=False)["n"].sum()


def _is_first(rows: pd.DataFrame) -> pd.Series:
    return rows["doc_id"] == rows.groupby(_TEXT, sort=False)["doc_id"].transform("min")


def _combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle copies within a task, so that one id of each text and batch goes on."""
    for rows in frames:
        fixed, rows = rows[rows["fixed"]], rows[~rows["fixed"]]
        first = _is_first(rows)
        later = rows[~first]
        fixed = _sums(pd.concat([fixed, later.assign(flags=later["flags"] | COPY)]), _COUNTER)
        yield pd.concat([rows[first], fixed.assign(high=0, low=0, doc_id=0, fixed=True)])[_ROW]


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new documents into a piece of state; give the changes of the counters."""
    rows = pd.concat(list(frames), ignore_index=True)
    changes = [rows[rows["fixed"]]]
    rows = rows[~rows["fixed"]].assign(known=False)
    if len(rows):
        if state.exists:
            rows = pd.concat([pa.ipc.open_stream(state.get[0]).read_pandas().assign(known=True), rows], ignore_index=True)
        first = _is_first(rows)
        later = rows[~first]
        known = later[later["known"]]
        changes += [rows[first & ~rows["known"]], later.assign(flags=later["flags"] | COPY), known.assign(n=-known["n"])]
        kept = pa.Table.from_pandas(_sums(rows[first], [*_TEXT, "doc_id", *_COUNTER]), preserve_index=False)
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, kept.schema) as writer:
            writer.write_table(kept)
        state.update((out.getvalue().to_pybytes(),))
    yield _sums(pd.concat(changes), _COUNTER)


def count_failures(spark: SparkSession, path: str, labels: DataFrame, work: Workspace,
                   files_per_batch: int | None = None) -> DataFrame:
    """part, flags, n: documents of the table at ``path`` by the filters they fail and their labels."""
    table = spark.read.parquet(path)
    pieces = max(1, table.count() // GROUP_ROWS)
    files_per_batch = files_per_batch or max(1, -(-len(table.inputFiles()) // BATCHES))
    docs = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files_per_batch).parquet(file_glob(path))
            .select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text"))
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("of")).agg(
        F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("toxic"))
    rows = docs.mapInArrow(_describe, _ROW_TYPES).join(marks, F.col("doc_id") == F.col("of"), "left")
    marked = F.col("flags") + F.when(~F.col("fixed"), F.col("good") + F.col("toxic")).otherwise(0)
    rows = rows.withColumn("flags", F.coalesce(marked, "flags")).select(_ROW).mapInPandas(_combine, _ROW_TYPES)
    piece = F.pmod(F.when(F.col("fixed"), F.xxhash64(*_COUNTER)).otherwise(F.col("low")), F.lit(pieces))
    changes = rows.withColumn("piece", piece).groupBy("piece").applyInPandasWithState(
        _update, "part string, flags int, n bigint", "texts binary", "append", GroupStateTimeout.NoTimeout)
    ledger = Ledger(spark, f"{work.path}/changes")
    add = lambda batch, number: ledger.sink(batch.groupBy(_COUNTER).agg(F.sum("n").alias("n")), number)
    changes.writeStream.outputMode("append").option("checkpointLocation", f"{work.path}/progress").foreachBatch(add) \
        .trigger(availableNow=True).start().awaitTermination()
    counted = ledger.rows()
    if counted is None:
        return spark.createDataFrame([], "part string, flags int, n bigint")
    return counted.groupBy(_COUNTER).agg(F.sum("n").alias("n")).where("n != 0")


def every_order(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of all 120 orders, from documents counted by what they fail.

    One row per part, filter_order and step: documents kept after the step, removed by it, redundant (also failing
    its filter, but gone before), unique_fails (failing no other filter), good_lost and toxic_lost (removed here),
    and shapley, what the filter removes in all orders together.
    """
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "before": sum(bit[f] for f in order[:i]), "own": bit[order[i]]}
             for order in permutations(FILTERS) for i in range(len(order))]
    plan = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, before: int, own: int>>")
    rows = counts.withColumn("fails", F.col("flags").bitwiseAND(COPY * 2 - 1)).select("*", F.inline(plan))
    here, gone = F.expr("fails & own != 0"), F.expr("fails & before != 0")
    total = lambda name, when, n=F.col("n"): F.coalesce(F.sum(F.when(when, n)), F.lit(0)).cast("bigint").alias(name)
    return rows.groupBy("part", "filter_order", "step").agg(
        total("kept", ~here & ~gone), total("removed", here & ~gone), total("redundant", here & gone),
        total("unique_fails", F.expr("fails = own")),
        total("good_lost", here & ~gone & F.expr(f"flags & {GOOD} != 0")),
        total("toxic_lost", here & ~gone & F.expr(f"flags & {TOXIC} != 0")),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        total("shapley", here, F.expr(f"n * {math.factorial(len(FILTERS))} div bit_count(fails)")))
