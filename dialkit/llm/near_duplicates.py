"""Near-duplicate documents by MinHash signatures, verified on their full shingle sets.

Every document becomes its set of distinct word shingles (hashed to 64 bits) and a
signature: the minima of many universal hash functions over the set.  Documents whose
signatures agree in a whole band share a bucket.  With 32 bands of 5 minima, a pair of
similarity 0.8 misses all buckets with probability 3e-6.

Buckets are not expanded into all their pairs.  In each pass, one document outside a
bucket's largest component is compared with all other components, and all documents
outside with one of the largest component, first by signature and then on full sets.
A bucket of any size costs a pass two comparisons a document at most.  Buckets that lie in
one component are done.  When a pass no longer halves the rows outside, a last step compares
all that remains: full sets are dealt into tiles of bounded size, and a tile gives only the
links that join components, never more than it has rows.

Documents with equal sets are linked without comparison.  A document without words is
linked with none.  A null text counts as empty.  Rows that share an id are one
document; a row without an id stands alone, with a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialkit.llm.components import connected_components
from dialkit.llm.tables import Workspace
from dialkit.llm.text import Words, blocks, mix, runs, word_hashes

BANDS, ROWS = 32, 5
#: Signatures of a pair at the threshold agree less than this share below it once in 10**4 pairs.
SLACK = 0.12
#: Document ids up to this number are sent to all executors (8 bytes each); more are joined.
BROADCAST_IDS = 4_000_000
#: So many buckets and components of several tiles are sent to all executors (32 bytes each); more are joined.
BROADCAST_PLACES = 500_000
#: Shingles on either side of a tile (8 bytes each), or one document.
TILE = 1 << 15
_seeds = np.random.default_rng(7)
_FACTORS = _seeds.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _seeds.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; texts of fewer words are one shingle."""
    words = word_hashes(column)
    hashes, ends = runs(words, size)
    for i, (start, stop) in enumerate(zip(ends[:-1], ends[1:])):
        own = words.hashes[words.bounds[i]: words.bounds[i + 1]]
        if stop > start:
            yield np.unique(hashes[start:stop])
        elif len(own):
            yield runs(Words(own, np.array([0, len(own)])), len(own))[0]
        else:
            yield own


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over the set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 1024):
        h = np.multiply.outer(_FACTORS, x[i: i + 1024])
        h += _SHIFTS[:, None]
        np.minimum(least, h.min(axis=1), out=least)
    return least


def _sketches(column: pa.Array) -> np.ndarray:
    """One row of ``BANDS * ROWS`` bytes each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key (128 bits of the set, null if empty), signature, sketch.

    The sketch holds the low byte of each minimum.  It is enough to compare two signatures.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts, keys, signatures, sketches = [], [], [], []
            for s in shingle_sets(block.column("text"), size):
                counts.append(len(s))
                both = (s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                keys.append(np.array(both, np.uint64).tobytes() if len(s) else None)
                minima = signature(s)
                signatures.append(minima.tobytes() if len(s) else None)
                sketches.append(minima.astype(np.uint8).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature", "sketch"])

    return docs.mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, set_key binary, signature binary, sketch binary")


def _buckets(prints: DataFrame) -> DataFrame:
    """(bucket, id) for every band of every signature; the bucket's lowest bits hold the band."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32)
            rows = rows.reshape(-1, BANDS, ROWS).astype(np.uint64)
            key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
            for i in range(ROWS):
                key = mix(key + rows[:, :, i])
            key = key // np.uint64(BANDS) * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
            ids = np.repeat(batch.column("id").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), pa.array(ids)], ["bucket", "id"])

    return prints.select("id", "signature").mapInArrow(cut, "bucket bigint, id bigint")


def _alike(pairs: DataFrame, prints: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose signatures agree in nearly the threshold's share or more."""
    least = (threshold - SLACK) * BANDS * ROWS

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = _sketches(batch.column("x")) == _sketches(batch.column("y"))
            yield batch.select(["a", "b"]).filter(pa.array(same.sum(axis=1) >= least))

    signed = (pairs.join(prints.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a")
              .join(prints.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b"))
    return signed.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def _sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, shingles) of the documents with the given ids."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = [s.view(np.int64) for s in shingle_sets(block.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    few = ids.count() <= BROADCAST_IDS
    chosen = docs.join(F.broadcast(ids) if few else ids, docs["doc_id"] == ids["id"], "left_semi")
    return chosen.mapInArrow(describe, "id bigint, shingles array<bigint>").dropDuplicates(["id"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"))


def _open_buckets(left: DataFrame, found: DataFrame, number: int, work: Workspace) -> tuple[DataFrame, int]:
    """The rows of buckets that hold several components, and how many are outside the largest one.

    Rows outside are marked; one of them is the ``head``.  The ``probe`` is a row of the largest
    component, ``main``.  Both are picked by a hash, so that the many buckets of a large group
    compare its rows with different ones.
    """
    placed = left.join(found, left["id"] == found["node"], "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("id").alias("n"))
    open_ = sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("main"), F.count("n").alias("components")
    ).where("components > 1").select("bucket", "main.component", "components").toDF("bucket", "main", "components")
    marked = placed.join(open_, "bucket").withColumn("outside", F.col("component") != F.col("main"))
    order = F.xxhash64("id", "bucket", F.lit(number))
    picked = marked.groupBy("bucket").agg(
        F.min(F.when(F.col("outside"), F.struct(order.alias("order"), "id", "component"))).alias("head"),
        F.min(F.when(~F.col("outside"), F.struct(order.alias("order"), "id"))).alias("probe"))
    left = work.keep(marked.join(picked, "bucket").select(
        "bucket", "id", "component", "main", "components", "outside", "head", F.col("probe.id").alias("probe")))
    return left, left.where("outside").count()


def _tile_links(rows: pa.StructArray, percent: int) -> np.ndarray:
    """Links (a, b) between guests and hosts that join all components which any such link joins."""
    ids, component = rows.field("id").to_numpy(), rows.field("component").to_numpy().copy()
    guest = rows.field("guest").to_numpy(zero_copy_only=False)
    hosts = np.flatnonzero(~guest)
    lists = rows.field("shingles")
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    values, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    sizes = np.diff(ends)
    hosted = codes[np.repeat(~guest, sizes)]
    starts = np.concatenate([[0], np.cumsum(sizes[hosts])[:-1]]).astype(np.int64)
    found, own = [], np.zeros(len(values), np.int32)
    for g in np.flatnonzero(guest):
        if (component[hosts] == component[g]).all():
            continue
        mine = codes[ends[g]: ends[g + 1]]
        own[mine] = 1
        common = np.add.reduceat(own[hosted], starts)
        own[mine] = 0
        linked = (100 * common >= percent * (sizes[g] + sizes[hosts] - common)) & (component[hosts] != component[g])
        joined, first = np.unique(component[hosts[linked]], return_index=True)
        if len(joined):
            found.append(np.stack([np.full(len(first), ids[g]), ids[hosts[linked][first]]]))
            component[np.isin(component, joined)] = component[g]
    return np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)


def _all_links(left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all components which any pair of rows in one bucket joins.

    Rows outside meet the members of their bucket's largest component once for all
    buckets, and each other in every bucket.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("rows")
            for i in range(len(rows)):
                a, b = _tile_links(rows.slice(i, 1).flatten(), percent)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    member = [F.col("id"), F.col("component")]
    by_component = left.select(F.lit(0).alias("kind"), F.col("main").alias("place"), *member,
                               F.col("outside").alias("guest")).distinct()
    several = left.where("outside and components > 2")
    by_bucket = several.select(F.lit(1).alias("kind"), F.col("bucket").alias("place"), *member,
                               F.explode(F.array(F.lit(True), F.lit(False))).alias("guest"))
    rows = by_component.union(by_bucket).join(sets.select("id", F.size("shingles").alias("n")), "id")
    # Most places fit into one tile; only the larger ones are listed.
    large = rows.groupBy("kind", "place").agg(
        *(F.ceil(F.sum(F.when(F.col("guest") == side, F.col("n"))) / TILE).alias(name)
          for side, name in ((True, "guest_tiles"), (False, "host_tiles")))
    ).where("guest_tiles > 1 or host_tiles > 1")
    dealt = rows.join(F.broadcast(large) if large.count() <= BROADCAST_PLACES else large, ["kind", "place"], "left")
    own, others = (F.when(F.col("guest"), F.coalesce(a, F.lit(1))).otherwise(F.coalesce(b, F.lit(1)))
                   for a, b in (("guest_tiles", "host_tiles"), ("host_tiles", "guest_tiles")))
    dealt = (dealt.withColumn("own", F.pmod(F.xxhash64("id"), own))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), others - 1))))
    tiles = dealt.join(sets, "id").groupBy(
        "kind", "place", F.when(F.col("guest"), F.col("own")).otherwise(F.col("other")).alias("guests"),
        F.when(F.col("guest"), F.col("other")).otherwise(F.col("own")).alias("hosts"),
    ).agg(F.collect_list(F.struct("id", "component", "guest", "shingles")).alias("rows"), F.count_if("guest").alias("n"))
    return tiles.where("n between 1 and size(rows) - 1").select("rows").mapInArrow(compare, "a bigint, b bigint")


def _star_pairs(left: DataFrame) -> DataFrame:
    """Each bucket's head with all other components, and its probe with all rows outside."""
    return (left.where("component != head.component").select(F.col("head.id").alias("a"), F.col("id").alias("b"))
            .union(left.where("outside").select("probe", "id")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, work: Workspace, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for every row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets have ``100 * intersection >=
    percent * union``.  ``component_id`` is the smallest id that links lead to.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    every = work.keep(_fingerprints(docs, shingle_words))
    filled = every.where("doc_id is not null and set_key is not null")
    first = work.keep(filled.groupBy("set_key").agg(F.min("doc_id").alias("id")))
    # One document stands for all with the same set.
    prints = work.keep(filled.join(first, "set_key").where("doc_id = id")
                       .select("id", "signature", "sketch").dropDuplicates(["id"]))
    spread = _buckets(prints)
    shared = spread.groupBy("bucket").agg(F.count("id").alias("n")).where("n > 1").select("bucket")
    left = work.keep(spread.join(shared, "bucket"))
    sets = work.keep(_sets_of(docs, left.select("id").distinct(), shingle_words))
    found = left.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
    number, before = 0, None
    while True:
        left, outside = _open_buckets(left, found, number, work)
        if not outside:
            break
        last = before is not None and 2 * outside > before
        if last:
            links = _all_links(left, sets, percent)
        else:
            links = _verified(_alike(_ordered(_star_pairs(left)), prints, percent / 100), sets, percent)
        found = connected_components(work.keep(links).union(found), work)
        if last:
            break
        number, before = number + 1, outside
        left = left.where("id != head.id").select("bucket", "id")

    found = found.withColumnRenamed("node", "id")
    return (every.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left").join(found, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
