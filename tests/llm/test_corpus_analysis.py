"""Repeated strings, filter interactions and hard negatives against plain versions on small rows.

All texts, ids and vectors are made up for the tests.
"""

import hashlib
import itertools
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialkit.llm import filter_audit, hard_negatives, repeated_strings
from dialkit.llm.tables import Workspace

DOCS = "doc_id bigint, text string, lang string, n int, id int, covered string"


def docs_frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 1, 2, "x") for i, t, lang in rows], DOCS)


def letters(rng, n):
    return "".join(rng.choices("abcde fgh\nijü€", k=n))


# ---------------------------------------------------------------- repeated strings

def strip_repeats(texts, length=400):
    """Every string of every text counted."""
    places = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if places[t[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(1 for g, _ in itertools.groupby(gone) if g)
        out.append((len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.fixture(scope="module")
def passages():
    rng = random.Random(3)
    long, edge, short = letters(rng, 1500), letters(rng, 390), letters(rng, 300)
    texts = [letters(rng, rng.randrange(0, 900)) for _ in range(20)]
    for n in range(1, 30):  # passages at all alignments, whole and in part
        a, b = rng.randrange(0, 700), rng.randrange(700, 1500)
        texts.append(letters(rng, n * 7) + long[a:b] + letters(rng, rng.randrange(0, 300)))
    texts += [letters(rng, 50 + n) + edge + letters(rng, 60) for n in range(5)]
    texts += [short, short, long, long, long + "!", "a" * 900, "b" * 399, "b" * 399, "", None, None]
    return texts


def test_repeated_strings_match_counting_all(spark, passages, monkeypatch):
    rows = [(i, t, "en") for i, t in enumerate(passages)]
    expected = strip_repeats([(t or "").encode() for t in passages])
    for bucket_bytes in (32 << 20, 5000):
        monkeypatch.setattr(repeated_strings, "BUCKET_BYTES", bucket_bytes)
        found = repeated_strings.digests(repeated_strings.remove_repeats(
            docs_frame(spark, rows).repartition(5), Workspace(spark, "test"))).collect()
        assert [tuple(r[1:]) for r in sorted(found)] == expected


def test_repeated_strings_in_rows_without_ids_and_empty_tables(spark, passages):
    text = passages[-9]
    rows = [(None, text, "en"), (None, text, "en"), (7, text + "x", None), (7, "another text", None)]
    found = repeated_strings.digests(repeated_strings.remove_repeats(docs_frame(spark, rows), Workspace(spark, "test"))).collect()
    expected = strip_repeats([t.encode() for _, t, _ in rows])
    assert sorted(tuple(r[1:]) for r in found) == sorted(expected)
    assert repeated_strings.remove_repeats(docs_frame(spark, []), Workspace(spark, "test")).count() == 0


def test_shuffle_files_go_once_an_intermediate_table_is_written(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffle_files()
    kept = Workspace(spark, "test").keep(spark.range(1000).repartition(4, "id"))
    deadline = time.monotonic() + 10
    while (left := shuffle_files() - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left
    assert kept.count() == 1000


# ---------------------------------------------------------------- filter interactions

def audit(docs, labels):
    """Every order applied to every document in turn."""
    out = Counter()
    good, toxic = ({i for i, *v in labels if v[k] == 1} for k in (0, 1))
    fails = []
    for i, text, lang in docs:
        t = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", t) if w]
        failed = {f for f, bad in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
            re.search("[#$%&*|]", t), i is not None and any(j is not None and j < i and (u or "") == t for j, u, _ in docs))) if bad}
        fails.append((i, lang or "", failed))
    for order in map("".join, itertools.permutations("ABCDE")):
        for i, part, failed in fails:
            first = next((f for f in order if f in failed), None)
            for step, f in enumerate(order, 1):
                key = part, order, step
                gone = first is not None and order.index(first) < step - 1
                out[(*key, "kept")] += first is None or order.index(first) >= step
                out[(*key, "removed")] += first == f
                out[(*key, "redundant")] += gone and f in failed
                out[(*key, "unique_fails")] += failed == {f}
                out[(*key, "good_lost")] += first == f and i in good
                out[(*key, "toxic_lost")] += first == f and i in toxic
                out[part, f, "shapley"] += first == f
    return out


@pytest.fixture(scope="module")
def audited(spark, tmp_path_factory):
    rng = random.Random(11)
    many = lambda n, spread: " ".join(f"w{rng.randrange(spread)}" for _ in range(n))
    texts = [many(150, 5000), many(150, 60), many(20, 500), "ABC " + many(120, 9000), "Price: $5 | " + many(130, 9000), "CAPS ONLY", None, "", "ä€ " * 3]
    docs = [(i, texts[rng.randrange(len(texts))] if rng.random() < 0.7 else many(110, 3000), rng.choice(["en", "de", None, ""])) for i in range(90)]
    docs += [(None, texts[0], "en"), (None, texts[0], "en"), docs[3], (docs[4][0], docs[4][1], "fr")]
    rng.shuffle(docs)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 90, 2)] + [(4, 1, 1), (0, 1, 1)]
    path = str(tmp_path_factory.mktemp("audit"))
    docs_frame(spark, docs).repartition(6).write.parquet(f"{path}/documents.parquet")
    return path, docs, labels


def test_filter_orders_match_applying_them(spark, audited):
    path, docs, labels = audited
    table = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    expected = audit(docs, labels)
    for files in (6, 1):  # one batch, and several with ids that arrive late
        counts = filter_audit.count_failures(spark, f"{path}/documents.parquet", table, Workspace(spark, "test"), files)
        assert counts.agg(F.sum("n")).first()[0] == len(docs)
        rows = filter_audit.every_order(counts).collect()
        assert len(rows) == 600 * len({lang or "" for _, _, lang in docs})
        for r in rows:
            for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
                assert r[name] == expected[r.part, r.filter_order, r.step, name], (r, name)
            assert r.shapley == expected[r.part, r.filter_order[r.step - 1], "shapley"]


def test_filter_audit_of_an_empty_table(spark, tmp_path):
    docs_frame(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    counts = filter_audit.count_failures(spark, f"{tmp_path}/documents.parquet", labels, Workspace(spark, "test"))
    assert filter_audit.every_order(counts).count() == 0


# ---------------------------------------------------------------- hard negatives

def mine(rows, k=5):
    """All pairs scored."""
    rows = [(i, label, [int(np.floor(256 * float(x))) for x in v]) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, label, v in (r for r in rows if r[0] % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:k]:
            fit = [(i, -s) for s, i, same in scored if not same and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(a, positive, n, i, -p, s) for n, (i, s) in enumerate(fit[:k], 1)}
    return out


@pytest.mark.parametrize("large", [1, 3e5])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, large):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "SEARCH_ROWS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (large * (centres[i % 6] + rng.normal(size=8) * 0.4)).tolist(), int(rng.integers(4))) for i in range(400)]
    rows += [(i, rows[0][1], i % 2) for i in range(400, 560)]  # one vector many times
    rows += [(600, None, 1), (601, [None] * 8, 1), (602, [float("nan")] * 8, 1), (603, rows[1][1], None), (None, rows[1][1], 1),
             (610, [0.0] * 8, 1), (620, rows[2][1][:5], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").withColumn("cell", F.lit("x"))
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, F.col("label"), Workspace(spark, "test")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == mine(rows)


def test_rows_of_a_node_lie_within_its_radius():
    points = np.random.default_rng(3).normal(size=(2000, 8)).round(3)
    norm = np.sqrt((points ** 2).sum(axis=1).max())
    tree, points = hard_negatives.CoverTree(points, norm), hard_negatives.one_norm(points, norm)
    for centre, radius, first, last in zip(tree.centres, tree.radii, tree.first, tree.last):
        away = np.sqrt(((points[tree.order[first:last]] - centre) ** 2).sum(axis=1))
        assert away.max() <= radius + 1e-9


def test_searches_skip_cells_out_of_reach(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 50)
    rng = np.random.default_rng(4)
    rows = [(i, (10 * np.eye(8)[i % 8] + rng.normal(size=8) * 0.1).tolist(), 0, i == 0) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id bigint, v array<double>, label bigint, asks boolean")
    cells = hard_negatives.Cells(table, Workspace(spark, "test"))
    search = table.where("asks").selectExpr("vec_id", "v as asked", "90L as low", "120L as high", "-1 as done")
    assert len(cells.centres) == 9 and cells.reached(search).count() < 5


def test_no_anchors_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1)], "vec_id bigint, embedding array<double>, label int")
    for table in (vectors, vectors.where("false")):
        assert hard_negatives.hard_negatives(table, F.col("vec_id") == 9, F.col("label"), Workspace(spark, "test")).count() == 0
