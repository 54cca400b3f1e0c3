"""The stages from raw documents to token files on a small corpus.

All texts are made up for the test, insults included.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCS = "doc_id bigint, text string, source string, gone string, score double, of int, kept boolean"


def _write(spark, path, docs, labels, benchmark):
    rows = [(i, t, s, "x", 1.5, 2, None) for i, t, s in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    prose = lambda n: " ".join(f"word{rng.randrange(4000)}" for _ in range(n))
    item = prose(30)
    clean = [(i, prose(80), f"s{i % 3}") for i in range(60)]
    toxic = [(100 + i, prose(40) + " vile stupid scum", "s0") for i in range(40)]
    copies = [(200, clean[5][1], "s1"), (201, clean[5][1] + " end", "s2"), (202, clean[6][1], None)]
    leaks = [(300, prose(40) + " " + item + " " + prose(5), "s1")]
    rest = [(400, None, None), (401, "", "s1")]
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 0, 1) for i in range(30)]
    return [*clean, *toxic, *copies, *leaks, *rest], labels, [(1, item), (2, None)]


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path, corpus):
    _write(spark, str(tmp_path), *corpus)
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(60))
    assert not kept[0] & set(range(100, 140)) and clean | {200, 201, 202, 300} <= kept[0]
    assert kept[1] >= clean and not kept[1] & {200, 201, 202}
    assert kept[1] - kept[2] == {300}
    assert kept[3] <= kept[2]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_runs_on_an_empty_table(spark, tmp_path):
    _write(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.count("*")).first()[0] == 0
