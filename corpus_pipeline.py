"""From raw documents to token files, in stages that each read what the one before kept.

Every stage takes ``(spark, docs, tables_dir)``.  All but the last return the columns
of ``docs``, whatever they are, next to doc_id, text and source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialkit.llm import decontamination, jobs, near_duplicates, source_mix, token_files, toxicity
from dialkit.llm.tables import Workspace, spare_name, table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    gone = spare_name(docs, "gone")
    return docs.join(ids.select(F.col("doc_id").alias(gone)), docs["doc_id"] == F.col(gone), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    machine = toxicity.train(docs, table(spark, tables_dir, "labels"), F.lit(True))
    return toxicity.drop_toxic(docs, machine, jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by near copies, on five-word shingles."""
    found = near_duplicates.near_duplicates(docs, Workspace(spark, "near_duplicates"))
    return _without(docs, found.where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return _without(docs, decontamination.contaminated(docs, table(spark, tables_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come near their target weights."""
    return source_mix.repeat_documents(docs, source_mix.mix_sources(docs, Workspace(spark, "source_mix")))


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them."""
    path = f"{Workspace(spark, 'tokens').path}/segments"
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    return token_files.read_token_digests(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored and read again."""
    work, docs = Workspace(spark, "corpus_pipeline"), table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, tables_dir))
    return docs
