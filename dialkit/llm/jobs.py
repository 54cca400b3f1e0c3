"""The operators applied to the standard tables, one function a job.

Every function takes ``(spark, tables_dir)`` and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialkit.llm import (decontamination, filter_audit, hard_negatives, language_model, license_scan, near_duplicates,
                         repeated_passages, repeated_strings, secret_scan, source_mix, token_files, toxicity, vector_search)
from dialkit.llm.tables import Workspace, table

TOKENIZER = "byte_bpe_50k.json"
TOXIC_FROM = 0.3


def _part(divisor: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind and all spans."""
    return secret_scan.summarise(secret_scan.find_secrets(table(spark, tables_dir, "documents")))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near copies it belongs to, on word pairs."""
    return near_duplicates.near_duplicates(
        table(spark, tables_dir, "documents"), Workspace(spark, "near_duplicates"), shingle_words=2)


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the documents."""
    return license_scan.find_licenses(table(spark, tables_dir, "documents"), Workspace(spark, "license_scan"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    return language_model.score_held_out(
        table(spark, tables_dir, "documents"), _part(10) == 0, Workspace(spark, "language_model"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return vector_search.top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0,
                               Workspace(spark, "vector_search"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that lose passages which stand elsewhere too, with what is left of them."""
    return repeated_passages.remove_repeats(table(spark, tables_dir, "documents"), Workspace(spark, "repeated_passages"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weights 1, 2, 3 takes of every document."""
    mixed = source_mix.mix_sources(table(spark, tables_dir, "documents"), Workspace(spark, "source_mix"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the place of each."""
    return decontamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of the ids are kept out of the fit."""
    docs, held_out = table(spark, tables_dir, "documents"), _part(4) == 2
    machine = toxicity.train(docs, table(spark, tables_dir, "labels"), ~held_out)
    return toxicity.score(docs, machine).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to a token file and describe each from what is read back."""
    path = f"{Workspace(spark, 'tokens').path}/segments"
    token_files.write_tokens(table(spark, tables_dir, "documents"), path,
                             os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_files.read_token_digests(spark, path)


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size and digest once strings of 400 bytes that stand elsewhere too are removed."""
    return repeated_strings.digests(repeated_strings.remove_repeats(
        table(spark, tables_dir, "documents"), Workspace(spark, "repeated_strings")))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in each part of the documents, in every order."""
    counts = filter_audit.count_failures(spark, f"{tables_dir}/documents.parquet", table(spark, tables_dir, "labels"),
                                         Workspace(spark, "filter_audit"))
    return filter_audit.every_order(counts)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh row's label is moved to the next of ten."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, label,
                                         Workspace(spark, "hard_negatives"))
