"""Answers that miss their code only by letter case, spaces or repeated choices."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialkit.functions.columns import tokens
from dialkit.sources.tables import Tables


def _folded(c: Column | str) -> Column:
    return F.translate(c, ascii_uppercase, ascii_lowercase)


def answer_corrections(t: Tables) -> DataFrame:
    """(answer, standard_answer, rows) for each distinct answer that its codes would spell differently.

    A token stands for the tag that equals it, or else for the only tag that does so in another letter case.  An answer
    with any other token is free text and stays.  Distinct answers are shuffled once; finding their tags and
    joining them again keeps that partitioning.
    """
    tags = (t.question_answer_locale.where(F.col("tag").isNotNull()).groupBy(_folded("tag").alias("folded"))
            .agg(F.collect_set("tag").alias("tags")))
    answers = (t.question_answer.where(F.col("answer").isNotNull()).groupBy("answer").agg(F.count(F.lit(1)).alias("rows")))
    chosen = F.filter(F.transform(tokens("answer"), lambda x: F.trim(x)), lambda x: x != "")
    tag = (F.when(F.array_contains("tags", F.col("token")), F.col("token"))
           .when(F.size("tags") == 1, F.col("tags")[0]))
    found = (answers.select("answer", "rows", F.posexplode(chosen).alias("pos", "token"))
             .join(t.broadcast_derived(tags, "question_answer_locale"), _folded("token") == F.col("folded"), "left")
             .select("answer", "rows", "pos", tag.alias("tag")))
    in_order = F.sort_array(F.collect_list(F.struct("pos", "tag")))
    return (found.groupBy("answer", "rows").agg(F.count_if(F.col("tag").isNull()).alias("unknown"), in_order.alias("found"))
            .where("unknown = 0")
            .select("answer", F.array_join(F.array_distinct("found.tag"), ";").alias("standard_answer"), "rows")
            .where("answer != standard_answer"))


def standardise_answers(t: Tables, root: str) -> DataFrame:
    """Store all answers under ``root``, corrected, and return the corrections, which are stored beside them."""
    answer_corrections(t).write.parquet(f"{root}/corrections")
    corrections = t.spark.read.parquet(f"{root}/corrections")
    answers = t.question_answer
    corrected = F.coalesce("standard_answer", "answer").alias("answer")
    (answers.join(corrections.drop("rows"), "answer", "left")
     .select(*[corrected if c == "answer" else c for c in answers.columns])
     .write.parquet(f"{root}/question_answer.parquet"))
    return corrections
