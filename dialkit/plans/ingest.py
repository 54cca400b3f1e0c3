"""Ingest of raw answer and respondent files, merging, and restartable loads.

Files are read with the declared schema after checking that each file's
own schema fits it, so a drifted file fails the job instead of loading as
NULLs.  Invalid rows are not dropped: they go to a quarantine table with the
first reason that applies, and the job checks that valid + quarantined +
removed repeats equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialkit.functions.columns import month_label
from dialkit.sources.stored import StoredTables
from dialkit.sources.tables import SCHEMAS, bounded_broadcast
from dialkit.streaming.answers import run, stream_table

ANSWER_KEY = ["dj_record_ext_id", "question_id"]


class SchemaMismatch(ValueError):
    """An input file's columns or types differ from the declaration."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files with ``schema``; fail when a file does not fit it."""
    found = spark.read.parquet(path).schema
    have = {f.name: f.dataType for f in found.fields}
    problems = [f"{f.name}: expected {f.dataType.simpleString()}, found "
                f"{have[f.name].simpleString() if f.name in have else 'nothing'}"
                for f in schema.fields if have.get(f.name) != f.dataType]
    if problems:
        raise SchemaMismatch(f"{path} does not fit the declared schema: {'; '.join(problems)}")
    return spark.read.schema(schema).parquet(path)


def _check_balance(obs: Observation, valid: int, quarantined: int, repeats: int) -> None:
    total = obs.get["rows"]
    if valid + quarantined + repeats != total:
        raise RuntimeError(f"ingest lost rows: {valid} valid + {quarantined} quarantined + "
                           f"{repeats} repeats != {total} input")


def ingest_answers(spark: SparkSession, path: str, respondents: DataFrame, questions: DataFrame,
                   out_root: str) -> DataFrame:
    """Validate, deduplicate and store answer rows by month; return the stored rows."""
    obs = Observation("answer_ingest")
    raw = read_declared(spark, path, SCHEMAS["question_answer"]).observe(obs, F.count(F.lit(1)).alias("rows"))
    known_resp = respondents.select(F.col("id").alias("dj_record_ext_id")).distinct() \
        .withColumn("_resp", F.lit(True))
    known_q = bounded_broadcast(questions.select(F.col("id").alias("question_id")).distinct()
                                .withColumn("_q", F.lit(True)))
    checked = raw.join(known_resp, "dj_record_ext_id", "left").join(known_q, "question_id", "left")
    reason = (F.when(F.col("createdate").isNull(), "null_createdate")
              .when(F.col("_resp").isNull(), "no_respondent")
              .when(F.col("_q").isNull(), "no_question"))
    cols = list(SCHEMAS["question_answer"].fieldNames())
    staged = checked.select(*cols, reason.alias("reason")).persist()
    try:
        staged.where(F.col("reason").isNotNull()).write.parquet(f"{out_root}/quarantine")
        # Range-partitioning on the full row, time first, satisfies the
        # distinct's clustering and gives each task a contiguous time range,
        # so the month-partitioned write produces few files per task.
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        valid = (staged.where(F.col("reason").isNull()).select(*cols)
                 .repartitionByRange(n, "createdate", "dj_record_ext_id", "question_id", "answer")
                 .distinct()
                 .withColumn("period", month_label("createdate")))
        valid.sortWithinPartitions("period").write.partitionBy("period").parquet(f"{out_root}/question_answer")
        n_valid_rows = staged.where(F.col("reason").isNull()).count()
    finally:
        staged.unpersist()
    stored = spark.read.parquet(f"{out_root}/question_answer")
    quarantined = spark.read.parquet(f"{out_root}/quarantine").count()
    n_stored = stored.count()
    _check_balance(obs, n_stored, quarantined, n_valid_rows - n_stored)
    return stored.select(*cols, "period")


def ingest_respondents(spark: SparkSession, path: str, contacts: DataFrame, out_root: str) -> DataFrame:
    """Store respondent rows by load month; rows without a contact are quarantined."""
    obs = Observation("respondent_ingest")
    raw = read_declared(spark, path, SCHEMAS["dj_record_ext"]).observe(obs, F.count(F.lit(1)).alias("rows"))
    known = contacts.select(F.col("id").alias("dj_record_id")).distinct().withColumn("_c", F.lit(True))
    checked = raw.join(known, "dj_record_id", "left")
    cols = list(SCHEMAS["dj_record_ext"].fieldNames())
    (checked.where(F.col("_c").isNull()).select(*cols, F.lit("no_contact").alias("reason"))
     .write.parquet(f"{out_root}/quarantine"))
    (checked.where(F.col("_c").isNotNull()).select(*cols).hint("rebalance", F.col("period"))
     .write.partitionBy("period").parquet(f"{out_root}/dj_record_ext"))
    stored = spark.read.parquet(f"{out_root}/dj_record_ext")
    _check_balance(obs, stored.count(), spark.read.parquet(f"{out_root}/quarantine").count(), 0)
    return stored.select(*cols)


# ---------------------------------------------------------------- merging

def latest_per_key(df: DataFrame, keys: list[str] = ANSWER_KEY) -> DataFrame:
    """One row per key: latest createdate (NULL earliest), ties by greatest answer.

    ``max`` over a struct compares its fields in order with NULL lowest,
    which is exactly that rule; it is an ordinary aggregate, so it combines
    map-side and a respondent with many rows never lands whole in one task.
    """
    best = F.max(F.struct(F.col("createdate"), F.col("answer"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, F.col("_best.answer").alias("answer"), F.col("_best.createdate").alias("createdate"))


LATEST_ANSWERS = "latest_answers"


def _respondent_range(width: int) -> Column:
    """Respondents with neighbouring ids, who were called at about the same time and so answer together."""
    return F.coalesce(F.floor(F.col("dj_record_ext_id") / F.lit(width)), F.lit(-1)).cast("string")


def _latest_by_range(answers: DataFrame) -> DataFrame:
    """The latest answers, dealt to tasks by ranges of respondents: found and written to their parts in one move."""
    return latest_per_key(answers.repartitionByRange("dj_record_ext_id"))


def store_latest_answers(answers: DataFrame, store: StoredTables, width: int = 1_000_000) -> None:
    """Store the latest answer of each key, in parts of ``width`` respondent ids."""
    store.store(LATEST_ANSWERS, _latest_by_range(answers), _respondent_range(width), gathered=True)


def upsert_answers(batch: DataFrame, store: StoredTables, changes_path: str, width: int = 1_000_000) -> DataFrame:
    """Merge ``batch`` into the stored answers: later rows replace matched keys, new keys are added.

    Returns the rows that changed, stored at ``changes_path``.  Only parts with such rows are read and written again,
    so merging a batch twice changes nothing.
    """
    def parts_of(df: DataFrame) -> list[str]:
        return [p for (p,) in df.select(_respondent_range(width)).distinct().collect()]

    version = F.struct("createdate", "answer")
    before = store.read(LATEST_ANSWERS, parts_of(batch)).select(*ANSWER_KEY, version.alias("_before"))
    (latest_per_key(batch).join(before, ANSWER_KEY, "left")
     .where(F.col("_before").isNull() | (version > F.col("_before"))).drop("_before").write.parquet(changes_path))
    changes = batch.sparkSession.read.parquet(changes_path)
    parts = parts_of(changes)
    if parts:
        merged = _latest_by_range(store.read(LATEST_ANSWERS, parts).unionByName(changes))
        store.replace(LATEST_ANSWERS, merged, _respondent_range(width), parts, gathered=True)
    return changes


# ---------------------------------------------------------------- restartable load

def incremental_answer_load(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            max_files_per_trigger: int | None = 1, stop_after_batches: int | None = None) -> None:
    """Append answer files to a month-partitioned table, exactly once.

    The file sink logs each committed batch next to the data and the
    checkpoint records consumed files, so a restart continues where the
    stopped run left off; readers only see files of committed batches.
    ``stop_after_batches`` ends the run early, as an interruption would.
    A batch takes ``max_files_per_trigger`` files, or all that have arrived.
    """
    s = stream_table(spark, source, max_files_per_trigger=max_files_per_trigger) \
        .withColumn("period", month_label("createdate"))
    w = (s.writeStream.format("parquet").option("path", sink).partitionBy("period")
         .outputMode("append"))
    if stop_after_batches is None:
        run(w, checkpoint)
        return
    q = w.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()
    try:
        while True:
            q.awaitTermination(0.2)
            progress = q.recentProgress
            done = [p for p in progress if p.get("numInputRows", 0) > 0]
            if len(done) >= stop_after_batches or (progress and not q.isActive):
                break
    finally:
        q.stop()
