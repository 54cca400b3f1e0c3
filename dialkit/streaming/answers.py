"""Structured Streaming jobs over the answer feed and the staging feed.

Sources are Parquet file streams read with the declared schema; each run
uses a checkpoint folder, so a stopped query resumes from its saved offsets
and state.  Outputs are exactly-once: append-only results go to Spark's file
sink (a batch's files become visible only when its commit is logged), and
updating results go through ``Ledger`` (one overwritten folder per batch).

Nothing is dropped for lateness: aggregations run in update mode without an
event-time watermark, which keeps one state row per key (per question and
answer, per question and hour, per respondent and question).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialkit.operators.matching import TemplateMatcher
from dialkit.operators.ordinal import prefix_max_before
from dialkit.plans.survey import asked_questions, respondents_with_campaign
from dialkit.session import STATE_CONF, settings
from dialkit.sources.tables import SCHEMAS, Tables
from dialkit.streaming.ledger import Ledger, null_safe_join

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def stream_table(spark: SparkSession, source: str, table: str = "question_answer",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``table`` rows from a folder or glob ``source``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` and wait until its input is consumed.

    Its state is kept on disk, whatever store the session names.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    with settings(SparkSession.active(), STATE_CONF):
        q = w.start()
    q.awaitTermination()
    return q


# ------------------------------------------------------------ running counts

def answer_counts(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                  stop_after: int | None = None) -> DataFrame:
    """Running rows and distinct respondents per (question, answer).

    Two queries share the source: one counts rows, one counts first
    arrivals of (question, answer, respondent) after a state-store dedupe.
    Both write updated totals to ledgers; the result joins their latest
    values, a NULL answer being its own group.
    """
    rows_l = Ledger(spark, f"{root}/rows")
    resp_l = Ledger(spark, f"{root}/respondents")
    s = stream_table(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = s.groupBy("question_id", "answer").agg(F.count(F.lit(1)).alias("answers"))
    resp = (s.dropDuplicates(["question_id", "answer", "dj_record_ext_id"])
            .groupBy("question_id", "answer").agg(F.count(F.lit(1)).alias("respondents")))
    for df, ledger, name in ((rows, rows_l, "rows"), (resp, resp_l, "respondents")):
        run(df.writeStream.outputMode("update").foreachBatch(_limited(ledger.sink, stop_after)),
            f"{root}/_checkpoints/{name}")
    return answer_counts_result(rows_l, resp_l)


def answer_counts_result(rows_l: Ledger, resp_l: Ledger) -> DataFrame:
    a = rows_l.latest(["question_id", "answer"], ["answers"])
    b = resp_l.latest(["question_id", "answer"], ["respondents"])
    return null_safe_join(a, b, ["question_id", "answer"]).select(
        "question_id", "answer", "answers", "respondents")


class StreamStopped(RuntimeError):
    """Raised inside ``foreachBatch`` to simulate a query stopped mid-stream."""


def _limited(sink, stop_after: int | None):
    if stop_after is None:
        return sink
    seen = {"n": 0}

    def wrapped(df, batch_id):
        if seen["n"] >= stop_after:
            raise StreamStopped(f"stopped before batch {batch_id}")
        sink(df, batch_id)
        seen["n"] += 1
    return wrapped


# ------------------------------------------------------------ dedupe

def dedupe_answers(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each distinct answer row on once, at its first arrival.

    The dedupe state holds one key per distinct row; the file sink commits
    each batch atomically, so a restart neither loses nor repeats rows.
    """
    s = stream_table(spark, source, max_files_per_trigger=max_files_per_trigger)
    cols = ["dj_record_ext_id", "question_id", "answer", "createdate"]
    run(s.dropDuplicates(cols).writeStream.format("parquet").option("path", sink).outputMode("append"),
        checkpoint)
    return spark.read.parquet(sink).select(*cols)


# ------------------------------------------------------------ hourly windows

def hourly_answers(spark: SparkSession, source: str, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer rows per question and hour window of ``createdate``.

    Every window stays open, so a row counts however late it arrives, and a count holds until further rows do.
    """
    # Windows need a TIMESTAMP column; the session runs in UTC, so the cast keeps the
    # wall-clock value and the window starts cast back.
    rows = (stream_table(spark, source, max_files_per_trigger=max_files_per_trigger)
            .where(F.col("createdate").isNotNull())
            .groupBy("question_id", F.window(F.col("createdate").cast("timestamp"), "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("answers"))
            .select("question_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "answers"))
    ledger = Ledger(spark, f"{root}/hourly")
    run(rows.writeStream.outputMode("update").foreachBatch(ledger.sink), f"{root}/_checkpoints/hourly")
    return ledger.latest(["question_id", "window_start"], ["answers"])


# ------------------------------------------------------------ completed interviews

def completed_interviews(t: Tables, source: str, root: str, max_files_per_trigger: int | None = None,
                         stop_after: int | None = None) -> DataFrame:
    """Interviews in which every question of the campaign is answered, and since when.

    The stream keeps when each question of a respondent was first answered; a late row can only move that back.
    """
    s = stream_table(t.spark, source, max_files_per_trigger=max_files_per_trigger)
    first = (s.where(F.col("answer").isNotNull() & F.col("createdate").isNotNull())
             .groupBy("dj_record_ext_id", "question_id").agg(F.min("createdate").alias("answered_at")))
    ledger = Ledger(t.spark, f"{root}/first_answers")
    run(first.writeStream.outputMode("update").foreachBatch(_limited(ledger.sink, stop_after)),
        f"{root}/_checkpoints/first_answers")
    return completed_interviews_so_far(t, ledger)


def completed_interviews_so_far(t: Tables, first_answers: Ledger) -> DataFrame:
    """The interviews complete by the batches that ``first_answers`` holds; it can be read while the stream runs.

    Questionnaires are taken as they are now, so a question archived later no longer holds interviews open.
    """
    first = first_answers.latest(["dj_record_ext_id", "question_id"], ["answered_at"])
    if first is None:
        return t.spark.createDataFrame([], "dj_record_ext_id bigint, dj_id bigint, questions bigint, completed_at timestamp_ntz")
    asked = asked_questions(t)
    asked = asked.join(asked.groupBy("dj_id").agg(F.count(F.lit(1)).alias("questions")), "dj_id")
    return (first.join(respondents_with_campaign(t).select("dj_record_ext_id", "dj_id"), "dj_record_ext_id")
            .join(t.broadcast_derived(asked, "dj", "app_question_staff", "question"), ["dj_id", "question_id"])
            .groupBy("dj_record_ext_id", "dj_id", "questions")
            .agg(F.count(F.lit(1)).alias("answered"), F.max("answered_at").alias("completed_at"))
            .where("answered = questions").select("dj_record_ext_id", "dj_id", "questions", "completed_at"))


# ------------------------------------------------------------ sessions

def respondent_sessions(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions per respondent: answers separated by more than 30 minutes split.

    A late answer may join two sessions, so none is ever final.  The stream therefore keeps arrival times only, in its
    exactly-once sink and without state, and sessions are read off them.
    """
    s = (stream_table(spark, source, max_files_per_trigger=max_files_per_trigger)
         .where(F.col("createdate").isNotNull()).select("dj_record_ext_id", "createdate"))
    run(s.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return sessions(spark.read.schema(s.schema).parquet(sink))


def sessions(times: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions of (dj_record_ext_id, createdate) rows; a gap of exactly ``gap_micros`` continues one."""
    w = Window.partitionBy("dj_record_ext_id").orderBy("at")
    at = F.unix_micros(F.col("createdate").cast("timestamp")).alias("at")
    gap = F.col("at") - F.lag("at").over(w)
    return (times.groupBy("dj_record_ext_id", "createdate", at).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("starts", (F.coalesce(gap, F.lit(gap_micros + 1)) > gap_micros).cast("int"))
            .withColumn("session", F.sum("starts").over(w))
            .groupBy("dj_record_ext_id", "session")
            .agg(F.min("createdate").alias("session_start"), F.max("createdate").alias("session_end"), F.sum("n").alias("answers"))
            .drop("session"))


# ------------------------------------------------------------ blacklist flags

def blacklist_flags(spark: SparkSession, source: str, black_list: DataFrame, templates: DataFrame,
                    sink: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged rows flagged against the blacklist and templates as they arrive.

    The blacklist is a static side joined to the stream; templates are
    literal patterns evaluated per row.
    """
    m = TemplateMatcher(templates)
    listed = (black_list.select(F.col("phone").alias("_bl")).where(F.col("_bl").isNotNull()).distinct()
              .withColumn("_hit", F.lit(True)))
    s = stream_table(spark, source, "import_phones", max_files_per_trigger)
    flagged = (s.join(listed, F.col("phone") == F.col("_bl"), "left")
               .select("import_id", "phone", F.coalesce(F.col("_hit"), F.lit(False)).alias("exact"),
                       m.any(F.col("phone")).alias("template"))
               .where(F.col("exact") | F.col("template")))
    run(flagged.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink).select("import_id", "phone", "exact", "template")


# ------------------------------------------------------------ late arrivals

def late_answers(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows more than a day behind the event-time frontier, per calendar day.

    Stream order is file name, then row position in the file.  Within a
    batch the frontier before each row is a distributed prefix maximum;
    across batches it is carried as one number per committed batch.
    """
    s = stream_table(spark, source, max_files_per_trigger=max_files_per_trigger).select(
        "createdate", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    late_l = Ledger(spark, f"{root}/late")
    front_l = Ledger(spark, f"{root}/frontier")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        before = front_l.rows()
        carried = None
        if before is not None:
            v = before.where(F.col("batch_id") < batch_id).agg(F.max("frontier")).collect()[0][0]
            carried = v
        init = F.lit(carried).cast("timestamp_ntz") if carried is not None else None
        scanned = prefix_max_before(df, [F.col("_file").asc(), F.col("_row").asc()], "createdate",
                                    "frontier", initial=init)
        micros = (F.unix_micros(F.col("frontier").cast("timestamp"))
                  - F.unix_micros(F.col("createdate").cast("timestamp")))
        late = (scanned.where(F.col("createdate").isNotNull() & F.col("frontier").isNotNull()
                              & (micros > F.lit(LATE_AFTER_MICROS)))
                .select(F.to_date("createdate").alias("day"),
                        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))
        late_l.sink(late, batch_id)
        top = df.agg(F.max("createdate").alias("m")).collect()[0][0]
        newest = max([x for x in (carried, top) if x is not None], default=None)
        front_l.sink(spark.createDataFrame([(newest,)], "frontier timestamp_ntz"), batch_id)

    run(s.writeStream.foreachBatch(per_batch), f"{root}/_checkpoints/late")
    rows = late_l.rows()
    if rows is None:
        return spark.createDataFrame([], "day date, late_rows bigint, max_delay_seconds bigint")
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("late_rows"),
                                   F.max("delay_seconds").alias("max_delay_seconds"))
