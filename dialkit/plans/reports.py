"""Campaign and respondent reports over the fact tables.

All are aggregations with map-side partial aggregation, so a campaign
holding a large share of the rows is combined inside each task before the
shuffle.  Windows run only over already-aggregated rows (one per campaign
and day, or per question and month), except the callback queue, whose
numbering uses the skew-safe ordinal operator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialkit.functions.columns import is_active, month_label
from dialkit.operators.ordinal import ordinal_within_groups, top_k_per_group
from dialkit.plans.survey import respondents_with_campaign
from dialkit.sources.tables import CAUSE_BLACK_LIST, CAUSE_DONE, CAUSE_QUEUE, Tables


def respondent_last_activity(t: Tables) -> DataFrame:
    return t.question_answer.groupBy("dj_record_ext_id").agg(
        F.count(F.lit(1)).alias("answers"), F.countDistinct("question_id").alias("questions"),
        F.min("createdate").alias("first_at"), F.max("createdate").alias("last_at"))


def campaign_daily_progress(t: Tables) -> DataFrame:
    resp = respondents_with_campaign(t).select("dj_record_ext_id", "dj_id")
    first = (t.question_answer.where(F.col("createdate").isNotNull())
             .groupBy("dj_record_ext_id").agg(F.min("createdate").alias("first_at")))
    starts = first.join(resp, "dj_record_ext_id").select("dj_id", F.to_date("first_at").alias("day"))
    daily = starts.groupBy("dj_id", "day").agg(F.count(F.lit(1)).alias("new_respondents"))
    w = Window.partitionBy("dj_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("new_respondents").over(w))


def contacts_without_respondents(t: Tables) -> DataFrame:
    linked = t.dj_record_ext.select(F.col("dj_record_id").alias("id")).where(F.col("id").isNotNull())
    return t.dj_record.join(linked, "id", "left_anti").select(*t.dj_record.columns)


def answers_per_respondent(t: Tables) -> DataFrame:
    resp = respondents_with_campaign(t).select("dj_record_ext_id", "dj_id")
    per = t.question_answer.groupBy("dj_record_ext_id").agg(F.count(F.lit(1)).alias("n"))
    counted = resp.join(per, "dj_record_ext_id", "left").select(
        "dj_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("answer_rows"))
    return counted.groupBy("dj_id", "answer_rows").agg(F.count(F.lit(1)).alias("respondents"))


def interview_duration(t: Tables) -> DataFrame:
    g = (t.question_answer.where(F.col("createdate").isNotNull()).groupBy("dj_record_ext_id")
         .agg(F.min("createdate").alias("started"), F.max("createdate").alias("ended"),
              F.count(F.lit(1)).alias("answers")))
    return (g.where(F.col("ended") > F.col("started"))
            .select("dj_record_ext_id", "started", "ended",
                    F.timestamp_diff("SECOND", F.col("started"), F.col("ended")).alias("seconds"),
                    "answers"))


def _zone_codes(t: Tables) -> DataFrame:
    return t.small("time_zone").select(F.col("id").alias("timezone_id"), "code")


def hourly_call_outcomes(t: Tables) -> DataFrame:
    ext = t.dj_record_ext.where(F.col("callafterdate").isNotNull() & F.col("cause_codes_id").isNotNull())
    rows = ext.join(_zone_codes(t), "timezone_id", "left").select(
        "code", F.hour("callafterdate").alias("hour"), "cause_codes_id")
    agg = rows.groupBy("code", "hour").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count(F.when(F.col("cause_codes_id") == CAUSE_DONE, 1)).alias("done"))
    return agg.withColumn("done_rate", F.col("done") / F.col("respondents"))


def load_batch_summary(t: Tables) -> DataFrame:
    contacts = t.dj_record.select(F.col("id").alias("dj_record_id"), "dj_id")
    ext = t.dj_record_ext.where(F.col("load_id").isNotNull()).join(contacts, "dj_record_id", "left")
    return ext.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("respondents"), F.countDistinct("dj_id").alias("campaigns"),
        F.min("callafterdate").alias("first_call"), F.max("callafterdate").alias("last_call"),
        F.count(F.when(F.col("cause_codes_id") == CAUSE_DONE, 1)).alias("done"),
        F.countDistinct("period").alias("periods"))


def load_reconciliation(t: Tables) -> DataFrame:
    """Recorded loads against the respondents stored under them, one row per load id in either.

    Respondents are counted per load and contact campaign first, so a large load is spread
    over many tasks.
    """
    contacts = t.dj_record.select(F.col("id").alias("dj_record_id"), F.col("dj_id").alias("contact_dj_id"))
    stored = (t.dj_record_ext.where(F.col("load_id").isNotNull()).groupBy("load_id", "dj_record_id")
              .agg(F.count(F.lit(1)).alias("n"))
              .join(contacts.dropDuplicates(["dj_record_id"]), "dj_record_id", "left")
              .groupBy("load_id", "contact_dj_id")
              .agg(F.sum("n").alias("n"), F.count("dj_record_id").alias("contacts")))
    loads = (t.dj_load.where(F.col("id").isNotNull()).select(F.col("id").alias("load_id"), "dj_id", "countload")
             .dropDuplicates(["load_id"]).withColumn("recorded", F.lit(True)))
    total = stored.join(loads, "load_id", "full").groupBy("load_id").agg(
        F.coalesce(F.max("recorded"), F.lit(False)).alias("recorded"), F.max("dj_id").alias("dj_id"),
        F.max("countload").alias("countload"), F.coalesce(F.sum("n"), F.lit(0)).alias("respondents"),
        F.coalesce(F.sum("contacts"), F.lit(0)).alias("contacts"),
        F.coalesce(F.sum(F.when(F.col("contact_dj_id") != F.col("dj_id"), F.col("n"))), F.lit(0)).alias("foreign_respondents"))
    return total.select("load_id", "recorded", "dj_id", "countload", "respondents", "contacts",
                        (F.col("countload") - F.col("contacts")).alias("difference"), "foreign_respondents")


def status_breakdown(t: Tables) -> DataFrame:
    resp = respondents_with_campaign(t, active_only=False)
    return resp.groupBy("dj_id", "cause_codes_id").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.sum(is_active("archive").cast("long")).alias("active"))


def timezone_breakdown(t: Tables) -> DataFrame:
    resp = respondents_with_campaign(t).join(_zone_codes(t), "timezone_id", "left")
    return resp.groupBy("dj_id", "code").agg(F.count(F.lit(1)).alias("respondents"))


def operator_state_time(activity: DataFrame) -> DataFrame:
    """How long each operator spent in each logon state on each day.

    A state lasts until the session's next transition.  Time after midnight counts on the day it falls on.  A session's
    last state has no end, and one of over a day comes from a wrong date; both are left out.
    """
    moves = activity.where((F.col("table_name") == "logon_transition") & F.col("createdate").isNotNull()).select(
        "user_id", "session_id", "id", F.col("detail").alias("state"), F.to_date("createdate").alias("day"),
        F.unix_micros(F.col("createdate").cast("timestamp")).alias("since"))
    until = F.lead("since").over(Window.partitionBy("session_id").orderBy("since", "id"))
    midnight = F.unix_micros(F.date_add("day", 1).cast("timestamp"))
    states = moves.withColumn("until", until).where(F.col("until") - F.col("since") <= 86_400_000_000).withColumn("midnight", midnight)
    entry = lambda day, begun, micros: F.struct(day.alias("day"), F.lit(begun).alias("begun"), micros.alias("micros"))
    days = states.select("user_id", "state", F.inline(F.array(
        entry(F.col("day"), 1, F.least("until", "midnight") - F.col("since")),
        entry(F.date_add("day", 1), 0, F.col("until") - F.col("midnight"))))).where("begun = 1 or micros > 0")
    return days.groupBy("user_id", "day", "state").agg(
        F.sum("begun").cast("bigint").alias("changes"), F.expr("sum(micros) div 1000000").alias("seconds"))


def callback_queue(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Due respondents ranked per campaign by call time, then id.

    The ranking splits a large campaign across tasks (see
    ``ordinal_within_groups``) instead of sorting it in one.
    """
    dj = t.small("dj").where(is_active("archive")).select(F.col("id").alias("dj_id"))
    contacts = (t.dj_record.where(F.col("in_queue") & F.col("phone").isNotNull())
                .select(F.col("id").alias("dj_record_id"), "dj_id", "phone")
                .join(dj, "dj_id", "left_semi"))
    due = (t.dj_record_ext.where(is_active("archive") & (F.col("cause_codes_id") == CAUSE_QUEUE)
                                 & (F.col("callafterdate") <= F.lit(as_of).cast("timestamp_ntz")))
           .select("id", "dj_record_id", "callafterdate")
           .join(contacts, "dj_record_id")
           .select("dj_id", "id", "phone", "callafterdate"))
    ranked = ordinal_within_groups(due, ["dj_id"], [F.col("callafterdate").asc(), F.col("id").asc()],
                                   out="queue_pos", bounded_groups=True)
    return ranked.select("dj_id", "id", "phone", "callafterdate", F.col("queue_pos").cast("int"))


def daily_answer_volume(t: Tables) -> DataFrame:
    resp = respondents_with_campaign(t, active_only=False).select("dj_record_ext_id", "dj_id")
    rows = (t.question_answer.where(F.col("createdate").isNotNull())
            .select("dj_record_ext_id", F.to_date("createdate").alias("day"))
            .join(resp, "dj_record_ext_id"))
    return rows.groupBy("dj_id", "day").agg(
        F.count(F.lit(1)).alias("answers"), F.countDistinct("dj_record_ext_id").alias("respondents"))


def monthly_answer_trend(t: Tables) -> DataFrame:
    qa = t.question_answer.where(F.col("answer").isNotNull() & F.col("createdate").isNotNull())
    agg = (qa.select("question_id", month_label("createdate").alias("month"), "answer")
           .groupBy("question_id", "month", "answer").agg(F.count(F.lit(1)).alias("answers")))
    totals = agg.groupBy("question_id", "month").agg(F.sum("answers").alias("_total"))
    return (agg.join(totals, ["question_id", "month"])
            .select("question_id", "month", "answer", "answers",
                    (F.col("answers") / F.col("_total")).alias("share")))


def campaign_response_funnel(t: Tables) -> DataFrame:
    contacts = t.dj_record.groupBy("dj_id").agg(F.count(F.lit(1)).alias("contacts"))
    answering = t.question_answer.select(F.col("dj_record_ext_id")).distinct() \
        .withColumn("_answering", F.lit(True))
    resp = respondents_with_campaign(t, active_only=False).join(answering, "dj_record_ext_id", "left")
    act = is_active("archive")
    stats = resp.groupBy("dj_id").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.sum(act.cast("long")).alias("active"),
        F.sum((act & F.coalesce(F.col("_answering"), F.lit(False))).cast("long")).alias("answering"),
        F.sum((act & F.coalesce(F.col("cause_codes_id") == CAUSE_DONE, F.lit(False))).cast("long")).alias("done"),
        F.sum(F.coalesce(F.col("cause_codes_id") == CAUSE_BLACK_LIST, F.lit(False)).cast("long"))
        .alias("blacklisted"))
    out = (t.dj.select(F.col("id").alias("dj_id"))
           .join(contacts, "dj_id", "left").join(stats, "dj_id", "left"))
    cols = ["contacts", "respondents", "active", "answering", "done", "blacklisted"]
    return out.select("dj_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def top_answers_per_question(t: Tables, k: int = 5) -> DataFrame:
    counts = (t.question_answer.where(F.col("answer").isNotNull())
              .groupBy("question_id", "answer").agg(F.count(F.lit(1)).alias("answers")))
    top = top_k_per_group(counts, ["question_id"], [F.col("answers").desc(), F.col("answer").asc()],
                          k, out="rank", salt_cols=["answer"])
    return top.select("question_id", F.col("rank").cast("int"), "answer", "answers")
