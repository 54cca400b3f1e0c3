"""Data-quality checks, approximate statistics, sampling and phone linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialkit.operators.components import connected_components
from dialkit.operators.sketches import frequent_items, hybrid_distinct_count
from dialkit.plans.survey import respondents_with_campaign
from dialkit.sources.tables import Tables


def orphan_answers(t: Tables) -> DataFrame:
    """Answer rows that cannot be tied back, with the first failing link."""
    contacts = t.dj_record.select(F.col("id").alias("dj_record_id"), "dj_id", F.lit(True).alias("_contact"))
    dj = t.small("dj").select(F.col("id").alias("dj_id"), "app_id", F.lit(True).alias("_campaign"))
    qs = t.small("question").select(F.col("id").alias("question_id"), F.lit(True).alias("_question"))
    links = t.small("app_question_staff").select("app_id", "question_id").distinct() \
        .withColumn("_linked", F.lit(True))
    # Respondents meet their contacts first, so that the far more numerous answers move only once.
    broken = F.when(F.col("_contact").isNull(), "no_contact").when(F.col("_campaign").isNull(), "no_campaign").otherwise("")
    people = (t.dj_record_ext.select(F.col("id").alias("dj_record_ext_id"), "dj_record_id")
              .join(contacts, "dj_record_id", "left").join(dj, "dj_id", "left")
              .select("dj_record_ext_id", "app_id", broken.alias("_broken")))
    qa = t.question_answer
    j = (qa.join(people, "dj_record_ext_id", "left")
         .join(qs, "question_id", "left")
         .join(links, ["app_id", "question_id"], "left"))
    reason = (F.when(F.col("_broken").isNull(), "no_respondent")
              .when(F.col("_broken") != "", F.col("_broken"))
              .when(F.col("_question").isNull(), "no_question")
              .when(F.col("_linked").isNull(), "outside_questionnaire"))
    return (j.select(*qa.columns, reason.alias("reason")).where(F.col("reason").isNotNull()))


def repeated_answers(t: Tables) -> DataFrame:
    g = t.question_answer.groupBy("dj_record_ext_id", "question_id").agg(
        F.count(F.lit(1)).alias("answer_rows"), F.countDistinct("answer").alias("distinct_answers"),
        F.min("createdate").alias("first_at"), F.max("createdate").alias("last_at"))
    return g.where(F.col("answer_rows") >= 2)


def duplicate_contacts_in_campaign(t: Tables) -> DataFrame:
    g = (t.dj_record.where(F.col("phone").isNotNull()).groupBy("dj_id", "phone")
         .agg(F.count(F.lit(1)).alias("contacts"), F.min("id").alias("first_id"),
              F.max("id").alias("last_id")))
    return g.where(F.col("contacts") >= 2)


def duplicate_phones_across_campaigns(t: Tables) -> DataFrame:
    g = (t.dj_record.where(F.col("phone").isNotNull()).groupBy("phone")
         .agg(F.countDistinct("dj_id").alias("campaigns"), F.count(F.lit(1)).alias("contacts")))
    return g.where(F.col("campaigns") >= 2)


def approx_distinct_phones(t: Tables) -> DataFrame:
    est = hybrid_distinct_count(t.dj_record.where(F.col("phone").isNotNull()), "dj_id", "phone")
    all_campaigns = t.dj_record.select("dj_id").distinct()
    return (all_campaigns.join(est, "dj_id", "left")
            .select("dj_id", F.coalesce(F.col("estimate"), F.lit(0.0)).alias("phones_estimate")))


def approx_response_delay_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    resp = (respondents_with_campaign(t).where(F.col("callafterdate").isNotNull())
            .select("dj_record_ext_id", "dj_id", "callafterdate"))
    first = (t.question_answer.where(F.col("createdate").isNotNull())
             .groupBy("dj_record_ext_id").agg(F.min("createdate").alias("first_at")))
    micros = (F.unix_micros(F.col("first_at").cast("timestamp"))
              - F.unix_micros(F.col("callafterdate").cast("timestamp")))
    delays = resp.join(first, "dj_record_ext_id").select("dj_id", (micros / 1e6).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("dj_id").agg(F.count(F.lit(1)).alias("respondents"), q.alias("_q")) \
        .select("dj_id", "respondents", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))


def approx_top_answers(t: Tables, support: float = 0.0075, counters: int = 2000) -> DataFrame:
    """Frequent answers per question from mergeable per-task summaries.

    Every answer holding at least 1% of its question's rows is reported,
    none under 0.5%, with counts low by at most rows / (counters + 1).
    """
    qa = t.question_answer.where(F.col("answer").isNotNull()).select("question_id", "answer")
    items = frequent_items(qa, "question_id", "answer", counters)
    return (items.where(F.col("estimate") >= F.col("total") * F.lit(support))
            .select("question_id", "answer", F.col("estimate").cast("bigint").alias("answers_estimate")))


def stratified_respondent_sample(t: Tables, fraction: float = 0.01, seed: int = 20261215) -> DataFrame:
    """Bernoulli sample of active respondents, one hash draw per respondent id.

    The draw depends only on (seed, id), so it is reproducible and does not
    change with partitioning, and every campaign is sampled at the same rate.
    """
    buckets = 1_000_000
    resp = respondents_with_campaign(t).select("dj_id", F.col("dj_record_ext_id").alias("id"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(buckets))
    return resp.where(draw < F.lit(int(round(fraction * buckets))))


def phone_link_components(t: Tables) -> DataFrame:
    """Contacts grouped into people by shared phones or shared account codes."""
    contacts = t.dj_record.select(F.col("id").alias("node"))
    by_phone = t.dj_record.where(F.col("phone").isNotNull()).select(
        F.col("id").alias("node"), F.concat(F.lit("p:"), F.col("phone")).alias("key"))
    by_account = (t.dj_record_ext.where(F.col("dop1").isNotNull())
                  .select(F.col("dj_record_id").alias("node"), F.concat(F.lit("a:"), F.col("dop1")).alias("key"))
                  .join(contacts, "node", "left_semi"))
    comp = connected_components(contacts, by_phone.unionByName(by_account))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("component_id"), "component_size")
