"""Learned scores and text grouping with Spark ML.

``interview_completion`` learns, from finished calls, which queued
respondents are likely to complete the interview.  Features come only from
the respondent row and its contact (never from the status being predicted):
call hour and weekday in UTC and in the respondent's zone, load month,
contact and load sizes, presence and length of the free fields, phone
format.  A gradient-boosted tree model is trained with Spark ML, so training
and scoring are distributed; rows with ``id mod 10 = 0`` are held out and
scored for the area under the ROC curve.

``answer_topics`` groups free-text answers into topics: tokens, stop-word
removal, a term-count vector and LDA, all distributed Spark ML stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import LDA
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (CountVectorizer, OneHotEncoder, RegexTokenizer, StopWordsRemover,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialkit.functions.columns import parse_load_month, tokens
from dialkit.session import new_run_dir
from dialkit.sources.tables import CAUSE_DONE, CAUSE_NO_ANSWER, CAUSE_QUEUE, CAUSE_REFUSED, DOP_FIELDS, Tables

NUMERIC_FEATURES = [
    "hour_utc", "weekday", "local_hour", "load_month_index", "callafter_missing", "load_missing",
    "respondents_of_contact", "load_size", "phone_len", "phone_plain", "phone_plus", "in_queue_flag",
    "archive_flag", *[f"{d}_len" for d in DOP_FIELDS], *[f"{d}_missing" for d in DOP_FIELDS],
]

# Respondents whose features one task holds while the model is trained.
TASK_RESPONDENTS = 200_000


def completion_features(t: Tables) -> DataFrame:
    ext = t.dj_record_ext
    contacts = t.dj_record.select(F.col("id").alias("dj_record_id"), "dj_id", "phone", "in_queue")
    per_contact = ext.groupBy("dj_record_id").agg(F.count(F.lit(1)).alias("respondents_of_contact"))
    per_load = (ext.where(F.col("load_id").isNotNull()).groupBy("load_id")
                .agg(F.count(F.lit(1)).alias("load_size")))
    zones = t.small("time_zone").select(F.col("id").alias("timezone_id"),
                                        F.col("utc_offset").try_cast("int").alias("_offset"))
    df = (ext.join(contacts, "dj_record_id", "left").join(per_contact, "dj_record_id", "left")
          .join(per_load, "load_id", "left").join(zones, "timezone_id", "left"))
    ts = F.col("callafterdate")
    month = parse_load_month("period")
    cols = [
        F.coalesce(F.hour(ts), F.lit(-1)).cast("double").alias("hour_utc"),
        F.coalesce(F.dayofweek(ts), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.pmod(F.hour(ts) + F.coalesce(F.col("_offset"), F.lit(3)), F.lit(24)), F.lit(-1))
        .cast("double").alias("local_hour"),
        F.coalesce(F.year(month) * 12 + F.month(month), F.lit(0)).cast("double").alias("load_month_index"),
        ts.isNull().cast("double").alias("callafter_missing"),
        F.col("load_id").isNull().cast("double").alias("load_missing"),
        F.coalesce(F.col("respondents_of_contact"), F.lit(0)).cast("double").alias("respondents_of_contact"),
        F.coalesce(F.col("load_size"), F.lit(0)).cast("double").alias("load_size"),
        F.coalesce(F.length("phone"), F.lit(0)).cast("double").alias("phone_len"),
        F.coalesce(F.col("phone").rlike(r"^79[0-9]{9}$"), F.lit(False)).cast("double").alias("phone_plain"),
        F.coalesce(F.col("phone").startswith("+"), F.lit(False)).cast("double").alias("phone_plus"),
        F.coalesce(F.col("in_queue"), F.lit(False)).cast("double").alias("in_queue_flag"),
        F.coalesce(F.col("archive"), F.lit(True)).cast("double").alias("archive_flag"),
        *[F.coalesce(F.length(d), F.lit(-1)).cast("double").alias(f"{d}_len") for d in DOP_FIELDS],
        *[F.col(d).isNull().cast("double").alias(f"{d}_missing") for d in DOP_FIELDS],
    ]
    label = (F.when(F.col("cause_codes_id") == CAUSE_DONE, 1.0)
             .when(F.col("cause_codes_id").isin(CAUSE_REFUSED, CAUSE_NO_ANSWER), 0.0))
    return df.select("id", "cause_codes_id", F.coalesce(F.col("timezone_id"), F.lit(-1)).cast("string").alias("zone"),
                     F.coalesce(F.col("dj_id"), F.lit(-1)).cast("string").alias("campaign"),
                     *cols, label.alias("label"))


def campaign_rates(train: DataFrame, prior_calls: int = 50) -> DataFrame:
    """Share of completed calls per campaign, drawn to the overall share as if by ``prior_calls`` more calls.

    A row without a campaign holds the overall share.
    """
    groups = train.rollup("campaign").agg(F.sum("label").alias("done"), F.count(F.lit(1)).alias("calls"))
    overall = groups.where(F.col("campaign").isNull()).select((F.col("done") / F.col("calls")).alias("r")).first()
    share = F.lit(overall.r if overall and overall.r is not None else 0.5)
    return groups.select("campaign", ((F.col("done") + share * prior_calls) / (F.col("calls") + prior_calls)).alias("campaign_rate"))


def with_campaign_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """``df`` with the rate of its campaign; -1 for campaigns without finished calls.

    The few rates go to the rows: joined by campaign, the rows of a large one would meet in one task.
    """
    return df.join(F.broadcast(rates), "campaign", "left").withColumn("campaign_rate", F.coalesce("campaign_rate", F.lit(-1.0)))


def even_parts(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` dealt evenly by ``key``, over all cores and at most about ``TASK_RESPONDENTS`` of its ``rows`` a part.

    If one part may hold all rows, they stay as they are.
    """
    if rows <= TASK_RESPONDENTS:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-rows // TASK_RESPONDENTS)), key)


@dataclass
class CompletionModel:
    scores: DataFrame
    holdout_auc: float
    holdout_rows: int


def interview_completion(t: Tables, seed: int = 7, max_iter: int = 30, max_depth: int = 4) -> CompletionModel:
    # Features are far larger than the stored rows that Spark sizes its tasks by.
    feats = even_parts(completion_features(t), "id", t.dj_record_ext.count()).persist()
    try:
        labelled = feats.where(F.col("label").isNotNull())
        rates = campaign_rates(labelled.where(F.col("id") % 10 != 0))
        train = with_campaign_rate(labelled.where(F.col("id") % 10 != 0), rates)
        holdout = with_campaign_rate(labelled.where(F.col("id") % 10 == 0), rates)
        stages = [
            StringIndexer(inputCols=["zone"], outputCols=["zone_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["zone_i"], outputCols=["zone_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "zone_v", "campaign_rate"], outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                          seed=seed, maxBins=256),
        ]
        model = Pipeline(stages=stages).fit(train)
        scored_holdout = model.transform(holdout)
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(scored_holdout)
        n_holdout = holdout.count()
        queued = with_campaign_rate(feats.where(F.col("cause_codes_id") == CAUSE_QUEUE), rates)
        scores = (model.transform(queued)
                  .select("id", vector_to_array("probability")[1].alias("p_done")))
        return CompletionModel(scores, float(auc), int(n_holdout))
    finally:
        feats.unpersist()


# ---------------------------------------------------------------- topics

def free_text(answers: DataFrame, locale: DataFrame) -> DataFrame:
    """The answers that are not made up of the locale's tags alone; blank ones are left out."""
    parts = answers.select("answer").where(F.col("answer").rlike(r"\S")).distinct().select(
        "answer", F.explode(F.filter(tokens("answer"), lambda x: x != "")).alias("tag"))
    return answers.join(parts.join(locale.select("tag"), "tag", "left_anti").select("answer").distinct(), "answer", "left_semi")


def answer_topics(answers: DataFrame, locale: DataFrame, topics: int = 8, seed: int = 11,
                  max_iter: int = 20, width: int = 1 << 18) -> tuple[DataFrame, DataFrame]:
    """(free-text answer rows with their topic, topics with their top terms).

    Every term counts: terms are hashed to ``width`` numbers, so that the model's size does not grow with the answers.
    A top term is the most frequent one of its number.  Answers of stop words alone have weight 0.
    """
    text = free_text(answers, locale)
    tokenizer = RegexTokenizer(inputCol="answer", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+",
                               toLowercase=True)
    stop = StopWordsRemover(inputCol="_tokens", outputCol="_words",
                            stopWords=StopWordsRemover.loadDefaultStopWords("russian")
                            + StopWordsRemover.loadDefaultStopWords("english"))
    number = lambda term: F.pmod(F.xxhash64(term), F.lit(width)).cast("string")
    root = new_run_dir(answers.sparkSession, "answer_topics")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return answers.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}")

    # Fitting passes over the answers many times, so they are prepared and counted once and read from then on.
    text = kept(stop.transform(tokenizer.transform(text)).withColumn("_numbers", F.transform("_words", number)).drop("_tokens"), "words")
    terms_of = CountVectorizer(inputCol="_numbers", outputCol="_tf", vocabSize=width).fit(text)
    counted = kept(terms_of.transform(text).drop("_words", "_numbers"), "counts")
    lda = LDA(k=topics, maxIter=max_iter, seed=seed, featuresCol="_tf", topicDistributionCol="_dist",
              optimizer="online")
    model = lda.fit(counted)
    assigned = model.transform(counted)
    dist = vector_to_array("_dist")
    rows = assigned.select(
        "dj_record_ext_id", "question_id", "answer",
        F.array_position(dist, F.array_max(dist)).cast("int").alias("topic"),
        F.array_max(dist).alias("weight"))
    numbers = terms_of.vocabulary
    described = [(r["topic"] + 1, rank, numbers[i]) for r in model.describeTopics(10).collect()
                 for rank, i in enumerate(r["termIndices"])]
    top = answers.sparkSession.createDataFrame(described, "topic int, rank int, number string")
    terms = text.select(F.explode("_words").alias("term")).groupBy("term").agg(F.count("term").alias("n"))
    names = (terms.withColumn("number", number("term")).join(F.broadcast(top.select("number").distinct()), "number", "left_semi")
             .groupBy("number").agg(F.max_by("term", F.struct("n", "term")).alias("term")))
    topics_df = (top.join(names, "number")
                 .groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("_t"))
                 .select("topic", F.transform("_t", lambda x: x["term"]).alias("top_terms")))
    return rows, topics_df
