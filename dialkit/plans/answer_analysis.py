"""How answers go together, and what they say about everybody who was to be asked.

Both reports count a respondent once for each different answer it gave to a question of its campaign's
questionnaire, compared as exact text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialkit.plans.survey import asked_questions, respondents_with_campaign
from dialkit.sources.tables import Tables


def _given_answers(t: Tables, respondents: DataFrame) -> DataFrame:
    """Distinct answers of ``respondents`` (dj_record_ext_id, dj_id, ...) to questions they are asked."""
    asked = t.broadcast_derived(asked_questions(t), "dj", "app_question_staff", "question")
    return (t.question_answer.where(F.col("answer").isNotNull()).select("dj_record_ext_id", "question_id", "answer")
            .join(respondents, "dj_record_ext_id").join(asked, ["dj_id", "question_id"], "left_semi").distinct())


# ------------------------------------------------------------ answers given together

def answer_associations(t: Tables, min_respondents: int = 10) -> DataFrame:
    """Pairs of answers to two questions that at least ``min_respondents`` of a campaign gave together, with their lift.

    Lift compares the pair with independent answers: 1 is chance, more means given together more often.  Answers too
    rare to be in such a pair, nearly all free text, are left out before pairs are built, so that a
    respondent has at most a few pairs for each two questions.
    """
    given = _given_answers(t, respondents_with_campaign(t).select("dj_record_ext_id", "dj_id"))
    answering = given.groupBy("dj_id").agg(F.countDistinct("dj_record_ext_id").alias("n"))
    common = (given.groupBy("dj_id", "question_id", "answer").agg(F.count(F.lit(1)).alias("givers"))
              .where(F.col("givers") >= min_respondents))
    kept = given.join(common, ["dj_id", "question_id", "answer"])

    def side(s: str) -> DataFrame:
        return kept.select("dj_id", "dj_record_ext_id", F.col("question_id").alias(f"question_{s}"),
                           F.col("answer").alias(f"answer_{s}"), F.col("givers").alias(f"givers_{s}"))

    pair = ["dj_id", "question_a", "answer_a", "question_b", "answer_b"]
    together = (side("a").join(side("b"), ["dj_id", "dj_record_ext_id"]).where("question_a < question_b")
                .groupBy(*pair, "givers_a", "givers_b").agg(F.count(F.lit(1)).alias("respondents"))
                .where(F.col("respondents") >= min_respondents))
    lift = F.col("respondents").cast("double") * F.col("n") / (F.col("givers_a").cast("double") * F.col("givers_b"))
    return together.join(answering, "dj_id").select(*pair, "respondents", lift.alias("lift"))


# ------------------------------------------------------------ weighted shares

_CELL = ["dj_id", "zone", "year"]


def _rake(cells: pd.DataFrame, rounds: int) -> pd.DataFrame:
    """Weights of one campaign's sampled cells, fitted in turn to its respondents by zone and by load year."""
    weight = np.ones(len(cells))
    sampled, everybody = cells["sampled"].to_numpy(float), cells["everybody"].to_numpy(float)
    groups = [pd.factorize(cells[by])[0] for by in ("zone", "year")]
    for _ in range(rounds):
        for group in groups:
            have, want = np.bincount(group, weight * sampled), np.bincount(group, everybody)
            weight *= np.divide(want, have, out=np.ones(len(have)), where=have > 0)[group]
    return cells[_CELL].assign(weight=weight)[sampled > 0]


def weighted_answer_report(t: Tables, rounds: int = 20) -> DataFrame:
    """Share of each answer among those who answered its question, weighted to represent the whole campaign.

    Respondents of one zone and load year always weigh the same.  Answers are therefore counted by
    campaign, zone and year first, and only these few counts are fitted and weighted.
    """
    people = respondents_with_campaign(t).select(
        "dj_record_ext_id", "dj_id", F.coalesce(F.col("timezone_id").cast("string"), F.lit("")).alias("zone"),
        F.coalesce(F.right("period", F.lit(4)), F.lit("")).alias("year"))
    given = _given_answers(t, people)
    n = F.count(F.lit(1)).alias("n")
    everybody = people.groupBy(*_CELL).agg(n)
    sampled = given.select("dj_record_ext_id", *_CELL).distinct().groupBy(*_CELL).agg(n)
    cells = (everybody.select(*_CELL, F.col("n").alias("everybody"), F.lit(0).cast("bigint").alias("sampled"))
             .unionByName(sampled.select(*_CELL, F.lit(0).cast("bigint").alias("everybody"), F.col("n").alias("sampled")))
             .groupBy(*_CELL).agg(F.sum("everybody").alias("everybody"), F.sum("sampled").alias("sampled")))
    weights = cells.groupBy("dj_id").applyInPandas(lambda cells: _rake(cells, rounds),
                                                   "dj_id bigint, zone string, year string, weight double")
    # One row per campaign, zone and year: a join by these few values would bring most answers to a few tasks.
    weights = t.broadcast_derived(weights, "dj", "time_zone")
    weighed = F.sum(F.col("n") * F.col("weight"))
    by_answer = (given.groupBy(*_CELL, "question_id", "answer").agg(n).join(weights, _CELL)
                 .groupBy("dj_id", "question_id", "answer").agg(F.sum("n").alias("respondents"), weighed.alias("weight")))
    by_question = (given.select("dj_record_ext_id", *_CELL, "question_id").distinct()
                   .groupBy(*_CELL, "question_id").agg(n).join(weights, _CELL)
                   .groupBy("dj_id", "question_id").agg(weighed.alias("total")))
    by_question = t.broadcast_derived(by_question, "dj", "app_question_staff", "question")
    return by_answer.join(by_question, ["dj_id", "question_id"]).select(
        "dj_id", "question_id", "answer", "respondents", (F.col("weight") / F.col("total")).alias("weighted_share"))
