"""The latest answers move once on their way to the stored table."""

from dialkit.plans import ingest


def test_latest_answers_are_dealt_by_respondent_alone(spark):
    answers = spark.createDataFrame([], "dj_record_ext_id bigint, question_id bigint, answer string, createdate timestamp_ntz")
    plan = ingest._latest_by_range(answers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning(dj_record_ext_id" in plan
