"""Joins by keys with few values send the few rows along instead of gathering the many."""

import re

import pytest

from dialkit.plans import answer_analysis
from dialkit.sources.tables import Tables


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_weights_go_to_the_answers(spark, sf0001, no_broadcast):
    plan = answer_analysis.weighted_answer_report(Tables(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"SortMergeJoin \[dj_id", plan)
