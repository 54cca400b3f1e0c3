"""Reports from the copy stored by respondent equal those from the tables, and leave its rows where they are."""

import uuid

import pytest
from pyspark.sql import functions as F

from dialkit import jobs
from dialkit.plans import survey
from dialkit.session import settings
from dialkit.sources.by_respondent import dealt_by_respondent, joins_in_place, read_by_respondent, store_by_respondent
from dialkit.sources.tables import Tables

REPORTS = {
    "matrix": survey.answer_matrix_latest,
    "grid": survey.respondent_question_grid,
    "cohort": lambda t: survey.answer_stats(t, 1007, 4, "union", "1;2", "Да;От 25 до 34 лет"),
    "labels": survey.labelled_answer_report,
}


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return Tables(spark, sf0001)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return f"{tmp_path_factory.mktemp('base')}/it's {uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def stored(tables, root):
    return store_by_respondent(tables, root, 5)


@pytest.mark.parametrize("report", REPORTS)
def test_reports_agree(spark, tables, stored, report):
    with joins_in_place(spark):
        found = _rows(REPORTS[report](stored))
    assert found == _rows(REPORTS[report](tables)) and found


@pytest.mark.parametrize("report", ["matrix", "grid", "cohort"])
def test_answers_and_respondents_stay_in_place(spark, stored, report):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        with joins_in_place(spark):
            plan = REPORTS[report](stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "dj_record_ext_id" in line]
    assert not moved


def test_dealt_rows_move_once(spark, tables):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    with settings(spark, {limit: "-1"}), joins_in_place(spark):  # as for tables too large to broadcast
        matrix = survey.answer_matrix_latest(dealt_by_respondent(tables))
        plan = matrix._jdf.queryExecution().executedPlan().toString()
        found = _rows(matrix)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "dj_record_ext_id" in line]
    assert len(moved) == 1
    assert found == _rows(survey.answer_matrix_latest(tables))


def test_another_session_finds_the_buckets(spark, tables, stored, root):
    for name in [t.name for t in spark.catalog.listTables() if t.name.startswith("by_respondent_")]:
        spark.sql(f"DROP TABLE {name}")  # what a new session does not know; the files stay
    again = read_by_respondent(tables, root)
    assert _rows(survey.answer_matrix_latest(again)) == _rows(survey.answer_matrix_latest(tables))


def test_replaced_respondents_count(tables, stored):
    some = tables.dj_record_ext.where(F.col("id") % 2 == 0)
    assert (_rows(survey.respondents_with_campaign(stored.replacing(dj_record_ext=some)).select("dj_record_ext_id", "dj_id"))
            == _rows(survey.respondents_with_campaign(tables.replacing(dj_record_ext=some)).select("dj_record_ext_id", "dj_id")))


def test_matrix_job(spark, sf0001, tables):
    assert _rows(jobs.answer_matrix_stored_base(spark, sf0001)) == _rows(survey.answer_matrix_latest(tables))
