"""Physical plans keep the shapes the jobs are designed for."""

import pytest

from dialkit import jobs
from dialkit.plans import contacts, periods, reports, survey
from dialkit.sources.tables import Tables

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython")
PAIRWISE = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf0001):
    return Tables(spark, sf0001)


def _plans(t):
    return {
        "answer_stats": survey.answer_stats(t, 1007, 4, "intersect", "1;2", "Да;От 25 до 34 лет"),
        "answer_matrix": survey.answer_matrix(t),
        "answer_matrix_latest": survey.answer_matrix_latest(t),
        "labelled_answer_report": survey.labelled_answer_report(t),
        "translate_answers": survey.translate_answers(t),
        "label_answer_rows": survey.label_answer_rows(t),
        "callback_queue": reports.callback_queue(t, jobs.AS_OF),
        "top_answers": reports.top_answers_per_question(t),
        "blacklist_hit_rate": contacts.blacklist_hit_rate(t),
        "new_respondents": contacts.plan_import(t, 1007, jobs.AS_OF).respondents,
    }


def test_no_python_and_no_pairwise_joins(t):
    for name, df in _plans(t).items():
        plan = _plan(df)
        assert not any(p in plan for p in PYTHON_EVAL), name
        assert not any(p in plan for p in PAIRWISE), name


def test_matrix_windows_share_one_exchange(t):
    plan = _plan(survey.answer_matrix(t))
    above_join = plan.split("BroadcastHashJoin")[0] if "BroadcastHashJoin" in plan else plan
    assert above_join.count("Exchange") == 1 and "rangepartitioning" in above_join


def test_campaign_filter_reaches_the_scan(t):
    plan = _plan(survey.answer_stats(t, 1007, 4, "union", "1;2", "Да;От 25 до 34 лет"))
    assert "EqualTo(dj_id,1007)" in plan


def test_retention_reads_only_the_time_column(spark, t, tmp_path):
    accepted, _ = periods.assign_periods(t.question_answer.select("createdate"), "createdate",
                                         periods.window(jobs.AS_OF, True, forward=12), True)
    plan = _plan(accepted)
    assert "ReadSchema: struct<createdate:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(createdate" in plan
