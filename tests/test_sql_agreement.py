"""Every job with a SQL statement of its result agrees with DuckDB.

Checked on sf0.01 and on the odd table copy, whose tables carry NULLs,
repeated rows and repeated keys.
"""

import pytest

from dialkit import jobs
from dialkit.plans import sql

from oracle_compare import assert_same, duck_connection

_cons = {}


def _con(path):
    if path not in _cons:
        _cons[path] = duck_connection(path)
    return _cons[path]


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(name, spark, sf001):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, _con(sf001), sql.load(name))


# The odd copy repeats locale rows, including the one whose label the cohort
# filters name and tags that the reports label; those lookups are ambiguous and
# the jobs must fail rather than pick a row.
AMBIGUOUS_ON_ODD = {"answer_stats_intersect", "answer_stats_union", "answer_stats_except",
                    "cohort_profile", "labelled_answer_report"}


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql_on_odd_rows(name, spark, odd):
    if name in AMBIGUOUS_ON_ODD:
        with pytest.raises(Exception, match="question_answer_locale"):
            getattr(jobs, name)(spark, odd).collect()
        return
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, _con(odd), sql.load(name))
