"""Small hand-built tables with known answers, one case per rule.

All names, phones and answers below are made up for the tests.
"""

import datetime as dt
import random
import re
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from dialkit.plans import answer_analysis, contacts, periods, standardise, survey, transfer
from dialkit.sources.tables import SCHEMAS, Tables

D = dt.datetime


def _write(spark, root, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return Tables(spark, root)


def _dop(*v):
    return tuple(list(v) + [None] * (5 - len(v)))


# ---------------------------------------------------------------- survey

SURVEY_ANSWERS = {10: ("a", "no", "good"), 11: ("a", "no", None), 12: ("a", "yes", "bad"),
                  13: ("b", "no", "meh"), 14: ("a", "no", "good")}


def _survey_tables(spark, tmp_path, extra_answers=()):
    qa = []
    for rid, answers in SURVEY_ANSWERS.items():
        for q, a in enumerate(answers, start=1):
            if a is not None:
                qa.append((rid, q, a, D(2024, 2, 1)))
    qa.extend(extra_answers)
    ext = [(rid, 100 + rid, rid == 14, 3, None, None, None, *_dop(), "1_2024") for rid in SURVEY_ANSWERS]
    return _write(spark, str(tmp_path / "survey"), {
        "dj": [(1, 1, 1, False)],
        "project": [(1, "Retail")],
        "question": [(i, f"q{i}", f"Q{i}", i, i == 4, D(2024, 3, 1) if i == 3 else D(2024, 1, 1))
                     for i in range(1, 5)],
        "app_question_staff": [(1, i) for i in range(1, 5)],
        "dj_record": [(100 + rid, 1, f"700{rid}", True, "1_2024") for rid in SURVEY_ANSWERS],
        "dj_record_ext": ext,
        "question_answer": qa,
        "question_answer_locale": [("a", "Один"), ("b", "Два"), ("no", "Нет"), ("yes", "Да"),
                                   ("good", "Хорошо"), ("bad", None)],
    })


def test_interviews_hold_all_answers_in_order(spark, tmp_path):
    when = D(2024, 2, 3, 4, 5, 6, 789012)
    many = [(10, 1, f"{i:02d}", when) for i in range(25)] + [(10, 77, None, None), (10, 2, None, when), (10, 1, "a;b", None), (10, 1, "a;b", None)]
    t = _survey_tables(spark, tmp_path, many)
    t = t.replacing(cause_codes=spark.createDataFrame([(3, "DONE"), (3, "ALSO")], "id long, code_name string"),
                    question_answer=t.question_answer.where("dj_record_ext_id != 12"))
    rows = {r.dj_record_ext_id: r for r in survey.export_interviews(t, str(tmp_path / "out")).collect()}
    assert sorted(rows) == [10, 11, 12, 13] and rows[12].answers == []
    assert rows[10][1:4] == (1, "70010", "ALSO")
    found = [(a.question_id, a.question, a.answer, a.answer_label, a.createdate) for a in rows[10].answers]
    assert found == ([(1, "Q1", "a", "Один", D(2024, 2, 1)), (2, "Q2", "no", "Нет", D(2024, 2, 1)), (3, "Q3", "good", "Хорошо", D(2024, 2, 1))]
                     + [(1, "Q1", f"{i:02d}", f"{i:02d}", when) for i in range(25)] + [(2, "Q2", None, None, when)]
                     + [(1, "Q1", "a;b", "Один, Два", None)] * 2 + [(77, None, None, None, None)])


def test_translation_report_needs_an_active_questionnaire(spark, tmp_path):
    t = _survey_tables(spark, tmp_path)
    for archive, rows in ((False, True), (True, False), (None, False)):
        some = t.replacing(app=spark.createDataFrame([(1, archive)], "id long, archive boolean"))
        report = survey.labelled_translation_report(some, 1, "union", "1", "Один")
        assert bool(report.count()) == rows


TEMPLATES = ["88$", "[0-4]88$", r"(\d)\1{6}$", "^7912", "79[12]0034$", "a?1234", "12345?6", "1234+5", "(12345)?9", "12{3}4567", "5{0,1}67890",
             "7|123456", "(?:1)23456", r"\+7\(901\)", "00.0012", "[^1]2345", r"\x31234", r"[\d]7777", "9"]


def test_matrix_one_row_per_cell(spark, tmp_path):
    t = _survey_tables(spark, tmp_path)
    rows = survey.answer_matrix(t).collect()
    assert len(rows) == 12
    assert {r.dj_record_ext_id for r in rows} == {"10", "11", "12", "13"}
    assert all(getattr(r, f"q{i}") is None for r in rows for i in range(4, 21))
    r10 = sorted(r.modifydate for r in rows if r.dj_record_ext_id == "10")
    assert r10 == [D(2024, 2, 1), D(2024, 2, 1), D(2024, 3, 1)]
    r11 = [r for r in rows if r.dj_record_ext_id == "11"][0]
    assert (r11.q1, r11.q2, r11.q3) == ("a", "no", None)


def test_matrix_collapsed(spark, tmp_path):
    rows = survey.answer_matrix_latest(_survey_tables(spark, tmp_path)).collect()
    assert len(rows) == 4 and {r.modifydate for r in rows} == {D(2024, 3, 1)}


def test_matrix_slots_are_positional(spark, tmp_path):
    t = _survey_tables(spark, tmp_path, [(10, 1, "b", D(2024, 2, 2))])
    r = [x for x in survey.answer_matrix_latest(t).collect() if x.dj_record_ext_id == "10"][0]
    assert (r.q1, r.q2, r.q3, r.q4) == ("a", "b", "no", "good")


def _stats(t, op, labels="Один;Нет"):
    rows = survey.answer_stats(t, 1, 3, op, "1;2", labels).collect()
    return sorted(((r.answer_name, r.answers_count) for r in rows), key=repr)


def test_cohort_intersect(spark, tmp_path):
    assert _stats(_survey_tables(spark, tmp_path), "intersect all") == sorted(
        [("Хорошо", 1), (None, 0)], key=repr)


def test_cohort_union_labels(spark, tmp_path):
    assert _stats(_survey_tables(spark, tmp_path), "union") == sorted(
        [("Хорошо", 1), ("bad", 1), (None, 1), (None, 0)], key=repr)


def test_cohort_except_takes_last_filter_first(spark, tmp_path):
    t = _survey_tables(spark, tmp_path)
    rows = survey.answer_stats(t, 1, 3, "except", "1;2", "Один;Нет").collect()
    assert [(r.answer, r.answer_name, r.answers_count) for r in rows] == [("meh", None, 1)]


def test_cohort_all_variants_agree(spark, tmp_path):
    t = _survey_tables(spark, tmp_path)
    for op in ("intersect", "union", "except"):
        assert _stats(t, op) == _stats(t, op + " all")


def test_cohort_unknown_label_matches_nothing(spark, tmp_path):
    assert _stats(_survey_tables(spark, tmp_path), "intersect", "Один;Никогда") == []


@pytest.mark.parametrize("bad", [None, "", "   "])
def test_cohort_rejects_blank_parameters(spark, tmp_path, bad):
    t = _survey_tables(spark, tmp_path)
    with pytest.raises(ValueError, match="One of input vars not found"):
        survey.answer_stats(t, 1, 3, bad, "1;2", "Один;Нет")
    with pytest.raises(ValueError, match="One of input vars not found"):
        survey.answer_stats(t, 1, 3, "union", bad, "Один;Нет")


def test_translation_rules(spark, tmp_path):
    t = _survey_tables(spark, tmp_path, [(11, 3, x, D(2024, 2, 3)) for x in ("no;a;no", "a;zzz", "zzz")])
    got = {r.answer: r.answer_label for r in survey.translate_answers(t).collect()}
    assert got["no;a;no"] == "Нет, Один"
    assert got["a;zzz"] == "Один"
    assert got["zzz"] == "zzz"
    assert got["bad"] == "bad"
    rows = survey.label_answer_rows(t).collect()
    assert len(rows) == len(t.question_answer.collect())


def test_translation_join_plan_matches_literal_map(spark, tmp_path):
    from dialkit.operators.lookups import LabelDictionary
    t = _survey_tables(spark, tmp_path, [(11, 3, x, D(2024, 2, 3)) for x in ("no;a;no", "a;zzz", ";a;", "")])
    answers = t.question_answer.select("answer").distinct()
    literal = {r.answer: r.answer_label for r in
               answers.select("answer", LabelDictionary(t.question_answer_locale).label_column().alias("l"))
               .withColumnRenamed("l", "answer_label").collect()}
    joined = {r.answer: r.answer_label for r in
              LabelDictionary(t.question_answer_locale, limit=1).translate_distinct(answers).collect()}
    assert literal == joined


def test_question_numbers(spark, tmp_path):
    from dialkit.functions.columns import question_number
    names = ["q1_2", " q7 ", "Q12", "вопрос_доп", None, "q99999999999", "q2147483647", "q0007"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in df.select(question_number("name")).collect()] == [12, 7, 12, -1, -1, -1, 2147483647, 7]


# ---------------------------------------------------------------- import

def _import_tables(spark, tmp_path, staged):
    # Phones here are short made-up numbers, not real subscribers.
    return _write(spark, str(tmp_path / f"import-{uuid.uuid4().hex}"), {
        "dj": [(1, 1, 1, False), (2, 1, 1, False)],
        "project": [(1, "Retail")],
        "dj_record": [(1, 1, "7001", True, "1_2024"), (2, 2, "7003", True, "1_2024")],
        "dj_record_ext": [(11, 1, False, 3, None, None, None, *_dop(), "1_2024"),
                          (12, 2, False, 3, None, None, None, *_dop(), "1_2024")],
        "import_phones": [(i, p, tz, *_dop(f"acc{i}")) for i, p, tz in staged],
        "black_list": [("7001",), ("7003",)],
        "black_list_template": [("^78",), ("88$",)],
        "time_zone": [(1, "MSK", "3"), (2, "YEKT", "5")],
    })


STAGED = [(1, "7001", None), (2, "7002", "5"), (3, "7002", "5"), (4, "7003", "XXX"),
          (5, "7888", "YEKT"), (6, None, None)]
AS_OF = D(2026, 12, 15)


def test_import_plan(spark, tmp_path):
    t = _import_tables(spark, tmp_path, STAGED)
    plan = contacts.plan_import(t, 1, AS_OF)
    assert sorted(r.import_id for r in plan.contacts.collect()) == [2, 3, 4, 5, 6]
    resp = plan.respondents.collect()
    assert len(resp) == 6
    by_staged = {}
    for r in resp:
        by_staged.setdefault(r.import_id, set()).add((r.timezone_id, r.cause_codes_id))
    assert by_staged == {2: {(2, 1)}, 3: {(2, 1)}, 4: {(1, 2)}, 5: {(2, 2)}}
    assert [(r.id, r.cause_codes_id_before) for r in plan.flags.collect()] == [(12, 3)]
    paired = contacts.plan_import(t, 1, AS_OF, pair_by_row=True).respondents.collect()
    assert sorted(r.import_id for r in paired) == [2, 3, 4, 5, 6]


def test_import_publishes_once(spark, tmp_path):
    t = _import_tables(spark, tmp_path, STAGED)
    root = str(tmp_path / "runs")
    with pytest.raises(contacts.ImportInterrupted):
        contacts.run_import(t, 1, "test load", 5, AS_OF, root, stop_after="dj_record_ext")
    report, pub = contacts.run_import(t, 1, "test load", 5, AS_OF, root)
    lines = [r.message for r in report.orderBy("step").collect()]
    assert lines == ["Duplicates deleted", "Count records for import 5", "Inserted into dj_record  5",
                     "_dj_load_id = 1", "Black list scanned", "Black list with templates scanned", "Import ended"]
    again, _ = contacts.run_import(t, 1, "test load", 5, AS_OF, root)
    assert [r.message for r in again.orderBy("step").collect()] == lines
    added = {r.table_name: r.rows_added for r in contacts.rows_added(pub).collect()}
    assert added == {"dj_record": 5, "dj_load": 1, "dj_record_ext": 6}
    stored = pub.table("dj_record_ext").collect()
    assert sorted(r.id for r in stored) == list(range(13, 19))
    assert set(pub.table("dj_record_ext").columns) == set(SCHEMAS["dj_record_ext"].fieldNames())
    new_contacts = {r.id for r in pub.table("dj_record").collect()}
    assert {r.dj_record_id for r in stored} <= new_contacts and min(new_contacts) == 3


def test_import_resumes_after_a_stop_during_the_commit(spark, tmp_path):
    t = _import_tables(spark, tmp_path, STAGED)
    root = tmp_path / "runs3"
    _, pub = contacts.run_import(t, 1, "test load", 5, AS_OF, str(root))
    other = contacts.Publication(spark, str(root / "stopped"))
    (root / "stopped" / "_published").mkdir(parents=True)  # as a stop leaves it, without a record
    assert other.committed() is None
    other.new_attempt().commit({"report": ["done"]})
    assert other.committed()["report"] == ["done"] and pub.committed() is not None


def test_second_import_sees_the_first(spark, tmp_path):
    t = _import_tables(spark, tmp_path, STAGED)
    first = t.import_phones
    again = first.where("import_id in (2, 4)").withColumn("import_id", F.col("import_id") + 10)
    fresh = first.where("import_id = 5").selectExpr("import_id + 20 as import_id", "'7999' as phone", "timezone",
                                                    "dop1", "dop2", "dop3", "dop4", "dop5")
    outcome, after = contacts.import_batches(
        t, 1, [first, again, again.unionByName(fresh)], "test load", 5, AS_OF, str(tmp_path / "batches"))
    got = {(r.batch, r.import_id): r[2:] for r in outcome.collect()}
    # Id 1 is known from the start; the second batch holds only phones of the first.
    assert got.pop((1, 1)) == got.pop((2, 12)) == got.pop((2, 14)) == got.pop((3, 12)) == got.pop((3, 14)) == (None,) * 4
    assert {k: v[1:] for k, v in got.items()} == {
        (1, 2): (1, 2, 1), (1, 3): (1, 2, 1), (1, 4): (1, 1, 2), (1, 5): (1, 1, 2), (1, 6): (1, 0, None), (3, 25): (2, 1, 1)}
    assert sorted(v[0] for v in got.values()) == [3, 4, 5, 6, 7, 8]
    assert sorted(r.id for r in after.dj_load.collect()) == [1, 2]
    assert {r.id: r.cause_codes_id for r in after.dj_record_ext.where("id <= 12").collect()} == {11: 3, 12: 2}
    assert after.dj_record.count() == 8 and after.dj_record_ext.select("id").distinct().count() == 9


def test_copies_fail_alone(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, note string")
    holes = rows.union(spark.createDataFrame([(None, "b")], rows.schema))
    names = {"user_id": "id", "value": "note"}
    report = transfer.copy_tables(
        spark, [(rows, names), (holes, names), (rows, {"user_id": "id", "value": "missing"}), (rows, names)],
        str(tmp_path / "copies"), "user_id bigint, value string", required=("user_id",)).collect()
    assert [(r.run, r.ok, r.target_rows) for r in report] == [(1, True, 2), (2, False, 2), (3, False, 2), (4, True, 4)]
    assert "null value in column user_id" in report[1].status and report[2].status.startswith("user error: 42703, ")


def test_import_of_only_known_phones_fails(spark, tmp_path):
    t = _import_tables(spark, tmp_path, [(1, "7001", None)])
    with pytest.raises(contacts.ImportError_, match="Imported records not found"):
        contacts.run_import(t, 1, "test load", 1, AS_OF, str(tmp_path / "runs2"))


def test_test_projects_skip_dedupe(spark, tmp_path):
    t = _import_tables(spark, tmp_path, STAGED)
    p = str(tmp_path / "proj")
    spark.createDataFrame([(1, "  Retail-TEST ")], SCHEMAS["project"]).write.parquet(f"{p}/project.parquet")
    t2 = Tables(spark, t.tables_dir)
    t2._cache["project"] = spark.read.parquet(f"{p}/project.parquet")
    assert contacts.surviving_staged(t2, 1).count() == 6


# ---------------------------------------------------------------- periods

def test_shift_clamps_month_end(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 31, 10), 1, 0, True), (2, D(2024, 3, 31, 10), 1, 0, None),
                                (3, None, 1, 0, True), (4, D(2024, 3, 31), None, 0, False)],
                               "id long, t timestamp_ntz, m int, d int, f boolean")
    got = {r.id: r.shifted for r in periods.shift_timestamps(df, "t", "m", "d", "f", keep=["id"]).collect()}
    assert got == {1: D(2024, 2, 29, 10), 2: D(2024, 2, 29, 10), 3: None, 4: None}


def test_windows():
    labels = lambda ps: [p.label for p in ps]
    assert labels(periods.window(D(2000, 6, 15), True, forward=3)) == ["2000_06", "2000_07", "2000_08"]
    assert labels(periods.window(D(2000, 6, 15), True, backward=3)) == ["2000_04", "2000_05", "2000_06"]
    months = labels(periods.window(D(2000, 6, 15), True, 12, 40))
    assert len(months) == 51 and months[0] == "1997_03" and months[-1] == "2001_05"
    assert labels(periods.window(D(2000, 6, 15), False, 2, 4)) == ["1997", "1998", "1999", "2000", "2001"]
    assert periods.window(D(2000, 6, 15), True, forward=0) == []


def test_forward_load_rejects_outside_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, D(2000, 6, 1)), (2, D(2000, 8, 31, 23, 59)), (3, D(2000, 9, 1)),
                                (4, None), (5, D(2000, 5, 31))], "id long, ts timestamp_ntz")
    res = periods.load_forward(df, "ts", D(2000, 6, 15), 3, str(tmp_path / "fwd"))
    counts = {r.period: r.rows for r in res.counts.collect()}
    assert counts == {"2000_06": 1, "2000_07": 0, "2000_08": 1, None: 3}
    assert sorted(r.id for r in res.rejects.collect()) == [3, 4, 5]
    stored = spark.read.parquet(str(tmp_path / "fwd"))
    assert stored.count() + res.rejects.count() == df.count()


def _files_of(store, table):
    """Modification time of every stored file of a table's parts."""
    return {p: {f: f.stat().st_mtime_ns for folder in folders for f in Path(folder).glob("*.parquet")}
            for p, folders in store.parts(table).items()}


# ---------------------------------------------------------------- copy and log

def test_copy_status_and_failure(spark, tmp_path):
    src = spark.createDataFrame([(1, "x"), (2, None)], "id long, dop1 string")
    target = str(tmp_path / "user")
    cols = {"user_id": "id", "value": "dop1"}
    assert transfer.copy_table(src, cols, target) == "user OK"
    assert transfer.copy_table(src, cols, target) == "user OK"
    status = transfer.copy_table(src, {"user_id": "id", "value": "missing_column"}, target)
    assert status.startswith("user error: ")
    assert spark.read.parquet(target).count() == 4


def test_log_encoding(spark, tmp_path):
    df = spark.createDataFrame([("it's \"ok\"", None), ("a\\b\tc\u0001", "")], "m string, c string")
    rows = transfer.append_log(df, "m", "c", str(tmp_path / "log")).collect()
    assert (rows[0].message, rows[0].comment) == ('"its \\"ok\\""', None)
    assert (rows[1].message, rows[1].comment) == ('"a\\\\b\\tc\\u0001"', '""')


# ---------------------------------------------------------------- operators


def test_answer_matrix_of_one_campaign(spark, sf0001):
    tables = Tables(spark, sf0001)
    one = survey.answer_matrix_campaign(tables, 1007)
    every = survey.answer_matrix(tables).where("dj_id = 1007").select(*one.columns)
    assert one.count() > 0
    assert one.exceptAll(every).count() == every.exceptAll(one).count() == 0
    assert survey.answer_matrix_campaign(tables, -1).count() == 0


# ---------------------------------------------------------------- answers together, weights, corrections

def _campaign(spark, path, people, answers, questions=2):
    """One campaign; ``people`` maps respondents to (zone, load month)."""
    return _write(spark, str(path), {
        "dj": [(1, 1, 1, False)],
        "question": [(i, f"q{i}", f"Q{i}", i, False, None) for i in range(1, questions + 1)],
        "app_question_staff": [(1, i) for i in range(1, questions + 1)] * 2,
        "dj_record": [(1, 1, "700", True, "1_2024")],
        "dj_record_ext": [(i, 1, False, 3, None, None, zone, *_dop(), month) for i, (zone, month) in people.items()],
        "question_answer": [(*a, None) for a in answers],
    }).replacing(app=spark.createDataFrame([(1, False)], "id long, archive boolean"))


def test_answers_given_together(spark, tmp_path):
    people = {i: (None, "1_2024") for i in range(8)}
    answers = [(i, 1, "a" if i < 4 else "b") for i in range(8)] + [(i, 2, "x" if i < 3 else "y") for i in range(6)]
    answers += [(0, 1, "a"), (0, 1, "b"), (0, 2, None), (1, 9, "x"), (77, 1, "a")]
    found = {tuple(r)[1:] for r in answer_analysis.answer_associations(_campaign(spark, tmp_path, people, answers), 2).collect()}
    assert found == {(1, "a", 2, "x", 3, 3 * 8 / (4 * 3)), (1, "b", 2, "y", 2, 2 * 8 / (5 * 3))}


def test_weights_restore_the_campaign(spark, tmp_path):
    # Zone 5 has 30 respondents of whom one answers, zone null has 10 of whom two do; nobody answers in zone 7.
    people = {i: (5 if i < 30 else None if i < 40 else 7, "1_2024" if i % 2 else "11_2024") for i in range(45)}
    answers = [(0, 1, "yes"), (0, 1, "yes"), (30, 1, "no"), (31, 1, "no"), (31, 1, "yes")]
    rows = answer_analysis.weighted_answer_report(_campaign(spark, tmp_path, people, answers)).collect()
    got = {r.answer: (r.respondents, round(r.weighted_share, 9)) for r in rows}
    assert got == {"yes": (2, round(35 / 40, 9)), "no": (2, round(10 / 40, 9))}


def test_corrected_answers_are_stored_once_and_for_all(spark, tmp_path):
    tags = ["yes", "Y", "y", "no", "a", "a", "Да"]
    right = {" yes": "yes", "YES;no": "yes;no", "no;;no; No": "no", "a;": "a", "Y ": "Y"}
    # Unknown tokens, no token at all, and "да", as only ASCII letters may differ in case.
    same = ["yes", "yes;maybe", " ; ", "", "Yes please", "да", None, "Y;y"]
    t = _campaign(spark, tmp_path / "in", {1: (None, "1_2024")}, [(1, 1, a) for a in [*right, *same]] + [(2, 9, " yes")])
    t = t.replacing(question_answer_locale=spark.createDataFrame([(tag, None) for tag in tags], SCHEMAS["question_answer_locale"]))
    found = standardise.standardise_answers(t, str(tmp_path / "out")).collect()
    assert {r.answer: (r.standard_answer, r.rows) for r in found} == {a: (s, 2 if a == " yes" else 1) for a, s in right.items()}
    stored = spark.read.parquet(str(tmp_path / "out" / "question_answer.parquet"))
    assert Counter(r.answer for r in stored.collect()) == Counter([*right.values(), *same, "yes"])
    assert standardise.answer_corrections(t.replacing(question_answer=stored)).count() == 0
