"""Named jobs, each a callable of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds one ``<table>.parquet`` per table.  The parameters of
the scheduled reports (the campaign analysed, the report date, the filters)
are fixed here; the functions in ``dialkit.plans`` take them as arguments.
Jobs that store data write under a fresh folder of the session's shared
folder (``spark.checkpoint.dir``) and return what they stored; stream jobs keep theirs.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialkit.plans import (
    answer_analysis, contacts, erasure, ingest, models, periods, quality, reports, standardise, survey, transfer,
)
from dialkit.session import job_dir, new_run_dir
from dialkit.sources.by_respondent import joins_in_place, store_by_respondent
from dialkit.sources.stored import StoredTables
from dialkit.sources.tables import Tables
from dialkit.streaming import answers as stream_answers
from dialkit.streaming.ledger import file_glob

log = logging.getLogger(__name__)

# Campaign whose cohort reports, import and crosstab the scheduled jobs run.
REPORT_CAMPAIGN = 1007
# Clock of the scheduled jobs, passed in rather than read from the system.
AS_OF = dt.datetime(2026, 12, 15, 0, 0, 0)
# Cohort report: show question 4 among respondents answering 'Да' to question
# 1 and 'От 25 до 34 лет' to question 2.
COHORT_SHOW = 4
COHORT_NUMBERS = "1;2"
COHORT_LABELS = "Да;От 25 до 34 лет"
# Answers before this moment are in the stored matrix that later ones refresh.
MATRIX_STORED_TO = dt.datetime(2026, 12, 1)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ------------------------------------------------------------------ survey

def answer_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    matrix = survey.answer_matrix(_t(spark, tables_dir))
    return survey.write_answer_matrix(matrix, new_run_dir(spark, "answer_matrix"))


def answer_matrix_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.answer_matrix_campaign(_t(spark, tables_dir), REPORT_CAMPAIGN)


def answer_matrix_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.answer_matrix_latest(_t(spark, tables_dir))


def answer_matrix_stored_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store answers and respondents by respondent, then lay out the matrix from the stored copy without moving either."""
    root = new_run_dir(spark, "answer_matrix_stored_base")
    matrix = survey.answer_matrix_latest(store_by_respondent(_t(spark, tables_dir), f"{root}/base"))
    with joins_in_place(spark):
        matrix.write.parquet(f"{root}/matrix")
    return spark.read.schema(matrix.schema).parquet(f"{root}/matrix")


def refresh_answer_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the matrix of the answers up to December, let the others arrive, return the changed rows."""
    t = _t(spark, tables_dir)
    root = new_run_dir(spark, "refresh_answer_matrix")
    store = StoredTables(spark, f"{root}/store")
    late = F.coalesce(F.col("createdate") >= F.lit(MATRIX_STORED_TO).cast("timestamp_ntz"), F.lit(False))
    survey.store_latest_matrix(t.replacing(question_answer=t.question_answer.where(~late)), store)
    return survey.refresh_latest_matrix(t, t.question_answer.where(late), store, f"{root}/changes")


def interview_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.export_interviews(_t(spark, tables_dir), f"{new_run_dir(spark, 'interview_export')}/interviews")


def answer_stats_intersect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.answer_stats(_t(spark, tables_dir), REPORT_CAMPAIGN, COHORT_SHOW,
                               "intersect all", COHORT_NUMBERS, COHORT_LABELS)


def answer_stats_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.answer_stats(_t(spark, tables_dir), REPORT_CAMPAIGN, COHORT_SHOW,
                               "union", COHORT_NUMBERS, COHORT_LABELS)


def answer_stats_except(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.answer_stats(_t(spark, tables_dir), REPORT_CAMPAIGN, COHORT_SHOW,
                               "except", COHORT_NUMBERS, COHORT_LABELS)


def cohort_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.cohort_profile(_t(spark, tables_dir), REPORT_CAMPAIGN, "intersect",
                                 COHORT_NUMBERS, COHORT_LABELS)


def translate_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.translate_answers(_t(spark, tables_dir))


def label_answer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.label_answer_rows(_t(spark, tables_dir))


def respondent_question_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.respondent_question_grid(_t(spark, tables_dir))


def cohort_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.cohort_members(_t(spark, tables_dir))


def question_number_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.question_number_digits(_t(spark, tables_dir))


def split_multi_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.split_multi_answers(_t(spark, tables_dir))


def labelled_answer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.labelled_answer_report(_t(spark, tables_dir))


def labelled_translation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.labelled_translation_report(_t(spark, tables_dir), REPORT_CAMPAIGN, "intersect all",
                                              COHORT_NUMBERS, COHORT_LABELS)


def multi_select_option_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.multi_select_option_counts(_t(spark, tables_dir))


def unknown_answer_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.unknown_answer_tags(_t(spark, tables_dir))


def locale_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.locale_collisions(_t(spark, tables_dir))


def answer_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_analysis.answer_associations(_t(spark, tables_dir))


def weighted_answer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_analysis.weighted_answer_report(_t(spark, tables_dir))


def question_answer_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.question_answer_distribution(_t(spark, tables_dir))


def question_completion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.question_completion_rate(_t(spark, tables_dir))


def two_question_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.two_question_crosstab(_t(spark, tables_dir), REPORT_CAMPAIGN, 2, 10)


def question_order_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.question_order_conflicts(_t(spark, tables_dir))


def questionnaire_overflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.questionnaire_overflow(_t(spark, tables_dir))


# ------------------------------------------------------------------ import

IMPORT_OVERVIEW = "december import"
IMPORT_COUNTLOAD = 170000


def _import_plan(spark: SparkSession, tables_dir: str, pair_by_row: bool = False):
    return contacts.plan_import(_t(spark, tables_dir), REPORT_CAMPAIGN, AS_OF, pair_by_row=pair_by_row)


def non_test_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.non_test_campaigns(_t(spark, tables_dir))


def dedupe_import_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.surviving_staged(_t(spark, tables_dir), REPORT_CAMPAIGN)


def assign_contact_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return contacts.assign_contact_ids(t, contacts.surviving_staged(t, REPORT_CAMPAIGN))


def import_new_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _import_plan(spark, tables_dir).contacts


_RESPONDENT_COLUMNS = ["archive", "cause_codes_id", "callafterdate", "timezone_id",
                       "dop1", "dop2", "dop3", "dop4", "dop5", "period"]


def import_new_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _import_plan(spark, tables_dir).respondents.select(
        "contact_import_id", "import_id", *_RESPONDENT_COLUMNS)


def import_respondents_paired_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _import_plan(spark, tables_dir, pair_by_row=True).respondents.select(
        "import_id", *_RESPONDENT_COLUMNS)


def import_blacklist_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _import_plan(spark, tables_dir).flags


def resolve_timezones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.resolve_timezones(_t(spark, tables_dir))


def import_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.import_batch_profile(_t(spark, tables_dir), REPORT_CAMPAIGN)


def regex_blacklist_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.regex_blacklist_scan(_t(spark, tables_dir))


def exact_blacklist_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.exact_blacklist_scan(_t(spark, tables_dir))


def blacklist_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.blacklist_hit_rate(_t(spark, tables_dir))


def apply_blacklist_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes, updated = contacts.apply_blacklist_all(_t(spark, tables_dir))
    updated.hint("rebalance", F.col("period")).write.mode("errorifexists").partitionBy("period").parquet(
        new_run_dir(spark, "apply_blacklist_all") + "/dj_record_ext")
    return changes


def import_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    report, _ = contacts.run_import(_t(spark, tables_dir), REPORT_CAMPAIGN, IMPORT_OVERVIEW,
                                    IMPORT_COUNTLOAD, AS_OF, new_run_dir(spark, "import_contacts"))
    return report


def import_contacts_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the import after its first stored table, run it again, count what was added."""
    t = _t(spark, tables_dir)
    root = new_run_dir(spark, "import_contacts_restart")
    try:
        contacts.run_import(t, REPORT_CAMPAIGN, IMPORT_OVERVIEW, IMPORT_COUNTLOAD, AS_OF, root,
                            stop_after="dj_record")
    except contacts.ImportInterrupted:
        pass
    _, pub = contacts.run_import(t, REPORT_CAMPAIGN, IMPORT_OVERVIEW, IMPORT_COUNTLOAD, AS_OF, root)
    contacts.run_import(t, REPORT_CAMPAIGN, IMPORT_OVERVIEW, IMPORT_COUNTLOAD, AS_OF, root)
    return contacts.rows_added(pub)


def import_contacts_test_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the staged batch into the first campaign of a test project, where known phones stay."""
    t = _t(spark, tables_dir)
    dj_id = contacts.smallest_test_campaign(t)
    if dj_id is None:
        return contacts.report_frame(t, [])
    report, _ = contacts.run_import(t, dj_id, IMPORT_OVERVIEW, IMPORT_COUNTLOAD, AS_OF,
                                    new_run_dir(spark, "import_contacts_test_project"))
    return report


def contact_base_after_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the staged rows with odd ids, then the others, each knowing only what is stored; report the contact base."""
    root = new_run_dir(spark, "contact_base_after_imports")
    for batch, rest in ((1, 1), (2, 0)):
        t = _t(spark, tables_dir)
        contacts.import_into(StoredTables(spark, root), t, t.import_phones.where(F.pmod("import_id", F.lit(2)) == rest),
                             REPORT_CAMPAIGN, f"{IMPORT_OVERVIEW}, batch {batch}", IMPORT_COUNTLOAD, AS_OF)
    return contacts.contact_base(contacts.stored_tables(_t(spark, tables_dir), StoredTables(spark, root)))


def erase_listed_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erasure.erase_listed_people(_t(spark, tables_dir), StoredTables(spark, new_run_dir(spark, "erase_listed_people")))


def import_successive_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the staged rows with odd ids, then the others, and tell what became of each."""
    t = _t(spark, tables_dir)
    odd = F.pmod("import_id", F.lit(2)) == 1
    outcome, _ = contacts.import_batches(
        t, REPORT_CAMPAIGN, [t.import_phones.where(odd), t.import_phones.where(~odd)], IMPORT_OVERVIEW,
        IMPORT_COUNTLOAD, AS_OF, new_run_dir(spark, "import_successive_batches"))
    return outcome


# ------------------------------------------------------------------ periods

def load_periods_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    res = periods.load_forward(t.question_answer, "createdate", AS_OF, 12,
                               new_run_dir(spark, "load_periods_forward") + "/question_answer")
    return res.counts


def load_periods_backward(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    res = periods.load_backward(t.question_answer, "createdate", AS_OF, 40,
                                new_run_dir(spark, "load_periods_backward") + "/question_answer")
    return res.counts


def load_by_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    policy = [
        ("question_answer", t.question_answer, "createdate", True, 12, 40),
        ("dj_record_ext", t.dj_record_ext, "callafterdate", True, 12, 40),
        ("question", t.question, "modifydate", False, 2, 4),
    ]
    return periods.load_by_policy(policy, AS_OF, StoredTables(spark, new_run_dir(spark, "load_by_policy")))


def storage_policy_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.load_activity(_t(spark, tables_dir).operator_activity, AS_OF,
                                 StoredTables(spark, new_run_dir(spark, "storage_policy_load")))


def reload_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the operator activity, then replace the year of the report date by its rows with a detail."""
    activity = _t(spark, tables_dir).operator_activity
    store = StoredTables(spark, new_run_dir(spark, "reload_periods"))
    periods.load_activity(activity, AS_OF, store)
    return periods.reload_activity(activity.where("detail is not null"), AS_OF.year, AS_OF, store)


def retention_by_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = StoredTables(spark, new_run_dir(spark, "retention_by_policy"))
    periods.store_activity_by_period(_t(spark, tables_dir).operator_activity, store)
    at = F.split("part", "-")
    return periods.expire(store, periods.ACTIVITY, AS_OF).select(at[0].alias("table_name"), at[1].alias("period"), "rows")


def _expire_answers(spark: SparkSession, tables_dir: str, job: str, monthly: bool) -> DataFrame:
    store = StoredTables(spark, new_run_dir(spark, job))
    periods.store_by_period(_t(spark, tables_dir).question_answer, "createdate", store, "question_answer", monthly)
    return periods.expire(store, "question_answer", AS_OF).withColumnRenamed("part", "period")


def apply_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _expire_answers(spark, tables_dir, "apply_retention", True)


def apply_retention_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _expire_answers(spark, tables_dir, "apply_retention_yearly", False)


def period_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return periods.period_row_counts([("dj_record", t.dj_record), ("dj_record_ext", t.dj_record_ext)])


# ------------------------------------------------------------------ utilities

def copy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy respondent ids and account codes into an empty table twice."""
    t = _t(spark, tables_dir)
    target = new_run_dir(spark, "copy_table") + "/user"
    cols = {"user_id": "id", "value": "dop1"}
    statuses = [transfer.copy_table(t.dj_record_ext, cols, target) for _ in range(2)]
    bad = [s for s in statuses if s != "user OK"]
    if bad:
        raise RuntimeError(bad[0])
    return spark.read.parquet(target).select("user_id", "value")


def copy_table_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy account codes and phones into one table; copies without an id or a column fail alone."""
    t = _t(spark, tables_dir)
    ext = t.dj_record_ext
    copies = [(ext, {"user_id": "id", "value": "dop1"}), (ext, {"user_id": "load_id", "value": "dop1"}),
              (ext, {"user_id": "id", "value": "dop6"}), (t.dj_record, {"user_id": "id", "value": "phone"})]
    return transfer.copy_tables(spark, copies, new_run_dir(spark, "copy_table_status") + "/user",
                                "user_id bigint, value string", required=("user_id",))


def append_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log each respondent's operator note (dop3) with its flag field (dop5)."""
    t = _t(spark, tables_dir)
    return transfer.append_log(t.dj_record_ext, "dop3", "dop5",
                               new_run_dir(spark, "append_log") + "/log")


# ------------------------------------------------------------------ reports

def respondent_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.respondent_last_activity(_t(spark, tables_dir))


def campaign_daily_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campaign_daily_progress(_t(spark, tables_dir))


def contacts_without_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contacts_without_respondents(_t(spark, tables_dir))


def answers_per_respondent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.answers_per_respondent(_t(spark, tables_dir))


def interview_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.interview_duration(_t(spark, tables_dir))


def hourly_call_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_call_outcomes(_t(spark, tables_dir))


def load_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_batch_summary(_t(spark, tables_dir))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_reconciliation(_t(spark, tables_dir))


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_breakdown(_t(spark, tables_dir))


def timezone_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.timezone_breakdown(_t(spark, tables_dir))


def operator_state_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.operator_state_time(_t(spark, tables_dir).operator_activity)


def callback_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.callback_queue(_t(spark, tables_dir), AS_OF)


def daily_answer_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_answer_volume(_t(spark, tables_dir))


def monthly_answer_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_answer_trend(_t(spark, tables_dir))


def campaign_response_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campaign_response_funnel(_t(spark, tables_dir))


def top_answers_per_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_answers_per_question(_t(spark, tables_dir))


# ------------------------------------------------------------------ data quality

def orphan_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_answers(_t(spark, tables_dir))


def repeated_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_answers(_t(spark, tables_dir))


def duplicate_contacts_in_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_contacts_in_campaign(_t(spark, tables_dir))


def duplicate_phones_across_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_phones_across_campaigns(_t(spark, tables_dir))


def approx_distinct_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_phones(_t(spark, tables_dir))


def approx_response_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_response_delay_quantiles(_t(spark, tables_dir))


def approx_top_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_top_answers(_t(spark, tables_dir))


def stratified_respondent_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stratified_respondent_sample(_t(spark, tables_dir))


def phone_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.phone_link_components(_t(spark, tables_dir))


# ------------------------------------------------------------------ ingest

# Answers before this moment form the stored table that the rest is merged into.
UPSERT_SPLIT = dt.datetime(2026, 7, 1)


def ingest_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ingest.ingest_answers(spark, t.path("question_answer"), t.dj_record_ext, t.question,
                                 new_run_dir(spark, "ingest_answers"))


def ingest_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ingest.ingest_respondents(spark, t.path("dj_record_ext"), t.dj_record,
                                     new_run_dir(spark, "ingest_respondents"))


def upsert_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the answers up to ``UPSERT_SPLIT``, merge the others into them, return what is stored."""
    answers, root = _t(spark, tables_dir).question_answer, new_run_dir(spark, "upsert_answers")
    store = StoredTables(spark, f"{root}/store")
    stored = F.coalesce(F.col("createdate") < F.lit(UPSERT_SPLIT).cast("timestamp_ntz"), F.lit(False))
    ingest.store_latest_answers(answers.where(stored), store)
    ingest.upsert_answers(answers.where(~stored), store, f"{root}/changes")
    return store.read(ingest.LATEST_ANSWERS)


def standardise_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardise.standardise_answers(_t(spark, tables_dir), new_run_dir(spark, "standardise_answers"))


def restart_answer_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the answer files incrementally, stop after one batch, resume to the end."""
    t = _t(spark, tables_dir)
    root = new_run_dir(spark, "restart_answer_ingest")
    source = file_glob(t.path("question_answer"))
    ingest.incremental_answer_load(spark, source, f"{root}/sink", f"{root}/checkpoint", stop_after_batches=1)
    # What is left may be many files: each batch takes enough of them to keep every core busy.
    ingest.incremental_answer_load(spark, source, f"{root}/sink", f"{root}/checkpoint",
                                   max_files_per_trigger=4 * spark.sparkContext.defaultParallelism)
    return spark.read.parquet(f"{root}/sink").select(
        "dj_record_ext_id", "question_id", "answer", "createdate", "period")


# ------------------------------------------------------------------ streaming
# A stream job called again goes on where it stopped: only files that arrived since are read.

def _answer_source(spark: SparkSession, tables_dir: str) -> str:
    return file_glob(_t(spark, tables_dir).path("question_answer"))


def _answer_progress(spark: SparkSession, job: str, tables_dir: str) -> str:
    return job_dir(spark, job, _t(spark, tables_dir).path("question_answer"))


def stream_answer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_answers.answer_counts(spark, _answer_source(spark, tables_dir),
                                        _answer_progress(spark, "stream_answer_counts", tables_dir))


def stream_answer_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _answer_progress(spark, "stream_answer_dedupe", tables_dir)
    return stream_answers.dedupe_answers(spark, _answer_source(spark, tables_dir), f"{root}/sink",
                                         f"{root}/checkpoint")


def stream_hourly_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_answers.hourly_answers(spark, _answer_source(spark, tables_dir),
                                         _answer_progress(spark, "stream_hourly_answers", tables_dir))


def stream_completed_interviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_answers.completed_interviews(_t(spark, tables_dir), _answer_source(spark, tables_dir),
                                               _answer_progress(spark, "stream_completed_interviews", tables_dir))


def stream_respondent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _answer_progress(spark, "stream_respondent_sessions", tables_dir)
    return stream_answers.respondent_sessions(spark, _answer_source(spark, tables_dir), f"{root}/arrivals",
                                              f"{root}/checkpoint")


def stream_blacklist_flagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    root = job_dir(spark, "stream_blacklist_flagging", t.path("import_phones"))
    return stream_answers.blacklist_flags(spark, file_glob(t.path("import_phones")), t.black_list,
                                          t.small("black_list_template"), f"{root}/sink", f"{root}/checkpoint")


def stream_late_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_answers.late_answers(spark, _answer_source(spark, tables_dir),
                                       _answer_progress(spark, "stream_late_answers", tables_dir))


# ------------------------------------------------------------------ models

def predict_interview_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score queued respondents; the held-out AUC is stored beside the scores."""
    result = models.interview_completion(_t(spark, tables_dir))
    root = new_run_dir(spark, "predict_interview_completion")
    spark.createDataFrame([(result.holdout_auc, result.holdout_rows)],
                          "holdout_auc double, holdout_rows bigint").write.parquet(f"{root}/metrics")
    log.info("interview completion: held-out AUC %.4f over %d rows", result.holdout_auc, result.holdout_rows)
    return result.scores


def free_text_answer_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text answers with their topic; the topics' top terms are stored beside them."""
    t = _t(spark, tables_dir)
    rows, topics = models.answer_topics(t.question_answer, t.question_answer_locale)
    root = new_run_dir(spark, "free_text_answer_topics")
    topics.write.parquet(f"{root}/topics")
    return rows
