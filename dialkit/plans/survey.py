"""Survey reporting: answer matrix, cohort answer counts, label translation.

Shapes shared by the jobs:

* campaign questions - active campaigns joined through their questionnaire
  links to active questions.  All three inputs are dictionaries, so the
  result is small and broadcast into the fact joins.  A link listed twice
  yields the question twice.
* active respondents - ``dj_record_ext`` rows with ``archive = false`` joined
  to their contact for the campaign id; one shuffle on the contact id.
* cells - respondents x their campaign's questions, left-joined to the
  answers on (respondent, question): one cell per answer row, one NULL cell
  per unanswered question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialkit.functions.columns import is_active, question_number, tokens
from dialkit.operators.cohorts import cohort, normalize_operator
from dialkit.operators.lookups import LabelDictionary, tags_for_labels, with_answer_name
from dialkit.sources.by_respondent import dealt_by_respondent, joins_in_place
from dialkit.sources.stored import StoredTables
from dialkit.sources.tables import Tables

SLOTS = 20
SLOT_COLUMNS = [f"q{i}" for i in range(1, SLOTS + 1)]


# ------------------------------------------------------------ building blocks

def active_questions(t: Tables) -> DataFrame:
    return t.small("question").where(is_active("archive")).select(
        F.col("id").alias("question_id"), "name", "descr", "sort_order",
        F.col("modifydate").alias("q_modifydate"))


def campaign_questions(t: Tables, dj_id: int | None = None) -> DataFrame:
    """(dj_id, app_id, question) for active campaigns; repeated links repeat."""
    dj = t.small("dj").where(is_active("archive"))
    if dj_id is not None:
        dj = dj.where(F.col("id") == F.lit(dj_id))
    links = t.small("app_question_staff")
    return (dj.select(F.col("id").alias("dj_id"), "app_id")
            .join(links, "app_id")
            .join(active_questions(t), "question_id"))


def respondents_with_campaign(t: Tables, dj_id: int | None = None, active_only: bool = True) -> DataFrame:
    """Respondents with the campaign of their contact: (dj_record_ext_id, dj_id, ...)."""
    respondents = t.respondent_campaigns
    if active_only:
        respondents = respondents.where(is_active("archive"))
    if dj_id is not None:
        respondents = respondents.where(F.col("dj_id") == F.lit(dj_id))
    return respondents.withColumnRenamed("id", "dj_record_ext_id")


def respondent_cells(t: Tables, questions: DataFrame, respondents: DataFrame) -> DataFrame:
    """Cells: respondents x questions of their campaign, answers left-joined."""
    grid = respondents.join(t.broadcast_derived(questions, "dj", "app_question_staff", "question"), "dj_id")
    answers = t.question_answer.join(
        t.broadcast_derived(questions.select("question_id").distinct(), "dj", "app_question_staff", "question"), "question_id", "left_semi")
    return grid.join(answers, ["dj_record_ext_id", "question_id"], "left")


# -------------------------------------------------------- respondent grid

def respondent_question_grid(t: Tables) -> DataFrame:
    cells = respondent_cells(t, campaign_questions(t),
                             respondents_with_campaign(t).select("dj_record_ext_id", "dj_id"))
    return cells.select("dj_id", "dj_record_ext_id", "question_id", "sort_order", "answer", "createdate")


# ------------------------------------------------------------ answer matrix

def _slotted_cells(t: Tables, cluster_by_campaign: bool = False, dj_id: int | None = None) -> DataFrame:
    """Cells with their slot position and the 20 slot values of their respondent.

    With ``cluster_by_campaign`` the cells are range-partitioned on (campaign,
    respondent) first.  The windows reuse that partitioning, and each task
    then holds a contiguous run of campaigns, so a table written partitioned
    by campaign gets about one file per task plus one per campaign instead of
    one per task and campaign; a campaign too large for one task is split
    across several.

    One shuffle on (campaign, respondent) serves both windows: the ordered one
    numbers named cells, the unordered one spreads slot values to every cell.
    """
    questions = campaign_questions(t, dj_id).withColumn("qnumber", question_number("name"))
    cells = respondent_cells(t, questions,
                             respondents_with_campaign(t, dj_id).select("dj_record_ext_id", "dj_id"))
    if cluster_by_campaign:
        n = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
        cells = cells.repartitionByRange(n, "dj_id", "dj_record_ext_id")
    order = [F.col("sort_order").asc_nulls_last(), F.col("qnumber").asc(),
             F.col("question_id").asc(), F.col("createdate").asc_nulls_last(),
             F.col("answer").asc_nulls_last()]
    w_run = (Window.partitionBy("dj_id", "dj_record_ext_id").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    named = F.col("name").isNotNull()
    cells = cells.withColumn(
        "_pos", F.when(named, F.sum(named.cast("int")).over(w_run)))
    w_all = Window.partitionBy("dj_id", "dj_record_ext_id")
    slots = [F.max(F.when(F.col("_pos") == i, F.col("answer"))).over(w_all).alias(f"q{i}")
             for i in range(1, SLOTS + 1)]
    return cells.select(
        "dj_id", "dj_record_ext_id", "_pos",
        F.greatest(F.col("createdate"), F.col("q_modifydate")).alias("modifydate"),
        F.max(named.cast("int")).over(w_all).alias("_named"),
        *slots,
    ).where(F.col("_named") == 1)


def answer_matrix(t: Tables) -> DataFrame:
    """Respondent x 20 positional answer slots, one row per underlying cell.

    Slot qN holds the answer of the respondent's N-th named cell, ordered by
    sort_order (NULLs last), question number, question id, createdate and
    answer.  Every cell, named or not, repeats its respondent's slots with
    its own modification time (later of answer and question change).
    """
    s = _slotted_cells(t, cluster_by_campaign=True)
    return s.select("dj_id", F.col("dj_record_ext_id").cast("string").alias("dj_record_ext_id"),
                    *SLOT_COLUMNS, "modifydate")


def with_active_questionnaire(t: Tables, df: DataFrame, dj_id: int) -> DataFrame:
    """``df``, or none of its rows if the questionnaire of campaign ``dj_id`` is archived or unknown."""
    active = (t.small("dj").where(F.col("id") == dj_id)
              .join(t.app.where(is_active("archive")).select(F.col("id").alias("app_id")), "app_id", "left_semi"))
    return df.join(F.broadcast(active.select(F.col("id").alias("dj_id"))), "dj_id", "left_semi")


def asked_questions(t: Tables) -> DataFrame:
    """Distinct (dj_id, question_id) that campaigns ask; the campaign, its questionnaire and the question are active."""
    active = t.small("app").where(is_active("archive")).select(F.col("id").alias("app_id"))
    return campaign_questions(t).join(active, "app_id", "left_semi").select("dj_id", "question_id").distinct()


def answer_matrix_campaign(t: Tables, dj_id: int) -> DataFrame:
    """The answer matrix of one campaign; empty unless it and its questionnaire are active.

    The campaign filter reaches the scan of the contacts.
    """
    return (with_active_questionnaire(t, _slotted_cells(t, dj_id=dj_id), dj_id)
            .select(F.col("dj_record_ext_id").cast("string").alias("dj_record_ext_id"), *SLOT_COLUMNS, "modifydate"))


def answer_matrix_latest(t: Tables) -> DataFrame:
    """The answer matrix collapsed to one row per respondent, latest change."""
    s = _slotted_cells(t)
    return (s.groupBy("dj_id", "dj_record_ext_id")
            .agg(*[F.first(c).alias(c) for c in SLOT_COLUMNS], F.max("modifydate").alias("modifydate"))
            .select("dj_id", F.col("dj_record_ext_id").cast("string").alias("dj_record_ext_id"),
                    *SLOT_COLUMNS, "modifydate"))


def write_answer_matrix(matrix: DataFrame, path: str) -> DataFrame:
    """Store the matrix partitioned by campaign and return the stored table.

    The matrix arrives range-partitioned by campaign (see ``_slotted_cells``);
    sorting by campaign inside each task keeps one open file per task.
    """
    (matrix.sortWithinPartitions("dj_id").write.mode("errorifexists")
     .partitionBy("dj_id").parquet(path))
    stored = matrix.sparkSession.read.parquet(path)
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in matrix.schema])


# ------------------------------------------------------------ stored matrix, kept up to date

LATEST_MATRIX = "answer_matrix_latest"


def _respondent_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("dj_record_ext_id"), F.lit(buckets))


def store_latest_matrix(t: Tables, store: StoredTables, buckets: int = 64) -> None:
    """Store the matrix with one row per respondent, in buckets of respondents."""
    with joins_in_place(t.spark):
        store.store(LATEST_MATRIX, answer_matrix_latest(dealt_by_respondent(t)), _respondent_bucket(buckets))


def refresh_latest_matrix(t: Tables, arrived: DataFrame, store: StoredTables, changes_path: str,
                          buckets: int = 64) -> DataFrame:
    """Bring the stored matrix up to date with ``arrived`` answers; return the rows that changed.

    ``t`` holds all answers, the arrived ones included.  Only respondents with arrived answers are worked out again,
    and only buckets in which a row changes are written again.  Without changes nothing is.
    """
    touched = arrived.select("dj_record_ext_id").distinct()
    some = t.replacing(question_answer=t.question_answer.join(touched, "dj_record_ext_id", "left_semi"),
                       dj_record_ext=t.dj_record_ext.join(touched, F.col("id") == touched["dj_record_ext_id"], "left_semi"))
    fresh = answer_matrix_latest(dealt_by_respondent(some))
    stored = store.read(LATEST_MATRIX)
    keys, values = ["dj_id", "dj_record_ext_id"], [*SLOT_COLUMNS, "modifydate"]
    before = stored.select(*keys, F.struct(values).alias("_before"))
    changed = (fresh.join(before, keys, "left").where(~F.struct(values).eqNullSafe(F.col("_before")))
               .select(*keys, *values))
    with joins_in_place(t.spark):
        changed.write.parquet(changes_path)
    changed = t.spark.read.schema(changed.schema).parquet(changes_path)
    parts = [str(b) for (b,) in changed.select(_respondent_bucket(buckets)).distinct().collect()]
    if parts:
        rows = store.read(LATEST_MATRIX, parts).join(changed, keys, "left_anti").unionByName(changed)
        store.replace(LATEST_MATRIX, rows, _respondent_bucket(buckets), parts)
    return changed


# ------------------------------------------------------------ whole interviews

_ANSWER = "struct<question_id:bigint,question:string,answer:string,answer_label:string,createdate:timestamp_ntz>"


def interviews(t: Tables) -> DataFrame:
    """Every active respondent with contact, call status and all answers in order, however many."""
    questions = t.question.select(F.col("id").alias("question_id"), F.col("descr").alias("question"))
    answers = LabelDictionary(t.question_answer_locale).translate(t.question_answer)
    answers = answers.join(t.broadcast_derived(questions, "question"), "question_id", "left")
    # Sorted by fields in turn; a field that tells of a null puts nulls last.
    entry = F.struct(F.col("createdate").isNull().alias("undated"), F.col("createdate").alias("at"), "question_id",
                     F.col("answer").isNull().alias("unanswered"), "answer", "question", "answer_label")
    listed = answers.groupBy("dj_record_ext_id").agg(F.sort_array(F.collect_list(entry)).alias("answers"))
    ordered = F.transform("answers", lambda a: F.struct(
        *(a[f].alias(f) for f in ("question_id", "question", "answer", "answer_label")), a["at"].alias("createdate")))
    status = t.small("cause_codes").groupBy(F.col("id").alias("cause_codes_id")).agg(F.min("code_name").alias("status"))
    contacts = t.dj_record.select(F.col("id").alias("dj_record_id"), "dj_id", "phone")
    return (t.dj_record_ext.where(is_active("archive")).select(F.col("id").alias("dj_record_ext_id"), "dj_record_id", "cause_codes_id")
            .join(contacts, "dj_record_id").join(t.broadcast_derived(status, "cause_codes"), "cause_codes_id", "left")
            .join(listed, "dj_record_ext_id", "left")
            .select("dj_record_ext_id", "dj_id", "phone", "status",
                    F.coalesce(ordered, F.array()).cast(f"array<{_ANSWER}>").alias("answers")))


def export_interviews(t: Tables, path: str) -> DataFrame:
    """Write one JSON document per respondent, in compressed files, and return what the files hold."""
    rows = interviews(t)
    micros = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    rows.write.options(**micros, ignoreNullFields="false", compression="gzip").json(path)
    stored = t.spark.read.schema(rows.schema).options(**micros, mode="FAILFAST").json(path)
    return stored.withColumn("answers", F.coalesce("answers", F.array().cast(f"array<{_ANSWER}>")))


# ------------------------------------------------------------ cohort statistics

def _validate(*values) -> None:
    for v in values:
        if v is None or (isinstance(v, str) and v.strip() == ""):
            raise ValueError("One of input vars not found")


def _filters(t: Tables, filter_numbers: str, filter_labels: str) -> tuple[DataFrame, int]:
    numbers = filter_numbers.split(";")
    labels = filter_labels.split(";")
    try:
        positions = [int(x.strip()) for x in numbers]
    except ValueError as e:
        raise ValueError(f"question numbers must be integers: {filter_numbers!r}") from e
    wanted = [labels[i] if i < len(labels) else None for i in range(len(positions))]
    tags = tags_for_labels(t.question_answer_locale, [w for w in wanted if w is not None])
    it = iter(tags)
    resolved = [next(it) if w is not None else "" for w in wanted]
    rows = [(i, p, tag) for i, (p, tag) in enumerate(zip(positions, resolved))]
    df = t.spark.createDataFrame(rows, "idx int, sort_order int, tag string")
    return df, len(rows)


def cohort_for(t: Tables, dj_id: int, condition: str, filter_numbers: str,
               filter_labels: str) -> DataFrame:
    """(dj_record_ext_id, dj_id) of active respondents of ``dj_id`` chosen by the filters."""
    _validate(dj_id, condition, filter_numbers, filter_labels)
    op = normalize_operator(condition)
    filters, n = _filters(t, filter_numbers, filter_labels)
    respondents = respondents_with_campaign(t, dj_id).select("dj_record_ext_id", "dj_id")
    qs = active_questions(t).select("question_id", "sort_order").join(
        F.broadcast(filters.select("sort_order").distinct()), "sort_order", "left_semi")
    answers = (t.question_answer.select("dj_record_ext_id", "question_id", "answer")
               .join(t.broadcast_derived(qs, "question"), "question_id")
               .join(respondents, "dj_record_ext_id"))
    return cohort(answers, filters, n, op, carry=("dj_id",))


def answer_stats(t: Tables, dj_id: int, show_sort_order: int, condition: str,
                 filter_numbers: str, filter_labels: str) -> DataFrame:
    """Answers to the question at ``show_sort_order`` among a filtered cohort.

    One row per (description, raw answer including NULL): smallest question
    id, largest sort_order, number of non-NULL answers (0 for the NULL
    group of unanswered cells) and the answer's display name.
    """
    _validate(dj_id, show_sort_order, condition, filter_numbers, filter_labels)
    members = cohort_for(t, dj_id, condition, filter_numbers, filter_labels)
    qs = campaign_questions(t, dj_id).where(F.col("sort_order") == F.lit(show_sort_order))
    cells = respondent_cells(t, qs, members)
    grouped = cells.groupBy("descr", "dj_id", "answer").agg(
        F.min("question_id").alias("id"), F.max("sort_order").alias("q_number"),
        F.count("answer").alias("answers_count"))
    named = with_answer_name(grouped, t.question_answer_locale)
    return named.select("id", "dj_id", "descr", "q_number", "answers_count", "answer_name", "answer")


def cohort_profile(t: Tables, dj_id: int, condition: str, filter_numbers: str,
                   filter_labels: str) -> DataFrame:
    """Answer counts of every question of ``dj_id`` within one cohort."""
    members = cohort_for(t, dj_id, condition, filter_numbers, filter_labels)
    qs = campaign_questions(t, dj_id).where(F.col("sort_order").isNotNull())
    cells = respondent_cells(t, qs, members)
    grouped = cells.groupBy("sort_order", "descr", "answer").agg(
        F.min("question_id").alias("id"), F.count("answer").alias("answers_count"))
    named = with_answer_name(grouped, t.question_answer_locale)
    return named.select(F.col("sort_order").alias("q_number"), "descr", "answer", "id",
                        "answers_count", "answer_name")


def labelled_answer_report(t: Tables) -> DataFrame:
    """Labelled answer counts per campaign, question and raw answer.

    Counted without building the respondents x questions grid: answered
    cells come from the answer rows (times the link multiplicity), and the
    NULL group exists where some active respondent left the question
    unanswered or answered NULL.
    """
    cq = campaign_questions(t).groupBy("dj_id", "question_id").agg(F.count(F.lit(1)).alias("links"))
    resp = respondents_with_campaign(t).select("dj_record_ext_id", "dj_id")
    answers = t.question_answer.select("dj_record_ext_id", "question_id", "answer")
    answered = answers.join(resp, "dj_record_ext_id").join(t.broadcast_derived(cq, "dj", "app_question_staff", "question"), ["dj_id", "question_id"])
    counts = answered.groupBy("dj_id", "question_id", "answer").agg(
        (F.count("answer") * F.first("links")).alias("answers_count"))
    per_campaign = resp.groupBy("dj_id").agg(F.count(F.lit(1)).alias("_active"))
    answering = (answered.groupBy("dj_id", "question_id")
                 .agg(F.countDistinct("dj_record_ext_id").alias("_answering")))
    gaps = (t.broadcast_derived(cq, "dj", "app_question_staff", "question").join(per_campaign, "dj_id")
            .join(answering, ["dj_id", "question_id"], "left")
            .where(F.col("_active") > F.coalesce(F.col("_answering"), F.lit(0)))
            .select("dj_id", "question_id", F.lit(None).cast("string").alias("answer"),
                    F.lit(0).cast("bigint").alias("answers_count")))
    rows = (counts.select("dj_id", "question_id", "answer", "answers_count")
            .unionByName(gaps)
            .groupBy("dj_id", "question_id", "answer").agg(F.sum("answers_count").alias("answers_count")))
    named = with_answer_name(rows, t.question_answer_locale)
    return named.select("dj_id", "question_id", "answer", F.col("answers_count").cast("bigint"),
                        "answer_name")


# ------------------------------------------------------------ translation

def translate_answers(t: Tables) -> DataFrame:
    """Each distinct stored answer with its ', '-separated labels."""
    d = LabelDictionary(t.question_answer_locale)
    answers = t.question_answer.select("answer").where(F.col("answer").isNotNull()).distinct()
    if d.is_literal:
        return answers.select("answer", d.label_column("answer").alias("answer_label"))
    return d.translate_distinct(answers)


def labelled_translation_report(t: Tables, dj_id: int, condition: str, filter_numbers: str,
                                filter_labels: str) -> DataFrame:
    """Answers of one cohort to every question of ``dj_id``, counted by their translated labels.

    An answer without a label stands for itself; unanswered questions count under a null label.
    There are no rows unless the campaign and its questionnaire are active.
    """
    members = cohort_for(t, dj_id, condition, filter_numbers, filter_labels)
    cells = respondent_cells(t, with_active_questionnaire(t, campaign_questions(t, dj_id), dj_id), members)
    labelled = LabelDictionary(t.question_answer_locale).translate(cells)
    return (labelled.withColumn("answer_label", F.coalesce("answer_label", "answer"))
            .groupBy("question_id", "descr", "answer_label")
            .agg(F.count("answer").alias("answers_count"), F.countDistinct("dj_record_ext_id").alias("respondents")))


def label_answer_rows(t: Tables) -> DataFrame:
    """Every answer row with its display labels; repeats kept."""
    d = LabelDictionary(t.question_answer_locale)
    return d.translate(t.question_answer).select(
        "dj_record_ext_id", "question_id", "answer", "createdate", "answer_label")


# ------------------------------------------------------------ survey facts

def cohort_members(t: Tables) -> DataFrame:
    """Distinct active respondents per (campaign, question number, answer)."""
    qs = active_questions(t).where(F.col("sort_order").isNotNull()).select("question_id", "sort_order")
    resp = respondents_with_campaign(t).select("dj_record_ext_id", "dj_id")
    rows = (t.question_answer.where(F.col("answer").isNotNull())
            .select("dj_record_ext_id", "question_id", "answer")
            .join(t.broadcast_derived(qs, "question"), "question_id")
            .join(resp, "dj_record_ext_id"))
    return rows.select("dj_id", "sort_order", "answer", "dj_record_ext_id").distinct()


def question_number_digits(t: Tables) -> DataFrame:
    return t.question.select("id", "name", question_number("name").alias("qnumber"))


def split_multi_answers(t: Tables) -> DataFrame:
    qa = t.question_answer.where(F.col("answer").isNotNull())
    return qa.select("dj_record_ext_id", "question_id", "createdate",
                     F.posexplode(tokens("answer")).alias("pos", "token")) \
        .select("dj_record_ext_id", "question_id", "createdate",
                (F.col("pos") + 1).cast("int").alias("pos"), "token")


def _distinct_tokens(qa: DataFrame) -> DataFrame:
    """One row per (answer row, distinct non-empty token)."""
    return qa.where(F.col("answer").isNotNull()).select(
        "dj_record_ext_id", "question_id",
        F.explode(F.array_distinct(F.filter(tokens("answer"), lambda x: x != ""))).alias("token"))


def multi_select_option_counts(t: Tables) -> DataFrame:
    rows = _distinct_tokens(t.question_answer)
    return rows.groupBy("question_id", "token").agg(
        F.count(F.lit(1)).alias("answer_rows"),
        F.countDistinct("dj_record_ext_id").alias("respondents"))


def unknown_answer_tags(t: Tables) -> DataFrame:
    known = t.small("question_answer_locale").select(F.col("tag").alias("token")).distinct()
    rows = _distinct_tokens(t.question_answer).join(t.broadcast_derived(known, "question_answer_locale"),
                                                    "token", "left_anti")
    return rows.groupBy("token").agg(
        F.count(F.lit(1)).alias("answer_rows"),
        F.countDistinct("dj_record_ext_id").alias("respondents"))


def locale_collisions(t: Tables) -> DataFrame:
    loc = t.question_answer_locale
    tags = (loc.groupBy(F.col("tag").alias("value"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("rus_text").alias("distinct_partners"))
            .where(F.col("entries") >= 2).withColumn("kind", F.lit("tag")))
    labels = (loc.where(F.col("rus_text").isNotNull()).groupBy(F.col("rus_text").alias("value"))
              .agg(F.count(F.lit(1)).alias("entries"),
                   F.countDistinct("tag").alias("distinct_partners"))
              .where(F.col("entries") >= 2).withColumn("kind", F.lit("label")))
    return tags.unionByName(labels).select("kind", "value", "entries", "distinct_partners")


def question_answer_distribution(t: Tables) -> DataFrame:
    resp = respondents_with_campaign(t).select("dj_record_ext_id", "dj_id")
    rows = (t.question_answer.where(F.col("answer").isNotNull())
            .select("dj_record_ext_id", "question_id", "answer")
            .join(resp, "dj_record_ext_id"))
    agg = rows.groupBy("dj_id", "question_id", "answer").agg(
        F.count(F.lit(1)).alias("answers"), F.countDistinct("dj_record_ext_id").alias("respondents"))
    # Totals per (campaign, question) are joined back rather than summed in a
    # window: a free-text question of a large campaign has millions of
    # distinct answers, which a window would hold in one task.
    totals = agg.groupBy("dj_id", "question_id").agg(F.sum("answers").alias("_total"))
    return (agg.join(totals, ["dj_id", "question_id"])
            .select("dj_id", "question_id", "answer", "answers", "respondents",
                    (F.col("answers") / F.col("_total")).alias("share")))


def question_completion_rate(t: Tables) -> DataFrame:
    cq = campaign_questions(t).select("dj_id", "question_id").distinct()
    resp = respondents_with_campaign(t).select("dj_record_ext_id", "dj_id")
    active = resp.groupBy("dj_id").agg(F.count(F.lit(1)).alias("active_respondents"))
    answered = (t.question_answer.where(F.col("answer").isNotNull())
                .select("dj_record_ext_id", "question_id")
                .join(resp, "dj_record_ext_id")
                .join(t.broadcast_derived(cq, "dj", "app_question_staff", "question"), ["dj_id", "question_id"], "left_semi")
                .groupBy("dj_id", "question_id")
                .agg(F.countDistinct("dj_record_ext_id").alias("answered")))
    out = (t.broadcast_derived(cq, "dj", "app_question_staff", "question").join(active, "dj_id", "left")
           .join(answered, ["dj_id", "question_id"], "left")
           .select("dj_id", "question_id",
                   F.coalesce(F.col("active_respondents"), F.lit(0)).alias("active_respondents"),
                   F.coalesce(F.col("answered"), F.lit(0)).alias("answered")))
    return out.withColumn("rate", F.when(F.col("active_respondents") > 0,
                                         F.col("answered") / F.col("active_respondents")))


def two_question_crosstab(t: Tables, dj_id: int, row_question: int, col_question: int) -> DataFrame:
    resp = respondents_with_campaign(t, dj_id).select("dj_record_ext_id")
    qa = (t.question_answer.where(F.col("answer").isNotNull()
                                  & F.col("question_id").isin(row_question, col_question))
          .select("dj_record_ext_id", "question_id", "answer")
          .join(resp, "dj_record_ext_id", "left_semi"))
    rows = (qa.where(F.col("question_id") == row_question)
            .select("dj_record_ext_id", F.col("answer").alias("row_answer")).distinct())
    cols = (qa.where(F.col("question_id") == col_question)
            .select("dj_record_ext_id", F.col("answer").alias("col_answer")).distinct())
    return (rows.join(cols, "dj_record_ext_id")
            .groupBy("row_answer", "col_answer").agg(F.count(F.lit(1)).alias("respondents")))


def question_order_conflicts(t: Tables) -> DataFrame:
    links = t.small("app_question_staff").select("app_id", "question_id").distinct()
    qs = active_questions(t).select("question_id", "sort_order")
    linked = links.join(t.broadcast_derived(qs, "question"), "question_id")
    agg = linked.groupBy("app_id", "sort_order").agg(
        F.count(F.lit(1)).alias("questions"), F.min("question_id").alias("min_id"),
        F.max("question_id").alias("max_id"))
    return agg.where((F.col("questions") >= 2) | F.col("sort_order").isNull())


def questionnaire_overflow(t: Tables) -> DataFrame:
    cq = campaign_questions(t)
    agg = cq.groupBy("dj_id", "app_id").agg(
        F.count(F.lit(1)).alias("links"), F.count("name").alias("named"))
    return (agg.where(F.col("named") > SLOTS)
            .withColumn("slots_lost", F.col("named") - F.lit(SLOTS)))
