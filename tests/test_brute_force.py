"""Jobs without a SQL statement, checked against straightforward pandas code.

Blacklist templates use a back-reference, which DuckDB's regex engine lacks;
Python's ``re`` reads these patterns the way Java does.
"""

import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dialkit import jobs
from dialkit.plans import contacts, survey
from dialkit.session import new_run_dir
from dialkit.sources.tables import Tables

CAMPAIGN = 1007


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    """Each check runs on sf0.01 and on the odd copy (NULLs, repeated rows and keys)."""
    import os
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{root}/{request.param}"


@pytest.fixture(scope="module")
def frames(sf001):
    names = ["dj", "project", "dj_record", "dj_record_ext", "import_phones", "black_list",
             "black_list_template", "time_zone", "question_answer", "dj_load"]
    return {n: pd.read_parquet(f"{sf001}/{n}.parquet") for n in names}


def _listed(frames):
    pats = [re.compile(p) for p in frames["black_list_template"].phone_template]
    exact = set(frames["black_list"].phone.dropna())

    def n_templates(p):
        return 0 if p is None else sum(1 for x in pats if x.search(p))

    return exact, n_templates


def _survivors(frames):
    known = set(frames["dj_record"].loc[frames["dj_record"].dj_id == CAMPAIGN, "phone"].dropna())
    ip = frames["import_phones"]
    return ip[ip.phone.isna() | ~ip.phone.isin(known)]


def _zone(frames, v):
    tz = frames["time_zone"]
    key_o = "3" if v is None else v
    key_c = "MSK" if v is None else v
    hits = set(tz.loc[(tz.utc_offset == key_o) | (tz.code == key_c), "id"])
    assert len(hits) <= 1
    return hits.pop() if hits else int(tz.loc[tz.code == "MSK", "id"].iloc[0])


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_regex_blacklist_scan(spark, sf001, frames):
    _, n_t = _listed(frames)
    rec = frames["dj_record"]
    want = Counter((int(r.id), int(r.dj_id), r.phone, n_t(r.phone)) for r in rec.itertuples() if n_t(r.phone) > 0)
    assert _rows(jobs.regex_blacklist_scan(spark, sf001)) == want


def test_blacklist_hit_rate(spark, sf001, frames):
    exact, n_t = _listed(frames)
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for r in frames["dj_record"].itertuples():
        a = acc[int(r.dj_id)]
        e = r.phone is not None and r.phone in exact
        t = n_t(r.phone) > 0
        a[0] += 1
        a[1] += e
        a[2] += t
        a[3] += e or t
    got = {r.dj_id: (r.contacts, r.exact_hits, r.template_hits, r.any_hits, round(r.rate, 12))
           for r in jobs.blacklist_hit_rate(spark, sf001).collect()}
    assert got == {k: (*v, round(v[3] / v[0], 12)) for k, v in acc.items()}


def test_import_respondents(spark, sf001, frames):
    exact, n_t = _listed(frames)
    surv = _survivors(frames)
    by_phone = defaultdict(list)
    for r in surv.itertuples():
        if r.phone is not None:
            by_phone[r.phone].append(r)
    want = Counter()
    for phone, rows in by_phone.items():
        status = 2 if (phone in exact or n_t(phone) > 0) else 1
        for a in rows:
            for b in rows:
                want[(int(a.import_id), int(b.import_id), status, _zone(frames, b.timezone), b.dop1, b.dop5)] += 1
    got = Counter((r.contact_import_id, r.import_id, r.cause_codes_id, r.timezone_id, r.dop1, r.dop5)
                  for r in jobs.import_new_respondents(spark, sf001).collect())
    assert got == want


def test_import_respondents_paired_by_row(spark, sf001, frames):
    exact, n_t = _listed(frames)
    want = Counter()
    for b in _survivors(frames).itertuples():
        listed = b.phone is not None and (b.phone in exact or n_t(b.phone) > 0)
        want[(int(b.import_id), 2 if listed else 1, _zone(frames, b.timezone))] += 1
    got = Counter((r.import_id, r.cause_codes_id, r.timezone_id)
                  for r in jobs.import_respondents_paired_by_row(spark, sf001).collect())
    assert got == want


def test_import_blacklist_flags(spark, sf001, frames):
    exact, n_t = _listed(frames)
    flagged = {p for p in _survivors(frames).phone.dropna() if p in exact or n_t(p) > 0}
    rec = frames["dj_record"]
    contacts = set(rec.loc[rec.phone.isin(flagged), "id"])
    ext = frames["dj_record_ext"]
    hit = ext[ext.dj_record_id.isin(contacts)]
    want = Counter((int(r.id), int(r.dj_record_id), None if pd.isna(r.cause_codes_id) else int(r.cause_codes_id), 2)
                   for r in hit.itertuples())
    assert _rows(jobs.import_blacklist_flags(spark, sf001)) == want


def test_import_batch_profile(spark, sf001, frames):
    exact, n_t = _listed(frames)
    ip = frames["import_phones"]
    counts = ip.phone.value_counts()
    known = set(frames["dj_record"].loc[frames["dj_record"].dj_id == CAMPAIGN, "phone"].dropna())
    tz = frames["time_zone"]
    zone_texts = set(tz.utc_offset.dropna()) | set(tz.code.dropna())
    want = (len(ip), int(ip.phone.isna().sum()), int(ip.phone.nunique()),
            int(sum(c for c in counts if c >= 2)), int(ip.phone.isin(known).sum()),
            int(ip.phone.isin(exact).sum()), int(sum(1 for p in ip.phone if n_t(p) > 0)),
            int(sum(1 for v in ip.timezone if v is not None and v not in zone_texts)))
    got = [tuple(r) for r in jobs.import_batch_profile(spark, sf001).collect()]
    assert got == [want]


def test_apply_blacklist_all(spark, sf001, frames):
    exact, n_t = _listed(frames)
    rec = frames["dj_record"]
    listed_contacts = {int(r.id) for r in rec.itertuples()
                       if r.phone is not None and (r.phone in exact or n_t(r.phone) > 0)}
    ext = frames["dj_record_ext"]
    want = Counter()
    for r in ext.itertuples():
        before = None if pd.isna(r.cause_codes_id) else int(r.cause_codes_id)
        if int(r.dj_record_id) in listed_contacts and before != 2:
            want[(int(r.id), before, 2)] += 1
    assert _rows(jobs.apply_blacklist_all(spark, sf001)) == want


def test_stream_blacklist_flagging(spark, sf001, frames):
    exact, n_t = _listed(frames)
    want = Counter()
    for r in frames["import_phones"].itertuples():
        e = r.phone is not None and r.phone in exact
        t = n_t(r.phone) > 0
        if e or t:
            want[(int(r.import_id), r.phone, e, t)] += 1
    assert _rows(jobs.stream_blacklist_flagging(spark, sf001)) == want


def test_import_contacts_report_and_restart(spark, sf001, frames):
    surv = _survivors(frames)
    n = len(surv)
    pairs = int(sum(c * c for c in surv.phone.dropna().value_counts()))
    report = [r.message for r in jobs.import_contacts(spark, sf001).orderBy("step").collect()]
    assert report == ["Duplicates deleted", f"Count records for import {n}", f"Inserted into dj_record  {n}",
                      f"_dj_load_id = {frames['dj_load'].id.max() + 1}", "Black list scanned", "Black list with templates scanned", "Import ended"]
    added = {r.table_name: r.rows_added for r in jobs.import_contacts_restart(spark, sf001).collect()}
    assert added == {"dj_record": n, "dj_load": 1, "dj_record_ext": pairs}


def test_import_into_a_test_project_keeps_known_phones(spark, sf001, frames):
    n = len(frames["import_phones"])
    report = [r.message for r in jobs.import_contacts_test_project(spark, sf001).orderBy("step").collect()]
    assert report[:3] == ["Test project", f"Count records for import {n}", f"Inserted into dj_record  {n}"] and len(report) == 7


def test_stored_imports_leave_the_tables_that_successive_ones_do(spark, sf001):
    t = Tables(spark, sf001)
    odd = F.pmod("import_id", F.lit(2)) == 1
    _, after = contacts.import_batches(t, CAMPAIGN, [t.import_phones.where(odd), t.import_phones.where(~odd)], "x", 1,
                                       jobs.AS_OF, new_run_dir(spark, "test"))
    assert _rows(jobs.contact_base_after_imports(spark, sf001)) == _rows(contacts.contact_base(after))


def test_refreshed_matrix_gives_what_late_answers_change(spark, sf001):
    t = Tables(spark, sf001)
    early = F.coalesce(F.col("createdate") < F.lit(jobs.MATRIX_STORED_TO).cast("timestamp_ntz"), F.lit(True))
    before = _rows(survey.answer_matrix_latest(t.replacing(question_answer=t.question_answer.where(early))))
    changed = _rows(jobs.refresh_answer_matrix(spark, sf001))
    assert changed and changed == _rows(survey.answer_matrix_latest(t)) - before


def test_approx_distinct_phones(spark, sf001, frames):
    exact = frames["dj_record"].groupby("dj_id").phone.nunique()
    got = {r.dj_id: r.phones_estimate for r in jobs.approx_distinct_phones(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for k, v in exact.items():
        if v <= 100:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.05 * v


def test_approx_response_delay_quantiles(spark, sf001, frames):
    ext = frames["dj_record_ext"]
    rec = frames["dj_record"][["id", "dj_id"]].rename(columns={"id": "dj_record_id"})
    act = ext[ext.archive.eq(False) & ext.callafterdate.notna()].merge(rec, on="dj_record_id")
    first = frames["question_answer"].dropna(subset=["createdate"]).groupby("dj_record_ext_id").createdate.min()
    act = act.merge(first.rename("first_at"), left_on="id", right_index=True)
    act["delay"] = (act.first_at - act.callafterdate).dt.total_seconds()
    got = {r.dj_id: r for r in jobs.approx_response_delay_quantiles(spark, sf001).collect()}
    groups = dict(tuple(act.groupby("dj_id")))
    assert set(got) == set(groups)
    for k, g in groups.items():
        d = sorted(g.delay)
        n = len(d)
        assert got[k].respondents == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            assert v in d
            target = q * n
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_approx_top_answers(spark, sf001, frames):
    qa = frames["question_answer"].dropna(subset=["answer"])
    counts = qa.groupby(["question_id", "answer"]).size()
    totals = qa.groupby("question_id").size()
    got = {(r.question_id, r.answer): r.answers_estimate for r in jobs.approx_top_answers(spark, sf001).collect()}
    for (q, a), c in counts.items():
        n = totals[q]
        if c >= 0.01 * n:
            assert (q, a) in got
        if c < 0.005 * n:
            assert (q, a) not in got
        if (q, a) in got:
            assert abs(got[(q, a)] - c) <= 0.001 * n


def test_stratified_sample_is_reproducible(spark, sf001, frames):
    a = _rows(jobs.stratified_respondent_sample(spark, sf001))
    b = _rows(jobs.stratified_respondent_sample(spark, sf001))
    assert a == b and a
    ext = frames["dj_record_ext"]
    active = set(ext.loc[ext.archive.eq(False) & ext.dj_record_id.isin(frames["dj_record"].id), "id"])
    assert all(i in active for _, i in a)
    assert all(v == 1 for v in a.values())


def _components(frames):
    rec, ext = frames["dj_record"], frames["dj_record_ext"]
    parent = {int(i): int(i) for i in rec.id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for _, g in rec.dropna(subset=["phone"]).groupby("phone"):
        ids = [int(i) for i in g.id]
        for i in ids[1:]:
            union(ids[0], i)
    linked = ext[ext.dop1.notna() & ext.dj_record_id.isin(rec.id)]
    for _, g in linked.groupby("dop1"):
        ids = [int(i) for i in g.dj_record_id]
        for i in ids[1:]:
            union(ids[0], i)
    roots = {i: find(i) for i in parent}
    size = Counter(roots.values())
    return {i: (r, size[r]) for i, r in roots.items()}


def test_phone_link_components(spark, sf001, frames):
    want = _components(frames)
    got = {r.id: (r.component_id, r.component_size) for r in jobs.phone_link_components(spark, sf001).collect()}
    assert got == want


def test_stream_late_answers(spark, sf001, frames):
    qa = frames["question_answer"]
    frontier = None
    acc = defaultdict(lambda: [0, 0])
    for ts in qa.createdate:
        if pd.isna(ts):
            continue
        if frontier is not None and (frontier - ts).total_seconds() > 86400:
            d = acc[ts.date()]
            d[0] += 1
            d[1] = max(d[1], int((frontier - ts).total_seconds() // 1))
        frontier = ts if frontier is None else max(frontier, ts)
    got = {r.day: [r.late_rows, r.max_delay_seconds] for r in jobs.stream_late_answers(spark, sf001).collect()}
    assert got == dict(acc)


def test_predict_interview_completion_scores_queued(spark, sf001, frames):
    ext = frames["dj_record_ext"]
    queued = set(ext.loc[ext.cause_codes_id == 1, "id"])
    rows = jobs.predict_interview_completion(spark, sf001).collect()
    assert {r.id for r in rows} == queued and len(rows) == len(queued)
    assert all(0.0 <= r.p_done <= 1.0 for r in rows)


def test_free_text_topics_cover_every_answer_but_codes(spark, sf001, frames):
    rows = jobs.free_text_answer_topics(spark, sf001).collect()
    tags = {r.tag for r in spark.read.parquet(f"{sf001}/question_answer_locale.parquet").collect()}
    free = [a for a in frames["question_answer"].answer.dropna() if a.strip() and set(a.split(";")) - {""} - tags]
    assert Counter(r.answer for r in rows) == Counter(free) and "Кредит" in free
    assert all(1 <= r.topic <= 8 for r in rows)
