"""Streaming jobs over several small files, one micro-batch per file.

The answer rows are made up for the tests.
"""

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dialkit import jobs
from dialkit.plans import ingest
from dialkit.session import job_dir, settings
from dialkit.sources.tables import SCHEMAS, Tables
from dialkit.streaming import answers as streams
from dialkit.streaming.ledger import Ledger

D = dt.datetime
T0 = D(2024, 5, 10, 9, 0)
MIN = dt.timedelta(minutes=1)

SCHEMA = pa.schema([("dj_record_ext_id", pa.int64()), ("question_id", pa.int64()),
                    ("answer", pa.string()), ("createdate", pa.timestamp("us"))])


def _files(folder, batches):
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        cols = list(zip(*rows)) if rows else [[], [], [], []]
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, SCHEMA)], schema=SCHEMA), path)
        stamp = 1_700_000_000 + i * 10
        os.utime(path, (stamp, stamp))
    return folder


BATCHES = [
    [(1, 10, "yes", T0), (1, 11, "a;b", T0 + 5 * MIN), (2, 10, "no", T0 + 2 * MIN)],
    [(1, 10, "yes", T0), (2, 10, None, None), (3, 10, "yes", T0 + 3 * 24 * 60 * MIN)],
    [(1, 12, "x", T0 + 40 * MIN), (4, 10, "yes", T0 - 2 * 24 * 60 * MIN), (1, 13, "y", T0 + 20 * MIN)],
]
ALL_ROWS = [r for b in BATCHES for r in b]


def _counter(rows):
    return Counter(tuple(r) for r in rows)


def test_incremental_load_survives_a_stop(spark, tmp_path):
    src = _files(str(tmp_path / "in"), BATCHES)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    ingest.incremental_answer_load(spark, src, sink, ckpt, stop_after_batches=1)
    first = spark.read.parquet(sink).count()
    assert 0 < first < len(ALL_ROWS)
    ingest.incremental_answer_load(spark, src, sink, ckpt)
    got = spark.read.parquet(sink).select("dj_record_ext_id", "question_id", "answer", "createdate").collect()
    assert _counter(got) == _counter(ALL_ROWS)


def test_running_counts_after_a_stop(spark, tmp_path):
    src = _files(str(tmp_path / "in"), BATCHES)
    root = str(tmp_path / "counts")
    with pytest.raises(Exception):
        streams.answer_counts(spark, src, root, max_files_per_trigger=1, stop_after=1)
    result = streams.answer_counts(spark, src, root, max_files_per_trigger=1)
    got = {(r.question_id, r.answer): (r.answers, r.respondents) for r in result.collect()}
    want = {}
    for q, a in {(r[1], r[2]) for r in ALL_ROWS}:
        rows = [r for r in ALL_ROWS if (r[1], r[2]) == (q, a)]
        want[(q, a)] = (len(rows), len({r[0] for r in rows}))
    assert got == want


def test_state_is_kept_on_disk_whatever_the_session_names(spark, tmp_path):
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    provider = "spark.sql.streaming.stateStore.providerClass"
    src, root = _files(str(tmp_path / "in"), BATCHES), tmp_path / "counts"
    with settings(spark, {provider: in_memory}):
        assert streams.answer_counts(spark, src, str(root)).count() == 6
        assert spark.conf.get(provider) == in_memory
    saved = {f.suffix for f in root.glob("_checkpoints/*/state/*/*/**/*") if f.is_file()}
    assert ".zip" in saved and ".delta" not in saved


def test_dedupe_across_batches(spark, tmp_path):
    src = _files(str(tmp_path / "in"), BATCHES)
    got = streams.dedupe_answers(spark, src, str(tmp_path / "sink"), str(tmp_path / "ckpt"),
                                 max_files_per_trigger=1).collect()
    assert _counter(got) == Counter(set(ALL_ROWS))


def test_sessions_merge_across_batches(spark, tmp_path):
    # Batch 1 leaves respondent 1 with sessions at 09:00-09:05 and 09:40;
    # batch 3 adds 09:20, which bridges them; 09:05 -> 09:20 is 15 minutes.
    src = _files(str(tmp_path / "in"), BATCHES)
    got = sorted(tuple(r) for r in streams.respondent_sessions(spark, src, str(tmp_path / "s"), str(tmp_path / "c"),
                                                               max_files_per_trigger=1).collect())
    assert (1, T0, T0 + 40 * MIN, 5) in got
    assert (2, T0 + 2 * MIN, T0 + 2 * MIN, 1) in got
    assert len([r for r in got if r[0] == 1]) == 1


def test_session_gap_of_exactly_thirty_minutes_continues(spark):
    moment, half_hour = dt.timedelta(microseconds=1), 30 * MIN
    times = [(1, T0), (1, T0 + half_hour), (2, T0), (2, T0 + half_hour + moment), (2, T0 + half_hour + moment)]
    found = streams.sessions(spark.createDataFrame(times, "dj_record_ext_id long, createdate timestamp_ntz")).collect()
    assert {tuple(r) for r in found} == {(1, T0, T0 + half_hour, 2), (2, T0, T0, 1),
                                         (2, T0 + half_hour + moment, T0 + half_hour + moment, 2)}


def test_late_rows_against_the_carried_frontier(spark, tmp_path):
    src = _files(str(tmp_path / "in"), BATCHES)
    got = {r.day: (r.late_rows, r.max_delay_seconds) for r in
           streams.late_answers(spark, src, str(tmp_path / "late"), max_files_per_trigger=1).collect()}
    frontier, want = None, {}
    for r in ALL_ROWS:
        ts = r[3]
        if ts is None:
            continue
        if frontier is not None and (frontier - ts).total_seconds() > 86400:
            n, m = want.get(ts.date(), (0, 0))
            want[ts.date()] = (n + 1, max(m, int((frontier - ts).total_seconds())))
        frontier = ts if frontier is None else max(frontier, ts)
    assert want and got == want


def test_hourly_windows(spark, tmp_path):
    src = _files(str(tmp_path / "in"), BATCHES)
    root = str(tmp_path / "h")
    got = {(r.question_id, r.window_start): r.answers for r in
           streams.hourly_answers(spark, src, root, max_files_per_trigger=1).collect()}
    want = Counter((r[1], r[3].replace(minute=0, second=0, microsecond=0)) for r in ALL_ROWS if r[3])
    assert got == dict(want)


def test_named_stream_jobs_go_on_where_they_stopped(spark, tmp_path):
    schema = SCHEMAS["question_answer"]
    table = str(tmp_path / "question_answer.parquet")
    for n, batch in enumerate(BATCHES, 1):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(table)
        got = {(r.question_id, r.window_start): r.answers for r in jobs.stream_hourly_answers(spark, str(tmp_path)).collect()}
        rows = [r for b in BATCHES[:n] for r in b if r[3]]
        assert got == Counter((r[1], r[3].replace(minute=0, second=0, microsecond=0)) for r in rows)
    saved = f"{job_dir(spark, 'stream_hourly_answers', table)}/hourly"
    assert {r.batch_id for r in spark.read.parquet(saved).select("batch_id").collect()} == set(range(len(BATCHES)))


def test_interviews_complete_whatever_the_batches(spark, tmp_path):
    """Respondents 1 and 2 are asked questions 10 and 11; a late row moves the first one's completion back."""
    day = 24 * 60 * MIN
    batches = [[(1, 10, "a", T0), (2, 10, "a", T0), (2, 11, None, T0)],
               [(1, 11, "b", T0 + day), (2, 11, "b", None), (1, 99, "c", T0 + 2 * day), (3, 11, "b", T0)],
               [(1, 11, "b", T0 + 5 * MIN), (1, 10, "again", T0 + 3 * day)]]
    src, root = _files(str(tmp_path / "in"), batches), str(tmp_path / "progress")
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    t = Tables(spark, str(tmp_path)).replacing(
        dj=frame("dj", [(1, 1, 1, False)]), app=spark.createDataFrame([(1, False)], "id long, archive boolean"),
        question=frame("question", [(i, "q", "Q", 1, i == 12, None) for i in (10, 11, 12)]),
        app_question_staff=frame("app_question_staff", [(1, 10), (1, 11), (1, 11), (1, 12)]),
        dj_record=frame("dj_record", [(5, 1, "700", True, "1_2024")]),
        dj_record_ext=frame("dj_record_ext", [(i, 5, False, 3, None, None, None, *[None] * 5, "1_2024") for i in (1, 2, 3)]))
    with pytest.raises(Exception):
        streams.completed_interviews(t, src, root, max_files_per_trigger=1, stop_after=2)
    so_far = streams.completed_interviews_so_far(t, Ledger(spark, f"{root}/first_answers"))
    assert [tuple(r) for r in so_far.collect()] == [(1, 1, 2, T0 + day)]
    done = streams.completed_interviews(t, src, root, max_files_per_trigger=1)
    assert [tuple(r) for r in done.collect()] == [(1, 1, 2, T0 + 5 * MIN)]


def test_resumed_load_takes_many_files_at_once(spark, tmp_path):
    day = 24 * 60 * MIN
    rows = [[(i, 10, "yes", T0 + i * day)] for i in range(7)]
    _files(str(tmp_path / "question_answer.parquet"), rows)
    result = jobs.restart_answer_ingest(spark, str(tmp_path))
    assert result.count() == 7
    log = Path(result.inputFiles()[0].removeprefix("file://")).parents[1] / "_spark_metadata"
    assert len([f for f in log.iterdir() if f.name.isdigit()]) < 7
