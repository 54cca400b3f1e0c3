"""Time-partitioned storage: period windows, loading, retention.

A monthly period is labelled ``yyyy_MM`` and holds timestamps in
[its first day, the next month's first day); a yearly one is labelled
``yyyy``.  A window is a run of consecutive periods around the period of
``as_of``: forward windows start with it, backward windows end with it, and
both include it.  Tables are stored with ``partitionBy("period")``; rows whose
timestamp falls in no window period (or is NULL) are returned as rejects,
since a store partitioned by range has nowhere to put them.

Window membership is a single range predicate on the timestamp, which the
Parquet scan can use for row-group skipping; the window list itself is a
handful of rows generated on the driver from the parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialkit.functions.columns import month_label, parse_load_month, shift_by_interval, year_label
from dialkit.sources.stored import StoredTables

RETENTION_MONTHS = 40

# Storage policy of the operator activity tables: (table, monthly?, forward, backward).
ACTIVITY_POLICY = (
    ("stat_operation", True, 12, 40),
    ("stat_session", True, 12, 40),
    ("stat_surfing", True, 12, 40),
    ("logon_transition", False, 2, 4),
    ("operation", False, 2, 4),
    ("user_session", False, 2, 4),
)


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + (d.month - 1) + n
    return dt.date(m // 12, m % 12 + 1, 1)


@dataclass(frozen=True)
class Period:
    label: str
    start: dt.datetime
    end: dt.datetime


def period_of(d: dt.date, monthly: bool) -> Period:
    if monthly:
        s = dt.date(d.year, d.month, 1)
        e = _add_months(s, 1)
        return Period(f"{s.year:04d}_{s.month:02d}", dt.datetime.combine(s, dt.time()),
                      dt.datetime.combine(e, dt.time()))
    s = dt.date(d.year, 1, 1)
    e = dt.date(d.year + 1, 1, 1)
    return Period(f"{s.year:04d}", dt.datetime.combine(s, dt.time()), dt.datetime.combine(e, dt.time()))


def window(as_of: dt.datetime | dt.date, monthly: bool = True, forward: int = 0,
           backward: int = 0) -> list[Period]:
    """Periods of a forward and/or backward window, in order, without repeats."""
    base = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    step = 1 if monthly else 12
    offsets = set(range(0, max(forward, 0))) | set(range(-max(backward, 0) + 1, 1) if backward > 0 else ())
    out = []
    for k in sorted(offsets):
        out.append(period_of(_add_months(dt.date(base.year, base.month, 1), k * step), monthly))
    return out


def _label(ts, monthly: bool):
    return month_label(ts) if monthly else year_label(ts)


@dataclass
class LoadResult:
    counts: DataFrame
    rejects: DataFrame
    path: str | None


def assign_periods(df: DataFrame, ts_col: str, periods: list[Period], monthly: bool) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with ``period``, rejected rows) for a window of periods."""
    ts = F.col(ts_col)
    if periods:
        lo = F.lit(periods[0].start).cast("timestamp_ntz")
        hi = F.lit(periods[-1].end).cast("timestamp_ntz")
        inside = ts.isNotNull() & (ts >= lo) & (ts < hi)
    else:
        inside = F.lit(False)
    accepted = df.where(inside).withColumn("period", _label(ts, monthly))
    rejected = df.where(~F.coalesce(inside, F.lit(False)))
    return accepted, rejected


def _counts_frame(spark: SparkSession, stored: DataFrame | None, periods: list[Period],
                  rejects: int, table_name: str | None) -> DataFrame:
    labels = spark.createDataFrame([(p.label,) for p in periods], "period string")
    if stored is not None and periods:
        per = stored.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))
        counts = labels.join(per, "period", "left").select(
            "period", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    else:
        counts = labels.select("period", F.lit(0).cast("bigint").alias("rows"))
    rej = spark.createDataFrame([(None, rejects)], "period string, rows bigint")
    out = counts.unionByName(rej)
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "period", "rows")
    return out


def load_periods(df: DataFrame, ts_col: str, periods: list[Period], monthly: bool, path: str,
                 table_name: str | None = None) -> LoadResult:
    """Write rows of the window partitioned by period; report rows per period.

    The window's bounds reach the scan.  All input rows are counted without reading any
    column, and per-period counts come from the stored table's partition column.
    """
    spark = df.sparkSession
    accepted, rejected = assign_periods(df, ts_col, periods, monthly)
    total = df.count()
    stored = None
    if periods:
        accepted.sortWithinPartitions("period").write.mode("errorifexists") \
            .partitionBy("period").parquet(path)
        stored = spark.read.parquet(path)
        kept = stored.count()
    else:
        kept = 0
    counts = _counts_frame(spark, stored, periods, total - kept, table_name)
    return LoadResult(counts, rejected, path if periods else None)


def load_forward(df: DataFrame, ts_col: str, as_of: dt.datetime, n: int, path: str,
                 monthly: bool = True) -> LoadResult:
    return load_periods(df, ts_col, window(as_of, monthly, forward=n), monthly, path)


def load_backward(df: DataFrame, ts_col: str, as_of: dt.datetime, n: int, path: str,
                  monthly: bool = True) -> LoadResult:
    return load_periods(df, ts_col, window(as_of, monthly, backward=n), monthly, path)


REJECTED = "rejected"


def _window_label(ts_col: str, as_of: dt.datetime, monthly: bool, forward: int, backward: int) -> Column:
    """The period of a timestamp, or ``rejected`` outside the window."""
    periods, ts = window(as_of, monthly, forward, backward), F.col(ts_col)
    inside = (ts >= F.lit(periods[0].start).cast("timestamp_ntz")) & (ts < F.lit(periods[-1].end).cast("timestamp_ntz"))
    return F.when(inside, _label(ts, monthly)).otherwise(REJECTED)


def load_by_policy(tables: list[tuple[str, DataFrame, str, bool, int, int]], as_of: dt.datetime,
                   store: StoredTables) -> DataFrame:
    """Store each (name, df, ts_col, monthly, forward, backward) by its policy; count rows per period.

    Each table is read once.  Its rows that fit no period become the part ``rejected``; they count under a null period.
    """
    out = None
    for name, df, ts_col, monthly, forward, backward in tables:
        store.store(name, df, _window_label(ts_col, as_of, monthly, forward, backward))
        labels = [(p.label, p.label) for p in window(as_of, monthly, forward, backward)] + [(REJECTED, None)]
        counts = (df.sparkSession.createDataFrame(labels, "part string, period string")
                  .join(F.broadcast(store.rows_by_part(name)), "part", "left")
                  .select(F.lit(name).alias("table_name"), "period", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
        out = counts if out is None else out.unionByName(counts)
    return out


# ---------------------------------------------------------------- operator activity

ACTIVITY = "operator_activity"


def _activity_part(period: Callable[..., Column]) -> Column:
    """``<table>-<period>``, the period by each table's own policy."""
    label = None
    for name, *policy in ACTIVITY_POLICY:
        own = F.col("table_name") == name
        label = F.when(own, period(*policy)) if label is None else label.when(own, period(*policy))
    return F.concat_ws("-", "table_name", label)


def _known_activity(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("table_name").isin([name for name, *_ in ACTIVITY_POLICY]))


def load_activity(activity: DataFrame, as_of: dt.datetime, store: StoredTables) -> DataFrame:
    """Store the six activity tables by their policies' periods, in one pass; return the rows that fit none."""
    store.store(ACTIVITY, _known_activity(activity), _activity_part(partial(_window_label, "createdate", as_of)))
    rejected = [f"{name}-{REJECTED}" for name, *_ in ACTIVITY_POLICY]
    return store.read(ACTIVITY, rejected).select("table_name", "id", "createdate")


def reload_activity(delivery: DataFrame, year: int, as_of: dt.datetime, store: StoredTables) -> DataFrame:
    """Put a corrected delivery in place of all stored periods of a year; other periods keep their files.

    Rows of the delivery outside the year or outside a table's window are left out.  Returns the stored rows per table and
    period before and after.
    """
    part = _activity_part(partial(_window_label, "createdate", as_of))
    rows = _known_activity(delivery).where(F.year("createdate") == year).withColumn("_at", part)
    rows = rows.where(~F.col("_at").endswith(REJECTED))
    period = lambda p: p.split("-")[1]
    before = store.rows_by_part(ACTIVITY).withColumnRenamed("rows", "rows_before")
    store.replace(ACTIVITY, rows.drop("_at"), part, [p for p in store.parts(ACTIVITY) if period(p)[:4] == str(year)])
    after = store.rows_by_part(ACTIVITY).withColumnRenamed("rows", "rows_after")
    at = F.split("part", "-")
    return (before.join(after, "part", "left").where(~F.col("part").endswith(REJECTED))
            .select(at[0].alias("table_name"), at[1].alias("period"), "rows_before",
                    F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after")))


# ---------------------------------------------------------------- retention

def retention_cutoff(as_of: dt.datetime | dt.date, months: int = RETENTION_MONTHS) -> dt.date:
    """First day of the month ``months`` before ``as_of``'s month."""
    base = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return _add_months(dt.date(base.year, base.month, 1), -months)


def store_by_period(df: DataFrame, ts_col: str, store: StoredTables, table: str, monthly: bool = True) -> None:
    """Store a table by the periods of ``ts_col``; rows without a timestamp become the part ``undated``."""
    store.store(table, df, F.coalesce(_label(F.col(ts_col), monthly), F.lit("undated")))


def store_activity_by_period(activity: DataFrame, store: StoredTables) -> None:
    store.store(ACTIVITY, _known_activity(activity), _activity_part(
        lambda monthly, *_: F.coalesce(_label(F.col("createdate"), monthly), F.lit("undated"))))


def expire(store: StoredTables, table: str, as_of: dt.datetime, months: int = RETENTION_MONTHS) -> DataFrame:
    """Drop a stored table's periods that end on or before the cutoff; return part and rows of each.

    Only the list of parts changes: no file is read or written but for the expired ones' row counts.  Undated rows stay.
    """
    cutoff = retention_cutoff(as_of, months)
    first_kept = {7: f"{cutoff.year:04d}_{cutoff.month:02d}", 4: f"{cutoff.year:04d}"}

    def expired(part: str) -> bool:
        label = part.rsplit("-", 1)[-1]
        return label[:4].isdigit() and label < first_kept[len(label)]

    parts = store.parts(table)
    gone = [p for p in parts if expired(p)]
    report = store.rows_by_part(table, gone)
    if gone:
        store.commit(**{table: {p: folders for p, folders in parts.items() if p not in gone}})
    return report


# ---------------------------------------------------------------- load months

def period_row_counts(frames: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows per ``M_YYYY`` load-month label of each table, read as a month."""
    out = None
    for name, df in frames:
        agg = df.groupBy("period").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table_name"), "period", "rows")
        out = agg if out is None else out.unionByName(agg)
    start = parse_load_month("period")
    return out.select("table_name", "period", "rows", start.alias("month_start"),
                      F.date_format(start, "yyyy_MM").alias("label_sorted"))


# ---------------------------------------------------------------- shifting

def shift_timestamps(df: DataFrame, ts_col: str, months_col: str, days_col: str,
                     forward_col: str, keep: list[str] | None = None) -> DataFrame:
    """Each row's timestamp moved by its own interval and direction.

    Months first (clamped to the month's end), then days; a NULL direction
    moves backward; NULL timestamps or intervals give NULL.
    """
    return df.select(*(keep or []), ts_col,
                     shift_by_interval(ts_col, months_col, days_col, forward_col).alias("shifted"))
