"""Approximate distinct counts and frequent items.

* ``hybrid_distinct_count`` - HyperLogLog++ per group (one pass, map-side
  partial sketches), then an exact distinct count for the groups the sketch
  finds small, where a relative error would be visible.
* ``frequent_items`` - per-task Misra-Gries summaries, merged by Spark.  Each
  task keeps at most ``counters`` candidates per group, so the shuffle
  carries summaries instead of every distinct item (free-text answers are
  nearly all distinct).  Counts are underestimated by at most
  rows / (counters + 1) of the group; merging summaries by summing keeps
  that bound (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hybrid_distinct_count(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                          exact_below: int = 10_000) -> DataFrame:
    """(group, estimate): exact when the sketch estimate is at most ``exact_below``."""
    est = df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("_approx"))
    small = est.where(F.col("_approx") <= exact_below).select(group)
    exact = (df.select(group, value).join(small, group, "left_semi").distinct()
             .groupBy(group).agg(F.count(F.lit(1)).alias("_exact")))
    return est.join(exact, group, "left").select(
        group, F.coalesce(F.col("_exact"), F.col("_approx")).cast("double").alias("estimate"))


def _prune(summary: pd.DataFrame, group: str, counters: int) -> pd.DataFrame:
    """Misra-Gries reduction: subtract each group's (counters+1)-th largest count."""
    summary = summary.sort_values([group, "c"], ascending=[True, False], kind="stable")
    rank = summary.groupby(group, sort=False).cumcount()
    cut = summary[rank == counters].set_index(group)["c"]
    if cut.empty:
        return summary
    summary = summary.assign(c=summary["c"] - summary[group].map(cut).fillna(0).astype("int64"))
    return summary[summary["c"] > 0]


def frequent_items(df: DataFrame, group: str, item: str, counters: int = 2000, merge_rows: int = 100_000) -> DataFrame:
    """(group, item, estimate, total) for the candidates of each group.

    New counts are merged into a task's summary once there are as many as it has rows, ``merge_rows`` at least, so that
    the work per row does not grow with the summary.
    """
    gtype = df.schema[group].dataType
    out_schema = T.StructType([
        T.StructField(group, gtype), T.StructField(item, T.StringType()),
        T.StructField("c", T.LongType()), T.StructField("n", T.LongType()),
    ])

    def summarise(batches):
        summary, new, waiting = None, [], 0
        totals: dict = {}

        def merged():
            counts = pd.concat(new if summary is None else [summary, *new])
            return _prune(counts.groupby([group, item], sort=False)["c"].sum().reset_index(), group, counters)

        for pdf in batches:
            if pdf.empty:
                continue
            for k, v in pdf.groupby(group, sort=False).size().items():
                totals[k] = totals.get(k, 0) + int(v)
            new.append(pdf.groupby([group, item], sort=False).size().rename("c").reset_index())
            waiting += len(new[-1])
            if waiting >= max(merge_rows, 0 if summary is None else len(summary)):
                summary, new, waiting = merged(), [], 0
        if new:
            summary = merged()
        if summary is not None and not summary.empty:
            yield summary.assign(n=0)[[group, item, "c", "n"]]
        if totals:
            yield pd.DataFrame({group: list(totals.keys()), item: [None] * len(totals),
                                "c": [0] * len(totals), "n": list(totals.values())})

    parts = df.select(group, item).mapInPandas(summarise, out_schema)
    totals = parts.where(F.col(item).isNull()).groupBy(group).agg(F.sum("n").alias("total"))
    est = parts.where(F.col(item).isNotNull()).groupBy(group, item).agg(F.sum("c").alias("estimate"))
    return est.join(totals, group)
