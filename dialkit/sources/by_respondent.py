"""Answers and respondents stored by respondent, for many reports over the same base.

Both tables are dealt by respondent id into the same number of buckets and sorted inside each.  Spark then
joins a bucket of answers to its bucket of respondents where they lie, so that reports over the stored copy move neither.
Respondents are stored with the campaign of their contact, which saves the join to contacts too.

A bucket is read by one task: choose so many that one of answers holds a few hundred megabytes.  Reports run inside
``joins_in_place``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialkit.sources.tables import RESPONDENT_CAMPAIGNS, Tables

#: Stored tables and the column of each that holds the respondent.
KEYS = {RESPONDENT_CAMPAIGNS: "id", "question_answer": "dj_record_ext_id"}


def _catalog_name(path: str) -> str:
    return f"by_respondent_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Lets queries that run inside join on respondent and question by the respondents' buckets.

    Elsewhere Spark deals such joins anew by all their columns, which is right where one of them, such as the
    campaign, has few values with most rows.  A query is planned when it runs, so it has to run inside.
    """
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def dealt_by_respondent(t: Tables) -> Tables:
    """``t`` with answers and respondents dealt by respondent, each moved once by a report that runs inside ``joins_in_place``."""
    return t.replacing(**{name: getattr(t, name).repartition(key) for name, key in KEYS.items()})


def store_by_respondent(t: Tables, root: str, buckets: int | None = None) -> Tables:
    """Store the answers and respondents of ``t`` in the fresh folder ``root``; return ``t`` reading them from there.

    Respondents without a contact belong to no campaign and are left out, as reports leave them out; answers are all kept.
    There are as many buckets as the session has shuffle partitions, unless told otherwise.
    """
    buckets = buckets or int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    for name, key in KEYS.items():
        df, path = getattr(t, name), f"{root}/{name}"
        # Dealt as the buckets are, each is one file.
        (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
         .option("path", path).saveAsTable(_catalog_name(path)))
    # Written last: a folder without it is unfinished.
    t.spark.range(1).select(F.lit(buckets).alias("buckets")).coalesce(1).write.json(f"{root}/layout")
    return read_by_respondent(t, root)


def read_by_respondent(t: Tables, root: str) -> Tables:
    """``t`` with answers and respondents read from what an earlier run, in this session or another, stored under ``root``."""
    buckets = t.spark.read.schema("buckets int").json(f"{root}/layout").first()[0]
    return t.replacing(**{name: _bucketed(t.spark, f"{root}/{name}", key, buckets) for name, key in KEYS.items()})


def _bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """The files under ``path`` as a table whose buckets Spark knows."""
    name = _catalog_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
                  f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(name)
