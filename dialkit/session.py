"""Session construction and the shared folder jobs write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Streaming state holds a row for every key seen so far, which outgrows the executors' memory.
# It is kept on disk, and what RocksDB itself holds in memory is bounded for each executor.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings every job relies on: UTC wall clock for timestamp arithmetic,
# adaptive execution for runtime re-planning, skew splitting and partition
# coalescing, and streaming state on disk rather than in executor memory.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    **STATE_CONF,
}


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """The session with ``conf`` set, and as it was afterwards."""
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def build_session(master: str | None = None, app_name: str = "dialkit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the job settings; the web UI stays off.

    Without ``master`` and ``shuffle_partitions``, those of the submission hold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = JOB_CONF | {"spark.ui.enabled": "false"}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``; without one, the SQL
    warehouse folder, which a cluster also places on shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder once."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of ``job`` over the Parquet feed ``source``, the same in every run, so that a stream finds its progress.

    A feed only gains files.  Where the oldest one has changed, the table was replaced, and the job starts afresh.
    """
    seen = F.struct(*(f"_metadata.{c}" for c in ("file_modification_time", "file_path", "file_size")))
    text = "struct<file_modification_time: string, file_path: string, file_size: string>"
    oldest = spark.read.parquet(source).agg(F.min(seen).cast(text)).first()[0]
    return f"{shared_dir(spark)}/dialkit/{job}/feed-{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {oldest}').hex}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/dialkit/{job}/run-{uuid.uuid4().hex}"
