"""Exactly-once result tables for streaming queries with updating output.

Update-mode queries emit, per micro-batch, the new values of the keys that
changed.  ``Ledger.sink`` is a ``foreachBatch`` function that writes each
batch's rows into its own ``batch_id=N`` folder with overwrite, so a batch
replayed after a restart replaces its own output instead of adding to it.
``Ledger.latest`` reads the current value of every key: the row of the
highest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``: stream sources need a folder or a glob."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


class Ledger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def sink(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("_written_at", F.current_timestamp()).write.mode("overwrite")
         .parquet(f"{self.path}/batch_id={batch_id}"))

    def rows(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def latest(self, keys: Sequence[str], values: Sequence[str]) -> DataFrame | None:
        """One row per key: the values written by the last batch that held it."""
        rows = self.rows()
        if rows is None:
            return None
        latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
        return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "full") -> DataFrame:
    """Join on keys where NULL equals NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    j = left.join(r, cond, how)
    return j.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
                    *[c for c in j.columns if c not in keys and not c.startswith("_r_")])
