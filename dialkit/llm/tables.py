"""Reading tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialkit.session import new_run_dir, settings

# Shuffle files go as soon as the query that wrote them ends, not when the driver next collects its garbage.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


class Workspace:
    """A fresh folder for one run's intermediate tables.

    Written tables cut the lineage: a lost executor costs only the running stage, and the shuffle files behind a
    table are not needed once it is written.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_run_dir(spark, job)
        self._made = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self._made += 1
        path = f"{self.path}/{self._made}"
        with settings(self.spark, _FREE_SHUFFLES):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores until no column of ``df`` has it, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
