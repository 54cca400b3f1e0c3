"""Reads from and appends to tables of another database.

The reads go through Spark's data source API, so a JDBC source receives the
filter as a ``WHERE`` clause (``PushedFilters`` in the plan) and only the
matching rows cross the network.  ``partition_column`` splits a large JDBC
read into parallel range queries.  Any other source format (for example a
Parquet export of the same view) goes through the same function, and its
filter reaches the Parquet scan the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialkit.sources.tables import conform


def remote_scan(spark: SparkSession, fmt: str, options: dict[str, str], schema: T.StructType,
                filter_column: str | None = None, values: Sequence | None = None,
                path: str | None = None, partition_column: str | None = None,
                lower_bound: int | None = None, upper_bound: int | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Read a remote view into a declared schema, filtered at the source."""
    reader = spark.read.format(fmt).options(**options)
    if fmt == "jdbc" and partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load(path) if path is not None else reader.load()
    df = conform(df, schema)
    if filter_column is not None:
        df = df.where(F.col(filter_column).isin(list(values or [])))
    return df


def remote_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a table over a separate JDBC connection."""
    df.write.jdbc(url, table, mode="append", properties=properties)
