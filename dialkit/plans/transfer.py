"""Table utilities: copy with a status, log appends, remote campaign counters."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialkit.functions.columns import json_quote
from dialkit.operators.lookups import collect_bounded
from dialkit.sources.remote import remote_scan

CALL_STATS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("success_cnt", T.IntegerType()),
    T.StructField("numbers_cnt", T.IntegerType())])


def _error_status(prefix: str, e: Exception) -> str:
    if isinstance(e, PySparkException):
        state = e.getSqlState() or ""
        message = e.getMessage() if hasattr(e, "getMessage") else str(e)
        try:
            ctx = "; ".join(str(c.fragment()) for c in (e.getQueryContext() or []))
        except Exception:
            ctx = ""
    else:
        state, message, ctx = "", str(e), ""
    return f"{prefix} error: {state}, {message} &context: {ctx}"


def copy_table(source: DataFrame, columns: dict[str, str], target_path: str,
               name: str = "user", required: tuple[str, ...] = ()) -> str:
    """Append ``source`` columns (target name -> source expression) to a table.

    Returns ``'<name> OK'``, or ``'<name> error: <state>, <message> &context:
    <context>'`` instead of raising.  Spark commits an append only when every
    task has succeeded, so a failed copy leaves the target unchanged.  A null in a
    ``required`` target column makes the copy fail.
    """
    try:
        selected = source.select(*[F.expr(src).alias(dst) for dst, src in columns.items()])
        for c in required:
            if not selected.where(F.col(c).isNull()).isEmpty():
                raise ValueError(f"null value in column {c} of the copied rows")
        selected.write.mode("append").parquet(target_path)
        return f"{name} OK"
    except Exception as e:
        return _error_status(name, e)


def copy_tables(spark: SparkSession, copies: list[tuple[DataFrame, dict[str, str]]], target_path: str,
                schema: str, name: str = "user", required: tuple[str, ...] = ()) -> DataFrame:
    """Run copies into one new table in turn; a row each tells how it went and the table's size then."""
    spark.createDataFrame([], schema).write.parquet(target_path)
    report = []
    for run, (source, columns) in enumerate(copies, 1):
        status = copy_table(source, columns, target_path, name, required)
        report.append((run, status == f"{name} OK", status, spark.read.schema(schema).parquet(target_path).count()))
    return spark.createDataFrame(report, "run int, ok boolean, status string, target_rows bigint")


def log_rows(df: DataFrame, message: str, comment: str) -> DataFrame:
    """Log rows: apostrophes removed, then JSON-quoted; NULL stays NULL."""
    def enc(c):
        return json_quote(F.replace(F.col(c), F.lit("'"), F.lit("")))
    return df.select(enc(message).alias("message"), enc(comment).alias("comment"))


def append_log(df: DataFrame, message: str, comment: str, log_path: str) -> DataFrame:
    """Append encoded rows to the log table as their own committed write.

    The append is a separate Spark job that commits on its own, so the rows
    stay logged even if the caller fails afterwards.
    """
    rows = log_rows(df, message, comment)
    rows.write.mode("append").parquet(log_path)
    return rows


def campaign_call_stats(spark: SparkSession, campaigns: DataFrame, fmt: str, options: dict[str, str],
                        path: str | None = None) -> DataFrame:
    """Success and loaded counters of the listed campaigns from a remote view.

    The campaign ids come from the ``dj`` dictionary (size-checked) and are
    sent to the source as an ``IN`` filter.
    """
    rows = collect_bounded(campaigns.select("id").distinct(), 100_000)
    if rows is None:
        view = remote_scan(spark, fmt, options, CALL_STATS_SCHEMA, path=path)
        view = view.join(campaigns.select("id"), "id", "left_semi")
    else:
        ids = [r[0] for r in rows if r[0] is not None]
        view = remote_scan(spark, fmt, options, CALL_STATS_SCHEMA, "id", ids, path=path)
    return view.select(F.col("id").alias("dj_id"), "success_cnt",
                       F.col("numbers_cnt").alias("loaded_cnt"))
