"""Summaries of frequent items, merged after any number of rows."""

from dialkit.operators.sketches import frequent_items


def test_estimates_hold_however_often_summaries_merge(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rows = [(1, "often" if i % 4 == 0 else f"once {i}") for i in range(2000)]
    try:
        for merge_rows in (1, 300, 100_000):
            df = spark.createDataFrame(rows, "q bigint, a string").coalesce(1)
            found = {r.a: (r.estimate, r.total) for r in frequent_items(df, "q", "a", 100, merge_rows).collect()}
            assert 500 - 2000 / 101 <= found["often"][0] <= 500 and found["often"][1] == 2000
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
