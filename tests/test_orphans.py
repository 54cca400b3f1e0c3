"""Answers that cannot be tied back are found in one move of the answers."""

from dialkit.plans import quality
from dialkit.sources.tables import Tables


def test_answers_are_shuffled_once(spark, sf0001):
    t = Tables(spark, sf0001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many respondents to send along
    try:
        plan = quality.orphan_answers(t)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moves = [block for block in plan.split("\n\n") if ") Exchange" in block.split("\n")[0] and "answer#" in block]
    assert len(moves) == 1
