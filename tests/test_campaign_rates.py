"""Campaign rates are sent to the calls."""

from dialkit.plans import models


def test_calls_are_not_gathered_by_campaign(spark):
    calls = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, campaign string")
    rates = spark.createDataFrame([("a", 0.5)], "campaign string, campaign_rate double")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        joined = models.with_campaign_rate(calls, rates)
        assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()
        assert {r.id: r.campaign_rate for r in joined.collect()} == {1: 0.5, 2: -1.0}
    finally:
        spark.conf.set(name, before)
