"""Topics are fitted on answers that were prepared once."""

from pyspark.ml.clustering import LDA

from dialkit.plans import models


def test_fitting_reads_stored_counts(spark, monkeypatch):
    plans, fit = [], LDA.fit
    monkeypatch.setattr(LDA, "fit", lambda self, df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or fit(self, df))
    answers = spark.createDataFrame([(i, 1, f"word{i % 3} other{i % 2}", None) for i in range(12)],
                                    "dj_record_ext_id bigint, question_id bigint, answer string, createdate timestamp_ntz")
    locale = spark.createDataFrame([("1", "one")], "tag string, rus_text string")
    rows, _ = models.answer_topics(answers, locale, topics=2, max_iter=2, width=64)
    assert len(plans) == 1 and "Join" not in plans[0] and rows.count() == 12
