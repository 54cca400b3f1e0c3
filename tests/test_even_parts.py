"""Rows that a model is trained on are dealt into parts of bounded size."""

from dialkit.plans import models


def test_parts_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(models, "TASK_RESPONDENTS", 50)
    parts = models.even_parts(spark.range(2000).coalesce(1), "id", 2000).rdd.glom().map(len).collect()
    assert len(parts) == 40 and sum(parts) == 2000 and max(parts) < 100
