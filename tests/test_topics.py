"""Topics name real terms, however few numbers their terms are hashed to."""

import pytest

from dialkit.plans import models

# Made-up survey comments.
ANSWERS = ["Дорогой кредит", "дорогой кредит!", "Вежливый курьер", "курьер приехал вовремя", "и", "yes", "yes;no", " ", None]


@pytest.mark.parametrize("width", [1 << 18, 2])
def test_terms_of_topics(spark, width):
    answers = spark.createDataFrame([(i, 1, a) for i, a in enumerate(ANSWERS)], "dj_record_ext_id bigint, question_id bigint, answer string")
    locale = spark.createDataFrame([("yes", "Да"), ("no", "Нет")], "tag string, rus_text string")
    rows, topics = models.answer_topics(answers, locale, topics=2, max_iter=3, width=width)
    assert {r.dj_record_ext_id for r in rows.collect()} == {0, 1, 2, 3, 4}
    found = {r.topic: r.top_terms for r in topics.collect()}
    terms = {"дорогой", "кредит", "вежливый", "курьер", "приехал", "вовремя"}
    assert set(found) == {1, 2}
    for top in found.values():
        assert set(top) <= terms and len(top) == len(set(top)) == (6 if width > 2 else min(width, len(top)))
