"""Erasing people who asked to be forgotten from all stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialkit.sources.stored import StoredTables
from dialkit.sources.tables import Tables


def erase_listed_people(t: Tables, store: StoredTables) -> DataFrame:
    """Store the tables without the people on the black list; return the erased contacts.

    A contact goes by its phone, as exact text, with its respondents and their answers; staged rows go by theirs.
    The black list stays, so that later imports still know the phones.  All four tables change together or not at all.
    The result counts the respondents and answers that went with each contact.
    """
    listed = t.black_list.where("phone is not null").select("phone").distinct()
    contacts = t.dj_record.join(listed, "phone", "left_semi").select("id", "dj_id")
    respondents = t.dj_record_ext.select(F.col("id").alias("dj_record_ext_id"), "dj_record_id").join(
        contacts.select(F.col("id").alias("dj_record_id")), "dj_record_id", "left_semi")
    answers = t.question_answer.join(respondents, "dj_record_ext_id").groupBy("dj_record_ext_id").agg(F.count(F.lit(1)).alias("n"))
    called = respondents.join(answers, "dj_record_ext_id", "left").groupBy(F.col("dj_record_id").alias("id")).agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("n").alias("answers"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    left = {
        "dj_record": t.dj_record.join(listed, "phone", "left_anti"),
        "dj_record_ext": t.dj_record_ext.join(contacts.select(F.col("id").alias("dj_record_id")), "dj_record_id", "left_anti"),
        "question_answer": t.question_answer.join(respondents, "dj_record_ext_id", "left_anti"),
        "import_phones": t.import_phones.join(listed, "phone", "left_anti"),
        "erased": contacts.join(called, "id", "left").select("id", "dj_id", count("respondents"), count("answers")),
    }
    left = {name: df.select(t.read(name).columns) if name != "erased" else df for name, df in left.items()}
    store.commit({name: df.schema for name, df in left.items()}, **{name: store.write(df) for name, df in left.items()})
    return store.read("erased")
