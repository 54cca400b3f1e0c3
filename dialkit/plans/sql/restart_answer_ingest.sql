-- Every answer row exactly once, with its month.
SELECT dj_record_ext_id, question_id, answer, createdate, strftime(createdate, '%Y_%m') AS period
FROM question_answer
