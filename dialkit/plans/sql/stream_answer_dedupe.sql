-- Each distinct answer row once.
SELECT DISTINCT dj_record_ext_id, question_id, answer, createdate FROM question_answer
