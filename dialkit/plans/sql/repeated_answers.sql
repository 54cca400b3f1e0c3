-- Respondent-question pairs with several answer rows.
SELECT dj_record_ext_id, question_id, count(*) AS answer_rows, count(DISTINCT answer) AS distinct_answers,
       min(createdate) AS first_at, max(createdate) AS last_at
FROM question_answer GROUP BY dj_record_ext_id, question_id HAVING count(*) >= 2
