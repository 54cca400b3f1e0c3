-- Answer count, distinct questions and first/last answer time per respondent id.
SELECT dj_record_ext_id, count(*) AS answers, count(DISTINCT question_id) AS questions,
       min(createdate) AS first_at, max(createdate) AS last_at
FROM question_answer GROUP BY dj_record_ext_id
