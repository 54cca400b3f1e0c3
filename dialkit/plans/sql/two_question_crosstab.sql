-- Respondents of campaign 1007 per pair of answers to questions 2 and 10.
WITH resp AS (
    SELECT e.id AS rid FROM dj_record_ext e JOIN dj_record r ON r.id = e.dj_record_id
    WHERE e.archive = false AND r.dj_id = 1007
)
SELECT a.answer AS row_answer, b.answer AS col_answer, count(DISTINCT a.dj_record_ext_id) AS respondents
FROM question_answer a
JOIN question_answer b ON b.dj_record_ext_id = a.dj_record_ext_id
WHERE a.question_id = 2 AND b.question_id = 10 AND a.answer IS NOT NULL AND b.answer IS NOT NULL
  AND a.dj_record_ext_id IN (SELECT rid FROM resp)
GROUP BY a.answer, b.answer
