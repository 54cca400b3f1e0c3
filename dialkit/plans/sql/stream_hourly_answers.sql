-- Answer rows per question and hour window of createdate.
SELECT question_id, date_trunc('hour', createdate) AS window_start, count(*) AS answers
FROM question_answer WHERE createdate IS NOT NULL GROUP BY 1, 2
