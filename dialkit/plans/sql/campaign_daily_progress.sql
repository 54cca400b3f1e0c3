-- Active respondents starting (first answer) per campaign and day, with running totals.
WITH starts AS (
    SELECT r.dj_id, CAST(min(qa.createdate) AS DATE) AS day
    FROM question_answer qa
    JOIN dj_record_ext e ON e.id = qa.dj_record_ext_id AND e.archive = false
    JOIN dj_record r ON r.id = e.dj_record_id
    WHERE qa.createdate IS NOT NULL
    GROUP BY e.id, r.dj_id
), daily AS (
    SELECT dj_id, day, count(*) AS new_respondents FROM starts GROUP BY dj_id, day
)
SELECT dj_id, day, new_respondents,
       sum(new_respondents) OVER (PARTITION BY dj_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM daily
